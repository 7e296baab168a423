"""Toxic passages as maximal-scoring segments, and a calibrated score per document.

Each word has a score: its log-odds between toxic and clean labelled documents, with a Dirichlet prior in
proportion to its frequency in the whole corpus, which keeps rare words near zero. Beginnings of words are scored as well, and a word counts
by the most telling of them. Only large and well-founded scores are kept; every other word costs DRIFT, so that a passage must earn its length. One linear scan then
finds all disjoint segments of maximal score. How high the best segment of a clean text of that length would score by chance follows an
extreme-value law. The surprise under that law, and the sum over all segments, go through a logistic fit to a score from 0 to 1.

Words are runs of letters, digits and non-ASCII characters with A-Z in lower case. Texts without words and rows without
text score like the least toxic text. Without labels of both kinds there is nothing to learn, and ValueError is raised,
unless there are no documents to score either.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.tables import byte_rows, keyed_texts, table, whole_rows, with_rest
from rowguard.llm.words import NOT_ALPHANUMERIC, Alphabet

#: Labelled documents that the model is fitted on at most, drawn by a hash of their ids.
SAMPLE = 20_000
#: Occurrences the prior is worth, in each class.
PRIOR_WORDS = 10_000
#: Words keep their score if chance explains it badly and if it is large enough to tell something in a long text.
STANDARD_ERRORS = 5.0
LEAST_SCORE = 2.0
#: Lengths, in bytes, of the beginnings that words are known by as well: insults are inflected and compounded.
BEGINNINGS = (4, 5, 6, 7)
DRIFT = 0.1
#: One labelled document in so many is held out of learning.
FOLDS = 5
PASSAGES = "passages array<struct<start: int, length: int, score: double>>"


class Model(NamedTuple):
    words: np.ndarray  # ascending hashes
    scores: np.ndarray
    decay: float  # of the extreme-value law
    weights: np.ndarray = np.zeros(3)


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def sampled_labels(labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """(order_id, toxic) of at most ``size`` labelled documents that are not held out."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out())
    known = known.groupBy(F.col("doc_id").cast("long").alias("order_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    return known.orderBy(F.xxhash64("order_id"), "order_id").limit(size)


def tokens(alphabet: Alphabet, text: bytes) -> np.ndarray:
    """A row for each word: its hash, then those of its first BEGINNINGS bytes; 0 where it is not longer."""
    starts, ends = alphabet.word_bounds(text)
    out = np.zeros((len(starts), 1 + len(BEGINNINGS)), np.uint64)
    out[:, 0] = alphabet.hashes(text, starts, ends)
    for k, size in enumerate(BEGINNINGS, 1):
        longer = np.flatnonzero(ends - starts >= size)
        out[longer, k] = ~alphabet.hashes(text, starts[longer], starts[longer] + size)
    return out


def word_counts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """(word, n, toxic, clean): how many documents have the word, of all, and of the sample's toxic and clean ones."""

    def count(batches):
        alphabet = Alphabet(NOT_ALPHANUMERIC, fold_case=True)
        for batch, rows in byte_rows(batches):
            found = [np.unique(tokens(alphabet, text)) for text in rows]
            if not found:
                continue
            kind = np.repeat([-1 if x is None else x for x in batch["toxic"].to_pylist()], [len(x) for x in found])
            word, at = np.unique(np.concatenate(found), return_inverse=True)
            toxic, clean = (np.bincount(at[kind == k], minlength=len(word)) for k in (1, 0))
            yield pa.RecordBatch.from_pydict({
                "word": word.view(np.int64), "n": np.bincount(at, minlength=len(word)), "toxic": toxic, "clean": clean
            })

    texts = keyed_texts(docs).join(F.broadcast(sample), "order_id", "left").select("text", "toxic")  # at most SAMPLE rows
    counts = texts.mapInArrow(count, "word long, n long, toxic long, clean long")
    return counts.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "toxic", "clean")))


def fitted(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn word scores and calibration from the labelled documents that are not held out."""
    sample = sampled_labels(labels).toArrow()  # at most SAMPLE rows
    sample = docs.sparkSession.createDataFrame(sample) if sample.num_rows else docs.sparkSession.createDataFrame([], "order_id long, toxic int")
    counts = word_counts(docs, sample).withColumn("seen", F.col("toxic") + F.col("clean")).persist()
    total = counts.agg(*(F.sum(c).alias(c) for c in ("n", "toxic", "clean"))).first()
    if not total["toxic"] or not total["clean"]:
        counts.unpersist()
        raise ValueError("the labelled documents are not of both kinds")
    prior = F.lit(PRIOR_WORDS / total["n"]) * F.col("n")
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(toxic / (total["toxic"] + PRIOR_WORDS - toxic)) - F.log(clean / (total["clean"] + PRIOR_WORDS - clean))
    # The likelihood ratio against even use in both classes, as standard errors; unlike those of the odds, it holds for words one class lacks.
    even = F.col("seen") / (total["toxic"] + total["clean"])
    excess = [F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (even * total[c]))).otherwise(0) for c in ("toxic", "clean")]
    errors = F.sqrt(F.greatest(2 * (excess[0] + excess[1]), F.lit(0.0)))
    kept = (
        counts.where("seen > 0")
        .select("word", odds.alias("score"), errors.alias("errors"), (clean / (total["clean"] + PRIOR_WORDS)).alias("share"))
        .where((F.col("errors") >= STANDARD_ERRORS) & (F.abs("score") >= LEAST_SCORE))
        .toPandas()
    )  # words of at most SAMPLE documents
    counts.unpersist()
    words = kept["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    scores, share = kept["score"].to_numpy(float)[order], kept["share"].to_numpy(float)[order]
    model = Model(words[order], scores, _decay(scores, share))
    return model._replace(weights=_logistic(docs, sample, model))


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive root of E[exp(decay * score)] = 1 over the words of clean texts."""
    low, high = 0.0, 1.0

    def mean(x: float) -> float:
        return float(share @ np.exp(np.minimum(x * scores, 700)) + (1 - share.sum()) * np.exp(-x * DRIFT))

    if not (scores > 0).any():
        return 1.0
    while mean(high) < 1:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return max(high, 1e-3)


def segments(at: np.ndarray, scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All disjoint maximal-scoring segments (start, length, score) of a text whose words ``at`` have ``scores``
    and whose other words cost DRIFT each.

    Each candidate holds the running totals before and after it. A new one swallows those to its left that only a smaller
    dip separates from it.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, total before, total after
    total, last = 0.0, -1
    for i, score in zip(at.tolist(), scores.tolist(), strict=True):
        total -= DRIFT * (i - last - 1)
        start, before = i, total
        total, last = total + score, i
        if score <= 0:
            continue
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k -= 1
            if k < 0 or found[k][3] >= total:
                break
            start, before = found[k][0], found[k][2]
            del found[k:]
        found.append((start, i + 1, before, total))
    return [(a, b - a, after - before) for a, b, before, after in found]


def passages(texts: DataFrame, model: Model) -> DataFrame:
    """The ``whole_rows`` of a table as text, rest, passages, surprise and evidence."""
    shared = texts.sparkSession.sparkContext.broadcast(model._replace(weights=None))

    def scan(batches):
        alphabet, known = Alphabet(NOT_ALPHANUMERIC, fold_case=True), shared.value
        for batch, rows in byte_rows(batches):
            found, surprise, evidence = [], [], []
            for text in rows:
                hashes = tokens(alphabet, text)
                at, scores = np.zeros(0, int), np.zeros(0)
                if len(known.words):
                    place = np.searchsorted(known.words, hashes).clip(max=len(known.words) - 1)
                    own = np.where((known.words[place] == hashes) & (hashes != 0), known.scores[place], 0)
                    # A word counts by the most telling of its tokens.
                    own = own[np.arange(len(own)), np.abs(own).argmax(axis=1)]
                    at = np.flatnonzero(own)
                    scores = own[at]
                own = segments(at, scores)
                best = max((s for *_, s in own), default=0.0)
                found.append([{"start": a, "length": n, "score": s} for a, n, s in own])
                surprise.append(known.decay * best - np.log1p(len(hashes)) if own else -np.log1p(len(hashes)))
                evidence.append(sum(s for *_, s in own))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["text"], pa.array(found, kind), pa.array(surprise, pa.float64()), pa.array(evidence, pa.float64()), batch["rest"]],
                ["text", "passages", "surprise", "evidence", "rest"],
            )

    return texts.mapInArrow(scan, with_rest(f"text string, {PASSAGES}, surprise double, evidence double", texts))


def _features(surprise: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(surprise)), surprise / 10, np.log1p(evidence)])


def _logistic(docs: DataFrame, sample: DataFrame, model: Model) -> np.ndarray:
    """Weights of the features, by Newton steps with a small ridge; at most SAMPLE documents."""
    labelled = whole_rows(docs.select("doc_id", "text")).join(F.broadcast(sample), "order_id")
    labelled = labelled.withColumn("rest", F.struct("order_id", "toxic"))
    rows = passages(labelled, model).select("rest.*", "surprise", "evidence").dropDuplicates(["order_id"]).toPandas()
    x, y = _features(rows["surprise"].to_numpy(), rows["evidence"].to_numpy()), rows["toxic"].to_numpy(float)
    weights, ridge = np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        slope = x.T @ (p - y) + ridge @ weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, slope)
        weights = weights - step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """Every row of ``docs`` with its score from 0 to 1 and its passages."""
    bias, surprise, evidence = (F.lit(float(w)) for w in model.weights)
    total = bias + surprise * F.col("surprise") / 10 + evidence * F.log1p("evidence")
    return passages(whole_rows(docs), model).select("rest.*", "text", (1 / (1 + F.exp(-total))).alias("score"), "passages")


def learned_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``scored`` by what the labels of ``docs`` teach. An empty table needs no labels."""
    unused = Model(np.zeros(0, np.uint64), np.zeros(0), 1.0)
    return scored(docs, unused if docs.isEmpty() else fitted(docs, labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity from 0 to 1, learned from the labels that are not held out."""
    found = learned_scores(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels"))
    return found.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )
