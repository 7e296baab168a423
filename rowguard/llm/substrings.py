"""Removal of word sequences that a corpus has already seen, by compacting a de Bruijn graph.

A window of WINDOW consecutive words is an edge of the graph, and documents are walks over it. Each edge
has an anchor, the least hash among the shorter word runs inside, and neighbouring edges mostly share it.
Edges that follow each other under one anchor form a path, which is compared as a whole:

1. Anchors are counted. Most occur once in the corpus, and their edges are left out.
2. Equal paths meet in a join, which gives each its first occurrence. All others are repeats.
3. Only where an anchor has several paths does the graph branch. There the edges of each path's first
   occurrence are compared one by one.
4. Paths that follow each other both here and at their source are compacted into one span with its source coordinates.

Words are split at blanks (space, tab, line breaks) and compared exactly. Windows are judged on the input, not on
what is left. Documents shorter than a window keep everything, rows without text have no words, and rows equal in
doc_id and text have the same coordinates, so neither is a repeat of the other.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.repeats import ROW, covered, later_occurrences, paths, with_spans
from rowguard.llm.tables import byte_rows, in_large_batches, keyed_texts, real_id, stored, table
from rowguard.llm.words import (
    BLANKS,
    Alphabet,
    chosen_minima,
    maybe_in,
    membership,
    sliding,
    span_hashes,
    window_hashes,
)

WINDOW = 20
#: Words of an anchor. Longer ones repeat less by chance, shorter ones are fewer.
ANCHOR = 8
FILTER_BITS = 28


def anchors(texts: DataFrame, window: int) -> DataFrame:
    """(anchor, n): how often each anchor occurs. A task sends each of its anchors once."""

    def count(batches):
        words = Alphabet(BLANKS)
        for _, rows in byte_rows(batches):
            found = [np.zeros(0, np.uint64)]
            for text in rows:
                runs = window_hashes(words.word_hashes(text), ANCHOR)
                found.append(runs[chosen_minima(runs, window - ANCHOR + 1)])
            anchor, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({"anchor": anchor.view(np.int64), "n": np.minimum(n, 2).astype(np.int8)})

    return texts.select("text").mapInArrow(count, "anchor long, n byte").groupBy("anchor").agg(F.sum("n").alias("n"))


def walks(texts: DataFrame, window: int, repeated) -> DataFrame:
    """The paths whose anchor may occur twice, with a short hash of each edge.

    ``loops`` marks documents in which an anchor follows itself; edges may then repeat within one path.
    """
    names = ("anchor", "path", "order_id", "text_key", "start", "edges", "loops")

    def find(batches):
        words = Alphabet(BLANKS)
        for batch, rows in byte_rows(batches):
            for order_id, text_key, text in zip(batch["order_id"].to_pylist(), batch["text_key"].to_pylist(), rows, strict=True):
                hashes = words.word_hashes(text)
                if len(hashes) < window:
                    continue
                runs = window_hashes(hashes, ANCHOR)
                anchor = sliding(np.minimum, runs, window - ANCHOR + 1)
                starts = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
                ends = np.append(starts[1:], len(anchor))
                kept = maybe_in(repeated.value, anchor[starts])
                if not kept.any():
                    continue
                chosen = runs[chosen_minima(runs, window - ANCHOR + 1)]
                edges = (window_hashes(hashes, window)[np.repeat(kept, ends - starts)] >> np.uint64(32)).astype(np.uint32)
                starts, ends = starts[kept], ends[kept]
                offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[starts].view(np.int64)),
                        pa.array(span_hashes(hashes, starts, ends + window - 1).view(np.int64)),
                        pa.array(np.full(len(starts), order_id)),
                        pa.array(np.full(len(starts), text_key)),
                        pa.array(starts.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(edges.view(np.int32))),
                        pa.array(np.full(len(starts), bool((chosen[1:] == chosen[:-1]).any()))),
                    ],
                    names,
                )

    schema = "anchor long, path long, order_id long, text_key long, start int, edges array<int>, loops boolean"
    return texts.mapInArrow(in_large_batches(find), schema)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans of at least ``window`` words that occur earlier in the corpus, with the coordinates of that source."""
    texts = keyed_texts(docs)
    walk = walks(texts, window, membership(anchors(texts, window).where("n > 1"), "anchor", FILTER_BITS))
    here = F.struct("order_id", "start")
    first = stored(walk.groupBy("anchor", "path").agg(F.min(here).alias("source"), F.max("loops").alias("loops")), "first-paths")
    branching = first.groupBy("anchor").agg((F.max("loops") | (F.min("path") != F.max("path"))).alias("branches"))
    met = walk.drop("loops").join(first.drop("loops").join(branching, "anchor"), ["anchor", "path"])
    met = met.withColumn("later", here > F.col("source")).where("later OR branches")
    met = stored(met.withColumn("n", F.size("edges")).withColumn("edges", F.when(~F.col("later"), F.col("edges"))), "paths")
    whole = met.where("later").select(*ROW, "start", "n", F.col("source.order_id").alias("source_id"), F.col("source.start").alias("source_start"))
    edges = met.where("NOT later").select(F.col("anchor").alias("hash"), *ROW, "start", F.posexplode("edges").alias("i", "check"))
    single = later_occurrences(edges.withColumn("start", F.col("start") + F.col("i")))
    return paths(whole.union(single), window)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text, n_words, n_removed): the words left of each document, joined by single spaces."""

    def keep(batches):
        words = Alphabet(BLANKS)
        for batch, rows in byte_rows(batches):
            kept, n_words, n_removed = [], [], []
            for text, starts, lengths in zip(rows, batch["starts"].to_pylist(), batch["lengths"].to_pylist(), strict=True):
                found = text.split()
                gone = covered(len(found), starts, lengths)
                kept.append(b" ".join(compress(found, ~gone) if starts else found))
                n_words.append(len(found))
                n_removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_pydict({
                "order_id": batch["order_id"],
                "text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
            })

    marked = with_spans(keyed_texts(docs), repeated_spans(docs, window))
    rows = marked.mapInArrow(keep, "order_id long, text string, n_words long, n_removed long")
    return rows.select(real_id(), "text", "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated 20-word windows are gone, as counts and a checksum."""
    left = without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
