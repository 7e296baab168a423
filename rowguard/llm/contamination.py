"""Benchmark passages in training documents, found by winnowing.

Of every WINNOW consecutive GRAM-word runs of a text, only the one with the least hash is kept as a
fingerprint. Both sides choose alike, so any shared span of WINDOW words has a shared fingerprint, and an
equality join of the fingerprints misses none. Each document is then compared with just the items it met:
their windows extend the hit to all words of the shared span.

Words are runs of letters, digits and non-ASCII characters with A-Z in lower case. An item shorter than a
window is one window by itself, an item without words matches nothing. Rows without text have no words. Items that
repeat count once per item_id; items without item_id are left out. An empty benchmark marks nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.llm.repeats import ROW, covered
from rowguard.llm.tables import byte_rows, in_large_batches, keyed_texts, stored, table, whole_rows, with_rest
from rowguard.llm.words import (
    NOT_ALPHANUMERIC,
    Alphabet,
    chosen_minima,
    maybe_in,
    membership,
    window_hashes,
)

WINDOW = 13
GRAM = 7
WINNOW = WINDOW - GRAM + 1
FILTER_BITS = 24
#: A document is contaminated if at least one word in so many lies in a benchmark window.
ONE_WORD_IN = 20


def words() -> Alphabet:
    return Alphabet(NOT_ALPHANUMERIC, fold_case=True)


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, size, windows, prints) of each item: window size, and hashes of its windows and fingerprints."""

    def find(batches):
        alphabet = words()
        for batch, rows in byte_rows(batches):
            sizes, windows, prints = [], [], []
            for text in rows:
                hashes = alphabet.word_hashes(text)
                size = min(window, len(hashes))
                found = window_hashes(hashes, size) if size else hashes
                grams = window_hashes(hashes, GRAM)
                sizes.append(size)
                windows.append(np.unique(found).view(np.int64))
                prints.append(np.unique(grams[chosen_minima(grams, WINNOW)]).view(np.int64) if size == window else windows[-1])
            kinds = pa.array(sizes, pa.int32()), *(pa.array(x, pa.list_(pa.int64())) for x in (windows, prints))
            yield pa.RecordBatch.from_arrays([batch["item_id"], *kinds], ["item_id", "size", "windows", "prints"])

    kept = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    return kept.mapInArrow(find, "item_id string, size int, windows array<long>, prints array<long>").where("size > 0")


def fingerprint_hits(texts: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(order_id, text_key, item_id) for documents and items that share a fingerprint."""
    prints = items.select("item_id", F.explode("prints").alias("print"))
    known = membership(prints, "print", FILTER_BITS)
    short = [r[0] for r in items.where(F.col("size") < window).select("size").distinct().collect()]  # fewer than window

    def find(batches):
        alphabet = words()
        for batch, rows in byte_rows(batches):
            for order_id, text_key, text in zip(batch["order_id"].to_pylist(), batch["text_key"].to_pylist(), rows, strict=True):
                hashes = alphabet.word_hashes(text)
                grams = window_hashes(hashes, GRAM)
                found = np.concatenate([grams[chosen_minima(grams, WINNOW)], *(window_hashes(hashes, n) for n in short)])
                found = np.unique(found[maybe_in(known.value, found)])
                if n := len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, order_id)), pa.array(np.full(n, text_key)), pa.array(found.view(np.int64))],
                        [*ROW, "print"],
                    )

    found = texts.mapInArrow(in_large_batches(find), "order_id long, text_key long, print long")
    return found.join(prints, "print").select(*ROW, "item_id").distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` with n_words, n_hit (words inside benchmark windows) and items (item_ids found, in order)."""
    items = stored(benchmark_windows(items, window), "benchmark-windows")
    hits = stored(fingerprint_hits(keyed_texts(docs), items, window), "benchmark-hits")
    met = hits.join(items, "item_id").groupBy(*ROW).agg(F.collect_list(F.struct("item_id", "size", "windows")).alias("met"))

    def extend(batches):
        alphabet = words()
        for batch, rows in byte_rows(batches):
            n_words, n_hit, found = [], [], []
            for text, met in zip(rows, batch["met"].to_pylist(), strict=True):
                starts, ends = alphabet.word_bounds(text)
                n_words.append(len(starts))
                hit, own = np.zeros(len(starts), bool), []
                hashes = alphabet.hashes(text, starts, ends) if met else None
                for size in {item["size"] for item in met or ()}:
                    windows = window_hashes(hashes, size)
                    of_size = [item for item in met if item["size"] == size]
                    known = [np.array(item["windows"], np.int64).view(np.uint64) for item in of_size]
                    at = np.flatnonzero(np.isin(windows, np.concatenate(known)))
                    hit |= covered(len(starts), at, np.full(len(at), size))
                    there = np.unique(windows[at])
                    own += [item["item_id"] for item, w in zip(of_size, known, strict=True) if np.isin(w, there).any()]
                n_hit.append(int(hit.sum()))
                found.append(sorted(set(own)))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.int64()) for x in (n_words, n_hit)), pa.array(found, pa.list_(pa.string())), batch["text"], batch["rest"]],
                ["n_words", "n_hit", "items", "text", "rest"],
            )

    rows = whole_rows(docs)
    columns = with_rest("n_words long, n_hit long, items array<string>, text string", rows)
    return rows.join(met, ROW, "left").mapInArrow(extend, columns).select("rest.*", "text", "n_words", "n_hit", "items")


def is_contaminated():
    return (F.col("n_hit") > 0) & (ONE_WORD_IN * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its benchmark words and items, and whether it is contaminated."""
    found = contamination(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
