"""Later occurrences of windows that repeat anywhere in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A window is known by 96 bits: two different windows among 10**13 meet with a chance below 1 in 1000.
WINDOWS = "hash long, check int, order_id long, text_key long, start int"
ROW = ["order_id", "text_key"]


def window_rows(order_id: int, text_key: int, starts: np.ndarray, hashes: np.ndarray, checks: np.ndarray) -> pa.RecordBatch:
    """Rows of ``WINDOWS`` for one document. ``checks`` is a second, independent hash."""
    n = len(starts)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(hashes.view(np.int64)),
            pa.array((checks >> np.uint64(33)).astype(np.int32)),
            pa.array(np.full(n, order_id)),
            pa.array(np.full(n, text_key)),
            pa.array(starts.astype(np.int32)),
        ],
        ["hash", "check", "order_id", "text_key", "start"],
    )


def later_occurrences(windows: DataFrame) -> DataFrame:
    """Every window that also starts earlier: in a smaller document id, or in the same one further up.

    Adds the coordinates of the first occurrence. A window that a third of all documents share is
    reduced to one row per task before it is shuffled; the join then splits its occurrences, because
    only one row stands on the other side.
    """
    first = (
        windows.groupBy("hash", "check")
        .agg(F.min(F.struct("order_id", "start")).alias("source"), F.count("*").alias("n"))
        .where("n > 1")
        .select("hash", "check", F.col("source.order_id").alias("source_id"), F.col("source.start").alias("source_start"))
    )
    later = (F.col("order_id") > F.col("source_id")) | (
        (F.col("order_id") == F.col("source_id")) & (F.col("start") > F.col("source_start"))
    )
    return windows.join(first, ["hash", "check"]).where(later).select(*ROW, "start", F.lit(1).alias("n"), "source_id", "source_start")


def paths(later: DataFrame, size: int) -> DataFrame:
    """Runs of ``n`` windows that follow each other here and at their source, joined into one span.

    Returns order_id, text_key, start, length (in words or lines), source_id and source_start.
    """
    within = Window.partitionBy(*ROW).orderBy("start", "n")
    goes_on = (
        (F.lag(F.col("start") + F.col("n")).over(within) == F.col("start"))
        & (F.lag("source_id").over(within) == F.col("source_id"))
        & (F.lag(F.col("source_start") + F.col("n")).over(within) == F.col("source_start"))
    )
    return (
        later.withColumn("new", F.when(goes_on, 0).otherwise(1))
        .withColumn("path", F.sum("new").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*ROW, "path")
        .agg(
            F.min("start").alias("start"),
            (F.sum("n") + size - 1).cast("int").alias("length"),
            F.first("source_id").alias("source_id"),
            F.min("source_start").alias("source_start"),
        )
        .drop("path")
    )


def spans_by_text(spans: DataFrame) -> DataFrame:
    """The spans of each text as the arrays ``starts`` and ``lengths``."""
    own = spans.groupBy(*ROW).agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return own.select(*ROW, F.col("spans.start").alias("starts"), F.col("spans.length").alias("lengths"))


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """``texts`` with the arrays ``starts`` and ``lengths`` of each one's spans, null where it has none."""
    return texts.join(spans_by_text(spans), ROW, "left")


def covered(n: int, starts: list[int] | None, lengths: list[int] | None) -> np.ndarray:
    """Which of ``n`` positions lie in any span."""
    depth = np.zeros(n + 1, np.int64)
    if starts is not None:
        np.add.at(depth, starts, 1)
        np.add.at(depth, np.add(starts, lengths), -1)
    return np.cumsum(depth[:n]) > 0
