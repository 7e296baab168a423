"""Reading inputs and keeping intermediate results where every executor can reach them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowguard.session import run_dir

#: Stands for a missing document id wherever ids are ordered: before every real one.
NO_ID = -(2**63)
AT_ONCE = 20_000
#: Whether a query's shuffle files go when it ends. By default they stay until the driver collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Text handled at once in a task.
PART_BYTES = 2**22


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Later stages then start from files that outlive any executor, and expensive
    Python stages run once however many consumers they have. What the job shuffled
    leaves the disks when it ends, so that jobs in a row need room for the largest only.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def _keys() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("order_id"),
        F.xxhash64("text").alias("text_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """(order_id, text_key, text) of every row; only these columns are read.

    ``order_id`` is doc_id with null first. Rows may share a doc_id, so a row is told
    apart by (order_id, text_key); rows equal in both are copies with equal results.
    """
    return docs.select(*_keys())


def whole_rows(docs: DataFrame) -> DataFrame:
    """``keyed_texts`` with each row's other columns in the struct ``rest``, to be handed through unchanged."""
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select(*_keys(), rest.alias("rest"))


def with_rest(columns: str, rows: DataFrame) -> StructType:
    """The schema of ``columns`` (DDL) and the struct ``rest`` of ``rows``."""
    return StructType.fromDDL(columns).add(rows.schema["rest"])


def real_id(order_id: str = "order_id"):
    """The doc_id behind an ``order_id``."""
    return F.when(F.col(order_id) != NO_ID, F.col(order_id)).alias("doc_id")


def in_parts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of all batches, about PART_BYTES of ``column`` at a time.

    A batch may hold tens of megabytes; only a part of it need stand in memory twice. What Arrow has freed goes back after each batch.
    """
    for batch in batches:
        step = max(1, batch.num_rows * PART_BYTES // max(1, batch.column(column).nbytes))
        for first in range(0, batch.num_rows, step) or [0]:
            yield batch.slice(first, step)
        pa.default_memory_pool().release_unused()


def byte_rows(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The rows of all batches in parts, with their texts as UTF-8 bytes."""
    for part in in_parts(batches, column):
        yield part, part.column(column).cast(pa.binary()).to_pylist()


def in_large_batches(find: Callable) -> Callable:
    """For a mapInArrow function that yields a batch per text: hands on about AT_ONCE rows at a time."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in find(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows >= AT_ONCE:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return merged
