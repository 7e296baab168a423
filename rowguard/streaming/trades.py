"""Structured Streaming jobs over landing folders of trade files.

A landing folder receives files of trade rows over time. The jobs read it as a
file stream and keep a checkpoint, so a stopped job resumes where it stopped:

* ``start_validation`` splits each micro-batch into good and bad rows and writes
  both into per-batch folders of two sinks; a replayed batch overwrites its own
  folders, so every row lands exactly once.
* ``start_quarantine`` diverts rows that arrive too late for their trade day.
* ``start_day_quality`` counts each batch per trade day; ``day_quality`` adds the
  batches up and shows a day once no accepted row can still arrive for it.
* ``start_dedup`` drops exact repeats, looking only at rows of the same arrival days.
* ``start_running_summary`` keeps running good and bad counts per dataset.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowguard.functions.rules import Rule
from rowguard.functions.text import score
from rowguard.operators.validate import validate

#: Days after its trade day from which a row counts as late.
LATE_AFTER_DAYS = 4
RulesSource = list[Rule] | Callable[[], list[Rule]]


def landing_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A file stream over a landing folder of Parquet files, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def batch_path(sink: str, batch_id: int) -> str:
    return f"{sink}/batch-{batch_id:012d}"


def read_sink(spark: SparkSession, sink: str, schema: T.StructType | None = None) -> DataFrame:
    """All per-batch folders of a sink written by ``start_validation``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{sink}/batch-*")


def start_validation(
    stream: DataFrame,
    rules: RulesSource,
    good_sink: str,
    bad_sink: str,
    checkpoint: str,
    batch_log: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate every micro-batch and append its good and bad rows to two sinks.

    ``rules`` is a fixed list, or a callable that is asked for the current rules at
    every batch, so rule edits reach a running stream at the next batch. Each
    batch is written to its own folder in both sinks with overwrite, so a batch
    replayed after a failure replaces its earlier partial output.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        current = rules() if callable(rules) else rules
        v = validate(batch, current)
        batch.persist()
        try:
            v.good.write.mode("overwrite").parquet(batch_path(good_sink, batch_id))
            v.bad.write.mode("overwrite").parquet(batch_path(bad_sink, batch_id))
            if batch_log is not None:
                stats = v.counts().select(
                    F.lit(batch_id).cast("bigint").alias("batch_id"),
                    F.lit(",".join(str(r.id) for r in v.applied)).alias("applied_rule_ids"),
                    "total_records",
                    "good_records",
                    "bad_records",
                )
                stats.coalesce(1).write.mode("overwrite").parquet(batch_path(batch_log, batch_id))
        finally:
            batch.unpersist()

    return _start_batches(stream, write_batch, checkpoint, available_now)


def day_close(trade_date: Column, days: int = LATE_AFTER_DAYS) -> Column:
    """Midnight UTC of ``trade_date + days``: from then on a row of that day is late."""
    return F.timestamp_seconds(F.unix_date(F.date_add(trade_date, days)).cast("bigint") * 86400)


def exclusion_reason(trade_date: Column, received_at: Column, period_end: _dt.date) -> Column:
    """Why a row is excluded from per-day counts: undated, dated after the period, or late."""
    return (
        F.when(trade_date.isNull(), F.lit("null_date"))
        .when(trade_date > F.lit(period_end), F.lit("future_date"))
        .when(received_at >= day_close(trade_date), F.lit("late"))
    )


def start_quarantine(
    stream: DataFrame, sink: str, checkpoint: str, period_end: _dt.date, available_now: bool = True
) -> StreamingQuery:
    """Append every excluded row, with its reason, to a quarantine sink (a file sink, exactly once)."""
    reason = exclusion_reason(F.col("trade_date"), F.col("received_at"), period_end)
    out = stream.select("trade_id", "trade_date", "received_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    w = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.outputMode("append").start()


def _start_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def start_day_quality(
    stream: DataFrame, rules: list[Rule], sink: str, checkpoint: str, period_end: _dt.date, available_now: bool = True
) -> StreamingQuery:
    """Count the good and all accepted rows of every batch per trade day into that batch's folder of ``sink``.

    Rows without a date, dated after the period, or received on or after midnight UTC four days past their
    trade day are left out (``start_quarantine`` keeps them). The order in which files land does not matter. A batch
    adds one row per trade day, and one without a day for what it left out; a replayed batch replaces its own rows.
    """

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        accepted = exclusion_reason(F.col("trade_date"), F.col("received_at"), period_end).isNull()
        rows = batch.select(
            F.when(accepted, F.col("trade_date")).alias("trade_date"), "received_at", validate(batch, rules).verdict.alias("verdict")
        )
        counts = rows.groupBy("trade_date").agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(F.col("verdict")).alias("good_records"),
            F.max("received_at").alias("latest"),
        )
        counts.write.mode("overwrite").parquet(batch_path(sink, batch_id))

    return _start_batches(stream, write_counts, checkpoint, available_now)


def day_quality(spark: SparkSession, sink: str) -> DataFrame:
    """Counts and score of every trade day that arrivals have passed, from what ``start_day_quality`` wrote.

    A day shows once some row was received after the day's close. A file that lands later still, with rows received
    in time, is added to its day.
    """
    counts = read_sink(spark, sink)
    latest = counts.agg(F.unix_micros(F.max("latest"))).first()[0]
    days = counts.where(day_close(F.col("trade_date")) <= F.timestamp_micros(F.lit(latest).cast("bigint")))
    days = days.groupBy("trade_date").agg(*(F.sum(c).alias(c) for c in ("total_records", "good_records")))
    return days.withColumn("quality_score", score(F.col("good_records"), F.col("total_records")))


def start_dedup(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Drop rows equal in every column to one seen before; corrections pass. ``unique_rows`` reads the result.

    Repeats carry the same arrival time, so a batch is compared only with kept rows of its own arrival days,
    which are partitions of ``sink``. Rows may land in any order and however late. A replayed batch replaces its own rows.
    """
    columns = stream.columns

    def write_new(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct().withColumn("arrival_day", F.expr("unix_seconds(received_at) div 86400"))
        if batch_id:
            days = [r[0] for r in rows.select("arrival_day").distinct().collect()]  # a few calendar days
            same_day = F.col("arrival_day").isin([d for d in days if d is not None])
            if None in days:
                same_day = same_day | F.col("arrival_day").isNull()
            kept = _kept(batch.sparkSession, sink, stream.schema).where(F.col("batch") < batch_id).where(same_day)
            kept = kept.select(*(F.col(c).alias(f"kept_{c}") for c in columns))
            equal = [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in columns]
            rows = rows.join(kept, equal, "left_anti")
        rows.write.mode("overwrite").partitionBy("arrival_day").parquet(f"{sink}/batch={batch_id}")

    return _start_batches(stream, write_new, checkpoint, available_now)


def _kept(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    places = [T.StructField("batch", T.LongType()), T.StructField("arrival_day", T.LongType())]
    return spark.read.schema(T.StructType([*schema.fields, *places])).parquet(sink)


def unique_rows(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All rows kept by ``start_dedup``, with the columns of ``schema``."""
    return _kept(spark, sink, schema).select(schema.names)


SUMMARY_COLUMNS = ["dataset", "total_records", "good_records", "bad_records", "quality_score"]


def start_running_summary(
    streams: dict[str, tuple[DataFrame, list[Rule]]], sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running good, bad and total counts per dataset over several trade streams.

    The counts are a streaming aggregation keyed by dataset; after every batch the
    complete summary is written to that batch's folder of ``sink``, and the latest
    folder is the current summary.
    """
    flagged = None
    for name, (stream, rules) in streams.items():
        v = validate(stream, rules)
        f = stream.select(F.lit(name).alias("dataset"), v.verdict.alias("verdict"))
        flagged = f if flagged is None else flagged.unionByName(f)
    counts = flagged.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("verdict")).alias("good_records"),
        F.count_if(~F.col("verdict")).alias("bad_records"),
    )

    def write_summary(batch: DataFrame, batch_id: int) -> None:
        s = batch.withColumn("quality_score", score(F.col("good_records"), F.col("total_records")))
        s.select(*SUMMARY_COLUMNS).coalesce(1).write.mode("overwrite").parquet(batch_path(sink, batch_id))

    w = counts.writeStream.outputMode("complete").foreachBatch(write_summary).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def latest_summary(spark: SparkSession, sink: str) -> DataFrame:
    """The summary written by the latest batch of ``start_running_summary``."""
    folders = spark.read.parquet(f"{sink}/batch-*").select(F.col("_metadata.file_path").alias("p")).distinct()
    last = folders.agg(F.max("p")).first()[0]
    folder = last.rsplit("/", 1)[0]
    return spark.read.parquet(folder).select(*SUMMARY_COLUMNS)
