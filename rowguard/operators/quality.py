"""Quality scores: per dataset, overall, and the combined summary report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.functions.text import score
from rowguard.operators.validate import Validation

COUNT_SCHEMA = "dataset string, good_records bigint, bad_records bigint, total_records bigint"
SUMMARY_COLUMNS = ["dataset", "is_overall", "total_records", "good_records", "bad_records", "quality_score"]


def validation_counts(name: str, v: Validation) -> DataFrame:
    """One row of counts for one validation, tagged with the dataset name."""
    return v.counts().select(
        F.lit(name).alias("dataset"), "good_records", "bad_records", "total_records"
    )


def union_all(frames: list[DataFrame], empty: DataFrame | None = None) -> DataFrame:
    if not frames:
        return empty
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def registry_frame(spark: SparkSession, datasets) -> DataFrame:
    rows = [(d.position, d.name) for d in datasets]
    return spark.createDataFrame(rows, "position int, dataset string")


def by_dataset(registry: DataFrame, counts: DataFrame) -> DataFrame:
    """Counts and score per registered dataset, in registry order.

    The registry drives a left join, so a dataset without rows still appears with
    zero counts and a score of 0.0. Both inputs hold one row per dataset.
    """
    c = counts.groupBy("dataset").agg(
        F.sum("good_records").alias("good_records"), F.sum("bad_records").alias("bad_records")
    )
    j = registry.join(F.broadcast(c), "dataset", "left")
    good = F.coalesce(F.col("good_records"), F.lit(0)).cast("bigint")
    bad = F.coalesce(F.col("bad_records"), F.lit(0)).cast("bigint")
    return (
        j.select(
            "position",
            "dataset",
            (good + bad).alias("total_records"),
            good.alias("good_records"),
            bad.alias("bad_records"),
        )
        .withColumn("quality_score", score(F.col("good_records"), F.col("total_records")))
        .orderBy("position")
    )


def overall(per_dataset: DataFrame) -> DataFrame:
    """Row-weighted totals over all datasets and the score of those totals."""
    s = per_dataset.agg(
        F.coalesce(F.sum("total_records"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum("good_records"), F.lit(0)).cast("bigint").alias("good_records"),
        F.coalesce(F.sum("bad_records"), F.lit(0)).cast("bigint").alias("bad_records"),
    )
    return s.withColumn("quality_score", score(F.col("good_records"), F.col("total_records")))


def summary(per_dataset: DataFrame) -> DataFrame:
    """Per-dataset rows (``is_overall`` false) followed by one overall row (dataset null)."""
    rows = per_dataset.select(
        F.col("position").cast("bigint").alias("_order"),
        "dataset",
        F.lit(False).alias("is_overall"),
        "total_records",
        "good_records",
        "bad_records",
        "quality_score",
    )
    tot = overall(per_dataset).select(
        F.lit(None).cast("bigint").alias("_order"),
        F.lit(None).cast("string").alias("dataset"),
        F.lit(True).alias("is_overall"),
        "total_records",
        "good_records",
        "bad_records",
        "quality_score",
    )
    return rows.unionByName(tot).orderBy(F.col("is_overall"), F.col("_order")).drop("_order")


def grouped_quality(flagged: DataFrame, keys: list[str]) -> DataFrame:
    """Counts and score per group of a flagged frame (one with a ``verdict`` column).

    A hash aggregation with map-side partial counts, so a hot group costs one
    counter per task rather than a skewed shuffle.
    """
    v = F.col("verdict")
    return (
        flagged.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(v).alias("good_records"),
            F.count_if(~v).alias("bad_records"),
        )
        .withColumn("quality_score", score(F.col("good_records"), F.col("total_records")))
    )
