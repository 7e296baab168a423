"""Access to a folder of Parquet tables and to the rules and dataset registry in it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.functions.rules import RULE_COLUMNS, Rule


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Dataset:
    position: int
    name: str
    source_table: str | None


def registry(spark: SparkSession, root: str, name: str = "quality_datasets") -> list[Dataset]:
    """The registered datasets in report order. The registry is small metadata."""
    return registry_of(table(spark, root, name))


def rules_frame(spark: SparkSession, root: str, name: str = "validation_rules") -> DataFrame:
    return table(spark, root, name).select(*RULE_COLUMNS)


def rules_for(rules: DataFrame, dataset: str) -> list[Rule]:
    """The rules of one dataset, matched by exact name, in id order.

    The filter runs before the collect, so only that dataset's rules reach the
    Spark driver; a name with no rules gives an empty list.
    """
    rows = rules.where(F.col("dataset") == F.lit(dataset)).orderBy("id").collect()
    return [Rule.from_row(r) for r in rows]


def registry_of(df: DataFrame) -> list[Dataset]:
    """Registered datasets from a frame with ``position, dataset, source_table``."""
    rows = df.orderBy("position").collect()
    return [Dataset(r["position"], r["dataset"], r["source_table"]) for r in rows]


def rules_from_jdbc(
    spark: SparkSession, url: str, table_name: str, dataset: str, properties: dict | None = None
) -> list[Rule]:
    """The rules of one dataset read from a database table over JDBC, in id order.

    The dataset filter is an equality on a plain column, which Spark's JDBC source
    pushes into the database query, so only that dataset's rules are transferred.
    """
    df = spark.read.jdbc(url, table_name, properties=dict(properties or {}))
    return rules_for(df.select(*RULE_COLUMNS), dataset)


def rules_by_dataset(rules: DataFrame, datasets: list[str]) -> dict[str, list[Rule]]:
    """The rules of several datasets, by exact name and in id order, from one read of the rules table."""
    out: dict[str, list[Rule]] = {d: [] for d in datasets}
    if not datasets:
        return out
    for r in rules.where(F.col("dataset").isin(*datasets)).orderBy("id").collect():
        out[r["dataset"]].append(Rule.from_row(r))
    return out
