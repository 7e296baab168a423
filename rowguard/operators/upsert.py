"""Keep the latest version of each key: merge batches of landed rows into a current table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowguard.functions.rules import col


def latest_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order``.

    Rows are packed into a struct led by ``order`` and reduced with ``max``; the
    other columns break ties between different rows with the same ``order``, so
    the choice does not depend on input order. ``max`` aggregates partially per
    task, so a key with very many versions never lands whole in one task.
    """
    others = [c for c in rows.columns if c not in (key, order)]
    packed = F.struct(col(order).alias("_o"), *[col(c).alias(f"_c{i}") for i, c in enumerate(others)])
    best = rows.groupBy(col(key).alias(key)).agg(F.max(packed).alias("_best"))
    picked = [F.col("_best._o").alias(order)] + [F.col(f"_best._c{i}").alias(c) for i, c in enumerate(others)]
    return best.select(col(key), *picked).select(*rows.columns)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, order: str) -> DataFrame:
    """The current table after merging ``batch``: unseen keys are inserted, and a stored row is
    replaced only by a later one (ties resolved as in ``latest_per_key``). Merging the same
    batch again changes nothing, and batches merged in any order give the same table."""
    rows = batch.select(*batch.columns) if current is None else current.unionByName(batch)
    return latest_per_key(rows, key, order)
