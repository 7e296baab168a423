"""Consecutive row numbers in a global order, without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that rows are numbered in, and keys sampled to find their bounds.
RANGES = 200
SAMPLED_KEYS = 20_000


def with_sequence(df: DataFrame, order: list[str], name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = ``start``, ``start + 1``, ... following the columns ``order``, ascending with null first.

    A plain ``row_number()`` over an unpartitioned window gathers every row into a
    single task. Here rows are numbered within ranges of their key and shifted by the row
    counts of the ranges before. The bounds are constants, so a row's range depends on nothing but
    its key, however often and in whatever way the rows are read.
    """
    key = F.struct(*order)
    n = df.count()
    keys = df.select(*order).sample(min(1.0, SAMPLED_KEYS / max(n, 1)), seed=1).limit(2 * SAMPLED_KEYS)
    found = keys.distinct().orderBy(*order).collect()
    bounds = [found[i * len(found) // RANGES] for i in range(1, RANGES)] if len(found) > RANGES else []
    types = df.select(*order).schema

    def literal(row) -> Column:
        return F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, types.fields, strict=True)))

    at = F.size(F.filter(F.array(*map(literal, bounds)), lambda bound: bound <= key)) if bounds else F.lit(0)
    ranged = df.withColumn("_range", at)
    before, offsets = start - 1, []
    for number, size in sorted(ranged.groupBy("_range").count().collect()):  # at most RANGES rows
        offsets += [F.lit(number), F.lit(before)]
        before += size
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("long"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    shifted = F.create_map(*offsets)[F.col("_range")] + local
    return ranged.withColumn(name, shifted.cast("long")).drop("_range")
