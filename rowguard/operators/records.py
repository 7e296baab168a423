"""Row-level presentation: text form of records and repeatable previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowguard.functions.rules import col
from rowguard.functions.text import session_time_zone, value_text


def stringify(df: DataFrame) -> DataFrame:
    """Every cell as text, as a Python ``str`` of the value would read.

    A null cell stays null; inside an array a null element becomes the text 'None',
    so a passed reason slot reads 'None'. Column names are unchanged. This is one
    projection, evaluated in the JVM next to the scan.
    """
    tz = session_time_zone(df.sparkSession)
    return df.select(*[value_text(col(f.name), f.dataType, tz).alias(f.name) for f in df.schema.fields])


def preview(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a repeatable order, with a 1-based ``position``.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and one small merge,
    so no full sort of the input happens.
    """
    cols = [col(c) for c in order]
    rest = [col(c) for c in df.columns if c not in order]
    keys = [c.asc_nulls_first() for c in cols + rest]
    top = df.orderBy(*keys).limit(n)
    w = Window.orderBy(*keys)
    return top.withColumn("position", F.row_number().over(w))
