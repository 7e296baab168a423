"""Scalar helpers that render values as text and round scores, as JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_score(x: Column) -> Column:
    """Round a double to 2 decimals by its exact binary value, ties to even.

    ``F.round`` rounds half up on a decimal image of the double and ``F.bround``
    rounds the decimal image half to even; both disagree with rounding the exact
    value. Formatting with two decimals does round the exact value.
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def score(good: Column, total: Column) -> Column:
    """Share of good rows in percent, rounded to 2 decimals; 0.0 when there are no rows."""
    raw = F.try_divide(good.cast("double"), total.cast("double")) * F.lit(100.0)
    return F.coalesce(round_score(raw), F.lit(0.0))


def double_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double with at least one fractional digit.

    NaN is 'nan' and infinities are 'inf' and '-inf'. Magnitudes where Spark's own
    text switches to exponent form but plain decimals are wanted go through an
    exact decimal and lose their trailing zeros. Values of 1e16 and above, or below
    1e-4, keep Spark's exponent spelling.
    """
    a = F.abs(x)
    via_decimal = F.regexp_replace(
        F.regexp_replace(x.try_cast("decimal(38,21)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    plain_zone = ((a >= F.lit(1e7)) & (a < F.lit(1e16))) | ((a >= F.lit(1e-4)) & (a < F.lit(1e-3)))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(plain_zone, via_decimal)
        .otherwise(x.cast("string"))
    )


def timestamp_text(x: Column, session_tz: str) -> Column:
    """UTC text 'yyyy-MM-dd HH:mm:ss', plus six fraction digits when the fraction is non-zero."""
    utc = F.to_utc_timestamp(x, session_tz)
    whole_second = F.unix_micros(x) % F.lit(1_000_000) == F.lit(0)
    return F.when(whole_second, F.date_format(utc, "yyyy-MM-dd HH:mm:ss")).otherwise(
        F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    )


def value_text(c: Column, dtype: T.DataType, session_tz: str) -> Column:
    """One cell as text the way a Python ``str`` of the value reads; null stays null."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    if isinstance(dtype, T.TimestampType):
        return timestamp_text(c, session_tz)
    if isinstance(dtype, T.TimestampNTZType):
        whole_second = F.unix_micros(c.cast("timestamp")) % F.lit(1_000_000) == F.lit(0)
        return F.when(whole_second, F.date_format(c, "yyyy-MM-dd HH:mm:ss")).otherwise(
            F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        )
    if isinstance(dtype, T.BooleanType):
        return F.initcap(c.cast("string"))
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda e: F.coalesce(value_text(e, dtype.elementType, session_tz), F.lit("None")))
    return c.cast("string")


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone") or "UTC"
