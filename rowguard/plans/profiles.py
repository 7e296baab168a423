"""Data profiles of the trade landing tables: repeats, corrections, nulls, ranges and text cells.

Each profile is one scan per table. Profiles that compare whole rows group on
every column (nulls and NaN group as equal) once equal rows share a task;
the rest are single global aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowguard.functions.rules import col, strip_blanks
from rowguard.functions.text import session_time_zone
from rowguard.operators.quality import union_all
from rowguard.plans.tables import TRADE_DATASETS, trade

# Numeric columns profiled per dataset.
NUMERIC_COLUMNS = (
    ("equity", "quantity"),
    ("equity", "price"),
    ("bond", "face_value"),
    ("bond", "yield_rate"),
    ("commodity", "price"),
)


#: Rows that a task groups at once, about.
GROUPED_ROWS = 1_000_000


def dealt_by_content(df: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, with those equal in ``columns`` brought together, in tasks of a bounded size whatever the table's.

    Most rows are distinct, so that grouping them before they are dealt out would only fill the memory of the tasks that read them.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // GROUPED_ROWS))
    return df.repartition(parts, *[col(c) for c in columns])


def row_groups(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with ``n``, how often each occurs."""
    return dealt_by_content(df, df.columns, df.count()).groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))


def duplicate_trade_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per trade table: total, distinct, repeated rows and repeated groups."""
    frames = []
    for name, _, _ in TRADE_DATASETS:
        g = row_groups(trade(spark, root, name))
        frames.append(
            g.agg(
                F.lit(name).alias("dataset"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_if(F.col("n") > 1).alias("repeated_groups"),
            ).select(
                "dataset",
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "repeated_groups",
            )
        )
    return union_all(frames)


def conflicting_trade_ids(spark: SparkSession, root: str) -> DataFrame:
    """Trade ids that arrive with more than one distinct content, such as corrections."""
    frames = []
    for name, _, idc in TRADE_DATASETS:
        g = row_groups(trade(spark, root, name))
        frames.append(
            g.groupBy(F.col(idc).alias("trade_id"))
            .agg(
                F.count(F.lit(1)).alias("versions"),
                F.sum("n").cast("bigint").alias("rows"),
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("last_received"),
            )
            .where(F.col("versions") >= 2)
            .select(F.lit(name).alias("dataset"), "trade_id", "versions", "rows", "first_received", "last_received")
        )
    return union_all(frames)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and blank text per column of every trade table; blank counts only for text columns."""
    frames = []
    for name, _, _ in TRADE_DATASETS:
        df = trade(spark, root, name)
        aggs = [F.count(F.lit(1)).alias("_total")]
        for i, f in enumerate(df.schema.fields):
            aggs.append(F.count_if(col(f.name).isNull()).alias(f"_null{i}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(col(f.name).rlike(r"^[\p{IsWhite_Space}]*$")).alias(f"_blank{i}"))
        wide = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("dataset"),
                    F.lit(f.name).alias("column_name"),
                    F.col("_total").alias("total_rows"),
                    F.col(f"_null{i}").alias("null_rows"),
                    (F.col(f"_blank{i}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("bigint")).alias(
                        "blank_rows"
                    ),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
        frames.append(wide.select(F.inline(rows)))
    return union_all(frames)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Range over finite values, NaN and infinite counts, and exact distinct values per numeric column."""
    frames = []
    for name, column in NUMERIC_COLUMNS:
        x = col(column).cast("double")
        finite = F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
        frames.append(
            trade(spark, root, name).agg(
                F.lit(name).alias("dataset"),
                F.lit(column).alias("column_name"),
                F.min(finite).alias("min_value"),
                F.max(finite).alias("max_value"),
                F.count_if(F.isnan(x)).alias("nan_rows"),
                F.count_if(F.abs(x) == F.lit(float("inf"))).alias("infinite_rows"),
                F.count_distinct(x).alias("distinct_values"),
            )
        )
    return union_all(frames)


def utc_date(ts: F.Column, session_tz: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, session_tz))


def late_arrivals(spark: SparkSession, root: str, max_days: int = 1) -> DataFrame:
    """Equity rows that landed more than ``max_days`` after their trade day (UTC dates)."""
    df = trade(spark, root, "equity")
    days = F.datediff(utc_date(F.col("received_at"), session_time_zone(spark)), F.col("trade_date"))
    return df.select("trade_id", "trade_date", "received_at", days.cast("int").alias("days_late")).where(
        F.col("days_late") > max_days
    )


def classify_number_text(text: F.Column) -> F.Column:
    """How a text cell reads as a number; the first matching class wins."""
    t = strip_blanks(text)
    digits = r"^[+-]?[0-9]+\z"
    return (
        F.when(text.isNull(), "null")
        .when(text.rlike(digits) & text.try_cast("int").isNotNull(), "integer")
        .when(t.rlike(digits) & t.try_cast("int").isNotNull(), "padded_integer")
        .when(t.rlike(digits), "out_of_range")
        .when(t.rlike(r"^[+-]?[0-9]*\.[0-9]*$") & t.rlike(r"[0-9]"), "decimal")
        .when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+$"), "exponent")
        .otherwise("other")
    )


def numeric_text_cells(spark: SparkSession, root: str) -> DataFrame:
    """Commodity quantity cells classified by how they read as numbers, with counts per class."""
    df = trade(spark, root, "commodity")
    return (
        df.select(classify_number_text(F.col("quantity")).alias("cell_class"), "quantity")
        .groupBy("cell_class")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("quantity").alias("distinct_values"))
    )



# Hand-written DuckDB SQL for the profiles above, written by hand for testing.
_DATASET_TABLES = (("equity", "equity_trades", "trade_id"), ("bond", "bond_trades", "trade_id"), ("commodity", "commodity_trades", "contract_id"))
REPEATED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, CAST(sum(n) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_rows, "
    f"CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups "
    f"FROM (SELECT count(*) AS n FROM {t} GROUP BY ALL_COLUMNS_OF_{t})"
    for d, t, _ in _DATASET_TABLES
)
CONFLICTING_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, {i} AS trade_id, CAST(count(*) AS BIGINT) AS versions, CAST(sum(n) AS BIGINT) AS rows, "
    "min(received_at) AS first_received, max(received_at) AS last_received "
    f"FROM (SELECT {i}, timezone('UTC', received_at) AS received_at, count(*) AS n FROM {t} GROUP BY ALL_COLUMNS_OF_{t}) "
    f"GROUP BY {i} HAVING count(*) >= 2"
    for d, t, i in _DATASET_TABLES
)
_TEXT_COLUMNS = {
    "equity_trades": ("instrument", "source_file"),
    "bond_trades": ("isin", "source_file"),
    "commodity_trades": ("product_code", "quantity", "source_file"),
}
_ALL_COLUMNS = {
    "equity_trades": ("trade_id", "instrument", "quantity", "price", "trade_date", "received_at", "source_file"),
    "bond_trades": ("trade_id", "isin", "maturity_date", "face_value", "yield_rate", "received_at", "source_file"),
    "commodity_trades": ("contract_id", "product_code", "expiry_date", "quantity", "price", "received_at", "source_file"),
}
REPEATED_ROWS_SQL = REPEATED_ROWS_SQL.replace(
    "ALL_COLUMNS_OF_equity_trades", ", ".join(_ALL_COLUMNS["equity_trades"])
).replace("ALL_COLUMNS_OF_bond_trades", ", ".join(_ALL_COLUMNS["bond_trades"])).replace(
    "ALL_COLUMNS_OF_commodity_trades", ", ".join(_ALL_COLUMNS["commodity_trades"])
)
CONFLICTING_IDS_SQL = CONFLICTING_IDS_SQL.replace(
    "ALL_COLUMNS_OF_equity_trades", ", ".join(_ALL_COLUMNS["equity_trades"])
).replace("ALL_COLUMNS_OF_bond_trades", ", ".join(_ALL_COLUMNS["bond_trades"])).replace(
    "ALL_COLUMNS_OF_commodity_trades", ", ".join(_ALL_COLUMNS["commodity_trades"])
)
NULLS_AND_BLANKS_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    + (
        f"CAST(count(*) FILTER (WHERE regexp_full_match({c}, '[\\s\\x{{85}}\\p{{Zs}}\\x{{2028}}\\x{{2029}}]*')) AS BIGINT)"
        if c in _TEXT_COLUMNS[t]
        else "CAST(NULL AS BIGINT)"
    )
    + f" AS blank_rows FROM {t}"
    for d, t, _ in _DATASET_TABLES
    for c in _ALL_COLUMNS[t]
)
NUMERIC_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, '{c}' AS column_name, "
    f"min(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE)) AND NOT isinf(CAST({c} AS DOUBLE))) AS min_value, "
    f"max(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE)) AND NOT isinf(CAST({c} AS DOUBLE))) AS max_value, "
    f"CAST(count(*) FILTER (WHERE isnan(CAST({c} AS DOUBLE))) AS BIGINT) AS nan_rows, "
    f"CAST(count(*) FILTER (WHERE isinf(CAST({c} AS DOUBLE))) AS BIGINT) AS infinite_rows, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {t}"
    for d, t, c in (
        ("equity", "equity_trades", "quantity"),
        ("equity", "equity_trades", "price"),
        ("bond", "bond_trades", "face_value"),
        ("bond", "bond_trades", "yield_rate"),
        ("commodity", "commodity_trades", "price"),
    )
)
LATE_EQUITY_ROWS_SQL = (
    "SELECT trade_id, trade_date, timezone('UTC', received_at) AS received_at, "
    "CAST(CAST(timezone('UTC', received_at) AS DATE) - trade_date AS INTEGER) AS days_late FROM equity_trades "
    "WHERE CAST(timezone('UTC', received_at) AS DATE) - trade_date > 1"
)
_Q = "trim(quantity, ' ' || chr(9) || chr(10) || chr(13))"
NUMBER_TEXT_CLASSES_SQL = (
    "SELECT cell_class, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT quantity) AS BIGINT) AS distinct_values FROM ("
    "SELECT quantity, CASE WHEN quantity IS NULL THEN 'null' "
    "WHEN regexp_full_match(quantity, '[+-]?[0-9]+') AND try_cast(quantity AS INTEGER) IS NOT NULL THEN 'integer' "
    f"WHEN regexp_full_match({_Q}, '[+-]?[0-9]+') AND try_cast({_Q} AS INTEGER) IS NOT NULL THEN 'padded_integer' "
    f"WHEN regexp_full_match({_Q}, '[+-]?[0-9]+') THEN 'out_of_range' "
    f"WHEN regexp_full_match({_Q}, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)') THEN 'decimal' "
    f"WHEN regexp_full_match({_Q}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)[eE][+-]?[0-9]+') THEN 'exponent' "
    "ELSE 'other' END AS cell_class FROM commodity_trades) GROUP BY cell_class"
)
