"""Single-rule checks over whole trade tables.

Each query evaluates one rule on every row and returns the row's id with the
check's outcome: true, false, or null when the cell (or the constant) is null or
does not read as the constant's kind of value. They show how each operator and
each constant type behaves on dirty data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.functions.rules import Rule, compile_check, text_to_whole
from rowguard.operators.validate import validate
from rowguard.plans import trade_sql
from rowguard.plans.tables import ID_COLUMNS, trade


def check_rule(df: DataFrame, rule: Rule, id_column: str, name: str = "passed") -> DataFrame:
    """``id_column`` and one boolean column with ``rule``'s outcome per row."""
    dtype = df.schema[rule.column_name].dataType
    return df.select(F.col(id_column), compile_check(rule, dtype).alias(name))


def _one(spark: SparkSession, root: str, dataset: str, column: str, label: str, op: str, value) -> DataFrame:
    df = trade(spark, root, dataset)
    return check_rule(df, Rule(1, dataset, column, label, op, value), ID_COLUMNS[dataset])


def check_gt(spark: SparkSession, root: str) -> DataFrame:
    """Equity price > 0 declared float: NaN passes, zero and negative prices fail."""
    return _one(spark, root, "equity", "price", "float", ">", "0")


def check_lt(spark: SparkSession, root: str) -> DataFrame:
    """Equity quantity < 50000 declared integer."""
    return _one(spark, root, "equity", "quantity", "integer", "<", "50000")


def check_ge(spark: SparkSession, root: str) -> DataFrame:
    """Bond face_value >= 25000 declared integer; exactly 25000 passes."""
    return _one(spark, root, "bond", "face_value", "integer", ">=", "25000")


def check_le(spark: SparkSession, root: str) -> DataFrame:
    """Bond yield_rate <= 25 declared float; a NaN yield fails."""
    return _one(spark, root, "bond", "yield_rate", "float", "<=", "25")


def check_eq(spark: SparkSession, root: str) -> DataFrame:
    """Commodity product_code equals GOLD, in both spellings of equality; not null-safe."""
    df = trade(spark, root, "commodity")
    t = df.schema["product_code"].dataType
    return df.select(
        "contract_id",
        compile_check(Rule(1, "commodity", "product_code", "string", "==", "GOLD"), t).alias("passed_double_equals"),
        compile_check(Rule(2, "commodity", "product_code", "string", "=", "GOLD"), t).alias("passed_single_equals"),
    )


def check_ne(spark: SparkSession, root: str) -> DataFrame:
    """Equity instrument differs from the empty text; a null instrument gives null."""
    return _one(spark, root, "equity", "instrument", "string", "!=", "")


def check_integer_value(spark: SparkSession, root: str) -> DataFrame:
    """Commodity quantity (text) > 0 declared integer: the cell's whole number and the outcome.

    Blank-padded digits read as their number and plain decimals are truncated toward
    zero; exponents, words, full-width digits and values beyond 32 bits give null.
    """
    df = trade(spark, root, "commodity")
    rule = Rule(1, "commodity", "quantity", "integer", ">", "0")
    return df.select(
        "contract_id",
        text_to_whole(F.col("quantity"), "int").alias("quantity_number"),
        compile_check(rule, df.schema["quantity"].dataType).alias("passed"),
    )


def check_float_value(spark: SparkSession, root: str) -> DataFrame:
    """Commodity quantity (text) <= 500.0 declared float and price < 5000.00 declared decimal."""
    df = trade(spark, root, "commodity")
    q = Rule(1, "commodity", "quantity", "float", "<=", "500.0")
    p = Rule(2, "commodity", "price", "decimal", "<", "5000.00")
    return df.select(
        "contract_id",
        compile_check(q, df.schema["quantity"].dataType).alias("quantity_ok"),
        compile_check(p, df.schema["price"].dataType).alias("price_ok"),
    )


def check_string_value(spark: SparkSession, root: str) -> DataFrame:
    """Equity instrument < 'M' in binary order: case matters and nothing is trimmed."""
    return _one(spark, root, "equity", "instrument", "string", "<", "M")


def check_date_value(spark: SparkSession, root: str) -> DataFrame:
    """Dates and timestamps against date text, compared chronologically.

    trade_date <= 2026-09-30 and received_at >= 2026-09-01, where a date-only
    constant against a timestamp means midnight UTC of that day.
    """
    df = trade(spark, root, "equity")
    d = Rule(1, "equity", "trade_date", "string", "<=", "2026-09-30")
    r = Rule(2, "equity", "received_at", "string", ">=", "2026-09-01")
    return df.select(
        "trade_id",
        compile_check(d, df.schema["trade_date"].dataType).alias("date_ok"),
        compile_check(r, df.schema["received_at"].dataType).alias("arrival_ok"),
    )


def check_null_value(spark: SparkSession, root: str) -> DataFrame:
    """A rule without a constant (instrument != null) rejects every equity row.

    It is not an is-null test: the comparison is unknown on every row, so the whole
    table lands on the bad side with the rule's message.
    """
    df = trade(spark, root, "equity")
    rule = Rule(1, "equity", "instrument", "string", "!=", None)
    v = validate(df, [rule])
    return v.counts().select(
        "total_records", "good_records", "bad_records", F.lit(rule.message).alias("message")
    )


# Hand-written DuckDB SQL for the checks above, written by hand for testing.
PRICE_ABOVE_ZERO_SQL = "SELECT trade_id, price > 0.0 AS passed FROM equity_trades"
QUANTITY_BELOW_50000_SQL = "SELECT trade_id, quantity < 50000 AS passed FROM equity_trades"
FACE_VALUE_AT_LEAST_25000_SQL = "SELECT trade_id, face_value >= 25000 AS passed FROM bond_trades"
YIELD_AT_MOST_25_SQL = "SELECT trade_id, yield_rate <= 25.0 AS passed FROM bond_trades"
PRODUCT_CODE_IS_GOLD_SQL = (
    "SELECT contract_id, product_code = 'GOLD' AS passed_double_equals, "
    "product_code = 'GOLD' AS passed_single_equals FROM commodity_trades"
)
INSTRUMENT_NOT_EMPTY_SQL = "SELECT trade_id, instrument <> '' AS passed FROM equity_trades"
QUANTITY_TEXT_AS_INTEGER_SQL = (
    f"SELECT contract_id, {trade_sql.COMMODITY_QUANTITY_INT} AS quantity_number, "
    f"{trade_sql.COMMODITY_QUANTITY_INT} > 0 AS passed FROM commodity_trades"
)
QUANTITY_TEXT_AND_PRICE_AS_DOUBLE_SQL = (
    f"SELECT contract_id, {trade_sql.COMMODITY_QUANTITY_DOUBLE} <= 500.0 AS quantity_ok, "
    "price < 5000.0 AS price_ok FROM commodity_trades"
)
INSTRUMENT_BELOW_M_SQL = "SELECT trade_id, instrument < 'M' AS passed FROM equity_trades"
TRADE_AND_ARRIVAL_DATES_SQL = (
    "SELECT trade_id, trade_date <= DATE '2026-09-30' AS date_ok, "
    "received_at >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AS arrival_ok FROM equity_trades"
)
NULL_CONSTANT_REJECTS_ALL_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS total_records, CAST(0 AS BIGINT) AS good_records, "
    "CAST(count(*) AS BIGINT) AS bad_records, 'instrument must satisfy != None' AS message FROM equity_trades"
)
