"""Rule compilation: constants, operators, coercion from the column's type, and errors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowguard.functions.rules import Rule, RuleError, all_of, compile_check, constant_of, text_to_whole


def rule(column, label, op, value, rid=1):
    return Rule(rid, "d", column, label, op, value)


def evaluate(spark, rows, schema, r):
    df = spark.createDataFrame(rows, schema)
    return [x[0] for x in df.select(compile_check(r, df.schema[r.column_name].dataType)).collect()]


def test_constants_follow_the_type_label():
    assert constant_of(rule("x", "integer", ">", " 42 ")) == 42
    assert constant_of(rule("x", "float", ">", "0.50E2")) == 50.0
    assert constant_of(rule("x", "decimal", "<", "5000.00")) == 5000.0
    assert constant_of(rule("x", "double", "<", "25")) == 25.0
    assert constant_of(rule("x", "string", "!=", "0.50")) == "0.50"
    assert constant_of(rule("x", "Integer", ">", "7")) == "7"
    assert constant_of(rule("x", "integer", ">", None)) is None


@pytest.mark.parametrize(
    "label,value", [("integer", "1.5"), ("integer", ""), ("float", "abc"), ("integer", "1e3")]
)
def test_unreadable_constants_raise(label, value):
    with pytest.raises(ValueError):
        compile_check(rule("x", label, ">", value), None)


def test_unknown_operator_raises_after_constant_check():
    with pytest.raises(RuleError, match="operator"):
        compile_check(rule("x", "string", "<>", "a"), None)
    with pytest.raises(RuleError, match="not an integer"):
        compile_check(rule("x", "integer", "<>", "1.5"), None)


def test_message_keeps_raw_text():
    assert rule("price", "float", ">=", "0.50").message == "price must satisfy >= 0.50"
    assert rule("p", "string", "=", "A").message == "p must satisfy = A"
    assert rule("i", "string", "!=", None).message == "i must satisfy != None"
    assert rule("i", "string", "!=", "").message == "i must satisfy != "


def test_each_operator(spark):
    rows = [(1,), (25,), (30,), (None,)]
    cases = {">": [False, False, True, None], "<": [True, False, False, None], ">=": [False, True, True, None],
             "<=": [True, True, False, None], "==": [False, True, False, None], "=": [False, True, False, None],
             "!=": [True, False, True, None]}
    for op, expected in cases.items():
        assert evaluate(spark, rows, "x int", rule("x", "integer", op, "25")) == expected, op


def test_nan_is_above_every_number(spark):
    rows = [(float("nan"),), (0.0,), (-1.0,), (float("inf"),)]
    assert evaluate(spark, rows, "x double", rule("x", "float", ">", "0")) == [True, False, False, True]
    assert evaluate(spark, rows, "x double", rule("x", "float", "<=", "25")) == [False, True, True, False]


def test_text_cells_against_numbers(spark, ansi):
    # Text cells in a numeric rule: never raise, whatever the ANSI setting.
    cells = ["7", "1.9", "0.5", "1e3", "3000000000", "abc", None, " 42 ", "-0.5", ".5", "5.", "１２"]
    rows = [(c,) for c in cells]
    as_int = evaluate(spark, rows, "x string", rule("x", "integer", ">", "0"))
    as_float = evaluate(spark, rows, "x string", rule("x", "float", ">", "0"))
    assert as_int == [True, True, False, None, None, None, None, True, False, False, True, None]
    assert as_float == [True, True, True, True, True, None, None, True, False, True, True, None]


def test_whole_number_of_text(spark):
    df = spark.createDataFrame([("57.8",), ("0.4",), ("-0.5",), ("+12",), (" 9\t",), ("1e3",), ("",)], "s string")
    got = [r[0] for r in df.select(text_to_whole(F.col("s"))).collect()]
    assert got == [57, 0, 0, 12, 9, None, None]


def test_integer_column_against_text_constant_truncates_it(spark, ansi):
    rows = [(1,), (2,)]
    assert evaluate(spark, rows, "x int", rule("x", "string", ">=", "1.5")) == [True, True]
    assert evaluate(spark, rows, "x int", rule("x", "string", ">", "abc")) == [None, None]


def test_dates_compare_chronologically(spark, ansi):
    rows = [(dt.date(2026, 9, 30),), (dt.date(2026, 10, 1),), (dt.date(1970, 1, 1),), (None,)]
    assert evaluate(spark, rows, "d date", rule("d", "string", "<=", "2026-09-30")) == [True, False, True, None]
    assert evaluate(spark, rows, "d date", rule("d", "string", "<=", "not a date")) == [None] * 4


def test_date_only_constant_is_midnight_utc_for_timestamps(spark):
    utc = dt.timezone.utc
    rows = [(dt.datetime(2026, 8, 31, 23, 59, 59, tzinfo=utc),), (dt.datetime(2026, 9, 1, 0, 0, tzinfo=utc),)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert evaluate(spark, rows, "t timestamp", rule("t", "string", ">=", "2026-09-01")) == [False, True]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_strings_compare_in_binary_order(spark):
    rows = [("VNTX",), ("vntx",), (" VNTX",), ("",), (None,), ("Brand#19",)]
    assert evaluate(spark, rows, "s string", rule("s", "string", "<", "M")) == [False, False, True, True, None, True]


def test_null_constant_is_unknown_everywhere(spark):
    assert evaluate(spark, [("a",), (None,)], "s string", rule("s", "string", "!=", None)) == [None, None]


def test_boolean_column_equals_integer(spark):
    assert evaluate(spark, [(True,), (False,)], "b boolean", rule("b", "integer", "==", "1")) == [True, False]


def test_date_column_with_number_raises():
    from pyspark.sql import types as T

    with pytest.raises(RuleError):
        compile_check(rule("d", "integer", ">", "5"), T.DateType())


def test_odd_column_names(spark):
    df = spark.createDataFrame([(1,), (5,)], "`a.b` int")
    r = rule("a.b", "integer", ">", "2")
    assert [x[0] for x in df.select(compile_check(r, df.schema["a.b"].dataType)).collect()] == [False, True]


def test_thousand_conditions_stay_shallow(spark):
    conds = [F.col("x") > F.lit(i) for i in range(1000)]
    df = spark.createDataFrame([(2000,), (5,)], "x int")
    assert [r[0] for r in df.select(all_of(conds)).collect()] == [True, False]
