"""The good/bad split: reasons, nulls, skipped rules, no rules, and partition properties."""

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowguard.functions.rules import Rule
from rowguard.operators.validate import validate

SCHEMA = "id int, symbol string, qty int, price double, traded string"
ROWS = [
    (1, "AAA", 10, 5.0, "2026-01-05"),
    (1, "AAA", 10, 5.0, "2026-01-05"),
    (2, "BBB", 0, 7.25, "2026-01-06"),
    (3, "CCC", None, 3.5, "2026-01-07"),
    (4, None, 5, -1.0, "2026-01-08"),
    (5, "ZZZ", -2, None, "2025-12-31"),
]
RULES = [
    Rule(1, "t", "qty", "integer", ">", "0"),
    Rule(2, "t", "price", "float", ">=", "0.50"),
    Rule(3, "t", "Qty", "integer", "~", "oops"),
    Rule(4, "t", "symbol", "string", "!=", "ZZZ"),
    Rule(5, "t", "traded", "string", ">=", "2026-01-01"),
]
A, B, C, D = (
    "qty must satisfy > 0",
    "price must satisfy >= 0.50",
    "symbol must satisfy != ZZZ",
    "traded must satisfy >= 2026-01-01",
)


@pytest.fixture
def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_reasons_are_positional_and_skipped_rules_have_no_slot(frame, ansi):
    v = validate(frame, RULES)
    assert [r.id for r in v.skipped] == [3]
    assert sorted(r["id"] for r in v.good.collect()) == [1, 1]
    bad = {r["id"]: r["failure_reasons"] for r in v.bad.collect()}
    assert bad == {
        2: [A, None, None, None],
        3: [A, None, None, None],
        4: [None, B, C, None],
        5: [A, B, C, D],
    }
    assert v.good.columns == frame.columns
    assert v.bad.columns == frame.columns + ["failure_reasons"]


def test_counts(frame):
    c = validate(frame, RULES).counts().first()
    assert (c.good_records, c.bad_records, c.total_records) == (2, 4, 6)


def test_no_rules_or_only_skipped_rules_keep_every_row(frame):
    for rules in ([], [Rule(9, "t", "missing", "string", "<>", "x")]):
        v = validate(frame, rules)
        assert v.good.count() == 6 and v.bad.count() == 0
        assert v.bad.schema["failure_reasons"].dataType.simpleString() == "array<string>"


def test_duplicate_rule_gives_two_slots(frame):
    v = validate(frame, [Rule(1, "t", "qty", "integer", ">", "0"), Rule(2, "t", "qty", "integer", ">", "0")])
    row = [r for r in v.bad.collect() if r["id"] == 5][0]
    assert row["failure_reasons"] == [A, A]


def test_input_reasons_column_survives_good_and_is_replaced_in_bad(spark):
    df = spark.createDataFrame([(1, "keep"), (-1, "old")], "x int, failure_reasons string")
    v = validate(df, [Rule(1, "t", "x", "integer", ">", "0")])
    assert v.good.first()["failure_reasons"] == "keep"
    assert v.bad.first()["failure_reasons"] == ["x must satisfy > 0"]


def test_broken_rule_raises_before_any_read(frame):
    with pytest.raises(ValueError):
        validate(frame, [Rule(1, "t", "qty", "integer", ">", "1.5")])
    with pytest.raises(ValueError):
        validate(frame, [Rule(1, "t", "qty", "integer", "<>", "1")])


def test_column_names_match_exactly(frame):
    v = validate(frame, [Rule(1, "t", "Price", "float", ">", "0")])
    assert [r.id for r in v.skipped] == [1] and v.bad.count() == 0


ROW = st.tuples(
    st.one_of(st.none(), st.integers(-5, 5)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=32)),
    st.one_of(st.none(), st.sampled_from(["", "a", "B", " x", "M"])),
)
RULE = st.tuples(
    st.sampled_from(["q", "p", "s"]), st.sampled_from([">", "<", ">=", "<=", "==", "=", "!="]), st.integers(-3, 3)
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=0, max_size=12), specs=st.lists(RULE, min_size=0, max_size=4))
def test_partition_properties(spark, rows, specs):
    df = spark.createDataFrame(rows, "q int, p double, s string")
    labels = {"q": "integer", "p": "float", "s": "string"}
    rules = [Rule(i + 1, "t", c, labels[c], op, str(k)) for i, (c, op, k) in enumerate(specs)]
    v = validate(df, rules)
    good, bad = v.good.collect(), v.bad.collect()

    def key(r):
        return repr((r["q"], r["p"], r["s"]))

    assert Counter(map(key, good)) + Counter(map(key, bad)) == Counter(map(key, df.collect()))
    assert all(any(x is not None for x in r["failure_reasons"]) for r in bad)
    if rules:
        fewer = validate(df, rules[:-1]).good.count()
        assert len(good) <= fewer


def test_verdicts_do_not_depend_on_ansi_mode(spark, frame):
    results = []
    for mode in ("false", "true"):
        spark.conf.set("spark.sql.ansi.enabled", mode)
        results.append(sorted(tuple(r) for r in validate(frame, RULES).flagged.collect()))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    assert results[0] == results[1]


def test_dates_in_reasons_rows(spark):
    df = spark.createDataFrame([(dt.date(2026, 7, 1),), (None,)], "d date")
    v = validate(df, [Rule(1, "t", "d", "string", ">=", "2026-07-01")])
    assert v.bad.first()["failure_reasons"] == ["d must satisfy >= 2026-07-01"]
