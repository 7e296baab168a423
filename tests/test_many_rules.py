"""Rule sets compiled by column give what the rules give one by one, and still reach the scan."""

import random

import pytest
from pyspark.sql import functions as F

from rowguard.functions.rules import Rule, compile_check
from rowguard.operators.validate import validate
from tests.test_plan_shape import plan_text

NAN = float("nan")
SCHEMA = "qty int, big bigint, price double, code string, day date, at timestamp, flag boolean"
CONSTANTS = {
    "qty": [("integer", "3"), ("integer", " 7 "), ("float", "2.5"), ("string", "4"), ("string", "x"), ("integer", None)],
    "big": [("integer", "3000000000"), ("integer", "5"), ("integer", "99999999999999999999")],
    "price": [("float", "1.5"), ("float", "1e999"), ("double", "-2"), ("integer", "2"), ("string", "2.5")],
    "code": [("string", "B"), ("string", "a"), ("string", "é"), ("integer", "4"), ("integer", "3000000000"), ("float", "4.5")],
    "day": [("string", "2026-01-02"), ("string", "2026-01-10"), ("string", "2026-1-2"), ("string", "soon")],
    "at": [("string", "2026-01-02"), ("string", "2026-01-02T05:00:00+02:00")],
    "flag": [("integer", "0"), ("integer", "1")],
}


@pytest.fixture
def cells(spark):
    days = ["2026-01-01", "2026-01-02", None, "2026-02-01"]
    rows = [
        (q, b, p, c, days[i % 4], days[i % 3], i % 2 == 0 if i % 5 else None)
        for i, (q, b, p, c) in enumerate(
            (q, b, p, c)
            for q, b in ((None, None), (3, 3), (7, 3000000000), (4, 6))
            for p in (None, NAN, -2.0, 1.5, 2.5, float("inf"))
            for c in (None, "", "B", "a", "é", "4", " 4.7", "3000000001", "\U0001f600")
        )
    ]
    text = SCHEMA.replace("day date", "day string").replace("at timestamp", "at string")
    return spark.createDataFrame(rows, text).withColumns({"day": F.col("day").cast("date"), "at": F.col("at").cast("timestamp")}).repartition(2).cache()


@pytest.mark.parametrize("seed", range(6))
def test_reasons_and_verdicts_equal_those_of_single_rules(cells, ansi, seed):
    rng = random.Random(seed)
    rules = []
    while len(rules) < 40:
        column = rng.choice(list(CONSTANTS))
        operator = rng.choice(["=", "!="] if column == "flag" else [">", ">=", "<", "<=", "==", "!="])
        label = rng.choice(CONSTANTS[column])[0]
        for _ in range(rng.choice([1, 1, 3, 6])):  # runs of rules alike
            value = rng.choice([value for other, value in CONSTANTS[column] if other == label])
            rules.append(Rule(len(rules), "t", column, label, operator, value))
    if seed % 2:  # bounds that many cells meet
        rules = [r for r in rules if r.column_name in ("price", "code") and r.operator in (">", ">=", "!=")]
    v = validate(cells, rules)
    types = {f.name: f.dataType for f in cells.schema.fields}
    checks = [F.coalesce(compile_check(r, types[r.column_name]), F.lit(False)) for r in rules]
    single = F.array(*(F.when(~c, F.lit(r.message)) for c, r in zip(checks, rules, strict=True)))
    ok = F.forall(F.array(*checks), lambda c: c)
    found = cells.select(v.verdict.alias("verdict"), v.reason_slots().alias("slots"), ok.alias("ok"), single.alias("single")).collect()
    assert all(r["verdict"] == r["ok"] and r["slots"] == r["single"] for r in found)


@pytest.mark.parametrize("order", ["up", "down", "mixed"])
@pytest.mark.parametrize("operator", [">", "<="])
def test_a_thousand_bounds_push_one_filter(spark, tmp_path, order, operator):
    path = str(tmp_path / "prices")
    prices = [None, NAN, -1.0, 0.0, 12.3, 99.9, 500.0]
    spark.createDataFrame([(p,) for p in prices], "price double").write.parquet(path)
    constants = [i / 10 for i in range(1000)]
    if order == "down":
        constants.reverse()
    elif order == "mixed":
        random.Random(1).shuffle(constants)
    v = validate(spark.read.parquet(path), [Rule(i, "t", "price", "float", operator, str(c)) for i, c in enumerate(constants)])
    assert ("GreaterThan(price,99.9)" if operator == ">" else "LessThanOrEqual(price,0.0)") in plan_text(v.good)
    rows = {str(r["price"]): r["failure_reasons"] for r in v.bad.collect()}
    good = {str(r["price"]) for r in v.good.collect()}
    for p in prices:
        value = float("inf") if p is not None and p != p else p  # NaN is above every number
        holds = [value is not None and (value > c if operator == ">" else value <= c) for c in constants]
        assert (str(p) in good) == all(holds)
        if not all(holds):
            assert rows[str(p)] == [None if h else f"price must satisfy {operator} {c}" for h, c in zip(holds, constants, strict=True)]


def test_failed_rules_counts_the_messages(cells):
    chosen = [Rule(i, "t", c, t, op, v) for i, (c, op, (t, v)) in enumerate((c, op, k) for c in ("qty", "price", "code") for op in (">", "<=", "==") for k in CONSTANTS[c])]
    v = validate(cells, chosen)
    messages = F.size(F.filter(v.reason_slots(), lambda m: m.isNotNull()))
    assert cells.where(messages != v.failed_rules()).count() == 0
    assert cells.agg(F.max(v.failed_rules())).first()[0] > 10
