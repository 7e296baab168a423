"""Score rounding, text rendering of records, and replacing stored results."""

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from rowguard.functions.rules import Rule
from rowguard.functions.text import score
from rowguard.operators.records import stringify
from rowguard.operators.validate import validate
from rowguard.session import run_dir
from rowguard.sinks.store import ResultStore, fingerprint


@pytest.mark.parametrize("good,total,expected", [(1, 32, 3.12), (1, 4000, 0.03), (3, 4000, 0.07), (0, 0, 0.0), (2, 3, 66.67), (5, 5, 100.0)])
def test_score_rounds_the_exact_double(spark, ansi, good, total, expected):
    df = spark.createDataFrame([(good, total)], "g long, t long")
    assert df.select(score(F.col("g"), F.col("t"))).first()[0] == expected
    if total:
        assert round(good / total * 100, 2) == expected


def test_stringify_matches_python_text(spark):
    utc = dt.timezone.utc
    rows = [
        (1, 32.39, 85000.0, 1e7, float("nan"), float("inf"), True, dt.date(2026, 7, 1),
         dt.datetime(2026, 7, 1, 0, 0, 7, 120000, tzinfo=utc), ["x", None]),
        (2, None, 0.00012, 123456789.125, float("-inf"), 1.5, False, None,
         dt.datetime(2026, 7, 1, 0, 0, 7, tzinfo=utc), None),
    ]
    schema = "i long, a double, b double, c double, d double, e double, f boolean, g date, h timestamp, r array<string>"
    got = [tuple(r) for r in stringify(spark.createDataFrame(rows, schema)).orderBy("i").collect()]
    assert got[0] == ("1", "32.39", "85000.0", "10000000.0", "nan", "inf", "True", "2026-07-01",
                      "2026-07-01 00:00:07.120000", ["x", "None"])
    assert got[1] == ("2", None, "0.00012", "123456789.125", "-inf", "1.5", "False", None, "2026-07-01 00:00:07", None)
    for v in (32.39, 85000.0, 1e7, 0.00012, 123456789.125):
        assert str(v) in {x for row in got for x in row if isinstance(x, str)}
    assert not math.isnan(0.0)


def _store(spark, **kw):
    return ResultStore(spark, run_dir(spark, "test-store"), **kw)


def test_stored_text_and_typed_forms(spark):
    df = spark.createDataFrame([(1, 2.5), (-1, None)], "x int, y double")
    v = validate(df, [Rule(1, "t", "x", "integer", ">", "0"), Rule(2, "t", "y", "float", ">", "0")])
    text = _store(spark)
    text.write("t", v)
    assert text.read("t", "bad").first()["failure_reasons"] == ["x must satisfy > 0", "y must satisfy > 0"]
    assert text.read("t", "good").first()["y"] == "2.5"
    typed = _store(spark, stringify=False)
    typed.write("t", v)
    assert typed.read("t", "good").schema["y"].dataType.simpleString() == "double"


def test_stored_columns_do_not_depend_on_the_number_of_splits(spark):
    rows = spark.createDataFrame([(i, float(i % 7) - 2.0) for i in range(200)], "i int, x double")
    for splits in (2, 16):
        v = validate(rows.repartition(splits), [Rule(1, "t", "x", "float", ">", "0")])
        store = _store(spark)
        store.write("t", v)
        assert store.read("t", "good").columns == ["i", "x"]
        assert store.read("t", "bad").columns == ["i", "x", "failure_reasons"]
        assert store.read("t", "good").count() + store.read("t", "bad").count() == 200


def test_simultaneous_commits_all_become_visible(spark):
    store = _store(spark)
    v = validate(spark.createDataFrame([(1,), (-1,)], "x int"), [Rule(1, "t", "x", "integer", ">", "0")])
    names = [f"d{i}" for i in range(8)]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda name: store.write(name, v), names))
    assert all(len(commits) == 1 for commits in store.visible_all(names).values())


def test_source_overwritten_in_place_counts_as_changed(spark):
    path = f"{run_dir(spark, 'overwritten')}/part.csv"
    spark.range(2).coalesce(1).write.csv(path)
    before = fingerprint(spark.read.csv(path), [])
    assert before == fingerprint(spark.read.csv(path), [])
    spark.range(5).coalesce(1).write.mode("overwrite").csv(path)
    assert before != fingerprint(spark.read.csv(path), [])
