"""Merging batches into a table of latest versions rewrites only what changes."""

import datetime
import random

from pyspark.sql import types as T

from rowguard.operators.upsert import latest_per_key
from rowguard.sinks.keyed import KeyedTable
from tests.test_plan_shape import plan_text

SCHEMA = T.StructType().add("id", T.LongType()).add("qty", T.IntegerType()).add("at", T.TimestampType())


def rows_of(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_merges_touch_only_changed_buckets(spark, tmp_path):
    rng = random.Random(3)
    start = datetime.datetime(2026, 7, 1)
    rows = [(rng.choice([None, *range(60)]), rng.choice([None, 1, 2]), start + datetime.timedelta(hours=rng.randint(0, 20))) for _ in range(400)]
    want = {}
    for key, qty, at in rows:  # ties go to the greater quantity, null first
        want[key] = max(want.get(key, (at, -1, None)), (at, -1 if qty is None else qty, qty))
    want = sorted(((key, qty, at) for key, (at, _, qty) in want.items()), key=str)

    for name, order in (("a", rows), ("b", rows[::-1])):
        table = KeyedTable(spark, str(tmp_path / name), SCHEMA, "id", "at", buckets=8)
        assert table.read().count() == 0
        for i in range(0, len(order), 200):
            table.merge(spark.createDataFrame(order[i : i + 200], SCHEMA))
        assert rows_of(table) == want
    assert table.merge(spark.createDataFrame(rows[:50], SCHEMA)) == table.merge(spark.createDataFrame([], SCHEMA)) == 0
    files = set(table.read().inputFiles())
    late = (7, 5, start + datetime.timedelta(days=9))
    # Another number of buckets does not count for a table that exists.
    assert KeyedTable(spark, str(tmp_path / "b"), SCHEMA, "id", "at", buckets=3).merge(spark.createDataFrame([late], SCHEMA)) == 1
    assert late in rows_of(table)
    assert len({f.rsplit("/", 2)[1] for f in files - set(table.read().inputFiles())}) == 1


def test_stored_rows_meet_a_batch_without_a_shuffle(spark, tmp_path):
    schema = T.StructType().add("trade id", T.StringType()).add("qty", T.IntegerType()).add("at", T.TimestampType())
    start = datetime.datetime(2026, 7, 1)
    table = KeyedTable(spark, str(tmp_path / "feed's trades"), schema, "trade id", "at", buckets=4)
    assert table.merge(spark.createDataFrame([(f"t{i}", i, start) for i in range(40)], schema)) == 4
    folders = [(False, bucket, version) for bucket, (_, version) in table._committed().items()]
    with table._clustered(folders) as rows:
        assert rows.count() == 40
        assert "Exchange" not in plan_text(latest_per_key(rows.select(schema.names), "trade id", "at"))
    later = start + datetime.timedelta(days=1)
    assert table.merge(spark.createDataFrame([("t7", 70, later), ("t8", 80, start - datetime.timedelta(days=1))], schema)) == 1
    assert rows_of(table) == sorted([(f"t{i}", i, start) for i in range(40) if i != 7] + [("t7", 70, later)], key=str)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("keyed_")]


def test_batches_in_order_are_merged_without_a_comparison(spark, tmp_path, monkeypatch):
    start = datetime.datetime(2026, 7, 1)
    later = start + datetime.timedelta(hours=1)
    table = KeyedTable(spark, str(tmp_path / "ordered"), SCHEMA, "id", "at", buckets=4)
    first, second = [(i, 1, start) for i in [None, *range(40)]], [(i, 2, later) for i in [None, *range(20, 60)]]
    assert table.merge(spark.createDataFrame(first, SCHEMA)) == 4
    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "_changed", None)
        assert table.merge(spark.createDataFrame(second, SCHEMA)) == 4
    want = [(i, 1, start) for i in range(20)] + second
    assert rows_of(table) == sorted(want, key=str)
    # Rows that are not later than all stored ones may still be new, or change nothing.
    for batch in (first, second, [(1, 5, None)]):
        assert table.merge(spark.createDataFrame(batch, SCHEMA)) == 0
    assert table.merge(spark.createDataFrame([(99, 5, None), (1, 7, start)], SCHEMA)) in (1, 2)
    assert rows_of(table) == sorted([r for r in want if r[0] != 1] + [(1, 7, start), (99, 5, None)], key=str)
