"""Rule-table operators, numbering, upserts, CSV quarantine and exact order statistics."""

import datetime as dt
import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T
from rowguard.functions.sequence import with_sequence
from rowguard.operators import ruleset
from rowguard.operators.upsert import merge_latest

RULES = "id int, dataset string, column_name string, column_type string, operator string, value string"
REQUESTS = (
    "request_id bigint, requested_at timestamp, action string, rule_id int, dataset string, "
    "column_name string, column_type string, operator string, value string"
)


def ts(h):
    return dt.datetime(2026, 7, 1, h, tzinfo=dt.timezone.utc)


def test_apply_requests_in_order(spark):
    rules = spark.createDataFrame([(1, "e", "q", "integer", ">", "0"), (5, "e", "p", "float", ">", "0")], RULES)
    reqs = spark.createDataFrame(
        [
            (10, ts(1), "add", None, "e", "q", "integer", "<", "9"),
            (11, ts(2), "delete", 5, None, None, None, None, None),
            (12, ts(3), "add", None, "e", "q", "integer", "<", "9"),
            (13, ts(4), "delete", 7, None, None, None, None, None),
            (14, ts(0), "delete", 8, None, None, None, None, None),
            (15, ts(5), "add", None, "e", "s", "string", "!=", None),
            (16, ts(6), "delete", 99, None, None, None, None, None),
        ],
        REQUESTS,
    )
    out = {r["id"]: tuple(r)[1:] for r in ruleset.apply_requests(rules, reqs).collect()}
    # 6, 7, 8 are given in request order; 7 is deleted after its add, the early delete of 8 comes before it exists.
    assert sorted(out) == [1, 6, 8]
    assert out[8] == ("e", "s", "string", "!=", None)


def test_add_and_delete(spark):
    rules = spark.createDataFrame([(3, "e", "q", "integer", ">", "0")], RULES)
    new = spark.createDataFrame([(ts(2), "e", "q", "integer", ">", "1"), (ts(1), "e", "q", "integer", ">", "1")], "requested_at timestamp, dataset string, column_name string, column_type string, operator string, value string")
    added = ruleset.add_rules(rules, new, ["requested_at"]).orderBy("id").collect()
    assert [r["id"] for r in added] == [3, 4, 5]
    ids = spark.createDataFrame([(3,), (3,), (42,)], "id int")
    assert ruleset.delete_rules(spark.createDataFrame([r.asDict() for r in added], RULES), ids).count() == 2


def test_lint_finds_rules_that_would_raise(spark):
    rules = spark.createDataFrame(
        [(1, "e", "q", "integer", "<>", "1"), (2, "e", "q", "integer", ">", " 7 "), (3, "e", "p", "float", ">", "abc"), (4, "e", "p", "decimal", ">", None)],
        RULES,
    )
    reqs = spark.createDataFrame([(9, ts(1), "add", None, "e", "q", "integer", ">", "1.5")], REQUESTS)
    got = sorted(tuple(r) for r in ruleset.lint(rules, reqs).collect())
    assert got == [
        ("request", 9, "unparsable_constant"),
        ("rule", 1, "unsupported_operator"),
        ("rule", 3, "unparsable_constant"),
        ("rule", 4, "null_constant"),
    ]


def test_sequence_is_consecutive_across_partitions(spark):
    n = 5000
    keys = list(range(n))
    random.Random(1).shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(7)
    got = with_sequence(df, ["k"], "pos", start=10).collect()
    assert sorted((r["k"], r["pos"]) for r in got) == [(k, k + 10) for k in range(n)]


def test_large_batch_of_added_rules_loses_none_and_repeats_no_id(spark):
    n = 100_000
    old = spark.createDataFrame([(7, "e", "q", "integer", ">", "0")], RULES)
    new = spark.range(n, numPartitions=16).selectExpr(
        "id AS request_id", "timestamp_seconds(id % 977) AS requested_at", "'e' AS dataset", "'q' AS column_name",
        "'integer' AS column_type", "'>' AS operator", "cast(id AS string) AS value",
    )
    got = ruleset.add_rules(old, new, ["requested_at", "request_id"])
    assert got.selectExpr("count(*)", "count(distinct id)", "min(id)", "max(id)").first() == (n + 1, n + 1, 7, n + 7)


def test_merge_keeps_latest_whatever_the_batches(spark):
    schema = "trade_id long, qty int, received_at timestamp"
    rows = [(1, 5, ts(1)), (1, 6, ts(3)), (1, 6, ts(3)), (2, 1, ts(2)), (3, 9, ts(1)), (3, 8, ts(1))]
    whole = sorted(tuple(r) for r in merge_latest(None, spark.createDataFrame(rows, schema), "trade_id", "received_at").collect())
    assert [r[:2] for r in whole] == [(1, 6), (2, 1), (3, 9)]
    current = None
    for part in ([rows[1]], rows[3:], rows[:1], [rows[1]], rows[2:3]):
        current = merge_latest(current, spark.createDataFrame(part, schema), "trade_id", "received_at")
        current = spark.createDataFrame(current.collect(), schema)
    assert sorted(tuple(r) for r in current.collect()) == whole


def _fold_one_by_one(rules, requests):
    """Apply requests one at a time, in request order, to a dict of rules."""
    table = {r[0]: r[1:] for r in rules}
    top = max(table, default=0)
    for req in sorted(requests, key=lambda q: (q[1], q[0])):
        if req[2] == "add":
            top += 1
            table[top] = req[4:]
        else:
            table.pop(req[3], None)
    return sorted((k,) + v for k, v in table.items())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    ids=st.sets(st.integers(1, 12), max_size=5),
    ops=st.lists(st.tuples(st.booleans(), st.integers(0, 20), st.integers(0, 5)), max_size=8),
)
def test_apply_requests_equals_one_by_one(spark, ids, ops):
    rules = [(i, "e", "q", "integer", ">", str(i)) for i in sorted(ids)]
    requests = []
    for n, (is_add, target, hour) in enumerate(ops):
        at = ts(hour)
        if is_add:
            requests.append((100 + n, at, "add", None, "e", "q", "integer", "<", str(n)))
        else:
            requests.append((100 + n, at, "delete", target, None, None, None, None, None))
    got = sorted(
        tuple(r)
        for r in ruleset.apply_requests(spark.createDataFrame(rules, RULES), spark.createDataFrame(requests, REQUESTS)).collect()
    )
    assert got == _fold_one_by_one(rules, requests)


def test_cli_fails_without_writing_on_a_broken_rule(spark, tmp_path):
    from rowguard.cli import main

    src = str(tmp_path / "src")
    spark.createDataFrame([(1,), (-1,)], "x int").write.parquet(src)
    rules = str(tmp_path / "rules")
    spark.createDataFrame([(1, "t", "x", "integer", ">", "1.5")], RULES).write.parquet(rules)
    store = str(tmp_path / "store")
    assert main(["run-dataset", "--name", "t", "--source", src, "--rules", rules, "--store", store]) == 1
    assert main(["run-dataset", "--name", "t", "--source", str(tmp_path / "missing"), "--rules", rules, "--store", store]) == 1
    assert not (tmp_path / "store").exists()
    good = str(tmp_path / "rules-ok")
    spark.createDataFrame([(1, "t", "x", "integer", ">", "0")], RULES).write.parquet(good)
    assert main(["run-dataset", "--name", "t", "--source", src, "--rules", good, "--store", store]) == 0
