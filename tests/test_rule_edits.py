"""The stored rules table: ids are fixed at commit, and every run uses the rules in force. Requests are made up for the test."""

import datetime as dt

import pytest

from rowguard.operators import ruleset
from rowguard.plans import stored
from rowguard.session import run_dir
from rowguard.sinks.rules_table import RulesTable
from rowguard.sinks.request_log import REQUEST_SCHEMA
from rowguard.functions.rules import RULE_SCHEMA


def add(request_id, hour, value):
    return (request_id, dt.datetime(2026, 1, 1, hour), "add", None, "t", "x", "integer", ">", value)


def delete(request_id, hour, rule_id):
    return (request_id, dt.datetime(2026, 1, 1, hour), "delete", rule_id, None, None, None, None, None)


@pytest.fixture
def rules_table(spark):
    table = RulesTable(spark, run_dir(spark, "rules-test"))
    table.start(spark.createDataFrame([(3, "t", "x", "integer", ">", "0"), (5, "t", "x", "integer", "<", "9")], RULE_SCHEMA))
    return table


def values(table):
    return {r["id"]: r["value"] for r in table.rules().collect()}


def test_late_requests_renumber_nothing_and_no_id_returns(spark, rules_table):
    def commit(*requests):
        return rules_table.commit(spark.createDataFrame(list(requests), REQUEST_SCHEMA))

    assert commit(add(1, 10, "a"), add(2, 11, "b")) == 2
    assert values(rules_table) == {3: "0", 5: "9", 6: "a", 7: "b"}
    assert commit(add(1, 10, "a"), add(2, 11, "b"), delete(3, 12, 7), delete(4, 12, 99)) == 2  # the first two are known
    assert commit(add(5, 1, "late")) == 1
    assert values(rules_table) == {3: "0", 5: "9", 6: "a", 8: "late"}
    assert commit(add(5, 1, "late")) == 0
    with pytest.raises(ValueError):
        rules_table.start(rules_table.rules())


def test_a_commit_never_replaces_a_newer_version(spark, rules_table):
    old = rules_table.versions.current()
    rules_table.commit(spark.createDataFrame([add(1, 1, "a")], REQUEST_SCHEMA))
    with pytest.raises(RuntimeError):
        rules_table.versions.write(spark.range(1), after=old)
    assert 6 in values(rules_table)


def test_every_run_uses_the_rules_of_its_day(spark, sf0001):
    requests = spark.read.parquet(f"{sf0001}/rule_requests.parquet")
    rules = spark.read.parquet(f"{sf0001}/validation_rules.parquet")
    rows = stored.rerun_after_rule_edits(spark, sf0001).collect()
    days = sorted({r["requested_at"].astimezone(dt.timezone.utc).date() for r in requests.collect()})
    assert sorted({(r["run_number"], r["edit_day"]) for r in rows}, key=lambda r: r[0]) == list(enumerate([None, *days]))
    for number, in_force in ((0, rules), (len(days), ruleset.apply_requests(rules, requests))):
        folder = run_dir(spark, "rules-of-run")
        for name in ("quality_datasets", "equity_trades", "bond_trades", "commodity_trades"):
            spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
        in_force.write.parquet(f"{folder}/validation_rules.parquet")
        want = {r["dataset"]: r["good_records"] for r in stored.validate_all_datasets(spark, folder).collect() if not r["is_overall"]}
        assert {r["dataset"]: r["good_records"] for r in rows if r["run_number"] == number} == want


def test_drafts_get_the_type_of_their_column(spark):
    catalog = spark.createDataFrame([("t", "x", "integer"), ("t", "y", "string")], "dataset string, column_name string, column_type string")
    drafts = spark.createDataFrame([(1, "t", "x", "wrong"), (2, "t", "X", None), (3, None, "x", "a"), (4, "t ", "y", "a"), (5, "t", "y", "a")], "request_id int, dataset string, column_name string, column_type string")
    found = {r["request_id"]: r["column_type"] for r in ruleset.fill_types(drafts, catalog).collect()}
    assert found == {1: "integer", 2: "", 3: "", 4: "", 5: "string"}
