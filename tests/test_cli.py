"""Rules edited from the command line take effect at the next run."""

from rowguard.cli import main
from rowguard.functions.rules import RULE_SCHEMA
from rowguard.sinks.rules_table import RulesTable
from rowguard.sinks.store import ResultStore


def test_edited_rules_reach_the_next_run(spark, tmp_path):
    tables, landing, rules, store = (str(tmp_path / name) for name in ("tables", "landing", "rules", "store"))
    rows = spark.createDataFrame([(1, "a,b"), (5, 'say "x"\nagain'), (9, None)], "x int, note string")
    rows.write.parquet(f"{tables}/t_rows.parquet")
    rows.write.option("header", True).option("escape", '"').csv(f"{landing}/t_rows")
    spark.createDataFrame([(1, "t", "t_rows")], "position int, dataset string, source_table string").write.parquet(f"{tables}/quality_datasets.parquet")
    spark.createDataFrame([(4, "t", "x", "integer", ">", "1")], RULE_SCHEMA).write.parquet(f"{tables}/validation_rules.parquet")

    def edit(command, *options):
        return main([command, "--rules-table", rules, *options])

    def good_rows(*options):
        assert main(["run-all", "--tables", tables, "--store", store, "--rules-table", rules, *options]) == 0
        return ResultStore(spark, store).latest("t")["good_rows"]

    def add(column, operator, value):
        source = f"{tables}/t_rows.parquet"
        return edit("add-rule", "--dataset", "t", "--column", column, "--operator", operator, "--value", value, "--source", source)

    assert edit("start-rules", "--rules", f"{tables}/validation_rules.parquet") == 0
    assert good_rows() == 2
    assert add("x", "<", "9") == 0
    assert good_rows() == good_rows("--landing", landing) == 1
    assert add("x", "<>", "9") == add("y", ">", "9") == add("x", ">", "nine") == 1
    assert edit("delete-rule", "--id", "4") == 0
    assert good_rows() == 2
    assert edit("list-rules") == 0
    assert [tuple(r)[:5] for r in RulesTable(spark, rules).rules().collect()] == [(5, "t", "x", "integer", "<")]
