"""Command line for validation jobs, run with ``spark-submit`` or ``python -m rowguard.cli``.

    spark-submit --py-files rowguard.zip rowguard/cli.py run-dataset --name bond --source /data/bond_trades.parquet \\
        --rules /data/validation_rules.parquet --store /results
    python -m rowguard.cli run-all --tables /data --store /results [--resume] [--landing /landed-csv]

    python -m rowguard.cli start-rules --rules-table /rules --rules /data/validation_rules.parquet
    python -m rowguard.cli add-rule --rules-table /rules --dataset bond --column yield_rate --operator "<=" --value 25 --source /data/bond_trades.parquet
    python -m rowguard.cli delete-rule --rules-table /rules --id 7
    python -m rowguard.cli list-rules --rules-table /rules

``run-dataset`` validates one dataset and replaces its stored sides; ``run-all``
validates every registered dataset of a table folder in registry order and
prints the quality summary. The exit status is 1, and nothing is written, when a
rule cannot be compiled or the source cannot be read.

The rule commands edit a stored rules table. Runs that are given it with ``--rules-table`` apply what is in force when they start. A rule that
no run could compile is refused.
"""

from __future__ import annotations

import argparse
import datetime
import sys
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rowguard.functions.rules import Rule, RuleError, compile_check, type_label
from rowguard.plans.jobs import run_all, run_dataset
from rowguard.sinks.request_log import REQUEST_SCHEMA
from rowguard.sinks.rules_table import RulesTable
from rowguard.sinks.store import ResultStore
from rowguard.sources.csv import read_inferred
from rowguard.sources.tables import registry, table


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rowguard")
    sub = p.add_subparsers(dest="command", required=True)
    one = sub.add_parser("run-dataset", help="validate one dataset and store both sides")
    one.add_argument("--name", required=True, help="dataset name, used for rule lookup and storage")
    one.add_argument("--source", required=True, help="source data path")
    one.add_argument("--format", default="parquet", help="source format (parquet, csv, ...)")
    source = one.add_mutually_exclusive_group(required=True)
    source.add_argument("--rules", help="rules as a plain Parquet table")
    source.add_argument("--rules-table", help="folder of the edited rules table")
    one.add_argument("--store", required=True, help="result store folder")
    many = sub.add_parser("run-all", help="validate every registered dataset of a table folder")
    many.add_argument("--tables", required=True, help="folder with <table>.parquet files")
    many.add_argument("--store", required=True, help="result store folder")
    many.add_argument("--resume", action="store_true", help="rerun only missing or stale datasets")
    many.add_argument("--rules-table", help="folder of the edited rules table, instead of the folder's validation_rules")
    many.add_argument("--landing", help="read each dataset from its folder of CSV files in here")
    start = sub.add_parser("start-rules", help="begin an edited rules table with existing rules and their ids")
    start.add_argument("--rules", required=True, help="rules as a plain Parquet table")
    add = sub.add_parser("add-rule", help="add a rule; later runs apply it")
    for name in ("dataset", "column", "operator"):
        add.add_argument(f"--{name}", required=True)
    add.add_argument("--value", help="the constant; a rule without one rejects every row")
    add.add_argument("--source", required=True, help="Parquet table of the dataset, which tells the column's type")
    delete = sub.add_parser("delete-rule", help="delete a rule; later runs leave it out")
    delete.add_argument("--id", type=int, required=True)
    for command in (start, add, delete, sub.add_parser("list-rules", help="show the rules in force")):
        command.add_argument("--rules-table", required=True, help="folder of the edited rules table")
    return p


def edit_rules(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry out one rule command, then show the rules in force."""
    rules = RulesTable(spark, args.rules_table)
    edit = {"request_id": uuid.uuid4().int >> 65, "requested_at": datetime.datetime.now(datetime.UTC)}
    if args.command == "start-rules":
        rules.start(spark.read.parquet(args.rules))
    elif args.command == "add-rule":
        types = {field.name: field.dataType for field in spark.read.parquet(args.source).schema}
        if args.column not in types:
            raise RuleError(f"{args.source} has no column {args.column}")
        rule = Rule(0, args.dataset, args.column, type_label(types[args.column]), args.operator, args.value)
        compile_check(rule, types[args.column])
        fields = {k: v for k, v in vars(rule).items() if k != "id"}
        rules.commit(spark.createDataFrame([{**edit, "action": "add", **fields}], REQUEST_SCHEMA))
    elif args.command == "delete-rule":
        rules.commit(spark.createDataFrame([{**edit, "action": "delete", "rule_id": args.id}], REQUEST_SCHEMA))
    rules.rules().orderBy("id").show(1_000_000, truncate=False)


def rules_in_force(spark: SparkSession, args: argparse.Namespace, plain: str) -> DataFrame:
    return RulesTable(spark, args.rules_table).rules() if args.rules_table else spark.read.parquet(plain)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"rowguard {args.command}").getOrCreate()
    try:
        if args.command.endswith(("-rule", "-rules")):
            edit_rules(spark, args)
        elif args.command == "run-dataset":
            reader = spark.read.format(args.format)
            if args.format == "csv":
                reader = reader.option("header", "true").option("inferSchema", "true")
            source = reader.load(args.source)
            rules = rules_in_force(spark, args, args.rules)
            report = run_dataset(args.name, source, rules, ResultStore(spark, args.store)).report
            print(f"{report.dataset}: {report.total_rows} rows, {report.good_rows} good, {report.bad_rows} bad")
        else:
            summary = run_all(
                spark,
                registry(spark, args.tables),
                lambda name: read_inferred(spark, f"{args.landing}/{name}") if args.landing else table(spark, args.tables, name),
                rules_in_force(spark, args, f"{args.tables}/validation_rules.parquet"),
                ResultStore(spark, args.store),
                only_stale=args.resume,
            )
            summary.show(truncate=False)
    except (RuleError, AnalysisException) as e:
        print(f"rowguard: {e}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
