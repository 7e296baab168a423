"""Jobs that store validation results and read them back.

Each query here writes under a fresh folder of the session's shared checkpoint
folder (or under a folder the caller names), so runs never collide and nothing
written by someone else is touched.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.operators import ruleset
from rowguard.operators.validate import resolve, validate
from rowguard.plans.jobs import report_frame, run_all, run_dataset, stored_quality
from rowguard.plans import trade_sql
from rowguard.plans.tables import TRADE_DATASETS, loader, trade
from rowguard.session import run_dir
from rowguard.sinks.keyed import KeyedTable
from rowguard.sinks.rules_table import RulesTable
from rowguard.sinks.store import ResultStore
from rowguard.sources.csv import read_inferred
from rowguard.sources.tables import registry, rules_by_dataset, rules_for, rules_frame, table

log = logging.getLogger(__name__)


def _store(spark: SparkSession, store_root: str | None, **kw) -> ResultStore:
    return ResultStore(spark, store_root or run_dir(spark, "results"), **kw)


def validate_dataset(spark: SparkSession, root: str, name: str, store_root: str | None = None, **kw) -> DataFrame:
    """Validate one trade dataset, replace its stored sides and report its counts."""
    store = _store(spark, store_root, **kw)
    run = run_dataset(name, trade(spark, root, name), rules_frame(spark, root), store)
    return report_frame(spark, [run.report])


def validate_equity(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Validate all equity trades, store good rows and bad rows with reasons, report counts."""
    return validate_dataset(spark, root, "equity", store_root)


def validate_bond(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Validate all bond trades, store both sides, report counts."""
    return validate_dataset(spark, root, "bond", store_root)


def validate_commodity(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Validate all commodity trades (quantity arrives as text), store both sides, report counts."""
    return validate_dataset(spark, root, "commodity", store_root)


def run_named_dataset(
    spark: SparkSession, root: str, name: str = "bond", source_table: str = "bond_trades", store_root: str | None = None
) -> DataFrame:
    """Validate and store any one dataset given its name and source table.

    A missing source or a broken rule raises before anything is written.
    """
    source = table(spark, root, source_table)
    store = _store(spark, store_root)
    run = run_dataset(name, source, rules_frame(spark, root), store)
    return report_frame(spark, [run.report])


def validate_all_datasets(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Validate every registered dataset with a source, in registry order, then summarize the store."""
    store = _store(spark, store_root)
    return run_all(spark, registry(spark, root), loader(spark, root), rules_frame(spark, root), store)


def validate_all_from_csv(spark: SparkSession, root: str, landing: str, store_root: str | None = None) -> DataFrame:
    """As ``validate_all_datasets``, with each dataset read from its folder of landed CSV files, ``<landing>/<source_table>``.

    ``root`` holds the registry and the rules. Column types come from all rows of a folder.
    """
    store = _store(spark, store_root)
    return run_all(spark, registry(spark, root), lambda name: read_inferred(spark, f"{landing}/{name}"), rules_frame(spark, root), store)


RERUN_SCHEMA = (
    "run_number int, edit_day date, dataset string, applied_rules int, total_records bigint, good_records bigint, "
    "bad_records bigint, quality_score double"
)


def rerun_after_rule_edits(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """All datasets validated under the rules as they are, then again after each UTC day of rule edits.

    The rules live in a stored table. Each day's requests are committed to it, and the next run loads what is in force, so
    every edit takes effect at the next run. Each run replaces the results of the one before.
    """
    work = work or run_dir(spark, "rule-edits")
    rules, store, datasets = RulesTable(spark, f"{work}/rules"), ResultStore(spark, f"{work}/results"), registry(spark, root)
    rules.start(rules_frame(spark, root))
    requests = table(spark, root, "rule_requests")
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / 86_400_000_000).cast("int"))
    days = [r["day"] for r in requests.select(day.alias("day")).distinct().orderBy("day").collect()]
    load, rows = loader(spark, root), []
    for number, edit_day in enumerate([None, *days]):
        if edit_day is not None:
            rules.commit(requests.where(day == F.lit(edit_day)))
        in_force = rules.rules()
        run_all(spark, datasets, load, in_force, store)
        by_name = rules_by_dataset(in_force, [d.name for d in datasets])
        applied = {d.name: len(resolve(load(d.source_table).schema, by_name[d.name])[0]) if d.source_table else 0 for d in datasets}
        for r in stored_quality(spark, datasets, store).collect():  # one row for each dataset
            counts = (r["total_records"], r["good_records"], r["bad_records"], r["quality_score"])
            rows.append((number, edit_day, r["dataset"], applied[r["dataset"]], *counts))
    return spark.createDataFrame(rows, RERUN_SCHEMA)


def resume_all_datasets(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """Finish an interrupted run of all datasets in the store at ``store_root``.

    A dataset is rerun when its stored results are missing or were made from
    other inputs or rules; a side written by a run that never committed was never
    visible, so it needs no cleanup. Afterwards the store equals a clean run.
    """
    store = ResultStore(spark, store_root)
    return run_all(
        spark, registry(spark, root), loader(spark, root), rules_frame(spark, root), store, only_stale=True
    )


def scan_stored_results(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Stored row counts per registered dataset and side; a dataset never stored counts 0.

    The store is first filled by validating commodity alone, so the other datasets
    show how never-run datasets read.
    """
    store = _store(spark, store_root)
    run_dataset("commodity", trade(spark, root, "commodity"), rules_frame(spark, root), store)
    names = [d.name for d in registry(spark, root)]
    return store.side_counts(names)


def sink_replace_results(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store commodity under its rules, then under no rules: the bad side ends empty.

    Reports rows written by the second run and rows read back per side.
    """
    store = _store(spark, store_root)
    df = trade(spark, root, "commodity")
    store.write("commodity", validate(df, rules_for(rules_frame(spark, root), "commodity")))
    second = store.write("commodity", validate(df, []))
    stored = {r["side"]: r["row_count"] for r in store.side_counts(["commodity"]).collect()}
    rows = [("good", second.good_rows, stored["good"]), ("bad", second.bad_rows, stored["bad"])]
    return spark.createDataFrame(rows, "side string, rows_written bigint, rows_stored bigint")


HISTORY_SCHEMA = (
    "run_number int, dataset string, is_overall boolean, total_records bigint, "
    "good_records bigint, bad_records bigint, quality_score double"
)


def append_history(summary: DataFrame, history_path: str, run_number: int) -> None:
    """Append a summary to the history, tagged with ``run_number``.

    The history is partitioned by run number and written with dynamic partition
    overwrite, so a rerun of one run replaces only that run's rows.
    """
    (
        summary.withColumn("run_number", F.lit(run_number).cast("int"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_number")
        .parquet(history_path)
    )


def quality_history_append(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Two validation runs, before and after the pending rule edits, appended to one history."""
    work = work or run_dir(spark, "history")
    datasets = registry(spark, root)
    rules = rules_frame(spark, root)
    new_rules = ruleset.apply_requests(rules, table(spark, root, "rule_requests"))
    history = f"{work}/history"
    for run_number, rule_frame in ((1, rules), (2, new_rules)):
        store = ResultStore(spark, f"{work}/results-{run_number}")
        summary = run_all(spark, datasets, loader(spark, root), rule_frame, store)
        append_history(summary, history, run_number)
    h = spark.read.schema(HISTORY_SCHEMA).parquet(history)
    return h.select(*[c.split()[0] for c in HISTORY_SCHEMA.split(", ")]).orderBy(
        "run_number", "is_overall"
    )


def incremental_run(
    spark: SparkSession, name: str, source: DataFrame, rules: DataFrame, store: ResultStore
) -> tuple[int, int]:
    """Validate only rows of landing files not processed before, appending their results.

    Processed file names are stored next to each committed batch, so a run that
    fails before its commit leaves neither rows nor file marks behind. Returns
    the good and bad rows appended (0, 0 when there is nothing new).
    """
    done = store.read(name, "files")
    new_rows = source if done is None else source.join(done.select("source_file").distinct(), "source_file", "left_anti")
    new_rows = new_rows.select(*source.columns)
    v = validate(new_rows, rules_for(rules, name))
    files = new_rows.select("source_file").distinct()
    if files.limit(1).count() == 0:
        log.info("%s: no new landing files", name)
        return 0, 0
    report = store.write(name, v, kind="append", extra={"files": files})
    return report.good_rows, report.bad_rows


def incremental_validate_new_files(spark: SparkSession, root: str, store_root: str | None = None, runs: int = 2) -> DataFrame:
    """Repeated incremental runs over the trade tables; later runs find no new files."""
    store = _store(spark, store_root)
    rules = rules_frame(spark, root)
    for _ in range(runs):
        for name, _, _ in TRADE_DATASETS:
            incremental_run(spark, name, trade(spark, root, name), rules, store)
    counts = store.side_counts([n for n, _, _ in TRADE_DATASETS])
    return counts.groupBy("dataset").agg(
        F.sum(F.when(F.col("side") == "good", F.col("row_count")).otherwise(0)).cast("bigint").alias("good_records"),
        F.sum(F.when(F.col("side") == "bad", F.col("row_count")).otherwise(0)).cast("bigint").alias("bad_records"),
        F.sum("row_count").cast("bigint").alias("total_records"),
    )


def results_partitioned_by_date(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Bad equity rows stored partitioned by trade day, rewritten, and counted back per day.

    Every write replaces all partitions (static overwrite), so a day without bad
    rows any more disappears; null dates get their own partition.
    """
    path = f"{work or run_dir(spark, 'bad-by-day')}/equity_bad"
    bad = validate(trade(spark, root, "equity"), rules_for(rules_frame(spark, root), "equity")).bad
    for _ in range(2):
        bad.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("trade_date").parquet(path)
    back = spark.read.parquet(path)
    return back.groupBy(F.col("trade_date").cast("date").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("bad_rows")
    )


def export_bad_rows_json(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Bad commodity rows exported as JSON documents with null fields written, then read back.

    Each document is parsed as a map of fields; the result counts its keys and
    the keys whose value is JSON null.
    """
    store = _store(spark, store_root, fmt="json")
    df = trade(spark, root, "commodity")
    report = store.write("commodity", validate(df, rules_for(rules_frame(spark, root), "commodity")))
    text = spark.read.text(store.side_path("commodity", "bad", report.batch_id))
    doc = F.from_json("value", "map<string,string>")
    return text.select(doc.alias("d")).select(
        F.col("d")["contract_id"].alias("contract_id"),
        F.size(F.map_keys("d")).cast("int").alias("fields"),
        F.size(F.filter(F.map_values("d"), lambda x: x.isNull())).cast("int").alias("null_fields"),
    )


def typed_results_store(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Equity results stored with their original types; the bad side's stored schema, column by column."""
    store = _store(spark, store_root, stringify=False)
    run_dataset("equity", trade(spark, root, "equity"), rules_frame(spark, root), store)
    bad = store.read("equity", "bad")
    rows = [(f.name, f.dataType.simpleString()) for f in bad.schema.fields]
    return spark.createDataFrame(rows, "column_name string, stored_type string")



# Hand-written DuckDB SQL for the stored-result jobs above, written by hand for testing.
def _run_counts(dataset: str) -> str:
    return (
        f"SELECT dataset, total_records, good_records, bad_records FROM ({trade_sql.counts(dataset)})"
    )


EQUITY_RUN_COUNTS_SQL = _run_counts("equity")
BOND_RUN_COUNTS_SQL = _run_counts("bond")
COMMODITY_RUN_COUNTS_SQL = _run_counts("commodity")
STORED_SIDE_COUNTS_SQL = (
    "SELECT q.dataset, s.side, CAST(CASE WHEN q.dataset = 'commodity' THEN "
    "CASE s.side WHEN 'good' THEN c.good_records ELSE c.bad_records END ELSE 0 END AS BIGINT) AS row_count "
    "FROM quality_datasets q CROSS JOIN (VALUES ('good'), ('bad')) s(side) "
    f"CROSS JOIN ({trade_sql.counts('commodity')}) c"
)
REPLACED_SIDES_SQL = (
    "SELECT 'good' AS side, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_stored "
    "FROM commodity_trades UNION ALL SELECT 'bad', CAST(0 AS BIGINT), CAST(0 AS BIGINT)"
)
INCREMENTAL_COUNTS_SQL = trade_sql.TRADE_COUNTS
EQUITY_BAD_ROWS_BY_DAY_SQL = (
    "SELECT trade_date, CAST(count(*) AS BIGINT) AS bad_rows FROM equity_trades "
    f"WHERE NOT {trade_sql.verdict('equity')} GROUP BY trade_date"
)


def latest_trade_version(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert equity rows into a current-trades table, one landing month at a time.

    Each month's rows are merged into the stored table, which rewrites only the buckets of ids that change;
    the first month is merged a second time at the end, which changes nothing.
    """
    eq = trade(spark, root, "equity")
    month = F.date_trunc("month", F.col("received_at"))
    counts = eq.groupBy(month.alias("m")).agg(F.count("*").alias("rows")).orderBy("m").collect()
    months = [r["m"] for r in counts]
    # A small table would be slow in as many files as a large one needs.
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(16, sum(r["rows"] for r in counts) // 100_000))
    current = KeyedTable(spark, target or run_dir(spark, "current-trades"), eq.schema, "trade_id", "received_at", buckets)
    for m in months + months[:1]:
        current.merge(eq.where(month == F.lit(m)))
    return current.read()
BAD_COMMODITY_JSON_FIELDS_SQL = (
    "SELECT CAST(contract_id AS VARCHAR) AS contract_id, 8 AS fields, CAST("
    + " + ".join(
        f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END"
        for c in ("contract_id", "product_code", "expiry_date", "quantity", "price", "received_at", "source_file")
    )
    + f" AS INTEGER) AS null_fields FROM commodity_trades WHERE NOT {trade_sql.verdict('commodity')}"
)
TYPED_BAD_SIDE_SCHEMA_SQL = (
    "SELECT column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END "
    "AS stored_type FROM information_schema.columns WHERE table_name = 'equity_trades' "
    "UNION ALL SELECT 'failure_reasons', 'array<string>'"
)
QUALITY_HISTORY_SQL = " UNION ALL ".join(
    f"SELECT CAST({n} AS INTEGER) AS run_number, * FROM ({trade_sql.summary_with(verdicts)})"
    for n, verdicts in (
        (1, {d: trade_sql.verdict(d) for d in ("equity", "bond", "commodity")}),
        (2, {d: trade_sql.verdict_after_requests(d) for d in ("equity", "bond", "commodity")}),
    )
)
LATEST_TRADES_SQL = (
    f"SELECT DISTINCT ON (trade_id) {trade_sql.COLUMNS['equity']} FROM equity_trades ORDER BY trade_id, received_at DESC"
)
