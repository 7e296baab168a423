"""Validation of the trade datasets under their stored rules: verdicts, sides, reasons and counts.

Every query here reads a whole trade table and the rules table; the rules are
compiled once on the Spark driver and the rows are checked in a single map-only
stage. Aggregations are partial-then-final, so no data row crosses a shuffle.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.functions.rules import col
from rowguard.operators import quality
from rowguard.operators.records import preview, stringify
from rowguard.operators.validate import REASONS, Validation, validate
from rowguard.plans import trade_sql
from rowguard.plans.profiles import dealt_by_content
from rowguard.plans.tables import dataset_validation, trade, trade_validations
from rowguard.sources.tables import rules_for, rules_frame


def validate_all_rules(spark: SparkSession, root: str) -> DataFrame:
    """One never-null verdict per equity row: true only if every applicable equity rule holds."""
    v = dataset_validation(spark, root, "equity")
    return v.source.select("trade_id", v.verdict.alias("verdict"))


def validate_good_rows(spark: SparkSession, root: str) -> DataFrame:
    """Equity rows that pass every applicable rule, columns and values unchanged."""
    return dataset_validation(spark, root, "equity").good


def validate_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Equity rows that break a rule, each with one reason slot per applied rule in id order."""
    return dataset_validation(spark, root, "equity").bad


def validate_null_is_bad(spark: SparkSession, root: str) -> DataFrame:
    """For each column an equity rule checks: rows with a null there, and how many of them are bad."""
    v = dataset_validation(spark, root, "equity")
    checked = list(dict.fromkeys(r.column_name for r in v.applied))
    verdict = v.verdict
    aggs = []
    for c in checked:
        aggs += [
            F.count_if(col(c).isNull()).alias(f"n{len(aggs)}"),
            F.count_if(col(c).isNull() & ~verdict).alias(f"n{len(aggs) + 1}"),
        ]
    wide = v.source.agg(*aggs)
    stack = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{2 * i}").alias("null_rows"), F.col(f"n{2 * i + 1}").alias("null_rows_bad"))
                for i, c in enumerate(checked)
            ]
        )
    )
    return wide.select(stack)


TIMED_SCHEMA = (
    "total_records bigint, good_records bigint, bad_records bigint, failed_slots bigint, seconds_per_million double, "
    "limit_seconds double, within_limit boolean"
)


def rule_set_stats(df: DataFrame, rules) -> DataFrame:
    """One row for a validation under many rules: counts, reason slots and the most rules one bad row fails.

    A single aggregation over the input: verdicts, slot counts and failed counts
    are computed per row and reduced together.
    """
    v = validate(df, rules)
    per_row = v.source.select(v.verdict.alias("_ok"), F.size(v.reason_slots()).alias("_slots"), v.failed_rules().alias("_failed"))
    bad = ~F.col("_ok")
    return per_row.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("_ok")).alias("good_records"),
        F.count_if(bad).alias("bad_records"),
        F.coalesce(F.max(F.when(bad, F.col("_slots"))), F.lit(len(v.applied))).cast("int").alias("slots"),
        F.coalesce(F.max(F.when(bad, F.col("_failed"))), F.lit(0)).cast("int").alias("max_failed"),
    )


def timed_validation(df: DataFrame, rules, limit_seconds: float) -> DataFrame:
    """One row for a validation with all reasons of every bad row: counts, failed slots, and its time against a limit.

    ``limit_seconds`` is the time allowed for each million rows. An empty table takes no time to speak of and has null there.
    """
    began = time.monotonic()
    v = validate(df, rules)
    per_row = v.source.select(v.verdict.alias("_ok"), F.size(v.reason_slots()).alias("_slots"), v.failed_rules().alias("_failed"))
    counts = per_row.agg(
        F.count(F.lit(1)).alias("total"), F.count_if("_ok").alias("good"), F.coalesce(F.sum(F.when(~F.col("_ok"), F.col("_failed"))), F.lit(0)).alias("failed"),
        F.max(F.when(~F.col("_ok"), F.col("_slots"))).alias("slots"),  # so that the reasons are made, not only counted
    ).first()
    seconds = (time.monotonic() - began) / counts["total"] * 1e6 if counts["total"] else None
    row = (counts["total"], counts["good"], counts["total"] - counts["good"], counts["failed"], seconds, float(limit_seconds), seconds is None or seconds <= limit_seconds)
    return df.sparkSession.createDataFrame([row], TIMED_SCHEMA)


def validate_failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Bad equity rows tallied by how many rules each fails, with the slot count."""
    bad = dataset_validation(spark, root, "equity").bad
    failed = F.size(F.filter(F.col(REASONS), lambda x: x.isNotNull()))
    return (
        bad.select(failed.alias("failed_rules"), F.size(REASONS).alias("slots"))
        .groupBy("failed_rules", "slots")
        .agg(F.count(F.lit(1)).alias("bad_rows"))
        .select("failed_rules", "bad_rows", "slots")
        .orderBy("failed_rules")
    )


def validate_skip_unknown_column(spark: SparkSession, root: str) -> DataFrame:
    """Bond rules: whether each applies, its reason slot, and how many bad rows fill that slot."""
    df = trade(spark, root, "bond")
    rules = rules_for(rules_frame(spark, root), "bond")
    v = validate(df, rules)
    slot_of = {r.id: i + 1 for i, r in enumerate(v.applied)}
    bad = v.bad
    counts = bad.agg(
        *[F.count_if(F.col(REASONS)[i].isNotNull()).alias(f"s{i}") for i in range(len(v.applied))]
    ) if v.applied else None
    filled = counts.first().asDict() if counts is not None else {}
    rows = []
    for r in sorted(rules, key=lambda r: r.id):
        s = slot_of.get(r.id)
        rows.append((r.id, s is not None, s, filled.get(f"s{s - 1}") if s else None))
    return spark.createDataFrame(rows, "id int, applied boolean, slot int, failed_rows bigint")


def validate_no_rules(spark: SparkSession, root: str) -> DataFrame:
    """Commodity rows under a dataset name with no rules, and under two rules on missing columns.

    Either way every row is good and the empty bad side keeps a typed reasons column.
    """
    df = trade(spark, root, "commodity")
    rules = rules_frame(spark, root)
    only_skipped = [r for r in rules_for(rules, "commodity") if r.id in (21, 22)]
    frames = []
    for case, rule_list in (("no_rules", rules_for(rules, "metals")), ("only_skipped", only_skipped)):
        v = validate(df, rule_list)
        bad_type = v.bad.schema[REASONS].dataType.simpleString() if REASONS in v.bad.columns else None
        frames.append(
            v.counts().select(
                F.lit(case).alias("case_name"),
                "total_records",
                "good_records",
                "bad_records",
                F.lit(bad_type == "array<string>").alias("bad_has_reasons_column"),
            )
        )
    return frames[0].unionByName(frames[1])


def count_good_bad(spark: SparkSession, root: str) -> DataFrame:
    """Good, bad and total rows of each trade dataset's validation, one aggregation per table."""
    frames = [quality.validation_counts(name, v) for name, v in trade_validations(spark, root).items()]
    return quality.union_all(frames).select("dataset", "good_records", "bad_records", "total_records")


def reconciled(v: Validation) -> DataFrame:
    """How often each distinct row occurs in the input and on either side of a validation."""
    cols = [col(c) for c in v.source.columns]
    sides = [df.select(*cols, F.lit(side).cast("byte").alias("_side")) for side, df in enumerate((v.source, v.good, v.bad))]
    rows = dealt_by_content(sides[0].unionByName(sides[1]).unionByName(sides[2]), v.source.columns, 2 * v.source.count())
    return rows.groupBy(*cols).agg(*(F.count_if(F.col("_side") == side).alias(n) for side, n in enumerate(("n_in", "n_good", "n_bad"))))


def partition_check(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile each validation: good plus bad rows equal the input as a multiset.

    Rows of the input and of both sides are dealt out by content and counted per distinct
    row (nulls and NaN group as equal): each must occur as often in the sides as in the
    input. The sides are computed by the same compiled plan the jobs store.
    """
    frames = []
    for name, v in trade_validations(spark, root).items():
        frames.append(
            reconciled(v).agg(
                F.lit(name).alias("dataset"),
                F.sum("n_in").cast("bigint").alias("input_rows"),
                F.sum("n_good").cast("bigint").alias("good_rows"),
                F.sum("n_bad").cast("bigint").alias("bad_rows"),
                (F.count_if(F.col("n_in") != F.col("n_good") + F.col("n_bad")) == 0).alias("partition_ok"),
            )
        )
    return quality.union_all(frames)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """First 20 bond rows of the input, good and bad sides, in a repeatable order, untruncated."""
    v = dataset_validation(spark, root, "bond")
    order = ["trade_id", "received_at"]
    cols = [c for c in v.source.columns]
    sides = [
        ("input", v.source.withColumn(REASONS, F.lit(None).cast("array<string>"))),
        ("good", v.good.withColumn(REASONS, F.lit(None).cast("array<string>"))),
        ("bad", v.bad),
    ]
    frames = []
    for side, df in sides:
        p = preview(df.select(*cols, REASONS), order + [c for c in cols if c not in order], 20)
        frames.append(p.select(F.lit(side).alias("side"), "position", *cols, REASONS))
    return quality.union_all(frames)


def stringify_records(spark: SparkSession, root: str) -> DataFrame:
    """Bad equity rows in stored text form: cells as text, nulls kept, passed slots as 'None'."""
    return stringify(dataset_validation(spark, root, "equity").bad)



# Hand-written DuckDB SQL for the queries above, written by hand for testing.
EQUITY_VERDICTS_SQL = f"SELECT trade_id, {trade_sql.verdict('equity')} AS verdict FROM equity_trades"
EQUITY_GOOD_ROWS_SQL = f"SELECT {trade_sql.COLUMNS['equity']} FROM equity_trades WHERE {trade_sql.verdict('equity')}"
EQUITY_BAD_ROWS_SQL = (
    f"SELECT {trade_sql.COLUMNS['equity']}, {trade_sql.reasons('equity')} AS failure_reasons "
    f"FROM equity_trades WHERE NOT {trade_sql.verdict('equity')}"
)
EQUITY_NULLS_IN_CHECKED_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL AND NOT {trade_sql.verdict('equity')}) AS BIGINT) AS null_rows_bad "
    "FROM equity_trades"
    for c in ("quantity", "price", "trade_date", "instrument")
)
EQUITY_FAILED_RULE_TALLY_SQL = (
    "SELECT CAST(len(list_filter(r, lambda x: x IS NOT NULL)) AS INTEGER) AS failed_rules, "
    "CAST(count(*) AS BIGINT) AS bad_rows, CAST(len(r) AS INTEGER) AS slots "
    f"FROM (SELECT {trade_sql.reasons('equity')} AS r FROM equity_trades WHERE NOT {trade_sql.verdict('equity')}) "
    "GROUP BY 1, 3"
)
TRADE_GOOD_BAD_COUNTS_SQL = " UNION ALL ".join(trade_sql.counts(d) for d in ("equity", "bond", "commodity"))
BOND_RULE_SLOTS_SQL = (
    " UNION ALL ".join(
        f"SELECT {i} AS id, true AS applied, {k + 1} AS slot, "
        f"CAST(count(*) FILTER (WHERE NOT coalesce({c}, false)) AS BIGINT) AS failed_rows "
        f"FROM bond_trades WHERE NOT {trade_sql.verdict('bond')}"
        for k, (i, _, c) in enumerate(trade_sql.BOND_CHECKS)
    )
    + " UNION ALL SELECT 15, false, NULL, NULL UNION ALL SELECT 16, false, NULL, NULL"
)
NO_RULES_CASES_SQL = (
    "SELECT 'no_rules' AS case_name, CAST(count(*) AS BIGINT) AS total_records, CAST(count(*) AS BIGINT) AS good_records, "
    "CAST(0 AS BIGINT) AS bad_records, true AS bad_has_reasons_column FROM commodity_trades UNION ALL "
    "SELECT 'only_skipped', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT), CAST(0 AS BIGINT), true FROM commodity_trades"
)
PARTITION_RECONCILIATION_SQL = " UNION ALL ".join(
    f"SELECT dataset, total_records AS input_rows, good_records AS good_rows, bad_records AS bad_rows, "
    f"true AS partition_ok FROM ({trade_sql.counts(d)})"
    for d in ("equity", "bond", "commodity")
)
_BOND_ORDER = "trade_id, received_at, isin, maturity_date, face_value, yield_rate, source_file"
_BOND_ORDER_SPEC = ", ".join(f"{c} ASC NULLS FIRST" for c in _BOND_ORDER.split(", "))
BOND_PREVIEW_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{side}' AS side, CAST(row_number() OVER (ORDER BY {_BOND_ORDER_SPEC}{extra_order}) AS INTEGER) AS position, "
    f"trade_id, isin, maturity_date, face_value, yield_rate, received_at, source_file, {reasons} AS failure_reasons "
    f"FROM (SELECT {trade_sql.COLUMNS['bond']}, {trade_sql.verdict('bond')} AS ok, {trade_sql.reasons('bond')} AS r FROM bond_trades) "
    f"WHERE {cond}) WHERE position <= 20"
    for side, cond, reasons, extra_order in (
        ("input", "true", "CAST(NULL AS VARCHAR[])", ""),
        ("good", "ok", "CAST(NULL AS VARCHAR[])", ""),
        ("bad", "NOT ok", "r", ", r ASC NULLS FIRST"),
    )
)
_TEXT_TS = (
    "strftime(timezone('UTC', received_at), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(received_at) % 1000000 = 0 "
    "THEN '' ELSE printf('.%06d', microsecond(received_at) % 1000000) END"
)
_TEXT_PRICE = (
    "CASE WHEN price IS NULL THEN NULL WHEN isnan(price) THEN 'nan' WHEN price = 'inf'::DOUBLE THEN 'inf' "
    "WHEN price = '-inf'::DOUBLE THEN '-inf' ELSE CAST(price AS VARCHAR) END"
)
EQUITY_BAD_ROWS_AS_TEXT_SQL = (
    f"SELECT CAST(trade_id AS VARCHAR) AS trade_id, instrument, CAST(quantity AS VARCHAR) AS quantity, {_TEXT_PRICE} AS price, "
    f"CAST(trade_date AS VARCHAR) AS trade_date, {_TEXT_TS} AS received_at, source_file, "
    f"list_transform({trade_sql.reasons('equity')}, lambda x: coalesce(x, 'None')) AS failure_reasons "
    f"FROM equity_trades WHERE NOT {trade_sql.verdict('equity')}"
)
