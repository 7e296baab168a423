"""Quality reports: scores per dataset, overall, per day, per instrument and per landing file.

Scores are the share of good rows in percent, rounded to 2 decimals by the exact
value of the double (ties to even), and 0.0 for a group without rows. Every
grouping is a hash aggregation with map-side partial counts, so a hot key (one
ticker holds a tenth of the equity rows) costs one counter per task, never a
skewed shuffle. Where a window is needed it runs over a bounded set: days of
the trading period, or distinct score values.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowguard.functions.text import session_time_zone
from rowguard.operators import quality
from rowguard.plans.jobs import run_all
from rowguard.plans import trade_sql
from rowguard.plans.tables import dataset_validation, loader, trade_validations
from rowguard.session import run_dir
from rowguard.sinks.store import ResultStore
from rowguard.operators.validate import validate
from rowguard.sources.tables import registry, rules_by_dataset, rules_frame, table

# The trading period the equity reports cover.
PERIOD_START = _dt.date(2026, 7, 1)
PERIOD_END = _dt.date(2026, 9, 30)


def registered_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per registered dataset (zero for one without a source), in registry order."""
    datasets = registry(spark, root)
    rules = rules_frame(spark, root)
    by_name = rules_by_dataset(rules, [d.name for d in datasets if d.source_table is not None])
    frames = []
    for d in datasets:
        if d.source_table is None:
            continue
        v = validate(table(spark, root, d.source_table), by_name[d.name])
        frames.append(quality.validation_counts(d.name, v))
    empty = spark.createDataFrame([], quality.COUNT_SCHEMA)
    counts = quality.union_all(frames, empty)
    return quality.by_dataset(quality.registry_frame(spark, datasets), counts)


def quality_by_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Each registered dataset's good, bad and total rows and score; no dataset is dropped."""
    return registered_counts(spark, root).drop("position")


def quality_overall(spark: SparkSession, root: str) -> DataFrame:
    """One row-weighted score over all registered datasets (not a mean of their scores)."""
    return quality.overall(registered_counts(spark, root))


def validate_and_summarize(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Validate and store every registered dataset, then summarize what is stored."""
    store = ResultStore(spark, store_root or run_dir(spark, "results"))
    summary = run_all(spark, registry(spark, root), loader(spark, root), rules_frame(spark, root), store)
    return summary


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """The quality report from stored results: per registered dataset, then overall."""
    return validate_and_summarize(spark, root)


def equity_flagged(spark: SparkSession, root: str) -> DataFrame:
    return dataset_validation(spark, root, "equity").flagged


def quality_by_trade_date(spark: SparkSession, root: str) -> DataFrame:
    """Equity quality per trade day; null dates form one group."""
    g = quality.grouped_quality(equity_flagged(spark, root), ["trade_date"])
    return g.select("trade_date", "total_records", "good_records", "bad_records", "quality_score")


def quality_moving_average(
    spark: SparkSession, root: str, start: _dt.date = PERIOD_START, end: _dt.date = PERIOD_END, days: int = 7
) -> DataFrame:
    """Trailing ``days``-day, row-weighted equity score for every calendar day of the period.

    Rows are first counted per day inside the period (a partial aggregation), then
    joined to the calendar, whose size is the period's length, and summed over a
    trailing window of rows.
    """
    f = equity_flagged(spark, root).where(F.col("trade_date").between(F.lit(start), F.lit(end)))
    daily = f.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("verdict")).alias("g")
    )
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    j = cal.join(F.broadcast(daily), cal["day"] == daily["trade_date"], "left").select(
        "day", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("g", F.lit(0)).alias("g")
    )
    w = Window.orderBy("day").rowsBetween(-(days - 1), 0)
    out = j.select(
        "day",
        F.col("n").cast("bigint").alias("day_total"),
        F.sum("n").over(w).cast("bigint").alias("window_total"),
        F.sum("g").over(w).cast("bigint").alias("window_good"),
    )
    return out.withColumn("window_score", quality.score(F.col("window_good"), F.col("window_total"))).orderBy("day")


def rank_by_score(groups: DataFrame) -> DataFrame:
    """``score_rank`` = 1 + number of groups with a strictly lower score.

    Scores have at most 10,001 distinct values (0.00 to 100.00), so the rank is
    computed on that bounded table of score counts and joined back by broadcast,
    instead of a window that would pull every group into one task.
    """
    per_score = groups.groupBy("quality_score").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("quality_score").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_score.select(
        "quality_score", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("score_rank")
    )
    return groups.join(F.broadcast(ranks), "quality_score")


def quality_by_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Equity quality per instrument value exactly as stored, ranked from worst to best."""
    g = quality.grouped_quality(equity_flagged(spark, root), ["instrument"])
    return rank_by_score(g).select("instrument", "total_records", "good_records", "quality_score", "score_rank")


def file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and score per dataset and landing file across all trade datasets."""
    frames = [
        v.flagged.select(F.lit(name).alias("dataset"), "source_file", "verdict")
        for name, v in trade_validations(spark, root).items()
    ]
    return quality.grouped_quality(quality.union_all(frames), ["dataset", "source_file"])


def quality_by_source_file(spark: SparkSession, root: str) -> DataFrame:
    """Row quality per landing file, for every trade dataset."""
    return file_quality(spark, root).select(
        "dataset", "source_file", "total_records", "good_records", "bad_records", "quality_score"
    )


def worst_files_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` landing files with the highest share of bad rows.

    ``orderBy().limit(k)`` plans as a per-partition top-k plus a merge of k rows
    per partition, so the ranking never sorts the full file list in one task.
    """
    g = file_quality(spark, root).withColumn(
        "bad_share", F.col("bad_records").cast("double") / F.col("total_records").cast("double")
    )
    order = [F.col("bad_share").desc(), F.col("bad_records").desc(), F.col("dataset").asc(), F.col("source_file").asc()]
    top = g.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("file_rank"),
        "dataset",
        "source_file",
        "total_records",
        "bad_records",
        "bad_share",
    )


def rule_failures_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each applied rule per landing file, to find which feed breaks which rule.

    Each row contributes the ids of its rules that are not true; the count is a
    partial aggregation keyed by (dataset, file, rule), whose size is files times rules.
    """
    frames = []
    for name, v in trade_validations(spark, root).items():
        if not v.checks:
            continue
        ids = F.array(*[F.when(~F.coalesce(c, F.lit(False)), F.lit(r.id).cast("int")) for r, c in zip(v.applied, v.checks)])
        frames.append(
            v.source.select(F.lit(name).alias("dataset"), "source_file", F.explode(ids).alias("rule_id")).where(
                F.col("rule_id").isNotNull()
            )
        )
    return quality.union_all(frames).groupBy("dataset", "source_file", "rule_id").agg(
        F.count(F.lit(1)).alias("failed_rows")
    )


def quality_by_arrival_day(spark: SparkSession, root: str) -> DataFrame:
    """Quality per dataset and UTC calendar day of arrival, to watch each feed over time."""
    tz = session_time_zone(spark)
    frames = []
    for name, v in trade_validations(spark, root).items():
        f = v.flagged
        frames.append(
            f.select(
                F.lit(name).alias("dataset"), F.to_date(F.to_utc_timestamp("received_at", tz)).alias("arrival_day"), "verdict"
            )
        )
    return quality.grouped_quality(quality.union_all(frames), ["dataset", "arrival_day"])


# Hand-written DuckDB SQL for the reports above, written by hand for testing.
_REGISTERED_COUNTS = (
    "SELECT q.position, q.dataset, CAST(coalesce(c.good_records, 0) + coalesce(c.bad_records, 0) AS BIGINT) AS total_records, "
    "CAST(coalesce(c.good_records, 0) AS BIGINT) AS good_records, CAST(coalesce(c.bad_records, 0) AS BIGINT) AS bad_records "
    f"FROM quality_datasets q LEFT JOIN ({trade_sql.TRADE_COUNTS}) c ON c.dataset = q.dataset"
)
DATASET_SCORES_SQL = (
    "SELECT dataset, total_records, good_records, bad_records, "
    f"{trade_sql.score('good_records', 'total_records')} AS quality_score FROM ({_REGISTERED_COUNTS}) ORDER BY position"
)
OVERALL_SCORE_SQL = (
    "SELECT CAST(sum(total_records) AS BIGINT) AS total_records, CAST(sum(good_records) AS BIGINT) AS good_records, "
    "CAST(sum(bad_records) AS BIGINT) AS bad_records, "
    f"{trade_sql.score('sum(good_records)', 'sum(total_records)')} AS quality_score FROM ({_REGISTERED_COUNTS})"
)
QUALITY_SUMMARY_SQL = (
    "SELECT dataset, false AS is_overall, total_records, good_records, bad_records, quality_score FROM ("
    + DATASET_SCORES_SQL
    + ") UNION ALL SELECT NULL AS dataset, true AS is_overall, total_records, good_records, bad_records, quality_score FROM ("
    + OVERALL_SCORE_SQL
    + ")"
)
EQUITY_SCORE_BY_TRADE_DATE_SQL = trade_sql.grouped_scores("equity", ["trade_date"])
EQUITY_SCORE_BY_INSTRUMENT_SQL = (
    "SELECT instrument, total_records, good_records, quality_score, "
    "CAST(rank() OVER (ORDER BY quality_score) AS INTEGER) AS score_rank FROM ("
    + trade_sql.grouped_scores("equity", ["instrument"])
    + ")"
)
FILE_SCORES_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, * FROM ({trade_sql.grouped_scores(d, ['source_file'])})" for d in ("equity", "bond", "commodity")
)
WORST_FILES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY bad_share DESC, bad_records DESC, dataset, source_file) AS INTEGER) AS file_rank, "
    "dataset, source_file, total_records, bad_records, bad_share FROM ("
    "SELECT dataset, source_file, total_records, bad_records, CAST(bad_records AS DOUBLE) / total_records AS bad_share "
    f"FROM ({FILE_SCORES_SQL})) ORDER BY bad_share DESC, bad_records DESC, dataset, source_file LIMIT 10"
)
_EQUITY_DAYS = (
    "SELECT d.day, CAST(count(e.trade_date) AS BIGINT) AS n, "
    f"CAST(count(*) FILTER (WHERE e.trade_date IS NOT NULL AND {trade_sql.verdict('equity')}) AS BIGINT) AS g "
    "FROM (SELECT CAST(unnest(generate_series(DATE '2026-07-01', DATE '2026-09-30', INTERVAL 1 DAY)) AS DATE) AS day) d "
    "LEFT JOIN equity_trades e ON e.trade_date = d.day GROUP BY d.day"
)
EQUITY_SEVEN_DAY_SCORE_SQL = (
    "SELECT day, n AS day_total, CAST(sum(n) OVER w AS BIGINT) AS window_total, CAST(sum(g) OVER w AS BIGINT) AS window_good, "
    + trade_sql.score("sum(g) OVER w", "sum(n) OVER w")
    + f" AS window_score FROM ({_EQUITY_DAYS}) WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) ORDER BY day"
)
RULE_FAILURES_BY_FILE_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, source_file, {i} AS rule_id, CAST(count(*) AS BIGINT) AS failed_rows "
    f"FROM {trade_sql.TABLES[d]} WHERE NOT coalesce({c}, false) GROUP BY source_file"
    for d in ("equity", "bond", "commodity")
    for i, _, c in trade_sql.CHECKS[d]
)
ARRIVAL_DAY_SCORES_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, arrival_day, total_records, good_records, bad_records, quality_score FROM ("
    + trade_sql.grouped_scores(d, ["CAST(timezone('UTC', received_at) AS DATE)"]).replace(
        "SELECT CAST(timezone('UTC', received_at) AS DATE),", "SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_day,"
    )
    + ")"
    for d in ("equity", "bond", "commodity")
)
