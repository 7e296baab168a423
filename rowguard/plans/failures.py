"""Failure analysis: which messages and which combinations of rules make rows bad.

Messages are exploded per bad row and counted with a partial aggregation keyed
on (dataset, message), whose key space is the number of rules. The review
sample picks rows by the smallest random keys per message; it first keeps
only keys below a per-message threshold, so no message's carriers are ever
gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowguard.operators.quality import union_all
from rowguard.operators.validate import REASONS
from rowguard.plans import trade_sql as _sql
from rowguard.plans.tables import dataset_validation, trade_validations


def _messages(reasons) -> F.Column:
    """The distinct non-null messages of a reasons array."""
    return F.array_distinct(F.filter(reasons, lambda x: x.isNotNull()))


def failure_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bad rows per dataset and failure message; a row counts once per message it carries."""
    frames = []
    for name, v in trade_validations(spark, root).items():
        frames.append(v.bad.select(F.lit(name).alias("dataset"), F.explode(_messages(F.col(REASONS))).alias("message")))
    return union_all(frames).groupBy("dataset", "message").agg(F.count(F.lit(1)).alias("failed_rows"))


def failure_pattern_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dataset and combination of failed rule ids (empty for good rows)."""
    frames = []
    for name, v in trade_validations(spark, root).items():
        ids = F.array(
            *[F.when(~F.coalesce(c, F.lit(False)), F.lit(r.id).cast("int")) for r, c in zip(v.applied, v.checks)]
        ) if v.checks else F.array().cast("array<int>")
        frames.append(
            v.source.select(
                F.lit(name).alias("dataset"),
                F.array_sort(F.filter(ids, lambda x: x.isNotNull())).alias("failed_rule_ids"),
            )
        )
    return union_all(frames).groupBy("dataset", "failed_rule_ids").agg(F.count(F.lit(1)).alias("row_count"))


def failure_reason_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Bad rows per dataset and message, with per-dataset subtotals and a grand total.

    Each bad row contributes its distinct messages plus one null entry that stands
    for the row itself, so one aggregation yields message counts and subtotals
    (a row with several messages counts once in its subtotal).
    """
    frames = []
    for name, v in trade_validations(spark, root).items():
        bad = v.bad
        entries = F.concat(_messages(F.col(REASONS)), F.array(F.lit(None).cast("string")))
        frames.append(bad.select(F.lit(name).alias("dataset"), F.explode(entries).alias("message")))
    per = union_all(frames).groupBy("dataset", "message").agg(F.count(F.lit(1)).alias("failed_rows"))
    level = F.when(F.col("message").isNull(), "dataset").otherwise("message")
    rows = per.select(level.alias("level"), "dataset", "message", "failed_rows")
    total = per.where(F.col("message").isNull()).agg(
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("dataset"),
        F.lit(None).cast("string").alias("message"),
        F.coalesce(F.sum("failed_rows"), F.lit(0)).cast("bigint").alias("failed_rows"),
    )
    return rows.unionByName(total)


def sample_bad_rows_for_review(spark: SparkSession, root: str, per_message: int = 20, seed: int = 7) -> DataFrame:
    """Up to ``per_message`` bad equity rows per failure message, drawn uniformly without replacement.

    Each (message, row) pair gets a uniform random key; the sample is the pairs with
    the smallest keys. A message with ``c`` carriers keeps only keys below a
    threshold that leaves about ``per_message`` plus a safety margin of them; a
    message that keeps fewer than it needs is redone with no threshold, so the
    result is always exactly the smallest keys.
    """
    bad = dataset_validation(spark, root, "equity").bad
    cols = bad.columns
    pairs = bad.select(*cols, F.explode(_messages(F.col(REASONS))).alias("message")).withColumn("_key", F.rand(seed))
    carriers = {r["message"]: r["n"] for r in pairs.groupBy("message").agg(F.count(F.lit(1)).alias("n")).collect()}

    def threshold(n: int) -> float:
        if n <= per_message:
            return 1.0
        want = per_message + 8 * math.sqrt(per_message) + 16
        return min(1.0, want / n)

    limits = spark.createDataFrame([(m, threshold(n)) for m, n in carriers.items()], "message string, _limit double")
    kept = pairs.join(F.broadcast(limits), "message").where(F.col("_key") < F.col("_limit"))
    got = {r["message"]: r["n"] for r in kept.groupBy("message").agg(F.count(F.lit(1)).alias("n")).collect()}
    short = [m for m, n in carriers.items() if got.get(m, 0) < min(per_message, n)]
    if short:
        retry = spark.createDataFrame([(m, 2.0) for m in short], "message string, _limit double")
        limits = limits.join(F.broadcast(retry.withColumnRenamed("_limit", "_retry")), "message", "left").select(
            "message", F.coalesce("_retry", "_limit").alias("_limit")
        )
        kept = pairs.join(F.broadcast(limits), "message").where(F.col("_key") < F.col("_limit"))
    w = Window.partitionBy("message").orderBy("_key")
    picked = kept.withColumn("pick", F.row_number().over(w)).where(F.col("pick") <= per_message)
    return picked.select("message", F.col("pick").cast("int").alias("pick"), *cols)


# Hand-written DuckDB SQL for the counts above, written by hand for testing.
_BAD_MESSAGES = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, unnest(list_distinct(list_filter({_sql.reasons(d)}, lambda x: x IS NOT NULL))) AS message "
    f"FROM {_sql.TABLES[d]} WHERE NOT {_sql.verdict(d)}"
    for d in ("equity", "bond", "commodity")
)
MESSAGE_COUNTS_SQL = f"SELECT dataset, message, CAST(count(*) AS BIGINT) AS failed_rows FROM ({_BAD_MESSAGES}) GROUP BY 1, 2"
FAILED_RULE_PATTERNS_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, CAST(list_filter([" + ", ".join(f"CASE WHEN coalesce({c}, false) THEN NULL ELSE {i} END" for i, _, c in _sql.CHECKS[d])
    + f"], lambda x: x IS NOT NULL) AS INTEGER[]) AS failed_rule_ids, CAST(count(*) AS BIGINT) AS row_count FROM {_sql.TABLES[d]} GROUP BY 2"
    for d in ("equity", "bond", "commodity")
)
MESSAGE_ROLLUP_SQL = (
    f"SELECT 'message' AS level, dataset, message, failed_rows FROM ({MESSAGE_COUNTS_SQL}) UNION ALL "
    + " UNION ALL ".join(
        f"SELECT 'dataset', '{d}', NULL, CAST(count(*) AS BIGINT) FROM {_sql.TABLES[d]} WHERE NOT {_sql.verdict(d)}"
        for d in ("equity", "bond", "commodity")
    )
    + " UNION ALL SELECT 'total', NULL, NULL, CAST(sum(bad_records) AS BIGINT) FROM ("
    + _sql.TRADE_COUNTS
    + ")"
)
