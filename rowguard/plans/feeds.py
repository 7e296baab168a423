"""What single rows do not show: silent feeds, repaired trades, and the turnover that valid trades add up to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowguard.operators.quality import union_all
from rowguard.plans import trade_sql
from rowguard.plans.tables import ID_COLUMNS, TRADE_DATASETS, dataset_validation, trade, trade_validations

HOUR = 3_600_000_000  # in microseconds


def landing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of UTC clock hours in which a feed landed nothing, between its first and last hour with rows.

    Rows are first reduced to the distinct hours of a feed, which grow with time only; a gap lies between two that do not follow each other.
    """
    hours = union_all(
        [
            trade(spark, root, name).select(F.lit(name).alias("dataset"), F.floor(F.unix_micros("received_at") / HOUR).cast("bigint").alias("hour")).distinct()
            for name, _, _ in TRADE_DATASETS
        ]
    )
    following = F.lead("hour").over(Window.partitionBy("dataset").orderBy("hour"))
    gaps = hours.where("hour IS NOT NULL").withColumn("_next", following).where("_next > hour + 1")
    return gaps.select(
        "dataset",
        F.timestamp_micros((F.col("hour") + 1) * HOUR).alias("gap_start"),
        F.timestamp_micros(F.col("_next") * HOUR).alias("gap_end"),
        (F.col("_next") - F.col("hour") - 1).alias("gap_hours"),
    )


def bad_trade_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Every trade id that arrived bad, and whether a good row that landed after its last bad one repaired it.

    Rows are first reduced to one for each id, verdict and arrival time. Good rows that came before an id's last bad one repair nothing, so the
    earliest that came later is needed: times are collected for ids with bad rows only, of which an id has few.
    """
    frames = []
    for name, v in trade_validations(spark, root).items():
        key = F.col(ID_COLUMNS[name]).cast("bigint").alias("trade_id")
        rows = v.source.select(key, "received_at", v.verdict.alias("ok"))
        bad = rows.where("NOT ok").groupBy("trade_id").agg(
            F.count("*").alias("bad_rows"), F.min("received_at").alias("first_bad_at"), F.max("received_at").alias("last_bad_at")
        )
        good = rows.where("ok").select("trade_id", F.col("received_at").alias("good_at"))
        later = bad.join(good, "trade_id").where("good_at > last_bad_at").groupBy("trade_id").agg(F.min("good_at").alias("repaired_at"))
        status = F.when(F.col("repaired_at").isNull(), "open").otherwise("repaired").alias("status")
        columns = ["trade_id", "bad_rows", "first_bad_at", "last_bad_at", status, "repaired_at"]
        frames.append(bad.join(later, "trade_id", "left").select(F.lit(name).alias("dataset"), *columns))
    return union_all(frames)


def daily_turnover_good_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades, shares and turnover per trade day and instrument, each trade once, in its latest version and only if that is valid.

    The latest version is the greatest row by arrival, then price, quantity, day and instrument, with null below and NaN above every
    value. The maximum is taken in parts before the shuffle, so an id with very many rows does no harm. Rules are applied to the outcome only.
    """
    v = dataset_validation(spark, root, "equity")
    first = ["received_at", "price", "quantity", "trade_date", "instrument"]
    version = F.struct(*first, *(c for c in v.source.columns if c not in first))
    latest = v.source.groupBy(F.col("trade_id").alias("_id")).agg(F.max(version).alias("_latest")).select("_latest.*")
    amount = F.col("quantity") * F.col("price")
    return latest.where(v.condition).groupBy("trade_date", "instrument").agg(
        F.count("*").alias("trades"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("shares"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("turnover"),
    )


# Hand-written DuckDB SQL for the queries above.
LANDING_GAPS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, timezone('UTC', h + INTERVAL 1 HOUR) AS gap_start, timezone('UTC', n) AS gap_end, "
    "CAST(date_diff('hour', h, n) - 1 AS BIGINT) AS gap_hours FROM (SELECT h, lead(h) OVER (ORDER BY h) AS n FROM "
    f"(SELECT DISTINCT date_trunc('hour', timezone('UTC', received_at)) AS h FROM {source})) WHERE n > h + INTERVAL 1 HOUR"
    for name, source, _ in TRADE_DATASETS
)
TRADE_REPAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, b.id AS trade_id, b.bad_rows, b.first_bad_at, b.last_bad_at, "
    "CASE WHEN min(g.received_at) IS NULL THEN 'open' ELSE 'repaired' END AS status, min(g.received_at) AS repaired_at FROM "
    f"(SELECT {key} AS id, CAST(count(*) AS BIGINT) AS bad_rows, min(received_at) AS first_bad_at, max(received_at) AS last_bad_at "
    f"FROM {source} WHERE NOT {trade_sql.verdict(name)} GROUP BY {key}) b "
    f"LEFT JOIN (SELECT * FROM {source} WHERE {trade_sql.verdict(name)}) g ON g.{key} = b.id AND g.received_at > b.last_bad_at GROUP BY ALL"
    for name, source, key in TRADE_DATASETS
)
GOOD_TURNOVER_SQL = (
    "SELECT trade_date, instrument, CAST(count(*) AS BIGINT) AS trades, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS shares, "
    "coalesce(sum(quantity * price), 0.0) AS turnover FROM (SELECT * FROM equity_trades QUALIFY row_number() OVER (PARTITION BY trade_id "
    "ORDER BY received_at DESC, price DESC NULLS LAST, quantity DESC NULLS LAST, trade_date DESC NULLS LAST, instrument DESC NULLS LAST) = 1) "
    f"WHERE {trade_sql.verdict('equity')} GROUP BY trade_date, instrument"
)
