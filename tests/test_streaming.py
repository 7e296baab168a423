"""Streaming jobs on a small landing folder that the test fills file by file."""

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

from rowguard.functions.rules import Rule
from rowguard.operators.validate import validate
from rowguard.session import run_dir
from rowguard.sinks.versioned import VersionedTable
from rowguard.streaming import trades

SCHEMA = "trade_id long, quantity int, trade_date date, received_at timestamp"
UTC = dt.timezone.utc


def at(day, hour=12):
    return dt.datetime(2026, 7, day, hour, tzinfo=UTC)


ROWS = [
    (1, 10, dt.date(2026, 7, 1), at(1)),
    (1, 10, dt.date(2026, 7, 1), at(1)),
    (2, -1, dt.date(2026, 7, 1), at(2)),
    (3, None, dt.date(2026, 7, 2), at(3)),
    (4, 5, None, at(3)),
    (5, 7, dt.date(2026, 7, 1), at(5, 0)),
    (6, 8, dt.date(2030, 1, 1), at(6)),
    (7, 9, dt.date(2026, 7, 6), at(9)),
    (8, 3, dt.date(2026, 7, 9), at(20)),
]
RULES = [Rule(1, "e", "quantity", "integer", ">", "0")]


def land(spark, path, rows, files):
    size = -(-len(rows) // files)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i : i + size], SCHEMA).coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.05)


def test_validation_stream_lands_each_row_once_across_a_restart(spark):
    work = run_dir(spark, "test-stream")
    land(spark, f"{work}/in", ROWS, 5)
    schema = spark.createDataFrame([], SCHEMA).schema
    args = (RULES, f"{work}/good", f"{work}/bad", f"{work}/cp")
    q = trades.start_validation(trades.landing_stream(spark, f"{work}/in", schema), *args, available_now=False)
    while (q.lastProgress or {}).get("batchId", -1) < 1 and q.isActive:
        time.sleep(0.1)
    q.stop()
    trades.start_validation(trades.landing_stream(spark, f"{work}/in", schema), *args).awaitTermination()
    v = validate(spark.createDataFrame(ROWS, SCHEMA), RULES)
    got_good = sorted(tuple(r) for r in trades.read_sink(spark, f"{work}/good").collect())
    got_bad = sorted(tuple(r)[:4] for r in trades.read_sink(spark, f"{work}/bad").collect())
    assert got_good == sorted(tuple(r) for r in v.good.collect())
    assert got_bad == sorted(tuple(r)[:4] for r in v.bad.collect())


def test_day_quality_and_quarantine(spark):
    work = run_dir(spark, "test-days")
    land(spark, f"{work}/in", ROWS, 4)
    schema = spark.createDataFrame([], SCHEMA).schema
    stream = trades.landing_stream(spark, f"{work}/in", schema)
    end = dt.date(2026, 9, 30)
    trades.start_day_quality(stream, RULES, f"{work}/days", f"{work}/cp1", end).awaitTermination()
    trades.start_quarantine(stream, f"{work}/late", f"{work}/cp2", end).awaitTermination()
    days = sorted(tuple(r)[:3] for r in trades.day_quality(spark, f"{work}/days").collect())
    # 2026-07-01: rows 1, 1, 2 accepted (row 5 arrives on day +4, late); 07-02: row 3; 07-06: row 7.
    assert days == [(dt.date(2026, 7, 1), 3, 2), (dt.date(2026, 7, 2), 1, 0), (dt.date(2026, 7, 6), 1, 1)]
    late = sorted((r["trade_id"], r["reason"]) for r in spark.read.parquet(f"{work}/late").collect())
    assert late == [(4, "null_date"), (5, "late"), (6, "future_date"), (8, "late")]


def test_dedup_keeps_each_distinct_row_once(spark):
    work = run_dir(spark, "test-dedup")
    late = [*ROWS, (None, None, None, None)]
    land(spark, f"{work}/in", [*late, *late[::-1]], 7)  # every row comes again, the oldest last
    schema = spark.createDataFrame([], SCHEMA).schema
    trades.start_dedup(trades.landing_stream(spark, f"{work}/in", schema), f"{work}/out", f"{work}/cp").awaitTermination()
    got = sorted((tuple(r) for r in trades.unique_rows(spark, f"{work}/out", schema).collect()), key=str)
    assert got == sorted(set(tuple(r) for r in spark.createDataFrame(late, SCHEMA).collect()), key=str)


def test_files_that_land_out_of_order_lose_no_rows(spark):
    work = run_dir(spark, "test-order")
    land(spark, f"{work}/in", ROWS[::-1], 9)
    schema = spark.createDataFrame([], SCHEMA).schema
    stream = trades.landing_stream(spark, f"{work}/in", schema)
    trades.start_day_quality(stream, RULES, f"{work}/days", f"{work}/cp1", dt.date(2026, 9, 30)).awaitTermination()
    trades.start_quarantine(stream, f"{work}/late", f"{work}/cp2", dt.date(2026, 9, 30)).awaitTermination()
    days = sorted(tuple(r)[:3] for r in trades.day_quality(spark, f"{work}/days").collect())
    assert days == [(dt.date(2026, 7, 1), 3, 2), (dt.date(2026, 7, 2), 1, 0), (dt.date(2026, 7, 6), 1, 1)]
    assert sum(d[1] for d in days) + spark.read.parquet(f"{work}/late").count() == len(ROWS)


def test_concurrent_versions_are_all_committed(spark):
    versions = VersionedTable(spark, run_dir(spark, "test-versions"))
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda n: versions.write(spark.range(n)), range(1, 7)))
    assert sorted(r["rows"] for r in versions.versions().collect()) == [1, 2, 3, 4, 5, 6]
