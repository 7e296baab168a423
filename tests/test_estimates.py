"""Queries without exact SQL, checked against brute-force answers on the sf0.01 tables."""

import math

import duckdb
import numpy as np
import pytest

from rowguard.plans import failures, trade_sql


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for t in ("equity_trades", "bond_trades", "commodity_trades"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return c


def test_review_sample_draws_real_carriers(spark, sf001, con):
    rows = failures.sample_bad_rows_for_review(spark, sf001).collect()
    carriers = dict(
        con.execute(
            f"SELECT m, count(*) FROM (SELECT unnest(list_distinct(list_filter({trade_sql.reasons('equity')}, lambda x: x IS NOT NULL))) AS m "
            f"FROM equity_trades WHERE NOT {trade_sql.verdict('equity')}) GROUP BY m"
        ).fetchall()
    )
    by_message = {}
    for r in rows:
        assert r["message"] in r["failure_reasons"]
        by_message.setdefault(r["message"], []).append(r["pick"])
    assert {m: sorted(p) for m, p in by_message.items()} == {m: list(range(1, min(20, n) + 1)) for m, n in carriers.items()}
