"""Compare a Spark query's rows with a DuckDB query's rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "equity_trades",
    "bond_trades",
    "commodity_trades",
    "validation_rules",
    "quality_datasets",
    "rule_requests",
    "lineitem",
    "orders",
    "part",
)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v):
    if v is None:
        return "None"
    if isinstance(v, bool):
        return repr(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.9g}"
    if isinstance(v, int):
        return repr(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(norm(x) for x in v) + "]"
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return str(v)


def multiset(rows) -> list[str]:
    return sorted("|".join(norm(x) for x in r) for r in rows)


def assert_same(spark_rows, duck_rows, name: str) -> None:
    a, b = multiset(spark_rows), multiset(duck_rows)
    if a != b:
        only_a = sorted(set(a) - set(b))[:5]
        only_b = sorted(set(b) - set(a))[:5]
        raise AssertionError(f"{name}: {len(a)} vs {len(b)} rows; spark only {only_a}; duckdb only {only_b}")
