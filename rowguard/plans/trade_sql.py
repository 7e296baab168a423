"""Hand-written SQL (DuckDB dialect) stating what the stored trade rules check.

These fragments restate the rules of the rules table directly in SQL, without
the rule compiler, so that queries built on them can serve as independent
oracles of the Spark queries. Views are expected under the table names.
"""

from __future__ import annotations

# Whole number read from a text cell: trimmed; digits as they are; a plain decimal truncated toward zero.
_T = "trim(quantity, ' ' || chr(9) || chr(10) || chr(13))"
COMMODITY_QUANTITY_INT = (
    f"(CASE WHEN regexp_full_match({_T}, '[+-]?[0-9]+') THEN try_cast({_T} AS INTEGER) "
    f"WHEN regexp_full_match({_T}, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)') "
    f"THEN try_cast(regexp_extract({_T}, '^([+-]?)', 1) || '0' || regexp_extract({_T}, '^[+-]?([0-9]*)', 1) AS INTEGER) END)"
)
COMMODITY_QUANTITY_DOUBLE = f"try_cast({_T} AS DOUBLE)"

# (rule id, failure message, SQL condition) of each applied rule, in id order.
EQUITY_CHECKS = (
    (1, "quantity must satisfy > 0", "quantity > 0"),
    (2, "price must satisfy > 0", "price > 0.0"),
    (3, "price must satisfy < 5000.00", "price < 5000.0"),
    (4, "trade_date must satisfy >= 2026-07-01", "trade_date >= DATE '2026-07-01'"),
    (6, "trade_date must satisfy <= 2026-09-30", "trade_date <= DATE '2026-09-30'"),
    (7, "quantity must satisfy <= 100000", "quantity <= 100000"),
    (8, "instrument must satisfy != ", "instrument <> ''"),
    (23, "price must satisfy > 0", "price > 0.0"),
)
BOND_CHECKS = (
    (11, "face_value must satisfy >= 25000", "face_value >= 25000.0"),
    (12, "yield_rate must satisfy >= 0.0", "yield_rate >= 0.0"),
    (13, "yield_rate must satisfy < 25", "yield_rate < 25.0"),
    (14, "maturity_date must satisfy > 2026-06-30", "maturity_date > DATE '2026-06-30'"),
    (28, "isin must satisfy >= A", "isin >= 'A'"),
)
COMMODITY_CHECKS = (
    (17, "quantity must satisfy > 0", f"{COMMODITY_QUANTITY_INT} > 0"),
    (18, "price must satisfy > 0", "price > 0.0"),
    (19, "expiry_date must satisfy >= 2026-07-01", "expiry_date >= DATE '2026-07-01'"),
    (20, "product_code must satisfy != TEST", "product_code <> 'TEST'"),
    (27, "quantity must satisfy <= 500.0", f"{COMMODITY_QUANTITY_DOUBLE} <= 500.0"),
)

CHECKS = {"equity": EQUITY_CHECKS, "bond": BOND_CHECKS, "commodity": COMMODITY_CHECKS}
TABLES = {"equity": "equity_trades", "bond": "bond_trades", "commodity": "commodity_trades"}
IDS = {"equity": "trade_id", "bond": "trade_id", "commodity": "contract_id"}
COLUMNS = {
    "equity": "trade_id, instrument, quantity, price, trade_date, timezone('UTC', received_at) AS received_at, source_file",
    "bond": "trade_id, isin, maturity_date, face_value, yield_rate, timezone('UTC', received_at) AS received_at, source_file",
    "commodity": "contract_id, product_code, expiry_date, quantity, price, timezone('UTC', received_at) AS received_at, source_file",
}


def verdict(dataset: str) -> str:
    """Never-null verdict: true only when every check is true."""
    return "coalesce(" + " AND ".join(f"({c})" for _, _, c in CHECKS[dataset]) + ", false)"


def reasons(dataset: str) -> str:
    """One slot per applied rule: null when its check is true, else its message."""
    slots = [f"CASE WHEN coalesce({c}, false) THEN NULL ELSE '{m}' END" for _, m, c in CHECKS[dataset]]
    return "[" + ", ".join(slots) + "]"


def counts(dataset: str) -> str:
    """One row of good, bad and total rows of one dataset."""
    v = verdict(dataset)
    return (
        f"SELECT '{dataset}' AS dataset, CAST(count(*) FILTER (WHERE {v}) AS BIGINT) AS good_records, "
        f"CAST(count(*) FILTER (WHERE NOT {v}) AS BIGINT) AS bad_records, CAST(count(*) AS BIGINT) AS total_records "
        f"FROM {TABLES[dataset]}"
    )


def score(good: str, total: str) -> str:
    """Percent of good rows rounded to 2 decimals by the exact double; 0.0 without rows."""
    return f"CASE WHEN {total} = 0 THEN 0.0 ELSE CAST(printf('%.2f', CAST({good} AS DOUBLE) / {total} * 100.0) AS DOUBLE) END"


TRADE_COUNTS = " UNION ALL ".join(counts(d) for d in ("equity", "bond", "commodity"))


def grouped_scores(dataset: str, keys: list[str]) -> str:
    """Counts and score per group of one dataset's rows."""
    v = verdict(dataset)
    k = ", ".join(keys)
    good = f"count(*) FILTER (WHERE {v})"
    return (
        f"SELECT {k}, CAST(count(*) AS BIGINT) AS total_records, CAST({good} AS BIGINT) AS good_records, "
        f"CAST(count(*) FILTER (WHERE NOT {v}) AS BIGINT) AS bad_records, {score(good, 'count(*)')} AS quality_score "
        f"FROM {TABLES[dataset]} GROUP BY {k}"
    )


# Rule type label a column's DuckDB type gets.
LABEL_OF_TYPE = (
    "CASE WHEN data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT') THEN 'integer' "
    "WHEN data_type IN ('DOUBLE', 'FLOAT', 'REAL') OR data_type LIKE 'DECIMAL%' THEN 'float' ELSE 'string' END"
)

# Checks after the pending rule requests are applied, stated by hand: (rule id, SQL condition).
EQUITY_CHECKS_AFTER_REQUESTS = tuple((i, c) for i, _, c in EQUITY_CHECKS if i != 23) + (
    (29, "quantity < 1000000"),
    (30, "quantity < 1000000"),
    (34, "CAST(NULL AS BOOLEAN)"),
)
BOND_CHECKS_AFTER_REQUESTS = tuple((i, c) for i, _, c in BOND_CHECKS if i != 28) + (
    (31, "yield_rate <= 50.0"),
    (35, "face_value <= 5000000"),
)
COMMODITY_CHECKS_AFTER_REQUESTS = tuple((i, c) for i, _, c in COMMODITY_CHECKS) + (
    (32, "expiry_date <= DATE '2028-12-31'"),
)
CHECKS_AFTER_REQUESTS = {
    "equity": EQUITY_CHECKS_AFTER_REQUESTS,
    "bond": BOND_CHECKS_AFTER_REQUESTS,
    "commodity": COMMODITY_CHECKS_AFTER_REQUESTS,
}


def verdict_after_requests(dataset: str) -> str:
    return "coalesce(" + " AND ".join(f"({c})" for _, c in CHECKS_AFTER_REQUESTS[dataset]) + ", false)"


def counts_with(dataset: str, verdict_sql: str) -> str:
    """Good, bad and total rows of one dataset under a given verdict expression."""
    return (
        f"SELECT '{dataset}' AS dataset, CAST(count(*) FILTER (WHERE {verdict_sql}) AS BIGINT) AS good_records, "
        f"CAST(count(*) FILTER (WHERE NOT {verdict_sql}) AS BIGINT) AS bad_records, CAST(count(*) AS BIGINT) AS total_records "
        f"FROM {TABLES[dataset]}"
    )


def summary_with(verdicts: dict[str, str]) -> str:
    """The quality summary (registered datasets, then overall) under the given verdicts."""
    counts = " UNION ALL ".join(counts_with(d, v) for d, v in verdicts.items())
    per = (
        "SELECT q.position, q.dataset, CAST(coalesce(c.good_records, 0) + coalesce(c.bad_records, 0) AS BIGINT) AS total_records, "
        "CAST(coalesce(c.good_records, 0) AS BIGINT) AS good_records, CAST(coalesce(c.bad_records, 0) AS BIGINT) AS bad_records "
        f"FROM quality_datasets q LEFT JOIN ({counts}) c ON c.dataset = q.dataset"
    )
    return (
        f"SELECT dataset, false AS is_overall, total_records, good_records, bad_records, {score('good_records', 'total_records')} AS quality_score FROM ({per}) "
        "UNION ALL SELECT NULL, true, CAST(sum(total_records) AS BIGINT), CAST(sum(good_records) AS BIGINT), CAST(sum(bad_records) AS BIGINT), "
        f"{score('sum(good_records)', 'sum(total_records)')} FROM ({per})"
    )
