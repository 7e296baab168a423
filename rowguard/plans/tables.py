"""Names of the trade tables this deployment validates, and loaders over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowguard.functions.rules import Rule
from rowguard.operators.validate import Validation, validate
from rowguard.sources.tables import rules_by_dataset, rules_for, rules_frame, table

# Trade datasets: rule dataset name, source table and the column that identifies a trade.
TRADE_DATASETS = (
    ("equity", "equity_trades", "trade_id"),
    ("bond", "bond_trades", "trade_id"),
    ("commodity", "commodity_trades", "contract_id"),
)
TRADE_TABLES = {name: source for name, source, _ in TRADE_DATASETS}
ID_COLUMNS = {name: idc for name, _, idc in TRADE_DATASETS}


def trade(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return table(spark, root, TRADE_TABLES[dataset])


def dataset_validation(spark: SparkSession, root: str, dataset: str, rules: list[Rule] | None = None) -> Validation:
    """A validation of one trade dataset under its stored rules, or under ``rules`` if given."""
    df = trade(spark, root, dataset)
    if rules is None:
        rules = rules_for(rules_frame(spark, root), dataset)
    return validate(df, rules)


def trade_validations(spark: SparkSession, root: str, rules: DataFrame | None = None) -> dict[str, Validation]:
    """A validation of every trade dataset, with all their rules read in one pass over the rules table."""
    frame = rules_frame(spark, root) if rules is None else rules
    by_name = rules_by_dataset(frame, [name for name, _, _ in TRADE_DATASETS])
    return {name: validate(trade(spark, root, name), by_name[name]) for name, _, _ in TRADE_DATASETS}


def loader(spark: SparkSession, root: str):
    return lambda source_table: table(spark, root, source_table)

