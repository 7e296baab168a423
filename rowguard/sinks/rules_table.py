"""The stored rules table that every run loads, edited only by applying requests.

A commit applies the requests that it has not seen before, in request order, and writes a new version of the table. Ids are given at that moment
and for good: a request that arrives late, even with an earlier date, gets the next free id and renumbers nothing. Deleted rules stay in
the table, marked, so that no id is ever given twice.

Any number of writers may add requests to the log at once (``rowguard.sinks.request_log``). Commits come from one job at a time; one that finds
that another came between raises and leaves the other's version in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowguard.functions.rules import RULE_COLUMNS, RULE_SCHEMA
from rowguard.operators.ruleset import edited
from rowguard.sinks.versioned import VersionedTable

#: Rows with an id are rules; those without are the marks of applied requests.
STATE_SCHEMA = f"{RULE_SCHEMA}, is_deleted boolean, request_id bigint"


class RulesTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedTable(spark, root)

    def _state(self, version: str | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(self.versions.path(version))

    def start(self, rules: DataFrame) -> None:
        """Take over an existing table of rules, with its ids."""
        if self.versions.current() is not None:
            raise ValueError("the rules table has been started already")
        self.versions.write(rules.select(*RULE_COLUMNS, F.lit(False).alias("is_deleted"), F.lit(None).cast("bigint").alias("request_id")))

    def commit(self, requests: DataFrame) -> int:
        """Apply the requests that no earlier commit applied; returns their number."""
        version = self.versions.current()
        state = self._state(version)
        applied = state.where("id IS NULL").select("request_id")
        new = requests.join(applied, "request_id", "left_anti")
        count = new.count()
        if not count:
            return 0
        rules = edited(state.where("id IS NOT NULL").select(*RULE_COLUMNS, "is_deleted"), new)
        marks = applied.union(new.select("request_id"))
        rows = rules.withColumn("request_id", F.lit(None).cast("bigint")).unionByName(marks, allowMissingColumns=True)
        self.versions.write(rows, after=version)
        return count

    def rules(self) -> DataFrame:
        """The rules in force."""
        return self._state(self.versions.current()).where("id IS NOT NULL AND NOT is_deleted").select(*RULE_COLUMNS)
