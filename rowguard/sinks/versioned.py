"""A table that is replaced as a whole: each write is a new version, visible once committed.

Layout: ``<root>/v-<id>/`` per version and ``<root>/_versions/commit-<id>/`` with one
row per committed version, so that concurrent writers never share a folder. A reader sees the latest committed version,
so a write that dies half way never replaces the table, and a reader never sees
a half-written one. Old versions are kept.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowguard.sinks.store import path_missing

VERSION_SCHEMA = "version string, seq bigint, rows bigint"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    @property
    def log_path(self) -> str:
        return f"{self.root}/_versions"

    def versions(self) -> DataFrame:
        try:
            return self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.log_path}/commit-*")
        except AnalysisException as e:
            if path_missing(e):
                return self.spark.createDataFrame([], VERSION_SCHEMA)
            raise

    def current(self) -> str | None:
        row = self.versions().orderBy(F.col("seq").desc()).limit(1).collect()
        return row[0]["version"] if row else None

    def path(self, version: str) -> str:
        return f"{self.root}/v-{version}"

    def read(self) -> DataFrame | None:
        v = self.current()
        return None if v is None else self.spark.read.format(self.fmt).load(self.path(v))

    def write(self, df: DataFrame, after: str | None = None) -> tuple[str, int]:
        """Write ``df`` as a new version and commit it; returns the version and its row count.

        With ``after``, the version that ``df`` was made from, it raises rather than replace a newer one.
        """
        version = f"{time.time_ns() // 1000:016d}-{uuid.uuid4().hex[:8]}"
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(self.fmt).save(
            self.path(version)
        )
        rows = int(obs.get.get("rows", 0) or 0)
        if after is not None and self.current() != after:
            raise RuntimeError("another version was committed in the meantime")
        self.spark.createDataFrame([(version, time.time_ns() // 1000, rows)], VERSION_SCHEMA).coalesce(1).write.parquet(
            f"{self.log_path}/commit-{version}"
        )
        return version, rows
