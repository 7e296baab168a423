"""A table with the latest version of each key, of which a merge rewrites only the buckets that change.

Keys are dealt by hash into a fixed number of buckets. A merge writes the buckets that its batch changes into a new folder,
``<root>/v-<id>/_bucket=<n>/``, and commits them with one row each under ``<root>/_buckets``. All other buckets stay as they are, so a few
late corrections cost a few buckets, and a batch merged again changes none. Readers see the last committed folder of every bucket.

A commit also notes the latest version in each bucket. A batch with a later one changes the bucket for certain, so batches that arrive in
order are merged without first comparing them with the stored rows.

The files are those of a table that Spark clusters by key (``bucketBy``). A merge stores its batch the same way, so only the batch is
shuffled: stored rows meet it bucket by bucket.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowguard.functions.rules import col, quote
from rowguard.operators.upsert import latest_per_key
from rowguard.sinks.store import path_missing

BUCKET = "_bucket"
IS_NEW = "_is_new"
NEWEST = "newest"
COMMIT_SCHEMA = f"version string, seq bigint, {BUCKET} int, buckets int"


def text(value: str) -> str:
    """``value`` as a literal in SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_later(value: Any, than: Any) -> bool:
    """Whether both are known and ``value`` is greater."""
    return value is not None and than is not None and value > than


class KeyedTable:
    """``root`` is an absolute path. ``buckets`` counts for a new table only.

    By default there are as many buckets as shuffle partitions, which spares large batches a second shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, order: str, buckets: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        if not re.match(r"([A-Za-z][A-Za-z0-9+.-]*:)?/", root):
            raise ValueError(f"{root!r} is not an absolute path")
        self.schema, self.key, self.order = schema, key, order
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.commit_schema = StructType.fromDDL(COMMIT_SCHEMA).add(NEWEST, schema[order].dataType)
        self.newest = {}

    def _committed(self) -> dict[int, tuple[int, str]]:
        """(seq, version) of each bucket that holds rows. Sets ``newest`` to the greatest ``order`` in each, as far as it is known."""
        try:
            log = self.spark.read.schema(self.commit_schema).parquet(f"{self.root}/_buckets/commit-*")
        except AnalysisException as e:
            if path_missing(e):
                return {}
            raise
        last = log.groupBy(BUCKET).agg(F.max(F.struct("seq", "version", "buckets", NEWEST)).alias("last")).collect()  # a row per bucket
        if last:
            self.buckets = last[0]["last"]["buckets"]
        self.newest = {r[BUCKET]: r["last"][NEWEST] for r in last}
        return {r[BUCKET]: (r["last"]["seq"], r["last"]["version"]) for r in last}

    def _folder(self, version: str, bucket: int) -> str:
        return f"{self.root}/v-{version}/{BUCKET}={bucket}"

    def _bucket(self) -> Column:
        """The bucket in which ``bucketBy`` puts a row."""
        return F.pmod(F.hash(col(self.key)), F.lit(self.buckets)).cast("int")

    def read(self) -> DataFrame:
        paths = [self._folder(version, bucket) for bucket, (_, version) in sorted(self._committed().items())]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame) -> str:
        """Store rows that are dealt by key as a new version, which nobody reads before it is committed."""
        version = f"{time.time_ns() // 1000:016d}-{uuid.uuid4().hex[:8]}"
        name = f"keyed_{uuid.uuid4().hex}"
        writer = rows.withColumn(BUCKET, self._bucket()).write.partitionBy(BUCKET).bucketBy(self.buckets, self.key).sortBy(self.key)
        try:
            writer.format("parquet").option("compression", "zstd").option("path", f"{self.root}/v-{version}").saveAsTable(name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")  # the files stay, as the table is an external one
        return version

    def _stored_buckets(self, version: str) -> dict[int, Any]:
        """The greatest ``order`` in each bucket of a version."""
        schema = StructType([self.schema[self.order]]).add(BUCKET, "integer")
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/v-{version}")
        return dict(sorted(rows.groupBy(BUCKET).agg(F.max(col(self.order))).collect()))

    @contextmanager
    def _clustered(self, folders: list[tuple[bool, int, str]]) -> Iterator[DataFrame]:
        """The rows of (is new, bucket, version), which Spark groups by key without a shuffle, while the context lasts."""
        name = f"keyed_{uuid.uuid4().hex}"
        columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in self.schema.fields)
        places = " ".join(f"PARTITION ({IS_NEW}={str(new).lower()}, {BUCKET}={b}) LOCATION {text(self._folder(v, b))}" for new, b, v in folders)
        try:
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}, {IS_NEW} boolean, {BUCKET} int) USING parquet PARTITIONED BY ({IS_NEW}, {BUCKET}) "
                f"CLUSTERED BY ({quote(self.key)}) INTO {self.buckets} BUCKETS LOCATION {text(self.root)}"
            )
            self.spark.sql(f"ALTER TABLE {name} ADD {places}")
            yield self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _changed(self, rows: DataFrame) -> list[int]:
        """Buckets in which some key is new or has a later version than the stored one."""
        version = F.struct(col(self.order), *(col(c) for c in self.schema.names if c not in (self.key, self.order)))
        keys = rows.groupBy(col(self.key)).agg(F.max(version).alias("last"), F.max(F.when(~F.col(IS_NEW), version)).alias("stored"))
        changed = keys.where("stored IS NULL OR last > stored").select(self._bucket().alias(BUCKET)).distinct()
        return sorted(r[0] for r in changed.collect())

    def merge(self, batch: DataFrame) -> int:
        """Insert unseen keys and replace rows by later ones; returns the number of buckets rewritten.

        Merges come from one job at a time: one that finds another's commit raises and changes nothing.
        """
        before = self._committed()
        latest = latest_per_key(batch.select(*map(col, self.schema.names)), self.key, self.order)
        version = self._write(latest.repartition(self.buckets, col(self.key)))
        arrived, newest = self._stored_buckets(version), self.newest
        changed = touched = list(arrived)
        if any(b in before for b in touched):
            folders = [(True, b, version) for b in touched] + [(False, b, before[b][1]) for b in touched if b in before]
            # Whatever is later than all rows of a bucket is a new key there or a later version.
            unsure = [b for b in touched if b in before and not is_later(arrived[b], newest[b])]
            with self._clustered(folders) as rows:
                if unsure:
                    same = {*unsure} - {*self._changed(rows.where(F.col(BUCKET).isin(unsure)))}
                    changed = [b for b in touched if b not in same]
                if changed:
                    merged = latest_per_key(rows.where(F.col(BUCKET).isin(changed)).select(*map(col, self.schema.names)), self.key, self.order)
                    version = self._write(merged)
        if not changed:
            return 0
        if self._committed() != before:
            raise RuntimeError("another merge was committed in the meantime")
        last = {b: arrived[b] if b not in before or is_later(arrived[b], newest[b]) else newest[b] for b in changed}
        rows = [(version, time.time_ns() // 1000, b, self.buckets, last[b]) for b in changed]
        self.spark.createDataFrame(rows, self.commit_schema).coalesce(1).write.parquet(f"{self.root}/_buckets/commit-{version}")
        return len(changed)
