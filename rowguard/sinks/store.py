"""Stored validation results: good and bad sides per dataset, replaced or appended.

Layout under the store root::

    <root>/<dataset>/good/batch-<id>/   one run's good rows
    <root>/<dataset>/bad/batch-<id>/    its bad rows, with failure_reasons
    <root>/_commits/commit-<id>/        one row per finished run

A run writes both sides into folders no one has seen yet, then adds its
commit row. Readers see only committed batches: from a dataset's latest
``replace`` commit onwards, plus the ``append`` commits after it. A run that dies
half way therefore leaves nothing visible, and a rerun replaces a dataset as a
whole. Nothing is overwritten or deleted in place; superseded batches stay on
storage until an operator removes them.

The sides are two map-only jobs over the same input, so the layout is the same at any size and a format with
pushdown skips rows of the other side. The rows of each side are counted with an ``Observation`` on the write
itself rather than with a second pass over the data.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowguard.operators.records import stringify
from rowguard.operators.validate import Validation

COMMIT_SCHEMA = (
    "dataset string, batch_id string, kind string, seq bigint, files array<string>, "
    "fingerprint string, good_rows bigint, bad_rows bigint"
)
SIDES = ("good", "bad")
# Extra frames a batch may carry next to its sides, such as the landing files it processed.
EXTRA_SIDES = ("files",)


def path_missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass")
    return cond() == "PATH_NOT_FOUND"


def literal_path(path: str) -> str:
    """``path`` for a reader that takes patterns, with the characters escaped that would make it one."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


@dataclass(frozen=True)
class WriteReport:
    dataset: str
    batch_id: str
    good_rows: int
    bad_rows: int

    @property
    def total_rows(self) -> int:
        return self.good_rows + self.bad_rows


def fingerprint(df: DataFrame, rules, extra: str = "") -> str:
    """A digest of a run's inputs: the source files with size and time, its schema and the rules.

    A source that is not read from files has no file list to vouch for its
    contents, so it gets a digest that never repeats and always counts as changed.
    """
    files = df.inputFiles()
    if not files:
        return f"unfiled-{uuid.uuid4().hex}"
    # Names alone miss a file that was overwritten in place. The sum does not depend on the order of files.
    listed = df.sparkSession.read.format("binaryFile").load([literal_path(unquote(f)) for f in files])
    own = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    total = listed.agg(F.sum(own), F.count("*")).first()
    rule_fields = [[r.id, r.column_name, r.column_type, r.operator, r.value] for r in rules]
    parts = [str(total[0]), total[1], df.schema.json(), rule_fields, extra]
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()


@dataclass(frozen=True)
class StagedBatch:
    """A batch whose files are written but which readers cannot see until it is committed."""

    row: dict


class ResultStore:
    """Good and bad sides of each dataset's latest results under one root folder.

    ``fmt`` is any Spark file format; ``stringify`` stores every cell as text (the
    default), otherwise cells keep their types.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        stringify: bool = True,
        options: dict | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.stringify = stringify
        self.options = dict(options or {})
        if fmt == "json":
            self.options.setdefault("ignoreNullFields", "false")

    # ---- commit log -------------------------------------------------------
    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        """All commit rows; empty when nothing was ever stored."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.commits_path}/commit-*")
        except AnalysisException as e:
            if path_missing(e):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def visible_all(self, datasets: list[str]) -> dict[str, list[dict]]:
        """Commit rows each dataset's readers see, oldest first, from one read of the log.

        The log holds one small row per run, so it is read as a whole.
        """
        rows = [r.asDict() for r in self.commits().where(F.col("dataset").isin(*datasets)).orderBy("seq").collect()]
        out = {d: [] for d in datasets}
        for r in rows:
            if r["kind"] == "replace":
                out[r["dataset"]] = [r]
            else:
                out[r["dataset"]].append(r)
        return out

    def visible(self, dataset: str) -> list[dict]:
        """Commit rows whose batches a reader of ``dataset`` sees, oldest first."""
        return self.visible_all([dataset])[dataset]

    def latest(self, dataset: str) -> dict | None:
        v = self.visible(dataset)
        return v[-1] if v else None

    def _commit(self, row: dict) -> None:
        df = self.spark.createDataFrame([row], COMMIT_SCHEMA)
        # A folder of its own for each commit: writers that share one would delete each other's unfinished files.
        df.coalesce(1).write.mode("errorifexists").parquet(f"{self.commits_path}/commit-{uuid.uuid4().hex}")

    # ---- paths ------------------------------------------------------------
    def side_path(self, dataset: str, side: str, batch_id: str) -> str:
        """Folder of one side of one batch."""
        return f"{self.root}/{dataset}/{side}/batch-{batch_id}"

    # ---- writing ----------------------------------------------------------
    def _prepare(self, df: DataFrame) -> DataFrame:
        return stringify(df) if self.stringify else df

    def _write_side(self, df: DataFrame, path: str) -> int:
        obs = Observation()
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("errorifexists").format(self.fmt).options(**self.options).save(path)
        return int(obs.get.get("rows", 0) or 0)

    def write_sides(
        self,
        dataset: str,
        good: DataFrame,
        bad: DataFrame,
        kind: str = "replace",
        files: list[str] | None = None,
        digest: str = "",
        extra: dict[str, DataFrame] | None = None,
    ) -> WriteReport:
        """Write both sides as a new batch and commit it; nothing is visible before the commit."""
        return self.commit(self.stage_sides(dataset, good, bad, kind=kind, files=files, digest=digest, extra=extra))

    def stage_sides(
        self,
        dataset: str,
        good: DataFrame,
        bad: DataFrame,
        kind: str = "replace",
        files: list[str] | None = None,
        digest: str = "",
        extra: dict[str, DataFrame] | None = None,
    ) -> "StagedBatch":
        """Write both sides as a new batch, one job per side, without committing it.

        ``extra`` frames (keyed by a name of ``EXTRA_SIDES``) are written with the
        batch as they are and become visible with it.
        """
        batch_id = f"{time.time_ns() // 1000:016d}-{uuid.uuid4().hex[:8]}"
        for key in extra or {}:
            if key not in EXTRA_SIDES:
                raise ValueError(f"unknown extra side {key!r}")
        # The sides are independent jobs over the same input; running them at once lets
        # a small input use the whole cluster. Nothing is visible until the commit below.
        with ThreadPoolExecutor(max_workers=2 + len(extra or {})) as pool:
            good_job = pool.submit(self._write_side, self._prepare(good), self.side_path(dataset, "good", batch_id))
            bad_job = pool.submit(self._write_side, self._prepare(bad), self.side_path(dataset, "bad", batch_id))
            extra_jobs = [
                pool.submit(frame.write.mode("errorifexists").parquet, self.side_path(dataset, key, batch_id))
                for key, frame in (extra or {}).items()
            ]
            good_rows, bad_rows = good_job.result(), bad_job.result()
            for job in extra_jobs:
                job.result()
        return StagedBatch(self._commit_row(dataset, batch_id, kind, files, digest, good_rows, bad_rows))

    @staticmethod
    def _commit_row(dataset, batch_id, kind, files, digest, good_rows, bad_rows) -> dict:
        return {
            "dataset": dataset,
            "batch_id": batch_id,
            "kind": kind,
            "seq": time.time_ns() // 1000,
            "files": list(files or []),
            "fingerprint": digest,
            "good_rows": good_rows,
            "bad_rows": bad_rows,
        }

    def write(
        self,
        dataset: str,
        v: Validation,
        kind: str = "replace",
        files=None,
        digest: str = "",
        extra: dict[str, DataFrame] | None = None,
    ) -> WriteReport:
        """Store a validation's good and bad rows as a new batch and commit it."""
        return self.commit(self.stage(dataset, v, kind=kind, files=files, digest=digest, extra=extra))

    def commit(self, staged: "StagedBatch") -> WriteReport:
        """Make a staged batch visible to readers."""
        self._commit(staged.row)
        r = staged.row
        return WriteReport(r["dataset"], r["batch_id"], r["good_rows"], r["bad_rows"])

    def stage(
        self,
        dataset: str,
        v: Validation,
        kind: str = "replace",
        files=None,
        digest: str = "",
        extra: dict[str, DataFrame] | None = None,
    ) -> "StagedBatch":
        """Write a validation's good and bad rows as a new batch without committing it."""
        return self.stage_sides(dataset, v.good, v.bad, kind=kind, files=files, digest=digest, extra=extra)

    # ---- reading ----------------------------------------------------------
    def read(self, dataset: str, side: str, commits: list[dict] | None = None) -> DataFrame | None:
        """The stored rows of one side, or ``None`` when the dataset was never stored."""
        commits = self.visible(dataset) if commits is None else commits
        if side in EXTRA_SIDES:
            paths = [self.side_path(dataset, side, c["batch_id"]) for c in commits if c["kind"] == "append"]
            return self.spark.read.parquet(*paths) if paths else None
        if side not in SIDES:
            raise ValueError(f"side must be one of {SIDES + EXTRA_SIDES}")
        if not commits:
            return None
        paths = [self.side_path(dataset, side, c["batch_id"]) for c in commits]
        return self.spark.read.format(self.fmt).options(**self.options).load(paths)

    def committed_counts(self, datasets: list[str]) -> DataFrame:
        """Rows per dataset and side as recorded by the commits readers see.

        Every commit records the rows its write produced (observed on the write
        itself), so this reads only the commit log, however large the stored
        sides are. A dataset never stored counts 0 on both sides.
        """
        visible = self.visible_all(datasets)
        rows = []
        for d in datasets:
            commits = visible[d]
            rows.append((d, "good", sum(c["good_rows"] for c in commits)))
            rows.append((d, "bad", sum(c["bad_rows"] for c in commits)))
        return self.spark.createDataFrame(rows, "dataset string, side string, row_count bigint")

    def side_counts(self, datasets: list[str]) -> DataFrame:
        """Rows stored per dataset and side; a dataset never stored counts 0 on both sides.

        The counts come from the stored files themselves; for Parquet that reads only
        file footers, no column data.
        """
        frames = []
        keys = [(d, side) for d in datasets for side in SIDES]
        visible = self.visible_all(datasets)
        for d in datasets:
            for side in SIDES:
                df = self.read(d, side, visible[d])
                if df is not None:
                    frames.append(df.select(F.lit(d).alias("dataset"), F.lit(side).alias("side")))
        out = self.spark.createDataFrame(keys, "dataset string, side string")
        if not frames:
            return out.withColumn("row_count", F.lit(0).cast("bigint"))
        u = frames[0]
        for f in frames[1:]:
            u = u.unionByName(f)
        counted = u.groupBy("dataset", "side").agg(F.count(F.lit(1)).alias("row_count"))
        return out.join(F.broadcast(counted), ["dataset", "side"], "left").select(
            "dataset", "side", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
        )
