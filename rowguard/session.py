"""Where jobs keep their working files.

Jobs that store results or cut lineage need a folder every executor can reach.
They take it from the session's ``spark.checkpoint.dir``, the shared folder a
cluster names for checkpoints. Only a local session without that setting gets a
fresh temporary folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="rowguard-")
    sc.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/rowguard/{job}-{uuid.uuid4().hex}"
