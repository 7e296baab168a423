"""An append-only log of rule edit requests that many writers can add to at once.

Each append is a Spark write into a folder of its own, so concurrent writers never
share an output folder (and never share a committer's temporary files). A
writer that dies before its job commits leaves only temporary files, which
readers ignore. The rules table is not edited by writers at all: it is the fold
of the base table and the whole log (``rowguard.operators.ruleset.apply_requests``),
whose id assignment depends only on the requests, so no edit is lost and no id
is handed out twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rowguard.sinks.store import path_missing

REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, action string, rule_id int, dataset string, "
    "column_name string, column_type string, operator string, value string"
)


class RequestLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def append(self, requests: DataFrame) -> str:
        """Add requests to the log; returns the folder written."""
        path = f"{self.root}/edits-{uuid.uuid4().hex}"
        requests.select(*[c.split()[0] for c in REQUEST_SCHEMA.split(", ")]).write.mode("errorifexists").parquet(path)
        return path

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(REQUEST_SCHEMA).parquet(f"{self.root}/edits-*")
        except AnalysisException as e:
            if path_missing(e):
                return self.spark.createDataFrame([], REQUEST_SCHEMA)
            raise
