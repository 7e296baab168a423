"""Operators on the rules table: add, delete, list, apply edit requests, lint and catalogs.

The rules table has the columns ``id, dataset, column_name, column_type,
operator, value``. Every operator takes frames and returns a new frame; none of
them edits a table in place. Edit requests are an append-only log (``request_id,
requested_at, action, rule_id`` plus the rule fields), and the rules table after
the edits is a deterministic fold of that log: adds get ids in request order,
above every id seen before, so ids are never reused and concurrent writers that
only append requests can never lose an edit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowguard.functions.rules import (
    FLOAT_LABELS,
    FLOAT_TEXT_SQL,
    INTEGER_LABELS,
    INTEGER_TEXT_SQL,
    RULE_COLUMNS,
    SUPPORTED_OPERATORS,
    type_label,
)
from rowguard.functions.sequence import with_sequence

REQUEST_ORDER = ["requested_at", "request_id"]


def _rule_fields(df: DataFrame) -> list:
    return [F.col(c) for c in RULE_COLUMNS[1:]]


def _max_id(rules: DataFrame) -> int:
    return rules.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def add_rules(rules: DataFrame, new: DataFrame, order: list[str]) -> DataFrame:
    """Append ``new`` rules with ids above the current highest, in ``order``.

    Contents are copied unchanged: duplicates and missing constants are allowed.
    """
    top = _max_id(rules)
    numbered = with_sequence(new, order, "_pos")
    added = numbered.select((F.lit(top) + F.col("_pos")).cast("int").alias("id"), *_rule_fields(numbered))
    return rules.select(*RULE_COLUMNS).unionByName(added)


def delete_rules(rules: DataFrame, ids: DataFrame) -> DataFrame:
    """Remove rules whose id is in ``ids`` (column ``id``); unknown ids change nothing."""
    return rules.join(ids.select(F.col("id").cast("int").alias("id")).distinct(), "id", "left_anti")


def list_rules(rules: DataFrame) -> DataFrame:
    """Every rule with ``rule_count``, the number of rules in the table."""
    n = rules.count()
    return rules.select(*RULE_COLUMNS, F.lit(n).cast("bigint").alias("rule_count")).orderBy("id")


def request_adds(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("action") == "add")


def request_deletes(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("action") == "delete")


def edited(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """Every rule there was, with ``is_deleted``, after applying add and delete requests in request order.

    An add gets ``1 +`` the highest id seen so far (in the table or given earlier);
    since deletes never lower that mark, the k-th add gets ``max(id) + k``. A delete
    removes its rule if the rule exists at that moment: a rule of the table is hit
    by any delete of its id, an added rule only by a delete requested after it.
    Deletes are first reduced to the latest one per id.
    """
    top = _max_id(rules)
    adds = with_sequence(request_adds(requests), REQUEST_ORDER, "_pos")
    added = adds.select(
        (F.lit(top) + F.col("_pos")).cast("int").alias("id"),
        *_rule_fields(adds),
        F.lit(False).alias("is_deleted"),
        F.struct(*[F.col(c) for c in REQUEST_ORDER]).alias("_added_at"),
    )
    every = rules.withColumn("_added_at", F.lit(None).cast(added.schema["_added_at"].dataType)).unionByName(added)
    latest_delete = (
        request_deletes(requests)
        .groupBy(F.col("rule_id").cast("int").alias("id"))
        .agg(F.max(F.struct(*[F.col(c) for c in REQUEST_ORDER])).alias("_deleted_at"))
    )
    hit = F.col("_deleted_at").isNotNull() & (F.col("_added_at").isNull() | (F.col("_deleted_at") >= F.col("_added_at")))
    return every.join(latest_delete, "id", "left").select(*RULE_COLUMNS, (F.col("is_deleted") | hit).alias("is_deleted"))


def apply_requests(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """The rules table after applying add and delete requests in request order (see ``edited``)."""
    before = rules.select(*RULE_COLUMNS, F.lit(False).alias("is_deleted"))
    return edited(before, requests).where("NOT is_deleted").select(*RULE_COLUMNS)


def lint(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored rules and pending adds that would raise, or whose null constant rejects every row.

    One row per candidate and problem: ``null_constant``, ``unsupported_operator``
    or ``unparsable_constant`` (an integer label whose constant is not digits, or a
    fractional label whose constant is not a decimal or exponent number).
    """
    cands = rules.select(F.lit("rule").alias("source"), F.col("id").cast("bigint").alias("ref_id"), *_rule_fields(rules)).unionByName(
        request_adds(requests).select(
            F.lit("request").alias("source"), F.col("request_id").cast("bigint").alias("ref_id"), *_rule_fields(requests)
        )
    )
    v, t, op = F.col("value"), F.col("column_type"), F.col("operator")
    unparsable = v.isNotNull() & (
        (t.isin(*INTEGER_LABELS) & ~v.rlike(INTEGER_TEXT_SQL)) | (t.isin(*FLOAT_LABELS) & ~v.rlike(FLOAT_TEXT_SQL))
    )
    problems = F.array(
        F.when(v.isNull(), F.lit("null_constant")),
        F.when(~op.isin(*SUPPORTED_OPERATORS), F.lit("unsupported_operator")),
        F.when(unparsable, F.lit("unparsable_constant")),
    )
    return cands.select("source", "ref_id", F.explode(problems).alias("problem")).where(F.col("problem").isNotNull())


def column_catalog(spark: SparkSession, schemas: list[tuple[str, T.StructType]]) -> DataFrame:
    """Each dataset's columns, in order, with the rule type label a new rule on it gets."""
    rows = [(name, f.name, type_label(f.dataType)) for name, schema in schemas for f in schema.fields]
    return spark.createDataFrame(rows, "dataset string, column_name string, column_type string")


def fill_types(drafts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Draft rules with ``column_type`` taken from the column they name; empty where the catalog has no such column.

    Dataset and column match exactly. The catalog is bounded by the number of columns.
    """
    found = F.broadcast(catalog.select("dataset", "column_name", F.col("column_type").alias("_found")))
    filled = drafts.drop("column_type").join(found, ["dataset", "column_name"], "left")
    return filled.withColumn("column_type", F.coalesce("_found", F.lit(""))).drop("_found")


def skipped_rules(rules: DataFrame, registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rules no validation run applies, with the first reason that holds.

    ``unknown_dataset`` (no registered dataset of that exact name), ``no_source``
    (registered without a source table), ``missing_column`` (no such column, case
    included). ``registry`` has ``dataset, source_table``; ``catalog`` has
    ``dataset, column_name``. Both are bounded by the number of datasets and
    columns, so they are broadcast.
    """
    reg = registry.select("dataset", F.lit(True).alias("_registered"), F.col("source_table").isNotNull().alias("_has_source"))
    cat = catalog.select("dataset", "column_name", F.lit(True).alias("_exists"))
    j = rules.join(F.broadcast(reg), "dataset", "left").join(F.broadcast(cat), ["dataset", "column_name"], "left")
    reason = (
        F.when(F.col("_registered").isNull(), "unknown_dataset")
        .when(~F.col("_has_source"), "no_source")
        .when(F.col("_exists").isNull(), "missing_column")
    )
    return j.select("id", "dataset", "column_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def catalog_mismatch(offered: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare a catalog of offered columns and labels with the real one.

    Status per (dataset, column): ``match``, ``type_differs``, ``missing_in_data``
    (offered but absent) or ``missing_in_catalog`` (present but not offered).
    """
    o = offered.select("dataset", "column_name", F.col("column_type").alias("catalog_type"))
    a = actual.select("dataset", "column_name", F.col("column_type").alias("actual_type"))
    j = o.join(a, ["dataset", "column_name"], "full_outer")
    status = (
        F.when(F.col("actual_type").isNull(), "missing_in_data")
        .when(F.col("catalog_type").isNull(), "missing_in_catalog")
        .when(F.col("catalog_type") == F.col("actual_type"), "match")
        .otherwise("type_differs")
    )
    return j.select("dataset", "column_name", "catalog_type", "actual_type", status.alias("status"))
