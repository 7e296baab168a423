"""Split a dataset into good and bad rows under its rules.

``validate(df, rules)`` resolves the rules against the frame's schema, compiles the
applicable ones and returns a :class:`Validation` whose sides are lazy frames over
the same source. Nothing here shuffles: the good side is a filter that Spark can
push into the scan, and the bad side is a filter plus one array column.

Rules are compiled by column (see ``rowguard.functions.bounds``), so a thousand thresholds
still reach the scan as one filter and the plan does not grow with their number.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowguard.functions.bounds import all_hold, failed_rules, reason_slots
from rowguard.functions.rules import Rule, check_operator, compile_check, constant_of

log = logging.getLogger(__name__)

REASONS = "failure_reasons"
VERDICT = "verdict"


@dataclass
class Validation:
    """A compiled validation of one frame.

    ``applied`` are the rules that name an existing column, in id order;
    ``skipped`` the rules whose column does not exist. ``condition`` is the AND of
    all checks (null when one is unknown) and ``verdict`` the same with null read
    as false. ``checks`` gives one boolean column per applied rule, for analyses
    that look at rules one by one.
    """

    source: DataFrame
    applied: list[Rule]
    skipped: list[Rule]
    types: list[T.DataType] = field(repr=False)
    condition: Column = field(repr=False)

    @cached_property
    def checks(self) -> list[Column]:
        return [compile_check(r, t) for r, t in zip(self.applied, self.types, strict=True)]

    @property
    def verdict(self) -> Column:
        return F.coalesce(self.condition, F.lit(False))

    def reason_slots(self) -> Column:
        """One slot per applied rule: null when the check is true, else the rule's message."""
        return reason_slots(list(zip(self.applied, self.types, strict=True)))

    def failed_rules(self) -> Column:
        """How many of the reason slots hold a message."""
        return failed_rules(list(zip(self.applied, self.types, strict=True)))

    @property
    def good(self) -> DataFrame:
        """Rows whose every check is true, with the input schema unchanged."""
        if not self.applied:
            return self.source
        return self.source.where(self.condition)

    @property
    def bad(self) -> DataFrame:
        """Every other row, with ``failure_reasons`` appended (or replaced)."""
        if not self.applied:
            return self.source.where(F.lit(False)).withColumn(REASONS, self.reason_slots())
        return self.source.where(~self.verdict).withColumn(REASONS, self.reason_slots())

    @property
    def flagged(self) -> DataFrame:
        """All rows with a never-null boolean ``verdict`` column."""
        return self.source.withColumn(VERDICT, self.verdict)

    def counts(self) -> DataFrame:
        """One row: good_records, bad_records, total_records, in a single aggregation."""
        v = self.verdict
        return self.source.agg(
            F.count_if(v).alias("good_records"),
            F.count_if(~v).alias("bad_records"),
            F.count(F.lit(1)).alias("total_records"),
        )


def resolve(schema: T.StructType, rules: list[Rule]) -> tuple[list[tuple[Rule, T.DataType]], list[Rule]]:
    """Split rules into applicable ones (with their column's type) and skipped ones.

    A rule applies only when its column name equals an input column exactly, case
    included. Rules come back in id order, which fixes the slot order of reasons.
    """
    types = {f.name: f.dataType for f in schema.fields}
    applied, skipped = [], []
    for r in sorted(rules, key=lambda r: (r.id is None, r.id)):
        if r.column_name in types:
            applied.append((r, types[r.column_name]))
        else:
            skipped.append(r)
    return applied, skipped


def validate(df: DataFrame, rules: list[Rule]) -> Validation:
    """Compile ``rules`` for ``df``.

    Raises ``RuleError`` (a ``ValueError``) for an applicable rule with an unreadable
    constant or an unknown operator (checked in that order), before any data is
    read or written. Rules on missing columns are skipped with a warning and never raise.
    """
    applied, skipped = resolve(df.schema, rules)
    for r in skipped:
        log.warning("skipping rule %s: column %r does not exist", r.id, r.column_name)
    for r, _ in applied:
        constant_of(r)
        check_operator(r)
    if not applied:
        log.warning("no applicable validation rules: every row is good")
    return Validation(
        source=df,
        applied=[r for r, _ in applied],
        skipped=skipped,
        types=[t for _, t in applied],
        condition=all_hold(applied),
    )
