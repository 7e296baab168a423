"""Rule sets compiled by column, so that a thousand rules cost little more than one.

Lower and upper bounds of one column are ordered by their constants. The tightest one alone decides whether all hold, and reaches the
scan as a filter. Which ones a cell fails follows from its place among the sorted constants, found by binary search.
Every result is what ``compile_check`` gives rule by rule.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowguard.functions.rules import Rule, all_of, compile_check, compile_for_constants, constant_of

LOWER, UPPER = (">", ">="), ("<", "<=")
TypedRule = tuple[Rule, T.DataType]


def family(rule: Rule, dtype: T.DataType) -> tuple[str, str, str] | None:
    """Column, operator and kind of constant of a rule whose constant can be ordered on the Spark driver as Spark orders it; else None."""
    constant = constant_of(rule)
    if isinstance(constant, int):
        kind = "int" if abs(constant) < 2**31 else "bigint" if abs(constant) < 2**63 else None
    elif isinstance(constant, float):
        kind = "double" if math.isfinite(constant) else None
    elif isinstance(constant, str) and isinstance(dtype, T.StringType):
        kind = "string"
    elif isinstance(constant, str) and isinstance(dtype, T.DateType) and _is_iso_date(constant):
        kind = "string"
    else:
        kind = None
    return None if kind is None else (rule.column_name, rule.operator.replace("==", "="), kind)


def _is_iso_date(text: str) -> bool:
    try:
        return dt.date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def all_hold(rules: list[TypedRule]) -> Column:
    """True where every rule holds, null where one is unknown and none is false."""
    groups: dict[object, list[TypedRule]] = {}
    for rule, dtype in rules:
        own = family(rule, dtype)
        # Rules without a family stand alone, and so do different constants of one equality.
        key = (rule.id, id(rule)) if own is None else own if own[1] in LOWER + UPPER else (*own, constant_of(rule))
        groups.setdefault(key, []).append((rule, dtype))
    tightest = []
    for group in groups.values():
        pick = max if group[0][0].operator in LOWER else min
        tightest.append(group[0] if len(group) == 1 else pick(group, key=lambda r: constant_of(r[0])))
    return all_of([compile_check(rule, dtype) for rule, dtype in tightest])


def _held(rules: list[TypedRule], kind: str) -> tuple[list[int], Column]:
    """The places of the bounds of one family by tightness, loosest first, and how many of them hold."""
    constants = [constant_of(rule) for rule, _ in rules]
    by_tightness = sorted(range(len(rules)), key=constants.__getitem__, reverse=rules[0][0].operator in UPPER)
    ordered = F.from_json(F.lit(json.dumps([constants[i] for i in by_tightness])), f"array<{kind}>")
    holds = compile_for_constants(*rules[0])
    steps = F.array(*(F.lit(2**k) for k in reversed(range(len(rules).bit_length()))))
    held = F.aggregate(steps, F.lit(0), lambda n, step: F.when(holds(F.get(ordered, n + step - 1)), n + step).otherwise(n))
    return by_tightness, held


def _slots_of_bounds(rules: list[TypedRule], kind: str) -> Column:
    """The slots of at least two bounds of one family."""
    by_tightness, held = _held(rules, kind)
    messages = F.from_json(F.lit(json.dumps([rule.message for rule, _ in rules])), "array<string>")
    nothing = F.array_repeat(F.lit(None).cast("string"), held)
    if by_tightness == list(range(len(rules))):
        return F.concat(nothing, F.slice(messages, held + 1, len(rules)))
    if by_tightness == list(reversed(range(len(rules)))):
        return F.concat(F.slice(messages, F.lit(1), len(rules) - held), nothing)
    rank = sorted(range(len(rules)), key=by_tightness.__getitem__)
    return F.zip_with(messages, F.from_json(F.lit(json.dumps(rank)), "array<int>"), lambda message, r: F.when(r >= held, message))


def _fails(rule: Rule, dtype: T.DataType) -> Column:
    return ~F.coalesce(compile_check(rule, dtype), F.lit(False))


def _is_ordered(own: tuple[str, str, str] | None, run: list[TypedRule]) -> bool:
    return len(run) > 1 and own is not None and own[1] in LOWER + UPPER


def failed_rules(rules: list[TypedRule]) -> Column:
    """How many slots of ``reason_slots`` hold a message, without a look at each."""
    counts = [F.lit(0)]
    for own, run in groupby(rules, key=lambda r: family(*r)):
        run = list(run)
        if _is_ordered(own, run):
            counts.append(F.lit(len(run)) - _held(run, own[2])[1])
        else:
            counts += [_fails(*rule).cast("int") for rule in run]
    return F.aggregate(F.array(*counts), F.lit(0), lambda total, n: total + n)


def reason_slots(rules: list[TypedRule]) -> Column:
    """One slot for each rule, in the given order: null where it holds, else its message."""
    parts: list[Column] = []
    single: list[Column] = []

    def close():
        if single:
            parts.append(F.array(*single))
            single.clear()

    for own, run in groupby(rules, key=lambda r: family(*r)):
        run = list(run)
        if _is_ordered(own, run):
            close()
            parts.append(_slots_of_bounds(run, own[2]))
            continue
        for rule, dtype in run:
            single.append(F.when(_fails(rule, dtype), F.lit(rule.message)))
    close()
    if not parts:
        return F.array().cast(T.ArrayType(T.StringType()))
    return parts[0] if len(parts) == 1 else F.concat(*parts)
