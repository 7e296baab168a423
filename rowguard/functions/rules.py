"""Rules and their compilation to Spark column expressions.

A rule reads ``<column_name> <operator> <value>`` and states what a good row of
one dataset must satisfy. Rules are small metadata: they are collected once on
the Spark driver and compiled to ``Column`` expressions, so the data rows they
check never leave the executors and every check runs inside whole-stage codegen.

The type label of a rule converts only the rule's constant; it never casts the
column. The comparison itself follows the column's real type, the way Spark's
implicit casts did before strict (ANSI) arithmetic, but built from ``try_cast``
so that dirty cells give an unknown result instead of an error whatever the
session's ANSI setting is.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Operators a rule may use; "==" and "=" both mean equality.
SUPPORTED_OPERATORS = (">", "<", ">=", "<=", "==", "=", "!=")

# Type labels that turn the constant into a whole number or a double; any other
# label keeps the constant as text.
INTEGER_LABELS = ("integer",)
FLOAT_LABELS = ("float", "double", "decimal")

RULE_SCHEMA = (
    "id int, dataset string, column_name string, column_type string, operator string, value string"
)
RULE_COLUMNS = ("id", "dataset", "column_name", "column_type", "operator", "value")

# Text a constant must match to be read under an integer or a fractional label.
INTEGER_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
FLOAT_TEXT = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")

# The same two shapes as Java regular expressions, for checking text cells.
INTEGER_TEXT_SQL = r"^\s*[+-]?[0-9]+\s*$"
FLOAT_TEXT_SQL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_INT32 = (-(2**31), 2**31 - 1)
_INT64 = (-(2**63), 2**63 - 1)


class RuleError(ValueError):
    """A rule that cannot be compiled: unknown operator, unreadable constant or incomparable types."""


@dataclass(frozen=True)
class Rule:
    id: int
    dataset: str
    column_name: str
    column_type: str
    operator: str
    value: str | None

    @property
    def message(self) -> str:
        """Failure reason text; it shows the rule's raw constant, and 'None' when there is none."""
        return f"{self.column_name} must satisfy {self.operator} {self.value}"

    @classmethod
    def from_row(cls, row) -> "Rule":
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            id=d.get("id"),
            dataset=d.get("dataset"),
            column_name=d.get("column_name"),
            column_type=d.get("column_type"),
            operator=d.get("operator"),
            value=d.get("value"),
        )


def quote(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def constant_of(rule: Rule):
    """The rule's constant as the Python value its type label asks for.

    Raises ``RuleError`` when an integer or fractional label meets text that is not
    a number of that kind. A missing constant stays ``None``.
    """
    v = rule.value
    if v is None:
        return None
    if rule.column_type in INTEGER_LABELS:
        if not INTEGER_TEXT.match(v):
            raise RuleError(f"rule {rule.id}: constant {v!r} is not an integer")
        return int(v.strip())
    if rule.column_type in FLOAT_LABELS:
        if not FLOAT_TEXT.match(v):
            raise RuleError(f"rule {rule.id}: constant {v!r} is not a number")
        return float(v.strip())
    return v


def check_operator(rule: Rule) -> None:
    if rule.operator not in SUPPORTED_OPERATORS:
        raise RuleError(f"rule {rule.id}: unsupported operator {rule.operator!r}")


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing blanks and control characters, as Spark's number casts do."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def text_to_whole(text: Column, target: str = "int") -> Column:
    """Read text as a whole number the way a non-strict cast does, never raising.

    Blanks are trimmed; a sign and ASCII digits give that number; a plain decimal is
    truncated toward zero ('57.8' is 57, '-0.5' is 0); anything else, and values out
    of the target type's range, give null.
    """
    t = strip_blanks(text)
    is_decimal = t.rlike(r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)$")
    whole = F.when(
        is_decimal,
        F.concat(F.regexp_extract(t, r"^([+-]?)", 1), F.lit("0"), F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)),
    ).otherwise(t)
    return whole.try_cast(target)


def text_to_double(text: Column) -> Column:
    """A plain or exponent number; words that a cast would accept, such as NaN or 12d, are null."""
    number = strip_blanks(text).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    return F.when(number, text.try_cast("double"))


def _timestamp_constant(text: str) -> Column:
    """A date or timestamp text as an instant; text without an offset is read as UTC."""
    try:
        ts = _dt.datetime.fromisoformat(text.strip())
    except ValueError:
        return F.lit(None).cast("timestamp")
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return F.lit(ts)


def _integral_literal(v: int) -> Column:
    if _INT32[0] <= v <= _INT32[1]:
        return F.lit(v)
    if _INT64[0] <= v <= _INT64[1]:
        return F.lit(v).cast("bigint")
    return F.lit(str(v)).cast("decimal(38,0)")


def _operands(
    c: Column, dtype: T.DataType, const, rule: Rule, literal: Column | None = None
) -> tuple[Column, Column]:
    """Both sides of the comparison, coerced from the column's type and the constant's.

    ``literal`` stands in for the constant's own literal when the constant comes from
    elsewhere, such as the element of an array of constants.
    """
    numeric = isinstance(dtype, T.NumericType)
    if isinstance(const, bool):
        const = int(const)
    if isinstance(const, int):
        lit = _integral_literal(const) if literal is None else literal
        if numeric:
            return c, lit
        if isinstance(dtype, T.StringType):
            target = "int" if _INT32[0] <= const <= _INT32[1] else "bigint"
            return text_to_whole(c, target), lit
        if isinstance(dtype, T.BooleanType):
            return c.cast("int"), lit
    elif isinstance(const, float):
        lit = F.lit(const) if literal is None else literal
        if numeric:
            return c.cast("double"), lit
        if isinstance(dtype, T.StringType):
            return text_to_double(c), lit
        if isinstance(dtype, T.BooleanType):
            return c.cast("double"), lit
    else:
        lit = F.lit(const) if literal is None else literal
        if isinstance(dtype, T.StringType):
            return c, lit
        if isinstance(dtype, T.DateType):
            return c, lit.try_cast("date")
        if isinstance(dtype, T.TimestampType):
            if literal is not None:
                raise RuleError("timestamp constants are compiled one rule at a time")
            return c, _timestamp_constant(const)
        if isinstance(dtype, T.TimestampNTZType):
            return c, lit.try_cast("timestamp_ntz")
        if isinstance(dtype, T.IntegralType):
            target = dtype.simpleString()
            return c, text_to_whole(lit, target)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return c.cast("double"), text_to_double(lit)
        if isinstance(dtype, T.DecimalType):
            return c, lit.try_cast(dtype)
        if isinstance(dtype, T.BooleanType):
            return c, lit.try_cast("boolean")
    raise RuleError(
        f"rule {rule.id}: cannot compare {dtype.simpleString()} column {rule.column_name!r} "
        f"with constant {rule.value!r} of type {rule.column_type!r}"
    )


def _compare(op: str, left: Column, right: Column) -> Column:
    if op == ">":
        return left > right
    if op == "<":
        return left < right
    if op == ">=":
        return left >= right
    if op == "<=":
        return left <= right
    if op in ("==", "="):
        return left == right
    return left != right


def compile_for_constants(rule: Rule, dtype: T.DataType):
    """The check of ``rule`` as a function of its constant, which may then come from an array of constants of the same kind."""
    return lambda constant: _compare(rule.operator, *_operands(col(rule.column_name), dtype, constant_of(rule), rule, literal=constant))


def compile_check(rule: Rule, dtype: T.DataType) -> Column:
    """Compile one rule against a column of type ``dtype`` into a boolean ``Column``.

    The result is true, false or null per row; null when the cell or the constant
    is null, or when a text cell does not read as the constant's kind of number.
    The constant is checked before the operator, and both before any data is read.
    """
    const = constant_of(rule)
    check_operator(rule)
    c = col(rule.column_name)
    if const is None:
        return F.lit(None).cast("boolean")
    left, right = _operands(c, dtype, const, rule)
    return _compare(rule.operator, left, right)


def all_of(conditions: list[Column]) -> Column:
    """AND of many conditions as a balanced tree, so that a thousand rules stay shallow."""
    if not conditions:
        return F.lit(True)
    level = list(conditions)
    while len(level) > 1:
        nxt = [level[i] & level[i + 1] for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            nxt.append(level[-1])
        level = nxt
    return level[0]


def type_label(dtype: T.DataType) -> str:
    """The rule type label a new rule on a column of this type gets."""
    if isinstance(dtype, T.IntegralType):
        return "integer"
    if isinstance(dtype, (T.FractionalType,)):
        return "float"
    return "string"
