"""Typed fields from comma-separated text, with the literal rules made explicit.

Fields are split on every comma with no trimming and no quote handling.  An
integer field is an optional minus followed only by ASCII digits and must fit
its type; a double field is an optional minus, ASCII digits with at most one
point and at least one digit, and an optional exponent.  Anything else (spaces,
a trailing carriage return, quotes, full-width digits) is not a number.  The
patterns end in ``\\z`` because Java's ``$`` would accept a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field patterns for integer and floating-point literals.
INTEGER_LITERAL = r"^-?[0-9]+\z"
DOUBLE_LITERAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
# Trailing empty fields, as dropped by the adjacency layout.
TRAILING_EMPTY_FIELDS = r",+\z"


def fields(line: Column) -> Column:
    """All comma-separated fields of a line, trailing empty ones kept."""
    return F.split(line, ",", -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(parts, index)


def as_bigint(text: Column) -> Column:
    """BIGINT value of an integer literal, NULL for anything else or out of range."""
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast("bigint"))


def as_int(text: Column) -> Column:
    """INT value of an integer literal, NULL for anything else or out of range."""
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast("int"))


def as_double(text: Column) -> Column:
    """Nearest DOUBLE to a floating-point literal, NULL for anything else."""
    return F.when(text.rlike(DOUBLE_LITERAL), text.try_cast("double"))


def is_bigint(text: Column) -> Column:
    return F.coalesce(as_bigint(text).isNotNull(), F.lit(False))


def is_int(text: Column) -> Column:
    return F.coalesce(as_int(text).isNotNull(), F.lit(False))


def is_double(text: Column) -> Column:
    return F.coalesce(as_double(text).isNotNull(), F.lit(False))


def ragged_fields(line: Column) -> Column:
    """Fields of an adjacency line after dropping trailing empty fields; a line
    that is empty after that has no fields at all."""
    trimmed = F.regexp_replace(line, TRAILING_EMPTY_FIELDS, "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(fields(trimmed))
