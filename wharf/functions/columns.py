"""Built-in column expressions (JVM side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_points(c) -> Column:
    """Length of a string in Unicode code points (null for null)."""
    return F.length(col_or_name(c))


def strip_outer_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_or_name(c), r"(?U)^\s+|\s+$", "")


def author_name(c="author") -> Column:
    """Author handle compared case- and padding-insensitively."""
    return F.lower(strip_outer_space(c))


def seconds_between(start, end) -> Column:
    """``end - start`` in fractional seconds (microsecond precision)."""
    return (F.unix_micros(col_or_name(end)) - F.unix_micros(col_or_name(start))) / F.lit(1_000_000.0)


def utc_day(c) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(col_or_name(c))


def is_listed(types_col, type_col) -> Column:
    """True when the type is exactly one of the listed types; null-safe false."""
    return F.coalesce(F.array_contains(col_or_name(types_col), col_or_name(type_col)), F.lit(False))


def null_safe_differs(a, b) -> Column:
    return ~col_or_name(a).eqNullSafe(col_or_name(b))


def main_branch(c="branch") -> Column:
    return col_or_name(c) == F.lit("main")
