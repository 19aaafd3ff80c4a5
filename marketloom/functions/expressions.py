"""Spark SQL expression builders.

These operate on SQL strings rather than ``Column`` objects, so a wide projection costs one JVM call per
column instead of one per operator. All of them give the same result with ANSI mode on or off.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to ``Column`` objects, for methods that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Format a SQL literal. Strings with special or non-ASCII characters are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if re.fullmatch(r"[\w ]*", value, re.ASCII)
            else f"string(X'{value.encode().hex()}')"
        )
    return f"({float(value)!r}D)" if isinstance(value, float) else f"({value})"


def literal_array(values: Iterable) -> str:
    return f"array({', '.join(map(literal, values))})"


def map_values(expression: str, mapping: Mapping, default: str = "NULL") -> str:
    """Build a CASE expression from a small mapping. Unmapped values evaluate to ``default``."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {cases} ELSE {default} END" if mapping else default


def to_display_name(name: str) -> str:
    """Convert a snake_case column name to a title-case label."""
    return f"initcap(replace({name}, '_', ' '))"


def finite_or_null(expression: str) -> str:
    """Cast to double, replacing NaN and infinite values with null."""
    return f"CASE WHEN abs(double({expression})) < double('inf') THEN double({expression}) END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 when the denominator is 0."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def harmonic_mean(left: str, right: str) -> str:
    return safe_divide(f"2 * ({left}) * ({right})", f"({left}) + ({right})")


def row_sum(columns: Iterable[str], data_type: str) -> str:
    """Sum across columns, treating nulls as 0."""
    zero = f"{data_type}(0)"
    return (
        " + ".join(f"coalesce({data_type}({quoted(name)}), {zero})" for name in columns)
        or zero
    )


def floor_to(expression: str, step: int) -> str:
    """Round towards negative infinity to a multiple of ``step``."""
    return f"try_multiply(floor(({expression}) / {step}), {step})"


def to_fixed_point(expression: str) -> str:
    """Convert to a fixed-point integer with 9 decimals. As a sort key, it stops floating-point error from breaking ties."""
    return f"floor(({expression}) * 1e9 + 0.5D)"


def parse_day_first_date(expression: str) -> str:
    """Strictly parse a ``dd-MM-yyyy`` string, returning null for malformed or invalid dates."""
    iso_date = f"concat(substr({expression}, 7), substr({expression}, 3, 4), substr({expression}, 1, 2))"
    pattern = r"r'\A[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z'"
    return (
        f"CASE WHEN {expression} RLIKE {pattern} THEN try_cast({iso_date} AS date) END"
    )


def is_valid_unix_time(seconds: str) -> str:
    """Check that a Unix timestamp is after the epoch and before 2100, which rejects zeros and millisecond values."""
    return f"({seconds} > 0 AND {seconds} < 4102444800)"


def to_utc_date(seconds: str) -> str:
    """Convert a valid Unix timestamp to a UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int({seconds} div 86400))"
