"""Helpers for intermediate columns that avoid name collisions with input columns and repeated evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import quoted


def wrap_row(df: DataFrame, **named_exprs: str) -> DataFrame:
    """Pack the input columns into a ``_row`` struct and add a column for each named SQL expression over them."""
    return df.selectExpr(
        "struct(*) AS _row", *(f"{sql} AS {name}" for name, sql in named_exprs.items())
    )


def unwrap_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Unpack the ``_row`` struct and append ``added_cols``, which replace any input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["_row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.selectExpr(
        *(f"_row.{quoted(name)} AS {quoted(name)}" for name in input_cols), *added_cols
    )


def with_column_evaluated_once(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    The optimizer would inline a plain alias into the lambdas and filters that use it, but never a generator's output.
    """
    return df.selectExpr("*", f"explode(array({sql})) AS {name}")
