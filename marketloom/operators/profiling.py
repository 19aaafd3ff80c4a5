"""Data profiling for raw tables: null counts, distinct values, duplicate rows and numeric ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, broadcast, desc, expr
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from marketloom.functions.expressions import (
    to_columns,
    finite_or_null,
    literal_array,
    quoted,
)
from marketloom.operators.distributions import Distribution
from marketloom.operators.ranking import top_k
from marketloom.runtime import literal_table


def get_numeric_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in without
    ]


def get_string_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in without
    ]


def get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that exist in the DataFrame."""
    return [name for name in columns if name in df.columns]


def preview(df: DataFrame, keys: Sequence[str], num_rows: int = 100) -> DataFrame:
    """Return the rows with the smallest keys, numbered in ``row_no``, so that the preview is deterministic."""
    return top_k(df, [], keys, num_rows, "row_no").select(
        *keys, "row_no", *df.drop(*keys).columns
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and exact null and distinct counts."""
    fields = list(enumerate(df.schema, start=1))
    stack_args = ", ".join(
        f"{ordinal}, {_typed_value_sql(field)}" for ordinal, field in fields
    )
    is_null = "whole IS NULL AND fraction IS NULL AND text IS NULL"
    counts = (
        df.selectExpr(
            f"stack({len(fields)}, {stack_args}) AS (ordinal, whole, fraction, text)"
        )
        .groupBy("ordinal", "whole", "fraction", "text")
        .count()
        .groupBy("ordinal")
        .agg(
            *to_columns(
                "sum(count) AS n",
                f"sum(IF({is_null}, count, 0)) AS gaps",
                f"count_if(NOT ({is_null})) AS kinds",
            )
        )
    )
    schema_df = literal_table(
        df.sparkSession,
        [
            (field.name, ordinal, field.dataType.simpleString())
            for ordinal, field in fields
        ],
        "column_name string, ordinal int, data_type string",
    )
    return schema_df.join(broadcast(counts), "ordinal", "left").selectExpr(
        *schema_df.columns,
        "coalesce(n, 0) AS row_count",
        "coalesce(gaps, 0) AS null_count",
        "coalesce(kinds, 0) AS distinct_count",
        "coalesce(kinds, 0) <= 1 AS is_constant",
    )


def _typed_value_sql(field: StructField) -> str:
    """Build bigint, double and string SQL expressions, populating only the one that holds the value losslessly."""
    name = quoted(field.name)
    if isinstance(field.dataType, IntegralType):
        return f"bigint({name}), double(NULL), string(NULL)"
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"bigint(NULL), nanvl(double({name}), double(NULL)), string(NULL)"
    return f"bigint(NULL), double(NULL), string({name})"


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that have at most one distinct non-null value."""
    return df.drop(
        *(row.column_name for row in column_profile(df).filter("is_constant").collect())
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate row counts."""
    occurrences = df.groupBy(*map(quoted, df.columns)).agg(expr("count(*) AS _copies"))
    counts = occurrences.selectExpr(
        "coalesce(sum(_copies), 0) AS row_count", "count(*) AS distinct_rows"
    )
    return counts.selectExpr("*", "row_count - distinct_rows AS repeated_rows")


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, standard deviation, range and exact quartiles per column, including all-null columns."""
    names_df = literal_table(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(
        broadcast(Distribution.of(df, columns).summary()), "column_name", "left"
    ).fillna({"n": 0})


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles in one pass using fixed-size sketches. The rank error is at most ``n / accuracy``."""
    value_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    probabilities = literal_array(percent / 100 for percent in percentiles)
    estimates_df = (
        df.selectExpr(f"posexplode(array({value_exprs})) AS (place, value)")
        .filter(f"{finite_or_null('value')} IS NOT NULL")
        .groupBy("place")
        .agg(
            *to_columns(
                "count(*) AS n",
                f"percentile_approx(value, {probabilities}, {accuracy}) AS estimates",
            )
        )
    )
    requested_df = literal_table(
        df.sparkSession,
        [
            (i, name, j, percent)
            for i, name in enumerate(columns)
            for j, percent in enumerate(percentiles)
        ],
        "place int, column_name string, slot int, percent int",
    )
    return requested_df.join(broadcast(estimates_df), "place", "left").selectExpr(
        "column_name",
        "percent",
        "coalesce(n, 0) AS n",
        "get(estimates, slot) AS estimate",
    )


def top_value_counts(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values per string column, including null, with their count and share of rows."""
    counts = (
        df.unpivot([], list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .count()
    )
    ranked = top_k(
        counts, ["column_name"], [desc("count"), asc_nulls_first("category")], k
    )
    return ranked.selectExpr(
        "column_name", "rank", "category", "count", f"count / {df.count()} AS share"
    )
