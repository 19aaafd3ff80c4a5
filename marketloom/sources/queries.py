"""Predefined data quality checks on the raw source tables, before any cleaning."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators import profiling
from marketloom.operators.joins import union_all
from marketloom.runtime import run_concurrently
from marketloom.sources.tables import read_table

PROFILED_TABLES = ("customer_profiles", "leads", "ratings")


def _report_on_all_tables(
    spark: SparkSession, folder: str, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def profile_table(table: str) -> DataFrame:
        return report_fn(read_table(spark, folder, table)).selectExpr(
            f"'{table}' AS table_name", "*"
        )

    return union_all(
        run_concurrently(
            spark, *(partial(profile_table, table) for table in PROFILED_TABLES)
        )
    )


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type, null count and distinct count of every column, and flag constant columns."""
    return _report_on_all_tables(spark, folder, profiling.column_profile)


def source_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate rows in each table."""
    return _report_on_all_tables(spark, folder, profiling.repeated_rows)


def source_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact descriptive statistics for every numeric column except IDs and timestamps."""

    def summarize(df: DataFrame) -> DataFrame:
        return profiling.numeric_summary(
            df, profiling.get_numeric_columns(df, without=["customer_id", "unix_time"])
        )

    return _report_on_all_tables(spark, folder, summarize)


def source_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate medians, quartiles and clipping bounds in a single pass using quantile sketches."""

    def estimate_quantiles(df: DataFrame) -> DataFrame:
        return profiling.approximate_quantiles(
            df, profiling.get_numeric_columns(df, without=["customer_id"])
        )

    return _report_on_all_tables(spark, folder, estimate_quantiles)
