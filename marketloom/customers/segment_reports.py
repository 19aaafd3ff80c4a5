"""Segment reports. Each report takes prepared customers with ``segment_id`` and ``segment_name`` from any source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketloom.customers.prepare import SPENDING_COLUMNS
from marketloom.customers.reports import INCOME_CELL, SPENDING_CELL
from marketloom.functions.expressions import to_columns, floor_to
from marketloom.operators.distributions import Distribution
from marketloom.operators.profiling import get_existing_columns

SEGMENT_COLUMNS = ("segment_id", "segment_name")
PROFILE_METRICS = (
    "income",
    "age",
    "tenure",
    "total_spending",
    "total_purchases",
    "total_campaigns",
    *SPENDING_COLUMNS,
    "num_web_purchases",
    "num_catalog_purchases",
    "num_store_purchases",
    "has_children",
)
REPORT_METRICS = (*PROFILE_METRICS, "recency", "kidhome", "teenhome")
_BOX_STATS_COLUMNS = (
    "n",
    "q1",
    "median",
    "q3",
    "whisker_low",
    "whisker_high",
    "outliers",
)


def fill_segment_names(members: DataFrame) -> DataFrame:
    """Drop customers without a segment and default missing segment names to ``cluster_<id>``."""
    source_expr = "segment_name" if "segment_name" in members.columns else "NULL"
    segment_name = expr(f"coalesce({source_expr}, concat('cluster_', segment_id))")
    return members.filter("segment_id IS NOT NULL").withColumn(
        "segment_name", segment_name
    )


def join_segments(prepared_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Join customers to a table of ``customer_id``, ``segment_id`` and, optionally, ``segment_name``."""
    return fill_segment_names(
        prepared_df.join(
            assignments_df.select(
                "customer_id", *get_existing_columns(assignments_df, SEGMENT_COLUMNS)
            ),
            "customer_id",
        )
    )


def summary(members: DataFrame) -> DataFrame:
    avg_columns = {
        "avg_income": "income",
        "avg_spending": "total_spending",
        "avg_age": "age",
        "avg_campaigns": "total_campaigns",
    }
    return (
        members.groupBy(*SEGMENT_COLUMNS)
        .agg(
            *to_columns(
                "count(*) AS customers",
                *(f"avg({column}) AS {alias}" for alias, column in avg_columns.items()),
            )
        )
        .selectExpr(
            *SEGMENT_COLUMNS,
            "customers",
            "customers / sum(customers) OVER () AS share",
            *avg_columns,
        )
    )


def profiles(members: DataFrame, metrics: Sequence[str] = PROFILE_METRICS) -> DataFrame:
    """Compute the mean of each metric per segment and its z-score across all segment means."""
    metrics = get_existing_columns(members, metrics)
    metric_window = "OVER (PARTITION BY metric)"
    return (
        members.groupBy(*SEGMENT_COLUMNS)
        .agg(*to_columns(*(f"avg({name}) AS {name}" for name in metrics)))
        .unpivot(list(SEGMENT_COLUMNS), metrics, "metric", "mean_value")
        .selectExpr(
            "segment_id",
            "metric",
            "segment_name",
            "mean_value",
            f"(mean_value - avg(mean_value) {metric_window}) / (stddev_samp(mean_value) {metric_window} + 1e-9) AS z_score",
        )
    )


def box_stats(
    members: DataFrame, metrics: Sequence[str] = PROFILE_METRICS
) -> DataFrame:
    """Compute the mean, quartiles, whiskers and outliers of each metric per segment."""
    stats_df = Distribution.of(
        members, get_existing_columns(members, metrics), by=SEGMENT_COLUMNS
    ).box_stats()
    return stats_df.selectExpr(
        "segment_id",
        "column_name AS metric",
        "segment_name",
        "mean",
        *_BOX_STATS_COLUMNS,
    )


def build_segment_report(
    members: DataFrame, metrics: Sequence[str] = REPORT_METRICS
) -> DataFrame:
    """Combine segment size, profile and box-plot statistics per segment and metric. Scans ``members`` three times."""
    sizes_df = members.groupBy("segment_id").agg(expr("count(*) AS customers"))
    return (
        profiles(members, metrics)
        .join(sizes_df, "segment_id")
        .join(box_stats(members, metrics), ["segment_id", "metric"], "left")
        .select(
            "segment_id",
            "metric",
            "customers",
            "n",
            "mean_value",
            "z_score",
            *_BOX_STATS_COLUMNS[1:],
        )
        .fillna({"n": 0, "outliers": 0})
    )


def spending_by_category(members: DataFrame) -> DataFrame:
    category_expr = f"substr(metric, {len('mnt_') + 1}) AS category"
    return box_stats(members, SPENDING_COLUMNS).selectExpr(
        "segment_id",
        category_expr,
        "segment_name",
        "mean AS avg_spend",
        *_BOX_STATS_COLUMNS,
    )


def income_spending_grid(members: DataFrame) -> DataFrame:
    binned_df = members.selectExpr(
        "segment_id",
        f"{floor_to('income', INCOME_CELL)} AS income_from",
        f"{floor_to('total_spending', SPENDING_CELL)} AS spending_from",
        "segment_name",
    )
    return binned_df.groupBy(*binned_df.columns).agg(expr("count(*) AS customers"))
