"""Exploratory reports on cleaned leads, comparing converted and unconverted leads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from marketloom.functions.expressions import to_columns, literal
from marketloom.leads.prepare import CATEGORICAL_COLUMNS, FLAG_COLUMNS, MEASURE_COLUMNS
from marketloom.operators.classification import CLASS_NAMES
from marketloom.operators.correlation import compute_correlations
from marketloom.operators.distributions import Distribution
from marketloom.operators.ranking import add_row_number, top_k

_SCOPE_FILTERS = {"all": "true", "train": "NOT is_test", "test": "is_test"}


def class_balance(split: DataFrame) -> DataFrame:
    """Compute the count and share of each class overall and in the training and test sets."""
    struct_exprs = ", ".join(
        f"struct('{scope}' AS scope, {status} AS status, {literal(label)} AS label,"
        f" count_if({predicate} AND status = {status}) AS leads, count_if({predicate}) AS in_scope)"
        for scope, predicate in _SCOPE_FILTERS.items()
        for status, label in CLASS_NAMES.items()
    )
    return (
        split.selectExpr(f"array({struct_exprs}) AS lines")
        .selectExpr("inline(lines)")
        .selectExpr(
            "scope", "status", "label", "leads", "try_divide(leads, in_scope) AS share"
        )
    )


def conversion_by_category(leads: DataFrame) -> DataFrame:
    """Compute the conversion rate per category, ranked in ascending order within each column."""
    rates_df = (
        leads.unpivot(["status"], list(CATEGORICAL_COLUMNS), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(
            *to_columns(
                "count(*) AS leads",
                "sum(status) AS converted",
                "sum(status) / count(*) AS rate",
            )
        )
    )
    return add_row_number(rates_df, ["column_name"], ["rate", "category"]).selectExpr(
        *rates_df.columns, "int(rank) AS rank"
    )


def compute_conversion_by_channel(leads: DataFrame) -> DataFrame:
    """Compute the conversion rate of the leads reached by each channel, ranked in descending order."""
    struct_exprs = ", ".join(
        f"struct('{channel}' AS channel, count_if({channel} = 1) AS leads, count_if({channel} = 1 AND status = 1) AS converted)"
        for channel in FLAG_COLUMNS
    )
    rates_df = (
        leads.selectExpr(f"array({struct_exprs}) AS lines")
        .selectExpr("inline(lines)")
        .selectExpr("*", "try_divide(converted, leads) AS rate")
    )
    return top_k(rates_df, [], [desc_nulls_last("rate"), "channel"], len(FLAG_COLUMNS))


def box_stats_by_status(leads: DataFrame) -> DataFrame:
    return (
        Distribution.of(leads, MEASURE_COLUMNS, by=["status"]).box_stats().drop("mean")
    )


def density_by_status(leads: DataFrame) -> DataFrame:
    return Distribution.of(leads, MEASURE_COLUMNS, by=["status"]).density(margin=3)


def pairwise_correlations(leads: DataFrame) -> DataFrame:
    return compute_correlations(
        leads,
        [
            *MEASURE_COLUMNS,
            *FLAG_COLUMNS,
            "profile_completed_ord",
            "is_professional",
            "status",
        ],
    )
