"""Exploratory reports that aggregate prepared customer data for common charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from marketloom.customers.prepare import CAMPAIGN_COLUMNS, SPENDING_COLUMNS
from marketloom.functions.expressions import floor_to
from marketloom.operators.correlation import compute_correlations, compute_joint_counts
from marketloom.operators.distributions import Distribution
from marketloom.operators.joins import lookup_join
from marketloom.operators.profiling import get_numeric_columns, get_existing_columns
from marketloom.operators.ranking import add_row_number, top_k
from marketloom.runtime import measure

CHANNEL_COLUMNS = (
    "num_catalog_purchases",
    "num_store_purchases",
    "num_web_purchases",
    "num_web_visits_month",
)
HISTOGRAM_BINS = {"income": 40} | dict.fromkeys(SPENDING_COLUMNS, 30)
PREVIEW_COLUMNS = (
    "income",
    "age",
    "total_spending",
    "total_purchases",
    "total_campaigns",
    "has_children",
)
AGE_CELL = 5
INCOME_CELL = 5000
SPENDING_CELL = 100


def _build_monetary_distribution(prepared: DataFrame) -> Distribution:
    return Distribution.of(
        prepared, get_existing_columns(prepared, list(HISTOGRAM_BINS))
    )


def histograms(prepared: DataFrame) -> DataFrame:
    return (
        _build_monetary_distribution(prepared)
        .histogram(HISTOGRAM_BINS)
        .withColumnRenamed("n", "customers")
    )


def density_curves(prepared: DataFrame) -> DataFrame:
    return _build_monetary_distribution(prepared).density()


def box_stats(prepared: DataFrame) -> DataFrame:
    return (
        Distribution.of(
            prepared, get_numeric_columns(prepared, without=["customer_id"])
        )
        .box_stats()
        .drop("mean")
    )


def pairwise_correlations(prepared: DataFrame) -> DataFrame:
    return compute_correlations(
        prepared, get_numeric_columns(prepared, without=["customer_id"])
    )


def compute_income_by_marital_status(prepared: DataFrame) -> DataFrame:
    return (
        Distribution.of(prepared, ["income"], by=["marital_status"])
        .box_stats()
        .drop("column_name", "mean")
    )


def count_channel_pairs(prepared: DataFrame) -> DataFrame:
    return compute_joint_counts(prepared, CHANNEL_COLUMNS).withColumnRenamed(
        "count", "customers"
    )


def age_income_grid(prepared: DataFrame) -> DataFrame:
    """Count customers by age bin, income bin and education level. Education is also label-encoded for color mapping."""
    bin_counts = measure(
        prepared.selectExpr(
            f"int({floor_to('age', AGE_CELL)}) AS age_from",
            f"{floor_to('income', INCOME_CELL)} AS income_from",
            "education",
        )
        .groupBy("age_from", "income_from", "education")
        .count()
    )
    education_levels = bin_counts.bounding(
        bin_counts.df.select("education").dropna().distinct()
    )
    education_codes = bin_counts.bounding(
        add_row_number(education_levels, [], ["education"])
    )
    return lookup_join(
        bin_counts.df, education_codes, ["education"], "left"
    ).selectExpr(
        "int(coalesce(rank, 0)) - 1 AS education_code",
        "age_from",
        "income_from",
        "education",
        "count AS customers",
    )


def campaign_rates(prepared: DataFrame) -> DataFrame:
    """Compute each campaign's acceptance rate among customers with a non-null response."""
    campaign_cols = get_existing_columns(prepared, CAMPAIGN_COLUMNS)
    totals_df = prepared.selectExpr(
        *(f"count({name}) AS {name}_asked" for name in campaign_cols),
        *(f"coalesce(sum({name}), 0) AS {name}" for name in campaign_cols),
    )
    stack_args = ", ".join(f"'{name}', {name}_asked, {name}" for name in campaign_cols)
    rates_df = totals_df.selectExpr(
        f"stack({len(campaign_cols)}, {stack_args}) AS (campaign, customers, accepted)"
    ).selectExpr("*", "try_divide(accepted, customers) AS rate")
    return top_k(rates_df, [], [asc_nulls_last("rate"), "campaign"], len(campaign_cols))
