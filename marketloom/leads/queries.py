"""Ready-made lead queries. Each takes a session and the folder that holds the source tables.

Queries that save what they fitted put it at ``model_path``, or else in a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import literal
from marketloom.leads import reports
from marketloom.leads.features import LeadEncoder
from marketloom.leads.prepare import (
    MEASURE_COLUMNS,
    PreparedLeads,
    clean_leads,
    encode_categoricals,
    get_labelled_leads,
    split_leads,
)
from marketloom.operators.distributions import Distribution
from marketloom.operators.joins import union_all
from marketloom.operators.profiling import (
    top_value_counts,
    get_numeric_columns,
    numeric_summary,
    preview,
    get_string_columns,
)
from marketloom.runtime import new_scratch_path, run_concurrently
from marketloom.sources.tables import read_table


def _read_leads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leads")


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return split_leads(
        get_labelled_leads(_read_leads(spark, folder)).select("lead_id", "status")
    )


def leads_prepare(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Impute missing values, clip outliers, encode categoricals and hold out a stratified 20% test set. Saves ``cleaner``."""
    prepared = PreparedLeads.of(_read_leads(spark, folder))
    prepared.cleaner.save(
        spark, f"{model_path or new_scratch_path(spark, 'lead-preparation')}/cleaner"
    )
    return prepared.leads.df.drop("fold")


def leads_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic preview of the first 100 cleaned leads, ordered by ``lead_id``."""
    return preview(clean_leads(_read_leads(spark, folder)), ["lead_id"])


def leads_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute descriptive statistics of the numeric columns after cleaning."""
    cleaned_df = clean_leads(_read_leads(spark, folder))
    return numeric_summary(cleaned_df, get_numeric_columns(cleaned_df))


def leads_box_stats_before_clipping(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box-plot statistics of raw age and site activity, to show the outliers before clipping."""
    return (
        Distribution.of(get_labelled_leads(_read_leads(spark, folder)), MEASURE_COLUMNS)
        .box_stats()
        .drop("mean")
    )


def leads_cv_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-validation fold of each training lead."""
    return _split(spark, folder).filter("NOT is_test").drop("is_test")


def leads_feature_matrix(
    spark: SparkSession,
    folder: str,
    keep_first: bool = False,
    model_path: str | None = None,
) -> DataFrame:
    """Return the feature matrix in long format, one row per lead and feature. Saves ``cleaner`` and ``encoder``."""
    model_path = model_path or new_scratch_path(spark, "lead-preparation")
    prepared_df = leads_prepare(spark, folder, model_path)
    encoder = LeadEncoder.fit(prepared_df.filter("NOT is_test"), keep_first)
    encoder.save(spark, f"{model_path}/encoder")
    return encoder.long_form(prepared_df)


def leads_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the most frequent values in each string column, to spot data entry errors before cleaning."""
    leads_df = _read_leads(spark, folder)
    return top_value_counts(
        leads_df, get_string_columns(leads_df, without=["lead_id"])
    ).withColumnRenamed("count", "leads")


def leads_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count converted and unconverted leads overall and in the training and test sets."""
    return reports.class_balance(_split(spark, folder))


def leads_conversion_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute conversion rates by occupation, first interaction, profile completion and last activity."""
    return reports.conversion_by_category(
        encode_categoricals(get_labelled_leads(_read_leads(spark, folder)))
    )


def leads_conversion_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Rank marketing channels by conversion rate."""
    return reports.compute_conversion_by_channel(
        get_labelled_leads(encode_categoricals(_read_leads(spark, folder)))
    )


def leads_box_stats_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box-plot statistics of age and site activity by conversion status."""
    return reports.box_stats_by_status(clean_leads(_read_leads(spark, folder)))


def leads_density_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute density estimates of age and site activity by conversion status."""
    return reports.density_by_status(clean_leads(_read_leads(spark, folder)))


def leads_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the numeric lead columns, including conversion status."""
    return reports.pairwise_correlations(clean_leads(_read_leads(spark, folder)))
