"""Ready-made customer queries. Each takes a session and the folder that holds the source tables.

Queries that save what they fitted put it at ``model_path``, or else in a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.customers import reports, segment_reports
from marketloom.customers.personas import (
    ASSIGNMENT_COLUMNS,
    PersonaMatcher,
    count_segment_migrations,
)
from marketloom.customers.prepare import (
    impute_keeping_outliers,
    prepare_customers,
    select_non_constant_numeric_columns,
)
from marketloom.customers.segments import (
    DEFAULT_NUM_SEGMENTS,
    CustomerFeatureSpace,
    PersonaSegments,
    SegmentModel,
    fit_segments_with_outliers,
)
from marketloom.functions.expressions import literal_array
from marketloom.operators.profiling import get_numeric_columns, numeric_summary, preview
from marketloom.runtime import new_scratch_path, materialize
from marketloom.sources.store import Table
from marketloom.sources.tables import read_table


def _read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_profiles")


def _build_feature_space(spark: SparkSession, folder: str) -> CustomerFeatureSpace:
    return CustomerFeatureSpace.of(
        _read_profiles(spark, folder).drop("education", "marital_status")
    )


def _fit_persona_matcher(spark: SparkSession, folder: str) -> PersonaMatcher:
    return PersonaMatcher.fit(
        _read_profiles(spark, folder), read_table(spark, folder, "personas")
    )


def _assign_personas(spark: SparkSession, folder: str) -> DataFrame:
    matcher = _fit_persona_matcher(spark, folder)
    return matcher.assign(matcher.cleaner.prepare(_read_profiles(spark, folder)))


def _build_persona_segments(spark: SparkSession, folder: str) -> PersonaSegments:
    return PersonaSegments.of(
        _build_feature_space(spark, folder), read_table(spark, folder, "personas")
    )


def customers_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customer records and derive age, tenure, totals and household features."""
    return prepare_customers(_read_profiles(spark, folder))


def customers_impute_keep_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values with column medians. Unlike ``customers_prepare``, this keeps every customer."""
    return impute_keeping_outliers(_read_profiles(spark, folder))


def customers_drop_constant_columns(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write the numeric customer table without its constant columns and return it in long format."""
    table = Table(spark, output_path or new_scratch_path(spark, "varying")).replace(
        select_non_constant_numeric_columns(_read_profiles(spark, folder))
    )
    wide_df = table.read()
    value_cols = wide_df.columns[1:]
    return wide_df.selectExpr(
        "customer_id", f"posexplode(array({', '.join(value_cols)})) AS (place, value)"
    ).selectExpr(
        "customer_id",
        f"string({literal_array(value_cols)}[place]) AS column_name",
        "place + 1 AS ordinal",
        "double(value) AS column_value",
    )


def customers_scaled_features(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Standardize features to z-scores so that none dominates distances, and save the ``cleaner`` and ``scaler``."""
    feature_space = _build_feature_space(spark, folder)
    model_path = model_path or new_scratch_path(spark, "customer-scaling")
    feature_space.cleaner.save(spark, f"{model_path}/cleaner")
    feature_space.scaler.save(spark, f"{model_path}/scaler")
    return feature_space.scaled()


def customers_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute descriptive statistics for the cleaned numeric columns, including derived ones."""
    prepared = customers_prepare(spark, folder)
    return numeric_summary(
        prepared, get_numeric_columns(prepared, without=["customer_id"])
    )


def customers_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic preview of the first 100 prepared customers, ordered by ``customer_id``."""
    return preview(
        customers_prepare(spark, folder).select(
            "customer_id", *reports.PREVIEW_COLUMNS
        ),
        ["customer_id"],
    )


def customers_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms for income and each spending category."""
    return reports.histograms(customers_prepare(spark, folder))


def customers_density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate density curves for income and each spending category."""
    return reports.density_curves(customers_prepare(spark, folder))


def customers_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for every numeric column to identify outliers."""
    return reports.box_stats(customers_prepare(spark, folder))


def customers_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns."""
    return reports.pairwise_correlations(customers_prepare(spark, folder))


def customers_income_by_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for income by marital status. Status values are not normalized."""
    return reports.compute_income_by_marital_status(customers_prepare(spark, folder))


def customers_age_income_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by age bin, income bin and education level for a binned scatter plot."""
    return reports.age_income_grid(customers_prepare(spark, folder))


def customers_channel_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the joint distribution of usage for each pair of sales channels."""
    return reports.count_channel_pairs(customers_prepare(spark, folder))


def campaign_acceptance_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank campaigns by acceptance rate, lowest first."""
    return reports.campaign_rates(customers_prepare(spark, folder))


def segment_kmeans_fit(
    spark: SparkSession,
    folder: str,
    num_segments: int = DEFAULT_NUM_SEGMENTS,
    seed: int = 42,
    model_path: str | None = None,
) -> DataFrame:
    """Fit a k-means model, save it with its scaling parameters, and return the saved centroids."""
    model_path = model_path or new_scratch_path(spark, "segment-model")
    _build_feature_space(spark, folder).fit(num_segments, seed).save(spark, model_path)
    return Table(spark, model_path).read()


def segment_kmeans_keep_outliers(
    spark: SparkSession, folder: str, num_segments: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Fit k-means segments on all customers, including outliers, using only the source numeric columns."""
    return fit_segments_with_outliers(_read_profiles(spark, folder), num_segments)


def segment_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute clustering metrics for k from 2 to 10 to help choose the number of segments."""
    return _build_feature_space(spark, folder).sweep()


def segment_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to the nearest persona."""
    return _assign_personas(spark, folder).select("customer_id", *ASSIGNMENT_COLUMNS)


def segment_refine(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the persona segments by fitting them to the current customer data."""
    return _build_persona_segments(spark, folder).refined()


def segment_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute silhouette scores to measure how well the persona segments are separated."""
    return _build_persona_segments(spark, folder).silhouettes()


def segment_silhouette_squared(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's silhouette score for their persona segment, using squared Euclidean distance."""
    return _build_persona_segments(spark, folder).squared_silhouettes()


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and key metric averages of each persona segment."""
    return segment_reports.summary(_assign_personas(spark, folder))


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean of each profile metric per persona segment and its z-score across segments."""
    return segment_reports.profiles(_assign_personas(spark, folder))


def segment_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for each profile metric per persona segment."""
    return segment_reports.box_stats(_assign_personas(spark, folder))


def segment_spending_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize spending by persona segment and product category."""
    return segment_reports.spending_by_category(_assign_personas(spark, folder))


def segment_income_spending_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers by segment, income bin and spending bin for a binned scatter plot."""
    return segment_reports.income_spending_grid(_assign_personas(spark, folder))


def fitted_segment_report(
    spark: SparkSession, folder: str, saved_model_path: str | None = None
) -> DataFrame:
    """Report each k-means segment's size and the mean, z-score and spread of 19 metrics, using a saved or new model."""
    if saved_model_path:
        model = SegmentModel.load(spark, saved_model_path)
        prepared = model.cleaner.prepare(_read_profiles(spark, folder))
    else:
        feature_space = _build_feature_space(spark, folder)
        model = feature_space.fit()
        prepared = feature_space.prepared.df
    assigned_df = segment_reports.fill_segment_names(
        materialize(model.assign(prepared)).withColumnRenamed("segment", "segment_id")
    )
    report_df = segment_reports.build_segment_report(assigned_df).withColumnRenamed(
        "segment_id", "segment"
    )
    return report_df.join(model.centres(spark).select("segment", "centre"), "segment")


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count segment transitions after applying pending updates, including unchanged, new and unassigned customers."""
    return count_segment_migrations(
        _read_profiles(spark, folder),
        read_table(spark, folder, "customer_updates"),
        _fit_persona_matcher(spark, folder),
    )
