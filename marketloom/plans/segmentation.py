"""Cluster raw customer records into named segments, and write segment reports and a customer export for marketing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.customers import segment_reports
from marketloom.customers.personas import collect_personas
from marketloom.customers.segments import (
    DEFAULT_NUM_SEGMENTS,
    K_SWEEP_RANGE,
    CustomerFeatureSpace,
    SegmentModel,
)
from marketloom.functions.expressions import map_values
from marketloom.operators.ranking import get_latest_records
from marketloom.plans.exploration import customer_reports, write_reports
from marketloom.plans.ingest import ingest, load_source
from marketloom.runtime import new_scratch_path, materialize, run_concurrently
from marketloom.sources.delimited import CUSTOMER_FILES
from marketloom.sources.store import Table
from marketloom.sources.tables import CUSTOMER_SCHEMA, read_table


def run_segmentation(
    spark: SparkSession,
    customers: DataFrame | str,
    output: str,
    personas: DataFrame | None = None,
    segments: int = DEFAULT_NUM_SEGMENTS,
    seed: int = 42,
) -> DataFrame:
    """Segment customers from a DataFrame or a path of TSV files, and return them with their assigned segments.

    Segments are numbered in ascending order of spending and named after the persona with the same ID, if any.
    """
    feature_space = CustomerFeatureSpace.of(
        load_source(spark, customers, "customer_profiles", output)
    )
    persona_rows = [] if personas is None else collect_personas(personas)
    name_expr = map_values(
        "segment",
        {persona["segment_id"]: persona["segment_name"] for persona in persona_rows},
    )

    def build_segments() -> DataFrame:
        model, sweep = feature_space.fit_and_sweep(segments, K_SWEEP_RANGE, seed)
        model.save(spark, f"{output}/segment_model")
        assigned = materialize(model.assign(feature_space.prepared.df)).selectExpr(
            "*", f"{name_expr} AS segment_name"
        )
        members = segment_reports.fill_segment_names(
            assigned.withColumnRenamed("segment", "segment_id")
        )
        segmented = members.withColumnRenamed("segment_id", "segment")
        reports = {
            "customer_segments": lambda: segmented,
            "segment_k_sweep": lambda: sweep,
            "segment_summary": partial(segment_reports.summary, members),
            "segment_profiles": partial(segment_reports.profiles, members),
            "segment_spending_by_category": partial(
                segment_reports.spending_by_category, members
            ),
            "segment_income_spending_grid": partial(
                segment_reports.income_spending_grid, members
            ),
        }
        write_reports(spark, output, reports, as_csv=["customer_segments"])
        return segmented

    return run_concurrently(
        spark,
        build_segments,
        lambda: write_reports(
            spark, output, customer_reports(feature_space.prepared.df)
        ),
    )[0]


def segmentation_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the segmentation on the source tables, and return each customer's segment and key attributes."""
    profiles, personas = (
        read_table(spark, folder, table) for table in ("customer_profiles", "personas")
    )
    segmented = run_segmentation(
        spark, profiles, output or new_scratch_path(spark, "segmentation"), personas
    )
    return segmented.select(
        "customer_id", "income", "age", "total_spending", "segment", "segment_name"
    )


def segment_new_customers(
    spark: SparkSession,
    profiles: DataFrame,
    lines: DataFrame | str,
    model_path: str,
    output: str,
) -> DataFrame:
    """Assign existing and newly ingested customers to a saved model's segments, and write ``extended_customers``.

    ``lines`` is a DataFrame of raw lines or a path of TSV files. Invalid lines are quarantined, records for existing
    customers are ignored, and new customers are deduplicated by keeping their last line. The model is not refitted.
    """
    model = SegmentModel.load(spark, model_path)
    accepted = ingest(
        spark, lines, CUSTOMER_FILES, f"{output}/delivery"
    ).accepted.read()
    new_customers = get_latest_records(accepted, ["customer_id"], ["line_id"]).join(
        profiles, "customer_id", "left_anti"
    )
    all_customers = profiles.selectExpr(*CUSTOMER_SCHEMA, "false AS is_new").union(
        new_customers.selectExpr(*CUSTOMER_SCHEMA, "true")
    )
    return (
        Table(spark, f"{output}/extended_customers")
        .replace(model.locate(model.cleaner.prepare(all_customers)))
        .read()
    )


def new_customers_segment_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit and save a segment model on existing customers, then use it to assign the newly ingested ones."""
    output = output or new_scratch_path(spark, "new-customers")
    profiles, lines = (
        read_table(spark, folder, table)
        for table in ("customer_profiles", "customer_lines")
    )
    CustomerFeatureSpace.of(profiles).fit().save(spark, f"{output}/segment_model")
    assigned = segment_new_customers(
        spark, profiles, lines, f"{output}/segment_model", output
    )
    return assigned.select(
        "customer_id",
        "is_new",
        "income",
        "age",
        "total_spending",
        "segment",
        "distance",
    )
