"""Write the exploration reports. Each subject is prepared once, and its reports are built concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketloom.customers import reports as on_customers
from marketloom.customers.prepare import prepare_customers
from marketloom.leads import reports as on_leads
from marketloom.leads.prepare import PreparedLeads
from marketloom.operators.joins import union_all
from marketloom.ratings import reports as on_ratings
from marketloom.ratings.prepare import prepare_ratings
from marketloom.runtime import new_scratch_path, materialize, run_concurrently
from marketloom.sources.queries import source_column_profile
from marketloom.sources.store import Table
from marketloom.sources.tables import read_table

ReportBuilders = Mapping[str, Callable[[], DataFrame]]

SUBJECTS = ("sources", "customers", "leads", "ratings")


def customer_reports(prepared: DataFrame) -> dict:
    return {
        "customers_histograms": partial(on_customers.histograms, prepared),
        "customers_density_curves": partial(on_customers.density_curves, prepared),
        "customers_correlations": partial(on_customers.pairwise_correlations, prepared),
        "customers_age_income_grid": partial(on_customers.age_income_grid, prepared),
        "campaign_acceptance_rates": partial(on_customers.campaign_rates, prepared),
    }


def lead_reports(prepared: DataFrame) -> dict:
    return {
        "leads_class_balance": partial(on_leads.class_balance, prepared),
        "leads_density_by_status": partial(on_leads.density_by_status, prepared),
        "leads_conversion_by_category": partial(
            on_leads.conversion_by_category, prepared
        ),
        "leads_correlations": partial(on_leads.pairwise_correlations, prepared),
        "leads_box_stats_by_status": partial(on_leads.box_stats_by_status, prepared),
    }


def rating_reports(raw: DataFrame, prepared: DataFrame) -> dict:
    return {
        "ratings_stats": partial(on_ratings.stats, raw, prepared),
        "ratings_star_distribution": partial(
            on_ratings.star_distribution, raw, prepared
        ),
        "ratings_most_active": partial(on_ratings.most_active, prepared),
        "ratings_activity_histograms": partial(
            on_ratings.activity_histograms, prepared
        ),
    }


def write_reports(
    spark: SparkSession,
    output: str,
    reports: ReportBuilders,
    as_csv: Collection[str] = (),
) -> dict[str, Table]:
    """Build each report and overwrite the table of the same name under ``output``."""

    def write_report(name: str) -> Table:
        file_format = "csv" if name in as_csv else "parquet"
        return Table(spark, f"{output}/{name}").replace(
            reports[name](), file_format=file_format
        )

    return dict(
        zip(
            reports,
            run_concurrently(spark, *(partial(write_report, name) for name in reports)),
        )
    )


def rounded(df: DataFrame, decimals: int = 4) -> DataFrame:
    """Round all double columns for display."""
    return df.selectExpr(
        *(
            f"bround({name}, {decimals}) AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        )
    )


def _get_subject_reports(
    spark: SparkSession, folder: str, subject: str
) -> ReportBuilders:
    if subject == "sources":
        return {"source_column_profile": partial(source_column_profile, spark, folder)}
    if subject == "customers":
        return customer_reports(
            materialize(
                prepare_customers(read_table(spark, folder, "customer_profiles"))
            )
        )
    if subject == "leads":
        return lead_reports(
            PreparedLeads.of(read_table(spark, folder, "leads")).leads.df
        )
    ratings = read_table(spark, folder, "ratings")
    return rating_reports(ratings, prepare_ratings(ratings).df)


def profile_reports_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    subjects: Sequence[str] = SUBJECTS,
) -> DataFrame:
    """Write all reports for the given subjects, then read them back and return each report's row count."""
    if not subjects or set(subjects) - set(SUBJECTS):
        raise ValueError(f"choose subjects from {SUBJECTS}")
    output = output or new_scratch_path(spark, "reports")

    def write_and_count(subject: str) -> DataFrame:
        return union_all(
            table.read().selectExpr(
                f"'{name}' AS report",
                f"'{subject}' AS subject",
                "count(*) AS row_count",
            )
            for name, table in write_reports(
                spark, output, _get_subject_reports(spark, folder, subject)
            ).items()
        )

    return union_all(
        run_concurrently(
            spark,
            *(partial(write_and_count, subject) for subject in dict.fromkeys(subjects)),
        )
    )
