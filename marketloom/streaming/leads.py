"""Score lead submissions as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.leads.models import LeadModel, LeadStudy
from marketloom.runtime import new_scratch_path
from marketloom.sources.store import KeyedTable, Table
from marketloom.sources.tables import read_stream, read_table, table_path
from marketloom.streaming.runner import run_stream


def score_submissions(
    submissions: DataFrame, model_path: str, output: str, interval: str | None = None
) -> KeyedTable:
    """Deduplicate submissions, score them with the saved model and upsert them into ``scored_submissions``."""
    spark = submissions.sparkSession
    model = LeadModel.load(spark, model_path)
    table = KeyedTable(spark, f"{output}/scored_submissions", ["submission_id"])

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            model.score(batch_df, "submission_id", "lead_id", "submitted_at"),
            batch=batch_id,
        )

    run_stream(
        submissions.dropDuplicates(["submission_id"]), score_batch, output, interval
    )
    return table


def stream_lead_scoring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score the available submissions with a saved random forest, trained on historical leads on the first run."""
    output = output or new_scratch_path(spark, "lead-stream")
    model_path = f"{output}/models/random_forest"
    if not Table(spark, model_path).exists():
        LeadStudy.of(read_table(spark, folder, "leads")).forest().save(model_path)
    submissions = read_stream(spark, table_path(folder, "open_leads"), "open_leads")
    return score_submissions(submissions, model_path, output).read()
