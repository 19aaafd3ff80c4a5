"""Update customer segment assignments from a stream of customer updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.customers.personas import ASSIGNMENT_COLUMNS, PersonaMatcher
from marketloom.customers.prepare import UPDATE_ORDER_COLUMNS
from marketloom.runtime import new_scratch_path
from marketloom.sources.store import KeyedTable
from marketloom.sources.tables import read_stream, read_table, table_path
from marketloom.streaming.runner import run_stream


def track_segments(
    updates: DataFrame,
    matcher: PersonaMatcher,
    output: str,
    interval: str | None = None,
) -> KeyedTable:
    """Upsert the segment for each customer's latest update into ``current_segments``, handling out-of-order updates."""
    table = KeyedTable(
        updates.sparkSession, f"{output}/current_segments", ["customer_id"]
    )
    assignments_df = matcher.assign_raw(updates).select(
        "customer_id", "update_id", "updated_at", *ASSIGNMENT_COLUMNS
    )
    run_stream(
        assignments_df,
        lambda batch_df, _: table.merge(batch_df, UPDATE_ORDER_COLUMNS),
        output,
        interval,
    )
    return table


def stream_segment_assign(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the available updates and return the segments. Feature scaling is fitted on the first run and reused."""
    output = output or new_scratch_path(spark, "segments")
    profiles, personas = (
        read_table(spark, folder, table) for table in ("customer_profiles", "personas")
    )
    updates = read_stream(
        spark, table_path(folder, "customer_updates"), "customer_updates"
    )
    return track_segments(
        updates,
        PersonaMatcher.fit_once(profiles, personas, f"{output}/matcher"),
        output,
    ).read()
