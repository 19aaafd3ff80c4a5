"""Test that streaming jobs produce the same table regardless of arrival order, batch boundaries and restarts."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketloom.customers.personas import PersonaMatcher
from marketloom.runtime import get_shared_dir
from marketloom.sources.store import KeyedTable
from marketloom.sources.tables import read_stream, read_table
from marketloom.streaming import plain_sql
from marketloom.streaming.leads import stream_lead_scoring
from marketloom.streaming.ratings import track_daily_ratings, track_product_ratings
from marketloom.streaming.segments import stream_segment_assign, track_segments
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def rough_run(spark, odd_tables, tmp_path: Path, monkeypatch) -> Callable:
    """Stream a table as three shuffled, overlapping files, failing after ``stop_after`` upserts and then restarting."""

    def run_with_restart(table_name: str, job: Callable, stop_after: int):
        rows = pq.read_table(f"{odd_tables}/{table_name}.parquet")
        rows = rows.take(np.random.default_rng(10).permutation(len(rows)))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        upsert_results = []
        original_upsert = KeyedTable.upsert

        def write_input_file(index: int) -> None:
            pq.write_table(
                rows.slice(index * len(rows) // 3, len(rows) // 2),
                input_dir / f"{index}.parquet",
            )

        def upsert_with_injected_failure(*args, **kwargs) -> None:
            upsert_results.append(original_upsert(*args, **kwargs))
            if len(upsert_results) == stop_after:
                raise RuntimeError("stopped")

        def run_job() -> KeyedTable:
            return job(
                read_stream(spark, str(input_dir), table_name, files_per_batch=1),
                f"{tmp_path}/out",
            )

        monkeypatch.setattr(KeyedTable, "upsert", upsert_with_injected_failure)
        write_input_file(0)
        write_input_file(1)
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_job()
        write_input_file(2)
        return run_job().read()

    return run_with_restart


def test_daily_ratings(rough_run, odd_tables):
    actual_df = rough_run("ratings", track_daily_ratings, 2)
    assert_same_rows(
        actual_df, run_sql(plain_sql.STREAM_DAILY_RATING_TREND, odd_tables)
    )


@pytest.mark.parametrize(
    "stop_after", [3, 4], ids=["between the two tables", "after both"]
)
def test_product_ratings(rough_run, odd_tables, stop_after):
    actual_df = rough_run("ratings", track_product_ratings, stop_after).drop("stars")
    assert_same_rows(actual_df, run_sql(plain_sql.STREAM_PRODUCT_RATINGS, odd_tables))


def test_segments(spark, rough_run, odd_tables):
    matcher = PersonaMatcher.fit(
        *(
            read_table(spark, odd_tables, name)
            for name in ("customer_profiles", "personas")
        )
    )
    actual_df = rough_run(
        "customer_updates",
        lambda df, output_path: track_segments(df, matcher, output_path),
        2,
    )
    assert_same_rows(actual_df, run_sql(plain_sql.STREAM_SEGMENT_ASSIGN, odd_tables))


def test_restart_preserves_scaling_and_does_not_leak_rdd_checkpoints(
    spark, tables, tmp_path
):
    table_names = ("personas", "customer_profiles", "customer_updates")
    personas, profiles, updates = (
        pq.read_table(f"{tables}/{name}.parquet") for name in table_names
    )
    (input_dir := tmp_path / "customer_updates.parquet").mkdir()
    pq.write_table(personas, tmp_path / "personas.parquet")
    pq.write_table(profiles, tmp_path / "customer_profiles.parquet")
    pq.write_table(updates[:70], input_dir / "1.parquet")
    stream_segment_assign(spark, str(tmp_path), f"{tmp_path}/out")

    pq.write_table(profiles[:50], tmp_path / "customer_profiles.parquet")
    pq.write_table(updates[70:], input_dir / "2.parquet")
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    checkpoints_before = set(shared_dir.glob("rdd-*"))
    actual_df = stream_segment_assign(spark, str(tmp_path), f"{tmp_path}/out")
    assert set(shared_dir.glob("rdd-*")) <= checkpoints_before
    assert_same_rows(actual_df, run_sql(plain_sql.STREAM_SEGMENT_ASSIGN, tables))


def test_restart_without_new_files_is_idempotent(spark, tables, tmp_path):
    first_result, second_result = (
        stream_lead_scoring(spark, tables, str(tmp_path)).toArrow() for _ in range(2)
    )
    assert_same_rows(first_result, second_result, tolerance=0)
    assert (
        len(first_result) == read_table(spark, tables, "open_leads").distinct().count()
    )
