"""End-to-end tests of job outputs and how reruns or interruptions affect them."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest

from marketloom.__main__ import main
from marketloom.leads.plain_sql import LEADS_PREPARE
from marketloom.plans import plain_sql
from marketloom.plans.exploration import profile_reports_run
from marketloom.plans.lead_conversion import lead_conversion_run, run_lead_conversion
from marketloom.plans.segmentation import run_segmentation, segmentation_run
from marketloom.ratings.plain_sql import KNN_EVALUATION, RATINGS_MOST_ACTIVE
from marketloom.sources.store import Table
from marketloom.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


def write_source_files(data_dir: str, table_name: str, output_dir: Path) -> str:
    """Reconstruct the source text files from a table of raw lines."""
    output_dir.mkdir()
    for index, (_, lines) in enumerate(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet").groupby("file_name")
    ):
        (output_dir / f"{index}.txt").write_text(
            "\n".join(lines.sort_values("line_no").raw_line), encoding="utf-8"
        )
    return str(output_dir)


def expected_rows_after_merge(data_dir: str) -> pd.DataFrame:
    ratings = run_sql(plain_sql.RATINGS_MERGE_DELIVERIES, data_dir).to_pandas()
    for column, min_count in (("user_id", 50), ("product_id", 5)):
        ratings = ratings[ratings.groupby(column).rating.transform("size") >= min_count]
    return ratings


def test_rerun_overwrites_reports(spark, tables, tmp_path):
    all_reports = profile_reports_run(spark, tables, str(tmp_path)).collect()
    assert len(all_reports) == 15 and all(row.row_count > 0 for row in all_reports)
    rerun_reports = profile_reports_run(
        spark, tables, str(tmp_path), subjects=["leads"]
    ).collect()
    assert sorted(rerun_reports) == sorted(
        row for row in all_reports if row.subject == "leads"
    )
    with pytest.raises(ValueError, match="choose subjects"):
        profile_reports_run(spark, tables, str(tmp_path), subjects=["orders"])


def test_segmentation_output_tables_match_returned_dataframe(
    spark, odd_tables, tables, tmp_path
):
    result_df = segmentation_run(spark, odd_tables, f"{tmp_path}/out")
    output_table = Table(spark, f"{tmp_path}/out/customer_segments")
    assert_same_rows(output_table.read().select(*result_df.columns), result_df)
    summary = (
        Table(spark, f"{tmp_path}/out/segment_summary")
        .read()
        .toPandas()
        .sort_values("segment_id")
    )
    assert dict(zip(summary.segment_id, summary.customers)) == dict(
        result_df.groupBy("segment").count().collect()
    )
    assert summary.avg_spending.is_monotonic_increasing
    personas = pd.read_parquet(f"{tables}/personas.parquet").sort_values("segment_id")
    assert list(summary.segment_name) == list(personas.segment_name)

    input_dir = write_source_files(tables, "customer_lines", tmp_path / "in")
    rerun_df = run_segmentation(spark, input_dir, f"{tmp_path}/out", segments=2)
    assert {row.segment_name for row in output_table.read().collect()} == {
        "cluster_0",
        "cluster_1",
    }
    assert output_table.read().count() == rerun_df.count() > 100


def test_cli_ingest_writes_accepted_leads(spark, tables, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("marketloom.__main__.build_session", lambda name: spark)
    input_dir = write_source_files(tables, "lead_lines", tmp_path / "in")
    main(
        [
            "ingest",
            "--kind",
            "leads",
            "--lines",
            input_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert "verdict" in capsys.readouterr().out
    accepted_sql = f"SELECT * EXCLUDE (line_id, verdict) FROM ({plain_sql.LEADS_INGEST}) WHERE verdict = 'ok'"
    expected = run_sql(accepted_sql, tables)
    assert_same_rows(
        Table(spark, f"{tmp_path}/out/accepted").read().drop("line_id"), expected
    )
