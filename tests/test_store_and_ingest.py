from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from marketloom.sources.store import KeyedTable, Table
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_same_rows


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/with space")
    assert not table.exists()
    original_df = table.replace(spark.range(3), {"night": 1}).read()
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).selectExpr("IF(id = 7, raise_error('stopped'), id) AS id"),
            {"night": 2},
        )
    df, metadata = table.read_with_notes()
    assert (df.count(), metadata) == (3, {"night": 1})

    original_location = table.location()
    assert table.replace(spark.range(5)).read().count() == 5
    assert original_df.count() == 3 and table.superseded() == [original_location]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, 0.1) for text in (*EDGE_CASE_TEXTS, " padded ", None)],
        "text string, number double",
    )
    table = Table(spark, str(tmp_path)).replace(df, file_format="csv")
    assert_same_rows(table.read(), df)
    assert {
        part_file.read_text().splitlines()[0] for part_file in tmp_path.glob("*/*.csv")
    } == {"text,number"}


def test_merge_keeps_latest_record_regardless_of_batch_order(
    spark, tmp_path, both_routes
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    batches = [
        [(1, None, "a"), (2, 5, "b")],
        [(1, 1, "c"), (2, 4, "late"), (3, 1, "d"), (3, 2, None)],
        [(1, 2, "e")],
    ]
    for batch in batches + batches[::-1]:
        table.merge(
            spark.createDataFrame(batch, "key int, at int, value string"), ["at"]
        )
    assert sorted(table.read().collect()) == [(1, 2, "e"), (2, 5, "b"), (3, 2, None)]


def test_upsert_is_idempotent_per_batch_and_compacts_changes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for batch_id in range(18):
        for value in (batch_id, -1):
            table.upsert(
                spark.range(batch_id, batch_id + 2, numPartitions=1).selectExpr(
                    "id", f"{value} AS value"
                ),
                batch_id,
            )
    assert dict(table.read().collect()) == {key: min(key, 17) for key in range(19)}
    assert len(table.superseded()) == 17


def test_small_changes_are_compacted_without_rewriting_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    base_location = table.replace(
        spark.range(20_000).selectExpr("id", "0 AS value")
    ).location()
    for value in (1, 2, 3):
        table.upsert(
            spark.range(value, value + 2, numPartitions=1).selectExpr(
                "id", f"{value} AS value"
            )
        )
        table.compact()
    assert table.location() == base_location and len(table.superseded()) == 4
    assert table.read().count() == 20_000
    assert dict(table.read().filter("value > 0").collect()) == {1: 1, 2: 2, 3: 3, 4: 3}


@pytest.fixture
def delivered(tmp_path) -> Path:
    """Create a directory of synthetic rating files. Every tenth line of ``large.csv`` is deliberately malformed."""
    input_dir = tmp_path / "delivered"
    input_dir.mkdir()
    lines = [f"u{n},007,4.5,{n}" if n % 10 else f"damaged {n}" for n in range(1, 2001)]
    (input_dir / "large.csv").write_text("\n".join(lines))
    (input_dir / "windows.csv").write_bytes(b"u,p,1,\r\n\r\nu,p,9,1\r\n")
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b"u,p,2,1\n,p,2,1\n"))
    return input_dir
