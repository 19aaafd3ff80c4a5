"""Helpers shared by the tests."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketloom import settings

# Low thresholds that force a few hundred rows onto the code paths for tables too large for one task or a broadcast.
DISTRIBUTED_PATH_CONF = {
    settings.WINDOW_ROWS.key: 3,
    settings.TASK_ROWS.key: 3_000,
    settings.BROADCAST_BYTES.key: 2_000,
    settings.BLOCK_BYTES.key: 16_000,
    settings.TILE_ROWS.key: 20,
    settings.HUB_ROWS.key: 40,
}


@contextmanager
def session_settings(spark: SparkSession, values: dict) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1).mean() / 2


def run_sql(sql: str, data_dir: str, **views: pa.Table) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` and any extra Arrow tables registered as views."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        for name, table in views.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for row, expected_row in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert _is_close(
            row, expected_row, tolerance
        ), f"{actual.column_names}\nfound  {row}\nwanted {expected_row}"


def _to_sorted_rows(table: pa.Table) -> list[list]:
    def floats_last_key(row: list) -> list:
        return [
            (value is None, _round_if_float(value))
            for _, value in sorted(zip(is_float, row), key=lambda x: x[0])
        ]

    is_float = [pa.types.is_floating(column.type) for column in table.columns]
    return sorted(
        (list(row.values()) for row in table.to_pylist()), key=floats_last_key
    )


def _round_if_float(value):
    return round(value, 6) if isinstance(value, float) else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return (
            actual == expected
            or math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or (math.isnan(actual) and math.isnan(expected))
        )
    return actual == expected
