from __future__ import annotations

from unittest.mock import Mock

import pytest

from marketloom.runtime import (
    briefly_set,
    collect_at_most,
    new_scratch_path,
    measure,
    get_shared_dir,
)
from tests.support import session_settings


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    configured_session = mock_cluster_session("hdfs:///shared")
    get_shared_dir(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session(None))


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path, second_path = (new_scratch_path(spark, "model") for _ in range(2))
    assert first_path != second_path and first_path.startswith(get_shared_dir(spark))


def test_measure_reports_row_count_and_byte_size_of_long_strings(spark):
    measured = measure(
        spark.range(10).selectExpr("id", "repeat('x', 1000) AS text"), highest="max(id)"
    )
    assert (measured.rows, measured.observed, measured.df.count()) == (
        10,
        {"highest": 9},
        10,
    )
    assert 10_000 < measured.bytes < 11_000


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_at_most(spark.range(4), 3, "numbers")


def test_briefly_set_preserves_existing_conf_and_restores_on_exit(spark):
    with session_settings(spark, {"spark.example.chosen": "mine"}):
        with briefly_set(
            spark, {"spark.example.chosen": "other", "spark.example.open": "other"}
        ):
            assert (
                spark.conf.get("spark.example.chosen"),
                spark.conf.get("spark.example.open"),
            ) == ("mine", "other")
        assert (
            spark.conf.get("spark.example.chosen"),
            spark.conf.get("spark.example.open", None),
        ) == ("mine", None)
