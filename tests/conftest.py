from __future__ import annotations

import os

import pytest

from marketloom.settings import build_session
from tests.odd_tables import copy_with_row_limit, copy_with_edge_cases
from tests.support import DISTRIBUTED_PATH_CONF, session_settings


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        # On tiny tables the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("marketloom tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tables() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    """Return the path of a dataset large enough to evaluate models on held-out data."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tables, tmp_path_factory) -> str:
    return copy_with_edge_cases(tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tables, tmp_path_factory) -> str:
    return copy_with_row_limit(tables, tmp_path_factory.mktemp("empty"), 0)


@pytest.fixture(scope="session")
def three_row_tables(tables, tmp_path_factory) -> str:
    return copy_with_row_limit(tables, tmp_path_factory.mktemp("three"), 3)


@pytest.fixture(params=["small_routes", "cluster_routes"])
def both_routes(request, spark):
    """Run a test twice: with the default size thresholds, and with ones that force the distributed code paths."""
    with session_settings(
        spark, DISTRIBUTED_PATH_CONF if request.param == "cluster_routes" else {}
    ):
        yield request.param
