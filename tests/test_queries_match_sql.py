"""Test each query that has a reference SQL implementation against it, on edge-case data and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_sql

_QUERY_MODULES = {
    "sources": ["queries"],
    "customers": ["queries"],
    "leads": ["queries"],
    "ratings": ["queries"],
    "streaming": ["ratings", "segments"],
}

# A query's reference SQL is the uppercase constant of the same name in its package's ``plain_sql`` module.
CASES = {
    name: (query, sql)
    for package, modules in _QUERY_MODULES.items()
    for module in modules
    for name, query in vars(import_module(f"marketloom.{package}.{module}")).items()
    if callable(query) and not name.startswith("_")
    if isinstance(
        sql := getattr(
            import_module(f"marketloom.{package}.plain_sql"), name.upper(), None
        ),
        str,
    )
}


@pytest.fixture(scope="module")
def results(request, spark, odd_tables, empty_tables):
    """Run the selected cases in a thread pool, since a single case leaves most cores idle."""
    data_dirs = {"odd": odd_tables, "empty": empty_tables}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query_and_reference(name: str, rows: str) -> tuple:
        query, sql = CASES[name]
        return query(spark, data_dirs[rows]).toArrow(), run_sql(sql, data_dirs[rows])

    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["rows"]): pool.submit(run_query_and_reference, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("rows", ["odd", "empty"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(results, name, rows):
    assert_same_rows(*results[name, rows].result())
