from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from marketloom.operators.recommend.matrix import RatingMatrix
from marketloom.ratings import plain_sql, queries
from marketloom.ratings.prepare import prepare_ratings
from marketloom.runtime import measure
from marketloom.sources.tables import read_table
from tests.support import run_sql


@pytest.fixture(scope="module")
def matrix(spark, odd_tables) -> RatingMatrix:
    """Build a matrix from the edge-case ratings, with one user and one product entirely in the test set."""
    prepared_df = prepare_ratings(read_table(spark, odd_tables, "ratings")).df
    is_test_expr = "is_test OR user_id = '' OR product_id = '' AS is_test"
    return RatingMatrix.of(prepared_df.selectExpr("* EXCEPT (is_test)", is_test_expr))


def test_evaluation_compares_both_iteration_counts_on_test_set(spark, tables):
    metrics = queries.factor_evaluation(spark, tables).toPandas().set_index("passes")
    prepared = run_sql(plain_sql.RATINGS_PREPARE, tables).to_pandas()
    assert (
        sorted(metrics.index) == [20, 30]
        and "rmse" in metrics.best_in[metrics.rmse.idxmin()]
    )
    assert (metrics.rmse < 0.95 * prepared.rating[prepared.is_test].std()).all()
