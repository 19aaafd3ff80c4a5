"""Test that neighbour models give the same results on the blockwise path, which avoids shuffling entity pairs."""

from __future__ import annotations

import numpy as np
import pytest

from marketloom import settings
from marketloom.operators.ranking import top_k
from marketloom.operators.recommend import neighbours, similarity
from marketloom.operators.recommend.matrix import RatingMatrix
from marketloom.operators.recommend.neighbours import (
    KnnSetting,
    Neighbourhood,
    to_entity_columns,
    weighted_means,
)
from marketloom.operators.recommend.similarity import MEASURES
from marketloom.ratings.recommenders import baseline_similarity_table
from marketloom.runtime import literal_table
from tests.support import assert_same_rows, session_settings

# With these limits, the first user is too large for a single block.
SMALL_BLOCK_CONF = {settings.WINDOW_ROWS.key: 200, settings.TASK_ROWS.key: 150}


@pytest.fixture(scope="module")
def matrix(spark) -> RatingMatrix:
    """Build synthetic ratings with six clusters, one user who rates every product and one cold-start user."""
    rng = np.random.default_rng(3)
    is_rated = (np.arange(60)[:, None] % 6 == np.arange(72) % 6) & (
        rng.random((60, 72)) < 0.6
    )
    is_rated[0] = True
    rows = [
        (
            f"{user:02}",
            f"{product:02}",
            rng.integers(2, 11) / 2,
            bool(rng.random() < 0.2),
        )
        for user, product in np.argwhere(is_rated)
    ]
    schema = "user_id string, product_id string, rating double, is_test boolean"
    return RatingMatrix.of(
        literal_table(spark, [*rows, ("new", "new", 3.0, True)], schema)
    )


def test_estimates_do_not_build_pair_table(spark, matrix, monkeypatch):
    models = {
        f"{name} {k}": KnnSetting("user", name, k, min_k=k - 1)
        for name in MEASURES
        for k in (2, 4)
    }
    targets_df = to_entity_columns("user", matrix.cells.df)
    neighbourhood = Neighbourhood.of(matrix.training, "user", list(MEASURES))
    with monkeypatch.context() as patch, session_settings(spark, SMALL_BLOCK_CONF):
        patch.delattr(neighbours, "pair_sums")
        assert neighbourhood.blocks(targets_df).heavy.rows == 1
        actual = neighbourhood.estimates(targets_df, models).toArrow()
    assert_same_rows(
        actual, weighted_means(neighbourhood.candidates(targets_df, 4), models)
    )


def test_nearest_neighbours_do_not_build_pair_table(spark, matrix, monkeypatch):
    pairs_df = Neighbourhood.of(matrix.training, "user", ["pearson"]).acquainted()
    expected = top_k(
        pairs_df, ["entity"], [pairs_df.pearson.desc(), "neighbour"], 7
    ).toArrow()
    monkeypatch.delattr(neighbours, "pair_sums")
    with session_settings(spark, SMALL_BLOCK_CONF):
        assert_same_rows(
            Neighbourhood.of(matrix.training, "user", ["pearson"]).nearest(
                7, "pearson"
            ),
            expected,
        )


def test_closest_neighbour_with_min_rating_does_not_build_pair_table(
    spark, matrix, monkeypatch
):
    targets_df = to_entity_columns("user", matrix.test)
    candidates_df = (
        Neighbourhood.of(matrix.training, "user")
        .candidates(targets_df, 1)
        .filter("rating >= 3.5")
    )
    expected = top_k(
        candidates_df,
        ["entity", "counterpart"],
        [candidates_df.cosine.desc(), "neighbour"],
        1,
    ).toArrow()
    monkeypatch.delattr(neighbours, "pair_sums")
    with session_settings(spark, SMALL_BLOCK_CONF):
        actual = Neighbourhood.of(matrix.training, "user").closest(targets_df, 3.5)
        assert_same_rows(actual, expected.select(actual.columns))


def test_baseline_similarities_do_not_build_pair_table(spark, matrix, monkeypatch):
    prepared = matrix.cells.bounding(matrix.cells.df.drop("user_no", "product_no"))
    expected = baseline_similarity_table(prepared, "user").toArrow()
    monkeypatch.delattr(similarity, "pair_sums")
    with session_settings(spark, SMALL_BLOCK_CONF):
        assert_same_rows(baseline_similarity_table(prepared, "user"), expected)
