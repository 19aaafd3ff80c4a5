"""Test that neighbour models stay exact when popular products and highly active users are handled as hubs."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pytest

from marketloom import settings
from marketloom.operators.recommend import similarity
from marketloom.operators.recommend.matrix import RatingMatrix
from marketloom.operators.recommend.neighbours import KnnSetting, Neighbourhood
from marketloom.ratings import plain_sql, queries
from marketloom.ratings.recommenders import find_most_similar
from marketloom.runtime import literal_table, measure, run_concurrently
from tests.support import assert_same_rows, run_sql, session_settings

HUB_PATH_CONF = {settings.HUB_ROWS.key: 75, settings.TILE_ROWS.key: 200}


@pytest.fixture(scope="module")
def hub_tables(tmp_path_factory) -> str:
    """Write synthetic ratings with sparsely linked clusters, three popular products and two highly active users."""
    rng = np.random.default_rng(8)
    n_users, n_products = 108, 560
    is_rated = np.arange(n_users)[:, None] % 9 == np.arange(n_products) % 9
    is_rated = (is_rated & (rng.random((n_users, n_products)) < 0.9)) | (
        rng.random((n_users, n_products)) < 0.001
    )
    is_rated[:, [7, 100, 333]] = rng.random((n_users, 3)) < 0.97
    is_rated[[5, 60]] = rng.random((2, n_products)) < 0.7
    user_ids, product_ids = np.nonzero(is_rated)
    ratings = pd.DataFrame(
        {"user_id": user_ids.astype(str), "product_id": product_ids.astype(str)}
    )
    rating_values = rng.choice([2.0, 4.0, 5.0], len(user_ids), p=[0.2, 0.2, 0.6])
    ratings = ratings.assign(rating=rating_values, unix_time=1_600_000_000)
    requests = pd.DataFrame(
        {
            "request_id": range(n_users * 2),
            "requested_at": pd.Timestamp(2024, 1, 1, tz="UTC"),
        }
    )
    requests = requests.assign(
        user_id=(requests.index // 2).astype(str), product_id=["7", "8"] * n_users
    )

    data_dir = tmp_path_factory.mktemp("hubs")
    ratings.to_parquet(data_dir / "ratings.parquet")
    requests.to_parquet(data_dir / "rating_requests.parquet", coerce_timestamps="us")
    return str(data_dir)


def assert_queries_match_sql(spark, data_dir: str, query_names: list[str]) -> None:
    def check_query(name: str) -> None:
        assert_same_rows(
            getattr(queries, name)(spark, data_dir),
            run_sql(getattr(plain_sql, name.upper()), data_dir),
        )

    run_concurrently(spark, *(partial(check_query, name) for name in query_names))


def test_hub_product_pair_count_is_linear_in_raters(spark):
    n_users = 6_000
    ratings_df = spark.range(n_users).selectExpr(
        "string(id) AS user_id",
        "explode(array('best seller', string(id div 4))) AS product_id",
        "double(id % 5 + 1) AS rating",
        "false AS is_test",
    )
    neighbourhood = Neighbourhood.of(RatingMatrix.of(ratings_df).training, "user")
    assert neighbourhood.sums.count() == n_users // 4 * 6
    assert neighbourhood.twins.sums.rows == 5 * 5
    assert neighbourhood.nearest(5).count() == 5 * n_users


def test_search_with_many_hubs_avoids_pairing_hub_raters(spark):
    # Synthetic ratings: each user rates up to three of 40 hubs, plus a long-tail product shared with two other users.
    rng = np.random.default_rng(5)
    n_users = 1_500
    n_hubs = 40
    rows = [
        (user, int(product), float(rng.choice([2, 5])))
        for user in range(n_users)
        for product in (
            *rng.choice(n_hubs, rng.integers(1, 4), replace=False),
            n_hubs + user // 3,
        )
    ]
    ratings = measure(
        literal_table(spark, rows, "user_no long, product_no long, rating double")
    )
    targets_df = spark.range(0, n_users, 2, 1).selectExpr(
        "id AS entity", f"id % {n_hubs + 1} AS counterpart"
    )
    models = {name: KnnSetting("user", name, k=2) for name in ("cosine", "msd")}

    def run_knn_queries(neighbourhood: Neighbourhood) -> list:
        return run_concurrently(
            spark,
            lambda: neighbourhood.nearest(3, "msd").toArrow(),
            lambda: neighbourhood.estimates(targets_df, models).toArrow(),
        )

    all_pairs_results = run_knn_queries(Neighbourhood.of(ratings, "user", list(models)))
    with session_settings(
        spark, {settings.HUB_ROWS.key: 10, settings.TASK_ROWS.key: 50_000}
    ):
        hub_neighbourhood = Neighbourhood.of(ratings, "user", list(models))
        for actual, expected in zip(
            run_knn_queries(hub_neighbourhood), all_pairs_results
        ):
            assert_same_rows(actual, expected)
    assert hub_neighbourhood.twins.hubs.rows == n_hubs and "sums" not in vars(
        hub_neighbourhood.twins
    )


def test_estimates_support_64_bit_ids(spark):
    df = spark.createDataFrame(
        [(2**40, 1, 4.0), (2**41, 1, 2.0), (7, 2, 1.0)],
        ["user_no", "product_no", "rating"],
    )
    targets_df = spark.createDataFrame([(2**41, 1)], ["entity", "counterpart"])
    actual = Neighbourhood.of(measure(df), "user").estimates(
        targets_df, {0: KnnSetting("user")}
    )
    assert actual.select("neighbours", "estimate").collect() == [(2, 3.0)]


def test_pearson_baseline_neighbours_match_similarity_table(spark, tables):
    matrix = RatingMatrix.of(queries.ratings_prepare(spark, tables))
    expected_sql = f"""
        WITH pairs AS ({plain_sql.USER_BASELINE_SIMILARITY})
        SELECT user_a AS user_id, row_number() OVER (PARTITION BY user_a ORDER BY similarity DESC) AS rank,
               user_b AS neighbour_id, similarity, n_common
        FROM (SELECT * FROM pairs UNION ALL SELECT user_b, user_a, n_common, similarity FROM pairs) QUALIFY rank <= 3"""
    assert_same_rows(
        find_most_similar(matrix, "user", 3, "pearson_baseline"),
        run_sql(expected_sql, tables),
    )


def reference_baseline_knn_error(
    ratings: np.ndarray, is_test: np.ndarray, k: int, min_k: int
) -> float:
    """Compute the test RMSE of user-based KNN with Pearson baseline similarity by brute force on a dense matrix."""
    is_train = ~np.isnan(ratings) & ~is_test
    mean, user_bias = ratings[is_train].mean(), 0.0
    for _ in range(10):
        product_bias = (ratings - mean - user_bias).sum(0, where=is_train) / (
            10 + is_train.sum(0)
        )
        user_bias = (
            (ratings - mean - product_bias).sum(1, where=is_train)
            / (15 + is_train.sum(1))
        )[:, None]
    residuals = np.where(is_train, ratings - mean - user_bias - product_bias, 0)
    train_mask = is_train.astype(float)
    sum_sq = residuals**2 @ train_mask.T
    n_common = train_mask @ train_mask.T
    similarity = (
        residuals
        @ residuals.T
        / np.sqrt(sum_sq * sum_sq.T + 1e-300)
        * (n_common - 1)
        / (n_common + 99)
    )
    errors = []
    for user, product in np.argwhere(is_test):
        weights = similarity[user] * is_train[:, product]
        nearest = [
            neighbour
            for neighbour in np.argsort(-weights)[:k]
            if weights[neighbour] > 0
        ]
        estimate = (
            np.average(ratings[nearest, product], weights=weights[nearest])
            if len(nearest) >= min_k
            else mean
        )
        errors.append(estimate - ratings[user, product])
    return float(np.sqrt(np.mean(np.square(errors))))


def test_unknown_similarity_measure_raises(spark, tables):
    with pytest.raises(ValueError, match="unknown similarity"):
        queries.user_knn_predictions(spark, tables, measure="jaccard")


def test_similarities_with_min_two_common_avoid_pairing_hub_raters(spark, monkeypatch):
    products_expr = "array('best seller', concat('niche ', id div 3), IF(id % 50 = 0, 'second', concat('own ', id)))"
    ratings = spark.range(300).selectExpr(
        "id AS entity", f"explode({products_expr}) AS counterpart"
    )
    ratings = ratings.where("counterpart != 'best seller' OR entity % 7 > 0")
    ratings = measure(
        ratings.selectExpr("*", "1D + pmod(hash(entity, counterpart), 5) AS rating")
    )
    expected = (
        similarity.all_similarities(ratings.df, ["cosine", "pearson"])
        .where("n_common >= 2")
        .toArrow()
    )

    pair_dfs, tiled_pairs = [], similarity.tiled_pairs
    monkeypatch.setattr(
        similarity,
        "tiled_pairs",
        lambda *args: pair_dfs.append(tiled_pairs(*args)) or pair_dfs[-1],
    )
    assert_same_rows(
        similarity.similarities_with_min_two_common(ratings, ["cosine", "pearson"]),
        expected,
    )
    assert len(expected) > 100 and pair_dfs[0].count() < 2 * 300
