"""Personalised recommenders: hyperparameters, predictions, evaluation and top-N recommendations."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    to_columns,
    literal,
    is_valid_unix_time,
    to_utc_date,
)
from marketloom.operators.joins import lookup_join, union_all
from marketloom.operators.recommend.baselines import Baselines
from marketloom.operators.recommend.evaluation import estimate_quality
from marketloom.operators.recommend.factor_lists import factor_top_products
from marketloom.operators.recommend.factors import (
    FactorModel,
    FactorSetting,
    estimates_by_setting,
)
from marketloom.operators.recommend.matrix import (
    CELL_KEYS,
    SIDES,
    RatingMatrix,
    other_side,
)
from marketloom.operators.recommend.neighbours import (
    KnnSetting,
    Neighbourhood,
    to_cell_columns,
    knn_estimates,
    to_entity_columns,
)
from marketloom.operators.recommend.similarity import (
    all_similarities,
    similarities_with_min_two_common,
)
from marketloom.ratings.prepare import LIKED_THRESHOLD, RATING_KEYS
from marketloom.runtime import SizedDataFrame, materialize, run_concurrently
from marketloom.sources.tables import RATING_SCALE

USER_KNN = KnnSetting("user", "cosine", k=60, min_k=5)
ITEM_KNN = KnnSetting("product", "cosine", k=30, min_k=6)
KNN_MODELS = {
    "user_default": KnnSetting("user", "cosine"),
    "user_tuned": USER_KNN,
    "item_default": KnnSetting("product", "msd"),
    "item_tuned": ITEM_KNN,
}
DEFAULT_FACTOR_SETTING = FactorSetting()
CV_FOLDS = 3
# Grid search values: (similarity measure, k, min_k) for KNN and (passes, regularisation) for the factor model.
USER_KNN_GRID = ("cosine", "pearson"), (20, 40, 60), (1, 3, 5)
ITEM_KNN_GRID = ("cosine", "msd"), (10, 20, 30), (3, 6, 9)
FACTOR_GRID = (20, 30, 40), (0.02, 0.05, 0.1)
TOP_N = 10
QUALITY_METRICS = (
    "rmse",
    f"precision_at_{TOP_N}",
    f"recall_at_{TOP_N}",
    f"f1_at_{TOP_N}",
)

_RECOMMENDATION_COLUMNS = ("user_id", "rank", "product_id", "estimate")


def similarity_table(
    training: DataFrame,
    side: str,
    measures: Sequence[str] = ("cosine", "msd", "pearson"),
) -> DataFrame:
    """Compute similarities for every pair of users or products with at least one co-rating."""
    pairs = all_similarities(_rename_ids_to_entities(training, side), measures)
    return pairs.withColumnsRenamed({"a": f"{side}_a", "b": f"{side}_b"})


def _rename_ids_to_entities(ratings: DataFrame, side: str) -> DataFrame:
    return ratings.withColumnsRenamed(
        {f"{side}_id": "entity", f"{other_side(side)}_id": "counterpart"}
    )


def _center_training_ratings(
    prepared: SizedDataFrame,
) -> tuple[SizedDataFrame, float | None]:
    training = prepared.df.filter("NOT is_test")
    [mean] = training.selectExpr("avg(rating)").first()
    return (
        prepared.bounding(
            training.selectExpr(*RATING_KEYS, f"rating - {literal(mean)} AS deviation")
        ),
        mean,
    )


def baseline_table(prepared: SizedDataFrame) -> DataFrame:
    """Compute each user's and each product's bias relative to the mean training rating."""
    deviations, mean = _center_training_ratings(prepared)
    baselines = Baselines.fit(deviations, *RATING_KEYS)
    global_mean = f"double({literal(mean)}) AS global_mean"
    return union_all(
        biases.df.selectExpr(
            f"'{side}' AS kind",
            f"{side}_id AS entity_id",
            "n_ratings",
            "bias",
            global_mean,
        )
        for side, biases in (("user", baselines.users), ("product", baselines.products))
    )


def baseline_similarity_table(prepared: SizedDataFrame, side: str) -> DataFrame:
    """Compute similarity after removing biases. Pairs with one co-rating are omitted, as shrinkage makes them 0."""
    columns = (f"{side}_a", f"{side}_b", "n_common", "similarity")
    if not prepared.fits_window:
        matrix = RatingMatrix.of(prepared)
        pairs = Neighbourhood.of(
            matrix.training, side, ["pearson_baseline"]
        ).sharing_two()
        pairs = (pairs if matrix.ids(side).fits_broadcast else materialize(pairs)).toDF(
            "a_no", "b_no", *columns[2:]
        )
        pairs_with_ids = matrix.with_id(matrix.with_id(pairs, side, "a"), side, "b")
        return pairs_with_ids.select("a_id", "b_id", *columns[2:]).toDF(*columns)
    deviations, _ = _center_training_ratings(prepared)
    residuals = Baselines.fit(deviations, *RATING_KEYS).residuals(deviations.df)
    pairs = similarities_with_min_two_common(
        residuals.bounding(_rename_ids_to_entities(residuals.df, side)),
        ["pearson_baseline"],
    )
    return pairs.toDF(*columns)


def find_most_similar(
    matrix: RatingMatrix, side: str, top_n: int = 5, measure: str = "cosine"
) -> DataFrame:
    neighbours = Neighbourhood.of(matrix.training, side, [measure]).nearest(
        top_n, measure
    )
    indexed_pairs = neighbours.withColumnsRenamed(
        {"entity": f"{side}_no", "neighbour": "neighbour_no"}
    )
    return matrix.with_id(
        matrix.with_id(indexed_pairs, side), side, "neighbour"
    ).selectExpr(
        f"{side}_id",
        "rank",
        "neighbour_id",
        f"{measure} / 1e9 AS similarity",
        "n_common",
    )


def knn_test_estimates(
    matrix: RatingMatrix, models: Mapping[str, KnnSetting]
) -> DataFrame:
    """Return every test rating with each KNN model's prediction."""
    return knn_estimates(
        matrix.training, matrix.test, models, literal(matrix.training_mean)
    )


def fit_factors(
    matrix: RatingMatrix, setting: FactorSetting = DEFAULT_FACTOR_SETTING
) -> FactorModel:
    return FactorModel.fit(matrix, setting, RATING_SCALE)


def factor_test_estimates(
    matrix: RatingMatrix,
    passes: Sequence[int],
    setting: FactorSetting = DEFAULT_FACTOR_SETTING,
) -> DataFrame:
    """Return every test rating with the factor model's prediction after each number of training ``passes``."""
    grid = (setting, passes, [setting.regularisation])
    estimates = estimates_by_setting(
        matrix.training, matrix.test, literal(matrix.training_mean), *grid, RATING_SCALE
    )
    return estimates.withColumnRenamed("is_cold", "is_fallback")


def evaluate_estimates(estimates: DataFrame, group_column: str = "model") -> DataFrame:
    return estimate_quality(estimates, [group_column], TOP_N, LIKED_THRESHOLD)


def evaluate_by_month(estimates: DataFrame) -> DataFrame:
    """Compute a single model's evaluation metrics, grouped by the UTC month of the rating."""
    month = f"substr(string({to_utc_date('unix_time')}), 1, 7) AS rating_month"
    monthly_metrics = evaluate_estimates(
        estimates.filter(is_valid_unix_time("unix_time")).selectExpr("*", month),
        "rating_month",
    )
    return monthly_metrics.select(
        "rating_month", "test_ratings", "test_users", "avg_rating", *QUALITY_METRICS[:3]
    )


def answer_requests(matrix: RatingMatrix, requests: DataFrame) -> DataFrame:
    """Return both KNN models' predictions for each request, scoring each distinct user-product pair only once."""
    requests = requests.select("request_id", *RATING_KEYS)
    mean = literal(matrix.training_mean)
    models = {"user": USER_KNN, "item": ITEM_KNN}
    known_pairs = matrix.with_numbers(requests.select(*RATING_KEYS)).dropna().distinct()
    pairs = materialize(lookup_join(known_pairs, matrix.training, CELL_KEYS, "left"))
    pivot_exprs = (
        f"max(IF(model = '{model}', estimate, NULL)) AS by_{model}" for model in models
    )
    estimates = (
        knn_estimates(matrix.training, pairs, models, "NULL")
        .groupBy(*RATING_KEYS, "rating")
        .agg(*to_columns(*pivot_exprs))
    )
    return lookup_join(requests.distinct(), estimates, RATING_KEYS, "left").selectExpr(
        *requests.columns,
        "rating AS known_rating",
        f"coalesce(by_user, {mean}) AS user_estimate",
        "by_user IS NULL AS user_fallback",
        f"coalesce(by_item, {mean}) AS item_estimate",
        "by_item IS NULL AS item_fallback",
    )


def estimate_requested_ratings(
    model: FactorModel, training: SizedDataFrame, requests: DataFrame
) -> DataFrame:
    """Return the factor model's prediction for each request, with known user/product flags and any training rating."""
    unique_requests = materialize(
        requests.select("request_id", *RATING_KEYS).dropDuplicates(["request_id"])
    )
    known_ratings = training.bounding(
        training.df.selectExpr(*RATING_KEYS, "rating AS known_rating")
    )
    estimates = lookup_join(
        model.predict(unique_requests),
        known_ratings,
        RATING_KEYS,
        "left",
        like=unique_requests,
    )
    for side in SIDES:
        known_ids = model.side(side).df.selectExpr(
            f"{side}_id", f"true AS {side}_known"
        )
        estimates = lookup_join(
            estimates, known_ids, [f"{side}_id"], "left", like=unique_requests
        ).fillna({f"{side}_known": False})
    return estimates.select(
        "request_id",
        *RATING_KEYS,
        "known_rating",
        "user_known",
        "product_known",
        "estimate",
    )


def recommend_by_raw_score(
    model: FactorModel,
    matrix: RatingMatrix,
    top_n: int = TOP_N,
    threshold: float | None = LIKED_THRESHOLD,
) -> DataFrame:
    """Rank recommendations by unclipped ``score``, so five-star estimates are ordered by preference, not product id."""
    min_rating, max_rating = map(literal, model.scale)
    recommendations = factor_top_products(
        replace(model, scale=(-math.inf, math.inf)),
        matrix,
        top_n,
        threshold,
        decimals=9,
    )
    clipped_estimate = f"least(greatest(score, {min_rating}), {max_rating}) AS estimate"
    return matrix.with_ids(recommendations).selectExpr(
        "user_id", "rank", "product_id", "score", clipped_estimate
    )


def recommend_with_factors(
    model: FactorModel,
    matrix: RatingMatrix,
    top_n: int = TOP_N,
    threshold: float | None = LIKED_THRESHOLD,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the top unrated products for each of the given ``users``, defaulting to all known users."""
    return matrix.with_ids(
        factor_top_products(model, matrix, top_n, threshold, users)
    ).select(*_RECOMMENDATION_COLUMNS)


def recommend_with_explanations(
    model: FactorModel, matrix: RatingMatrix, top_n: int = TOP_N
) -> DataFrame:
    """Return factor model recommendations, each with the most similar product the user liked, if any."""
    recommendations, product_neighbourhood = run_concurrently(
        matrix.cells.df.sparkSession,
        lambda: materialize(factor_top_products(model, matrix, top_n, LIKED_THRESHOLD)),
        lambda: Neighbourhood.of(matrix.training, "product"),
    )
    explanations = to_cell_columns(
        "product",
        product_neighbourhood.closest(
            to_entity_columns("product", recommendations), LIKED_THRESHOLD
        ),
    ).selectExpr(
        *CELL_KEYS,
        "neighbour AS liked_product_no",
        "rating AS liked_rating",
        "cosine / 1e9 AS similarity",
    )
    explained = materialize(recommendations.join(explanations, CELL_KEYS, "left"))
    explained = matrix.with_id(matrix.with_ids(explained), "product", "liked_product")
    return explained.select(
        *_RECOMMENDATION_COLUMNS, "liked_product_id", "liked_rating", "similarity"
    )
