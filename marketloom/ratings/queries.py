"""Ready-made rating queries. Each takes a session and the folder that holds the source tables.

Queries that save a model put it at ``model_path``, or else in a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.classification import with_best_metrics
from marketloom.operators.joins import union_all
from marketloom.operators.profiling import preview
from marketloom.operators.recommend.matrix import RatingMatrix
from marketloom.operators.recommend.neighbours import KnnSetting
from marketloom.operators.recommend.similarity import MEASURES
from marketloom.ratings import popularity, recommenders, reports
from marketloom.ratings.prepare import (
    LIKED_THRESHOLD,
    MIN_PRODUCT_RATINGS,
    MIN_USER_RATINGS,
    RATING_KEYS,
    PAIR_HASH,
    TEST_FRACTION,
    current_ratings,
    prepare_ratings,
)
from marketloom.ratings.recommenders import (
    FACTOR_GRID,
    DEFAULT_FACTOR_SETTING,
    CV_FOLDS,
    ITEM_KNN,
    ITEM_KNN_GRID,
    KNN_MODELS,
    TOP_N,
    QUALITY_METRICS,
    USER_KNN,
    USER_KNN_GRID,
)
from marketloom.runtime import SizedDataFrame, new_scratch_path, run_concurrently
from marketloom.sources.tables import RATING_SCALE, read_table

log = logging.getLogger(__name__)


def _read_raw_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def _load_prepared_ratings(spark: SparkSession, folder: str) -> SizedDataFrame:
    return prepare_ratings(_read_raw_ratings(spark, folder))


def _load_rating_matrix(spark: SparkSession, folder: str) -> RatingMatrix:
    return RatingMatrix.of(_load_prepared_ratings(spark, folder))


def _knn_predictions(
    spark: SparkSession, folder: str, setting: KnnSetting
) -> DataFrame:
    estimates = recommenders.knn_test_estimates(
        _load_rating_matrix(spark, folder), {setting.based_on: setting}
    )
    return estimates.select(
        *RATING_KEYS, "rating", "estimate", "neighbours", "is_fallback"
    )


def ratings_prepare(
    spark: SparkSession,
    folder: str,
    min_user: int = MIN_USER_RATINGS,
    min_product: int = MIN_PRODUCT_RATINGS,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Deduplicate ratings, filter by minimum counts and flag the test set. Log the matrix size before and after."""
    raw = _read_raw_ratings(spark, folder)
    prepared, raw_size = run_concurrently(
        spark,
        lambda: prepare_ratings(raw, min_user, min_product, test_share).df,
        reports.matrix_size(raw).first,
    )
    log.info(
        "before filtering: %s; after: %s",
        raw_size.asDict(),
        reports.matrix_size(prepared).first().asDict(),
    )
    return prepared


def ratings_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 prepared ratings in a deterministic order."""
    return preview(_load_prepared_ratings(spark, folder).df, RATING_KEYS)


def ratings_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the rating matrix's size, sparsity and average rating before and after filtering."""
    return reports.stats(
        _read_raw_ratings(spark, folder), _load_prepared_ratings(spark, folder).df
    )


def ratings_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Quickly estimate the size of the raw rating matrix, for capacity planning."""
    return reports.approximate_stats(_read_raw_ratings(spark, folder))


def ratings_star_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of star ratings before and after filtering."""
    return reports.star_distribution(
        _read_raw_ratings(spark, folder), _load_prepared_ratings(spark, folder).df
    )


def ratings_most_active(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users and products with the most prepared ratings."""
    return reports.most_active(_load_prepared_ratings(spark, folder).df)


def ratings_activity_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of the long-tailed rating counts per user and per product."""
    return reports.activity_histograms(_load_prepared_ratings(spark, folder).df)


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by average rating, using the latest rating from each user."""
    return popularity.rank_products(current_ratings(_read_raw_ratings(spark, folder)))


def popular_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 products with at least 50 ratings and the top 5 with at least 100."""
    prepared = _load_prepared_ratings(spark, folder).df
    return union_all(
        popularity.popular_products(prepared, *limits)
        for limits in ((50, 10), (100, 5))
    )


def cold_start_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend popular products to requesting users with too little history for personalised recommendations."""
    requests = read_table(spark, folder, "rating_requests")
    return popularity.recommend_for_cold_start(
        requests,
        _read_raw_ratings(spark, folder),
        _load_prepared_ratings(spark, folder).df,
    )


def user_top_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active user's top-rated products, as context for their recommendations."""
    return reports.get_top_rated_per_user(_load_prepared_ratings(spark, folder).df)


def users_without_product(
    spark: SparkSession, folder: str, product_id: str | None = None
) -> DataFrame:
    """Return the users who have not rated ``product_id``, which defaults to the most-rated product."""
    return reports.find_users_without_product(
        _read_raw_ratings(spark, folder), product_id
    )


def user_rating_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prepared ratings as one sparse vector per user."""
    return reports.rating_vectors(_load_prepared_ratings(spark, folder).df)


def user_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cosine, MSD and Pearson similarity for each pair of users over their co-rated products."""
    return recommenders.similarity_table(
        _load_prepared_ratings(spark, folder).df.filter("NOT is_test"), "user"
    )


def product_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cosine, MSD and Pearson similarity for each pair of products over the users who rated both."""
    return recommenders.similarity_table(
        _load_prepared_ratings(spark, folder).df.filter("NOT is_test"), "product"
    )


def rating_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute user and product biases relative to the global mean rating."""
    return recommenders.baseline_table(_load_prepared_ratings(spark, folder))


def user_baseline_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise user similarity after removing user and product biases."""
    return recommenders.baseline_similarity_table(
        _load_prepared_ratings(spark, folder), "user"
    )


def similar_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active user's five nearest neighbours."""
    return recommenders.find_most_similar(_load_rating_matrix(spark, folder), "user")


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's five nearest neighbours."""
    return recommenders.find_most_similar(_load_rating_matrix(spark, folder), "product")


def user_knn_predictions(
    spark: SparkSession,
    folder: str,
    measure: str = USER_KNN.measure,
    k: int = USER_KNN.k,
    min_k: int = USER_KNN.min_k,
) -> DataFrame:
    """Predict test ratings from similar users' ratings of the same product (user-based KNN)."""
    return _knn_predictions(spark, folder, KnnSetting("user", measure, k, min_k))


def item_knn_predictions(
    spark: SparkSession,
    folder: str,
    measure: str = ITEM_KNN.measure,
    k: int = ITEM_KNN.k,
    min_k: int = ITEM_KNN.min_k,
) -> DataFrame:
    """Predict test ratings from the same user's ratings of similar products (item-based KNN)."""
    return _knn_predictions(spark, folder, KnnSetting("product", measure, k, min_k))


def requested_pair_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return user-based and item-based KNN predictions for every rating request."""
    return recommenders.answer_requests(
        _load_rating_matrix(spark, folder), read_table(spark, folder, "rating_requests")
    )


def knn_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare evaluation metrics for the default and tuned KNN models."""
    metrics = recommenders.evaluate_estimates(
        recommenders.knn_test_estimates(_load_rating_matrix(spark, folder), KNN_MODELS)
    )
    return metrics.select("model", *QUALITY_METRICS, "fallback_share")


def recommender_monthly_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the item-based KNN model by month to monitor drift."""
    return recommenders.evaluate_by_month(
        recommenders.knn_test_estimates(
            _load_rating_matrix(spark, folder), {"item": ITEM_KNN}
        )
    )


def factor_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the factor model's test metrics after 20 and 30 training passes."""
    estimates = recommenders.factor_test_estimates(
        _load_rating_matrix(spark, folder), (20, 30)
    )
    metrics = recommenders.evaluate_estimates(estimates, "passes").select(
        "passes", *QUALITY_METRICS
    )
    return with_best_metrics(
        metrics, lowest=QUALITY_METRICS[:1], highest=QUALITY_METRICS[1:]
    )
