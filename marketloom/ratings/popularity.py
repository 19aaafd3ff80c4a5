"""Popularity-based recommendations ranked by average rating, both global and for cold-start users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from marketloom.functions.expressions import to_fixed_point, to_columns
from marketloom.operators.joins import lookup_join
from marketloom.operators.ranking import find_free_positions, add_row_number, top_k
from marketloom.runtime import measure, run_concurrently

# Averages based on fewer ratings than this are too noisy to use for recommendations.
MIN_POPULAR_RATINGS = 50


def _average_product_ratings(ratings: DataFrame, min_ratings: int) -> DataFrame:
    product_stats = ratings.groupBy("product_id").agg(
        *to_columns("count(*) AS n_ratings", "avg(rating) AS avg_rating")
    )
    return product_stats.filter(f"n_ratings >= {min_ratings}")


def _popularity_order() -> list[Column | str]:
    return [expr(to_fixed_point("avg_rating")).desc(), "product_id"]


def rank_products(ratings: DataFrame, min_ratings: int = 1) -> DataFrame:
    """Rank products with at least ``min_ratings`` ratings by average rating, highest first."""
    return add_row_number(
        _average_product_ratings(ratings, min_ratings), [], _popularity_order()
    )


def popular_products(
    ratings: DataFrame, min_ratings: int = MIN_POPULAR_RATINGS, top_n: int = 10
) -> DataFrame:
    top_products = top_k(
        _average_product_ratings(ratings, min_ratings), [], _popularity_order(), top_n
    )
    return top_products.selectExpr(
        f"{min_ratings} AS min_ratings", "rank", "product_id", "avg_rating", "n_ratings"
    )


def recommend_for_cold_start(
    requests: DataFrame,
    raw: DataFrame,
    prepared: DataFrame,
    min_ratings: int = MIN_POPULAR_RATINGS,
    top_n: int = 10,
) -> DataFrame:
    """For each requesting user with no training data, return the top popular products they have never rated."""
    training_users = prepared.filter("NOT is_test").select("user_id").distinct()
    cold_start_users = (
        requests.select("user_id")
        .dropna()
        .distinct()
        .join(training_users, "user_id", "left_anti")
    )
    cold_start_users, ranked_products = run_concurrently(
        raw.sparkSession,
        lambda: measure(cold_start_users),
        lambda: measure(
            rank_products(prepared, min_ratings).withColumnRenamed("rank", "position")
        ),
    )
    rated_pairs = lookup_join(
        raw.select("user_id", "product_id"), cold_start_users, ["user_id"], "left_semi"
    )
    unrated_positions = find_free_positions(
        cold_start_users.df,
        lookup_join(rated_pairs, ranked_products, ["product_id"]),
        top_n,
    )
    return lookup_join(unrated_positions, ranked_products, ["position"]).select(
        "user_id", "rank", "product_id", "avg_rating"
    )
