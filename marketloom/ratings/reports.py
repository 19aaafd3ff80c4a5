"""Exploratory reports on raw and prepared ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from marketloom.functions.expressions import (
    to_columns,
    finite_or_null,
    literal,
    safe_divide,
)
from marketloom.operators.distributions import Distribution
from marketloom.operators.joins import union_all
from marketloom.operators.ranking import add_running_totals, top_k
from marketloom.operators.recommend.matrix import SIDES
from marketloom.runtime import run_concurrently

_DENSITY = safe_divide("n_ratings", "double(n_users) * n_products")
# Each shard's HyperLogLog sketch has about 5% relative error, which averages out to 0.3% across this many shards.
_SKETCH_SHARDS = 256


def stats(raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """Return user, product and rating counts, sparsity, and mean and median rating before and after filtering."""
    return union_all(
        run_concurrently(
            raw.sparkSession,
            lambda: _compute_stage_stats(raw, "raw"),
            lambda: _compute_stage_stats(prepared, "filtered"),
        )
    )


def matrix_size(ratings: DataFrame, *aggregates: str) -> DataFrame:
    """Return one row with exact user, product and rating counts, plus any additional ``aggregates``."""
    distinct_counts = (f"count(DISTINCT {side}_id) AS n_{side}s" for side in SIDES)
    return ratings.selectExpr(*distinct_counts, "count(*) AS n_ratings", *aggregates)


def _compute_stage_stats(ratings: DataFrame, stage: str) -> DataFrame:
    median = Distribution.of(ratings, ["rating"]).medians().get("rating")
    return matrix_size(
        ratings, f"avg({finite_or_null('rating')}) AS avg_rating"
    ).selectExpr(
        f"'{stage}' AS stage",
        "n_users",
        "n_products",
        "n_ratings",
        f"100 * (1 - {_DENSITY}) AS sparsity",
        "avg_rating",
        f"double({literal(median)}) AS median_rating",
    )


def approximate_stats(raw: DataFrame) -> DataFrame:
    """Estimate the matrix size in one scan. Row order and duplicates do not affect the approximate distinct counts.

    Ids are hashed into shards with a small sketch each, so no single task has to merge every partition's sketch.
    """
    shard_stats = (
        raw.selectExpr(
            f"{finite_or_null('rating')} AS star",
            "stack(2, true, user_id, false, product_id) AS (is_user, id)",
        )
        .groupBy("is_user", expr(f"pmod(hash(id), {_SKETCH_SHARDS})"))
        .agg(
            *to_columns(
                "approx_count_distinct(id) AS ids",
                "count(*) AS n",
                "count(star) AS rated",
                "sum(star) AS stars",
            )
        )
    )
    return shard_stats.selectExpr(
        "coalesce(sum(n) FILTER (WHERE is_user), 0) AS n_ratings",
        "coalesce(sum(ids) FILTER (WHERE is_user), 0) AS n_users",
        "coalesce(sum(ids) FILTER (WHERE NOT is_user), 0) AS n_products",
        "try_divide(sum(stars), sum(rated)) AS avg_rating",
    ).selectExpr("*", f"{_DENSITY} AS density")


def star_distribution(raw: DataFrame, prepared: DataFrame) -> DataFrame:
    ratings_by_stage = raw.selectExpr("'raw' AS stage", "rating").union(
        prepared.selectExpr("'filtered'", "rating")
    )
    counts = (
        ratings_by_stage.filter(f"{finite_or_null('rating')} IS NOT NULL")
        .groupBy("stage", "rating")
        .count()
    )
    totals = add_running_totals(counts, ["stage"], ["rating"], seen="count")
    return totals.selectExpr(
        "stage", "rating", "count AS n_ratings", "count / seen_total AS share"
    )


def _count_ratings_per_entity(prepared: DataFrame) -> DataFrame:
    unpivoted = prepared.selectExpr(
        "stack(2, 'user', user_id, 'product', product_id) AS (kind, entity_id)"
    )
    return unpivoted.groupBy("kind", "entity_id").agg(expr("count(*) AS n_ratings"))


def most_active(prepared: DataFrame, top: int = 20) -> DataFrame:
    ranked = top_k(
        _count_ratings_per_entity(prepared),
        ["kind"],
        [desc("n_ratings"), "entity_id"],
        top,
    )
    return ranked.select("kind", "rank", "entity_id", "n_ratings")


def activity_histograms(prepared: DataFrame, bins: int = 50) -> DataFrame:
    """Build histograms of ratings per user and per product, with log10 counts because both are long-tailed."""
    histogram = Distribution.of(
        _count_ratings_per_entity(prepared), ["n_ratings"], by=["kind"]
    ).histogram({"n_ratings": bins})
    count_exprs = ("n AS entities", "log10(nullif(n, 0)) AS log_entities")
    return histogram.selectExpr("kind", "bin", "bin_from", "bin_to", *count_exprs)


def get_top_rated_per_user(prepared: DataFrame, top: int = 10) -> DataFrame:
    """Return each user's top-rated products along with the user's total rating count."""
    top_rated = top_k(
        prepared.select("user_id", "product_id", "rating"),
        ["user_id"],
        [desc("rating"), "product_id"],
        top,
    )
    rating_counts = prepared.groupBy("user_id").agg(expr("count(*) AS n_rated"))
    return top_rated.join(rating_counts, "user_id").select(
        "user_id", "rank", "product_id", "rating", "n_rated"
    )


def rating_vectors(prepared: DataFrame) -> DataFrame:
    """Return one sparse rating vector per user. Row size necessarily grows with the user's rating history."""
    n_products = prepared.select("product_id").distinct().count()
    agg_columns = to_columns(
        "sort_array(collect_list(struct(product_id, rating))) AS rated"
    )
    return (
        prepared.groupBy("user_id")
        .agg(*agg_columns)
        .selectExpr(
            "user_id",
            "rated.product_id AS product_ids",
            "rated.rating AS ratings",
            f"{n_products}L - size(rated) AS n_unrated",
        )
    )


def find_users_without_product(
    raw: DataFrame, product_id: str | None = None
) -> DataFrame:
    """Return the users with no row for ``product_id``, which defaults to the product with the most rows."""
    if product_id is None:
        most_rated = (
            raw.groupBy("product_id")
            .count()
            .orderBy(desc("count"), "product_id")
            .take(1)
        )
        product_id = most_rated[0].product_id if most_rated else ""
    return (
        raw.groupBy("user_id")
        .agg(expr(f"bool_or(product_id = {literal(product_id)}) AS has_rated"))
        .filter("NOT has_rated")
        .selectExpr("user_id", f"{literal(product_id)} AS product_id")
    )
