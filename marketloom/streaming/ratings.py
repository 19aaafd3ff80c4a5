"""Streaming rating aggregations: daily volume and satisfaction, and the current average rating per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.expressions import to_columns, is_valid_unix_time, to_utc_date
from marketloom.ratings.popularity import MIN_POPULAR_RATINGS
from marketloom.ratings.prepare import (
    IS_VALID_RATING,
    LIKED_THRESHOLD,
    RATING_KEYS,
    RECENCY_COLUMNS,
)
from marketloom.runtime import new_scratch_path, materialize
from marketloom.sources.store import KeyedTable
from marketloom.sources.tables import read_stream, table_path
from marketloom.streaming.runner import run_stream


def track_daily_ratings(
    ratings: DataFrame, output: str, interval: str | None = None
) -> KeyedTable:
    """Upsert daily aggregates from a ratings stream into ``daily_ratings``, dropping exact duplicate rows first."""
    liked_share = f"avg(int(rating >= {LIKED_THRESHOLD}D)) AS liked_share"
    daily_df = (
        ratings.filter(f"{IS_VALID_RATING} AND {is_valid_unix_time('unix_time')}")
        .dropDuplicates()
        .groupBy(*to_columns(f"{to_utc_date('unix_time')} AS rating_day"))
        .agg(
            *to_columns(
                "count(*) AS n_ratings", "avg(rating) AS avg_rating", liked_share
            )
        )
    )
    table = KeyedTable(ratings.sparkSession, f"{output}/daily_ratings", ["rating_day"])
    # Don't skip replayed batches: they must run to commit their state, and upserting the same totals is idempotent.
    run_stream(daily_df, lambda batch_df, _: table.upsert(batch_df), output, interval)
    return table


def track_product_ratings(
    ratings: DataFrame, output: str, interval: str | None = None
) -> KeyedTable:
    """Incrementally update ``product_ratings`` from a stream, using each user's latest rating of a product.

    The ``current_ratings`` table stores the latest rating per user-product pair, so each micro-batch only applies
    deltas and never re-aggregates all the ratings of a popular product.
    """
    spark = ratings.sparkSession
    ratings_table = KeyedTable(spark, f"{output}/current_ratings", RATING_KEYS)
    products_table = KeyedTable(spark, f"{output}/product_ratings", ["product_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = materialize(
            ratings_table.newer_than_stored(batch_df, RECENCY_COLUMNS)
        )
        deltas_df = changed_df.groupBy("product_id").agg(
            *to_columns(
                "count_if(stored IS NULL) AS n_ratings",
                "sum(rating - coalesce(stored.rating, 0)) AS stars",
            )
        )
        totals_df = products_table.beside_stored(deltas_df).selectExpr(
            "product_id",
            *(
                f"{name} + coalesce(stored.{name}, 0) AS {name}"
                for name in ("n_ratings", "stars")
            ),
        )
        derived_exprs = (
            "stars / n_ratings AS avg_rating",
            f"n_ratings >= {MIN_POPULAR_RATINGS} AS is_eligible",
        )
        # Write totals first: after a failure between the writes, the replay finds the same changes and skips totals.
        products_table.upsert(totals_df.selectExpr("*", *derived_exprs), batch=batch_id)
        ratings_table.upsert(changed_df.drop("stored"), batch=batch_id)

    run_stream(ratings.filter(IS_VALID_RATING), process_batch, output, interval)
    return products_table


def _read_ratings_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_stream(spark, table_path(folder, "ratings"), "ratings")


def stream_daily_rating_trend(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the available ratings and return the count, mean and share of liked ratings per UTC day."""
    return track_daily_ratings(
        _read_ratings_stream(spark, folder),
        output or new_scratch_path(spark, "daily-ratings"),
    ).read()


def stream_product_ratings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stream the available ratings and return the rating count and mean rating per product."""
    table = track_product_ratings(
        _read_ratings_stream(spark, folder),
        output or new_scratch_path(spark, "product-ratings"),
    )
    return table.read().drop("stars")
