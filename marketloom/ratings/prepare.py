"""Filter raw ratings to a subset dense enough to train personalised models, and split it into train and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.operators.joins import filter_by_min_count, lookup_join
from marketloom.operators.ranking import get_latest_records
from marketloom.runtime import SizedDataFrame, measure
from marketloom.sources.tables import RATING_SCALE

RATING_KEYS = ("user_id", "product_id")
# Deduplication order: for each user-product pair, keep the row that sorts highest by these columns.
RECENCY_COLUMNS = ("unix_time", "rating")
IS_VALID_RATING = f"rating BETWEEN {RATING_SCALE[0]}D AND {RATING_SCALE[1]}D"
LIKED_THRESHOLD = 3.5

MIN_USER_RATINGS = 50
MIN_PRODUCT_RATINGS = 5
TEST_FRACTION = 0.2
# Train/test and cross-validation fold assignments depend only on this hash, so they stay stable as the data grows.
PAIR_HASH = "bigint(conv(substr(md5(concat(user_id, '|', product_id)), 1, 8), 16, 10))"


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Drop out-of-range ratings, then return the latest rating for each user-product pair."""
    return get_latest_records(
        ratings.filter(IS_VALID_RATING), RATING_KEYS, RECENCY_COLUMNS
    )


def filter_by_min_ratings(
    ratings: DataFrame, min_user: int, min_product: int
) -> DataFrame:
    """Filter the latest ratings by minimum count per user, then per product. Each filter is applied only once."""
    ratings = ratings.filter(IS_VALID_RATING)
    # Most users have a single rating, so a cheap pre-filter on row count removes most rows before the deduplication sort.
    candidate_users = (
        ratings.groupBy("user_id")
        .count()
        .filter(f"count >= {min_user}")
        .select("user_id")
    )
    latest_ratings = measure(
        current_ratings(lookup_join(ratings, candidate_users, ["user_id"], "left_semi"))
    )
    active_user_ratings = filter_by_min_count(latest_ratings, "user_id", min_user)
    return filter_by_min_count(active_user_ratings, "product_id", min_product).df


def prepare_ratings(
    ratings: DataFrame,
    min_user: int = MIN_USER_RATINGS,
    min_product: int = MIN_PRODUCT_RATINGS,
    test_share: float = TEST_FRACTION,
) -> SizedDataFrame:
    """Return the filtered ratings with an ``is_test`` flag. Use ``reports.stats`` to see what the filters removed."""
    is_test = f"{PAIR_HASH} % 100 < {round(test_share * 100, 9)} AS is_test"
    return measure(
        filter_by_min_ratings(ratings, min_user, min_product).selectExpr(
            *RATING_KEYS, "rating", "unix_time", is_test
        )
    )
