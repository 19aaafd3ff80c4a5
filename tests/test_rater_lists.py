from __future__ import annotations

from marketloom.operators.recommend.entity_blocks import collect_rater_lists
from marketloom.operators.recommend.rater_lists import explode_rater_lists
from marketloom.runtime import literal_table, measure
from tests.support import assert_same_rows


def test_rater_lists_use_under_six_bytes_per_rating(spark):
    ratings_df = spark.range(2_000).selectExpr(
        "id AS entity", "1 + id % 9 / 2 AS rating", "id % 4 AS counterpart"
    )
    rater_lists = collect_rater_lists(measure(ratings_df)).toArrow()
    assert rater_lists.nbytes < 6 * 2_000
    assert_same_rows(explode_rater_lists(rater_lists), ratings_df, tolerance=0)


def test_rater_lists_round_trip_large_ids_and_arbitrary_floats(spark):
    rows = [
        (1, 4.5, 0.1, 1),
        (2, 4.3, 0.2, 1),
        ((1 << 60) + 1, 5.0, -0.3, 2),
        (3, 1.0, 0.0, 3),
        (4, 100.0, 0.0, 4),
    ]
    ratings_df = literal_table(
        spark, rows, "entity bigint, rating double, residual double, counterpart bigint"
    )
    rater_lists = collect_rater_lists(measure(ratings_df)).toArrow()
    assert_same_rows(explode_rater_lists(rater_lists), ratings_df, tolerance=0)
    assert len(explode_rater_lists(rater_lists.schema.empty_table())) == 0
