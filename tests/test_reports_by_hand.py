"""Test reports on small datasets against manually calculated values."""

from __future__ import annotations

import pytest

from marketloom.leads import reports as lead_reports
from marketloom.leads.prepare import CATEGORICAL_COLUMNS, FLAG_COLUMNS
from marketloom.ratings import reports as rating_reports
from marketloom.runtime import literal_table


@pytest.fixture(scope="module")
def leads(spark):
    rows = [
        ("Student", 1, 0, 0, False),
        ("Student", 1, 1, 1, False),
        ("Student", 0, 0, 0, False),
    ]
    rows += [("Student", 1, 0, 0, True), ("Professional", 1, 1, 1, False)]
    schema = "current_occupation string, digital_media int, referral int, status int, is_test boolean"
    df = literal_table(spark, rows, schema)
    defaults = dict.fromkeys(CATEGORICAL_COLUMNS, "'Unknown'") | dict.fromkeys(
        FLAG_COLUMNS, "0"
    )
    return df.selectExpr(
        "*",
        *(
            f"{value} AS {name}"
            for name, value in defaults.items()
            if name not in df.columns
        ),
    )


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [
        ("a", "p", 5.0),
        ("a", "q", 5.0),
        ("a", "r", 1.0),
        ("b", "p", 4.0),
        ("c", "q", 2.0),
        ("d", "p", 1.0),
    ]
    return literal_table(
        spark, rows, "user_id string, product_id string, rating double"
    )


def test_class_balance_includes_empty_class(leads):
    actual = lead_reports.class_balance(leads).drop("label").collect()
    assert sorted(actual) == [
        ("all", 0, 3, 0.6),
        ("all", 1, 2, 0.4),
        ("test", 0, 1, 1.0),
        ("test", 1, 0, 0.0),
        ("train", 0, 2, 0.5),
        ("train", 1, 2, 0.5),
    ]


def test_categories_rank_by_ascending_conversion_rate(leads):
    actual = (
        lead_reports.conversion_by_category(leads)
        .filter("column_name = 'current_occupation'")
        .drop("column_name")
    )
    assert sorted(actual.collect()) == [
        ("Professional", 1, 1, 1.0, 2),
        ("Student", 4, 1, 0.25, 1),
    ]


def test_channels_without_leads_rank_last(leads):
    actual = lead_reports.compute_conversion_by_channel(leads).select(
        "rank", "channel", "leads", "converted", "rate"
    )
    assert sorted(actual.collect())[:3] == [
        (1, "referral", 2, 2, 1.0),
        (2, "digital_media", 4, 2, 0.5),
        (3, "educational_channels", 0, 0, None),
    ]


def test_matrix_statistics_before_and_after_filtering(ratings):
    actual = rating_reports.stats(
        ratings, ratings.filter("user_id < 'c' AND product_id < 'r'")
    ).collect()
    assert sorted(actual) == [
        ("filtered", 2, 2, 3, 25.0, 14 / 3, 5.0),
        ("raw", 4, 3, 6, 50.0, 3.0, 3.0),
    ]


def test_star_distribution_sums_to_one_per_stage(ratings):
    actual = rating_reports.star_distribution(
        ratings, ratings.filter("rating > 3")
    ).collect()
    assert sorted(actual) == [
        ("filtered", 4.0, 1, 1 / 3),
        ("filtered", 5.0, 2, 2 / 3),
        ("raw", 1.0, 2, 2 / 6),
        ("raw", 2.0, 1, 1 / 6),
        ("raw", 4.0, 1, 1 / 6),
        ("raw", 5.0, 2, 2 / 6),
    ]


def test_most_active_and_top_rated_break_ties_by_smaller_id(ratings):
    active = rating_reports.most_active(ratings, top=2).collect()
    assert sorted(active) == [
        ("product", 1, "p", 3),
        ("product", 2, "q", 2),
        ("user", 1, "a", 3),
        ("user", 2, "b", 1),
    ]
    top_rated = (
        rating_reports.get_top_rated_per_user(ratings, top=2)
        .filter("user_id < 'c'")
        .collect()
    )
    assert sorted(top_rated) == [
        ("a", 1, "p", 5.0, 3),
        ("a", 2, "q", 5.0, 3),
        ("b", 1, "p", 4.0, 1),
    ]


def test_sparse_rating_vectors_and_users_without_product(ratings):
    vectors = (
        rating_reports.rating_vectors(ratings).filter("user_id IN ('a', 'c')").collect()
    )
    assert sorted(vectors) == [
        ("a", ["p", "q", "r"], [5.0, 5.0, 1.0], 0),
        ("c", ["q"], [2.0], 2),
    ]
    assert rating_reports.find_users_without_product(ratings).collect() == [("c", "p")]
    assert sorted(
        rating_reports.find_users_without_product(ratings, "q").collect()
    ) == [("b", "q"), ("d", "q")]
