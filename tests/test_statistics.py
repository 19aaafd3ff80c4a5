from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from marketloom.customers import plain_sql as customer_sql
from marketloom.customers.queries import customers_density_curves
from marketloom.leads import plain_sql as lead_sql
from marketloom.leads.queries import leads_density_by_status
from marketloom.operators.classification import ScoreCounts
from marketloom.operators.correlation import compute_correlations
from marketloom.operators.distributions import Distribution
from marketloom.operators.profiling import drop_constant_columns
from marketloom.operators.scaling import Scaler
from marketloom.ratings.queries import ratings_stats_approx
from marketloom.ratings.reports import approximate_stats
from marketloom.sources.queries import source_quantiles_approx
from marketloom.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, session_settings


def test_quantiles_are_exact(spark, both_routes):
    rng = np.random.default_rng(1)
    values = np.r_[
        rng.lognormal(size=2000), np.zeros(1000), np.nan, np.inf, -np.inf, -0.0
    ]
    pdf = pd.DataFrame({"x": values, "side": rng.integers(0, 2, len(values))})
    distribution = Distribution.of(spark.createDataFrame(pdf), ["x"], by=["side"])
    actual = distribution.quantiles(a=0, b=0.37, c=0.5, d=1).collect()
    assert len(actual) == 2
    for row in actual:
        group = pdf.x[(pdf.side == row.side) & np.isfinite(pdf.x)]
        assert [row.a, row.b, row.c, row.d] == pytest.approx(
            np.quantile(group, [0, 0.37, 0.5, 1])
        )
        assert (row.n, row.mean, row.scatter) == pytest.approx(
            (len(group), group.mean(), group.var(ddof=0) * len(group))
        )


def test_degenerate_columns(spark):
    df = spark.createDataFrame(
        [(0.1, None, 0)] * 6 + [(0.1, None, 1)],
        "constant double, empty double, rare int",
    )
    distribution = Distribution.of(df, df.columns)

    box_stats = {
        row.column_name: (row.whisker_high, row.outliers)
        for row in distribution.box_stats().collect()
    }
    assert box_stats == {"constant": (0.1, 0), "rare": (0, 1)}
    bins = sorted(
        distribution.histogram(dict.fromkeys(df.columns, 2))
        .where("column_name != 'rare'")
        .collect()
    )
    assert [(row.bin_from, row.n) for row in bins] == [
        (pytest.approx(-0.4), 0),
        (pytest.approx(0.1), 7),
    ]
    assert {row.column_name for row in distribution.density().collect()} == {"rare"}

    scaler = Scaler.fit(df, df.columns)
    assert max(scaler.transform(df, []).collect()) == pytest.approx(
        (0, 0, math.sqrt(6))
    )
    assert drop_constant_columns(df).columns == ["rare"]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (customers_density_curves, customer_sql.EXACT_DENSITY_CURVES),
        (leads_density_by_status, lead_sql.EXACT_DENSITY_BY_STATUS),
    ],
    ids=["customers", "leads"],
)
def test_density_curves_are_close_to_exact(spark, odd_tables, query, sql):
    actual = query(spark, odd_tables).toArrow()
    expected = run_sql(sql, odd_tables)
    assert_same_rows(actual.drop_columns("density"), expected.drop_columns("density"))
    curve_keys = actual.column_names[: actual.column_names.index("point")]
    for _, joined in (
        actual.to_pandas()
        .merge(expected.to_pandas(), on=[*curve_keys, "point"])
        .groupby(curve_keys)
    ):
        assert (
            joined.density_x - joined.density_y
        ).abs().max() < 1e-3 * joined.density_y.max()


def test_density_with_extreme_outliers_keeps_all_grid_points(spark):
    values = np.r_[np.random.default_rng(2).normal(size=20_000), -1e4, 3e4]
    curve = (
        Distribution.of(spark.createDataFrame(pd.DataFrame({"v": values})), ["v"])
        .density()
        .toPandas()
    )
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((curve.x.to_numpy()[:, None] - values) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / bandwidth / math.sqrt(2 * math.pi)
    assert sorted(curve.point) == list(range(200))
    assert np.abs(curve.density - expected).max() < 0.005 * expected.max()


def test_correlations_use_complete_pairs_and_are_stable_with_large_offsets(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.normal(size=900)})
    pdf["b"] = pdf.a + rng.normal(size=900)
    pdf["c"] = np.where(pdf.index < 300, 0.1, pdf.a)
    pdf["d"] = np.where(pdf.index < 300, pdf.b, np.nan)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        offset_df = spark.createDataFrame(pdf.assign(b=pdf.b + 1e9)).repartition(3)
        actual = compute_correlations(offset_df, list("dcba")).collect()
    assert len(actual) == 6
    for a, b, n, correlation in actual:
        assert n == len(pdf[[a, b]].dropna())
        assert correlation == (
            None
            if (a, b) == ("c", "d")
            else pytest.approx(pdf[a].corr(pdf[b]), abs=1e-6)
        )


def test_approximate_quantiles_are_within_rank_error_bound(spark, larger_tables):
    actual = source_quantiles_approx(spark, larger_tables).toPandas()
    for (table, column), group in actual.groupby(["table_name", "column_name"]):
        values = np.sort(
            pd.read_parquet(f"{larger_tables}/{table}.parquet", columns=[column])[
                column
            ].dropna()
        )
        for row in group.itertuples():
            low, high = (
                np.clip(round((row.percent / 100 + error) * row.n), 0, row.n - 1)
                for error in (-0.001, 0.001)
            )
            assert row.n == len(values)
            assert values[low] <= row.estimate <= values[high]


def test_approximate_rating_stats(spark, larger_tables, empty_tables):
    ratings = pd.read_parquet(f"{larger_tables}/ratings.parquet")
    stats = ratings_stats_approx(spark, larger_tables).first()
    assert (stats.n_ratings, stats.avg_rating) == (
        len(ratings),
        pytest.approx(ratings.rating.mean()),
    )
    assert stats.n_users == pytest.approx(ratings.user_id.nunique(), rel=0.02)
    assert stats.n_products == pytest.approx(ratings.product_id.nunique(), rel=0.02)
    ratings_df = read_table(spark, larger_tables, "ratings")
    assert (
        approximate_stats(
            ratings_df.union(ratings_df).repartition(5, "unix_time")
        ).first()[1:3]
        == stats[1:3]
    )
    assert ratings_stats_approx(spark, empty_tables).first() == (0, 0, 0, None, 0)


def test_classification_metrics_match_brute_force(spark, both_routes):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 300)
    scores = np.round(rng.random(300) * 0.7 + labels * 0.2, 1)
    counts = ScoreCounts.of(
        spark.createDataFrame(
            pd.DataFrame({"model": "m", "label": labels, "score": scores})
        )
    )
    metrics = counts.metrics().first()

    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    assert metrics.roc_auc == pytest.approx(
        (np.sign(positives[:, None] - negatives) + 1).mean() / 2
    )
    assert metrics.pr_auc == pytest.approx(
        np.mean([labels[scores >= score].mean() for score in positives])
    )
    assert metrics.accuracy == pytest.approx(((scores > 0.5) == labels).mean())
    assert metrics.recall == pytest.approx((positives > 0.5).mean())
    for point in (
        counts.roc_curve()
        .join(counts.pr_curve(), ["model", "point", "threshold"])
        .collect()
    ):
        assert (point.tp, point.fp) == (
            (positives >= point.threshold).sum(),
            (negatives >= point.threshold).sum(),
        )
        assert point.precision == pytest.approx(
            labels[scores >= point.threshold].mean()
        )


def test_classification_reports_handle_single_class_and_model_without_rows(spark):
    rows = [("a", 1, 0.5), ("a", 1, 0.7), ("a", None, 0.9), ("a", 1, float("nan"))]
    counts = ScoreCounts.of(
        spark.createDataFrame(rows, "model string, label int, score double"),
        models=["a", "b"],
    )
    best_metrics = ["accuracy", "precision", "recall", "f1"]
    assert counts.comparison().collect() == [
        ("a", 0.5, 1, 0.5, 2 / 3, None, None, best_metrics)
    ]
    assert [row.leads for row in sorted(counts.confusion_matrix().collect())] == [
        0,
        0,
        1,
        1,
        0,
        0,
        0,
        0,
    ]
    assert [row.avg_score for row in sorted(counts.priority_bands().collect())] == [
        0.7,
        None,
        0.5,
        None,
        None,
        None,
    ]
    recalls = {
        row.label: row.recall
        for row in counts.class_report().where("model = 'a'").collect()
    }
    assert recalls == {
        "Not Converted": 0,
        "Converted": 0.5,
        "macro avg": 0.25,
        "weighted avg": 0.5,
    }
