from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from marketloom.customers import plain_sql, queries, segment_reports
from marketloom.customers.segments import CustomerFeatureSpace, SegmentModel
from marketloom.runtime import measure
from marketloom.settings import BLOCK_BYTES
from marketloom.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(points - other, axis=1) for other in others]).T


def exact_silhouettes(distance_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    is_member = labels[:, None] == np.unique(labels)
    pair_counts = is_member.sum(axis=0) - is_member
    mean_distances = distance_matrix @ is_member / np.maximum(pair_counts, 1)
    intra_dist = mean_distances[is_member]
    inter_dist = np.where(is_member, np.inf, mean_distances).min(axis=1)
    return np.where(
        pair_counts[is_member] > 0,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def reference_kmeans_error(points: np.ndarray, k: int) -> float:
    """Return the lowest sum of squared errors from ten runs of Lloyd's algorithm with k-means++ initialisation."""
    errors = []
    for seed in range(10):
        rng = np.random.default_rng(seed)
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(20):
            labels = pairwise_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        errors.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(errors)


def load_scaled_points(data_dir: str) -> pd.DataFrame:
    return (
        run_sql(plain_sql.CUSTOMERS_SCALED_FEATURES, data_dir)
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )


def to_vector_df(spark, points: np.ndarray, labels: np.ndarray):
    rows = zip(range(len(points)), points.tolist(), labels.tolist())
    return measure(
        spark.createDataFrame(rows, "id long, features array<double>, label int")
    )


def test_kmeans_fit_matches_assignments_and_reloaded_model(
    spark, larger_tables, tmp_path
):
    fit = (
        queries.segment_kmeans_fit(spark, larger_tables, model_path=str(tmp_path))
        .toPandas()
        .sort_values("segment")
    )
    points = load_scaled_points(larger_tables)
    centroids = np.stack(fit.centre)
    distances = pairwise_distances(points.to_numpy(), centroids)
    labels = distances.argmin(axis=1)

    assert list(fit.customers) == list(np.bincount(labels))
    assert list(fit.squared_error) == pytest.approx(
        np.bincount(labels, distances.min(axis=1) ** 2)
    )
    assert (
        np.linalg.norm(points.groupby(labels).mean() - centroids, axis=1).max() < 0.05
    )
    assert points.total_spending.groupby(labels).mean().is_monotonic_increasing
    assert fit.squared_error.sum() <= 1.01 * reference_kmeans_error(
        points.to_numpy(), 5
    )

    model = SegmentModel.load(spark, str(tmp_path))
    assignments_df = model.assign(
        model.cleaner.prepare(read_table(spark, larger_tables, "customer_profiles"))
    )
    assert list(assignments_df.toPandas().sort_values("customer_id").segment) == list(
        labels
    )
    assert model.fit_seconds > 0


def test_k_sweep_errors_and_silhouettes_match_reference(spark, larger_tables):
    sweep = queries.segment_k_sweep(spark, larger_tables).toPandas().sort_values("k")
    points = load_scaled_points(larger_tables).to_numpy()
    distance_matrix = pairwise_distances(points, points)
    assert list(sweep.k) == list(range(2, 11))
    assert sweep.squared_error.is_monotonic_decreasing and sweep.is_elbow.sum() == 1
    for row in sweep.itertuples():
        distances = pairwise_distances(points, np.stack(row.centres))
        assert row.squared_error == pytest.approx((distances.min(axis=1) ** 2).sum())
        assert row.silhouette == pytest.approx(
            exact_silhouettes(distance_matrix, distances.argmin(axis=1)).mean(),
            abs=0.005,
        )
    assert sweep.squared_error.iloc[-1] <= 1.02 * reference_kmeans_error(points, 10)


def test_segments_with_outliers_cover_every_customer(spark, odd_tables):
    fit = (
        queries.segment_kmeans_keep_outliers(spark, odd_tables)
        .toPandas()
        .sort_values("segment")
    )
    features = (
        run_sql(plain_sql.CUSTOMERS_IMPUTE_KEEP_OUTLIERS, odd_tables)
        .to_pandas()
        .drop(columns="customer_id")
    )
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0).to_numpy()
    distances = pairwise_distances(points, np.stack(fit.centre))
    assert list(fit.customers) == list(np.bincount(distances.argmin(axis=1)))
    assert fit.squared_error.sum() == pytest.approx((distances.min(axis=1) ** 2).sum())
    assert fit.squared_error.sum() <= 1.01 * reference_kmeans_error(points, 5)


def test_fewer_points_than_segments(spark, three_row_tables, empty_tables):
    assert [
        row.customers
        for row in queries.segment_kmeans_fit(spark, three_row_tables).collect()
    ] == [1, 1, 1]
    assert [
        row.k for row in queries.segment_k_sweep(spark, three_row_tables).collect()
    ] == [2, 3]
    assert queries.segment_kmeans_fit(spark, empty_tables).count() == 0


def test_refinement_matches_lloyds_algorithm(spark, odd_tables):
    points = load_scaled_points(odd_tables)
    initial_labels = (
        run_sql(plain_sql.SEGMENT_ASSIGN, odd_tables)
        .to_pandas()
        .sort_values("customer_id")
        .segment_id.to_numpy()
    )
    labels, previous_labels = initial_labels, None
    while previous_labels is None or (labels != previous_labels).any():
        centroids = points.groupby(labels).mean()
        distances = pairwise_distances(points.to_numpy(), centroids.to_numpy())
        labels, previous_labels = (
            centroids.index.to_numpy()[distances.round(9).argmin(axis=1)],
            labels,
        )

    actual = (
        queries.segment_refine(spark, odd_tables).toPandas().sort_values("customer_id")
    )
    assert (list(actual.start_segment_id), list(actual.segment_id)) == (
        list(initial_labels),
        list(labels),
    )
    assert list(actual.distance) == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize("folder", ["odd_tables", "three_row_tables", "empty_tables"])
def test_silhouette_of_small_segments_is_exact(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = run_sql(plain_sql.EXACT_SEGMENT_SILHOUETTES, folder)
    assert_same_rows(
        queries.segment_silhouette(spark, folder), expected, tolerance=1e-6
    )


def test_segment_reports_accept_custom_assignments(spark, tables):
    prepared = CustomerFeatureSpace.of(
        read_table(spark, tables, "customer_profiles")
    ).prepared
    assignments_df = prepared.df.selectExpr("customer_id", "has_children AS segment_id")
    segmented_df = segment_reports.join_segments(prepared.df, assignments_df)
    summary = sorted(segment_reports.summary(segmented_df).collect())
    assert [row.segment_name for row in summary] == ["cluster_0", "cluster_1"]
    assert sum(row.customers for row in summary) == prepared.rows
    profile = sorted(
        segment_reports.profiles(segmented_df)
        .where("metric = 'has_children'")
        .collect()
    )
    assert [row.z_score for row in profile] == pytest.approx([-(0.5**0.5), 0.5**0.5])
