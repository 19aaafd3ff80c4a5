"""Silhouette scores for clustered points, in time linear rather than quadratic in the number of points."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.operators.points import (
    Block,
    Moments,
    Points,
    group_sums,
    map_vectors,
    squared_distances,
    squared_norms,
    summands,
)

SILHOUETTE_ERROR = 0.02

# After calibration, the noise per sampled point is about 1/7 of the distance. A silhouette compares two such distances,
# and the error tolerance is taken as two standard errors.
_SINGLE_SAMPLE_ERROR = 0.4

# A ring is a sampling stratum: cluster members bucketed by squared distance from the centroid, in factors of sqrt(2).
_RINGS = 128
_MIN_RING_RADIUS = 2.0**-20
_MIN_SAMPLES_PER_RING = 12
_POINTS_PER_BATCH = 256


class ClusterAssignment(NamedTuple):
    """A clustering of the points: the number of clusters and a function that labels each point in a block."""

    clusters: int
    of: Callable[[Block], np.ndarray]


class _WeightedSample(NamedTuple):
    """A weighted sample that represents the members of one cluster."""

    features: np.ndarray
    weights: np.ndarray


def cluster_moments(
    points: Points, assignments: Sequence[ClusterAssignment]
) -> list[Moments]:
    """Compute the size, mean and scatter of every cluster under each assignment in a single pass."""

    def aggregate_block(block: Block) -> np.ndarray:
        terms = summands(block.features)
        return np.vstack(
            [
                group_sums(terms, assignment.of(block), assignment.clusters)
                for assignment in assignments
            ]
        )

    sums = points.total(aggregate_block).reshape(-1, points.width + 2)
    return [
        Moments.from_sums(part, points.width)
        for part in _split_by_assignment(sums, assignments)
    ]


def mean_silhouettes(
    points: Points,
    assignments: Sequence[ClusterAssignment],
    error: float = SILHOUETTE_ERROR,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the size and mean Euclidean silhouette of every cluster under each assignment.

    Every point is scored, but its mean distance to a cluster is estimated from a stratified sample. The cluster is
    split into rings around its centroid, and the points sampled from each ring are weighted, shifted and rescaled to
    match that ring's exact count, mean and scatter. Outliers fall into their own rings, so none is missed.
    The sample size depends on the absolute ``error`` tolerance, not on the number of points; halving the tolerance
    quadruples it. The result is exact for clusters no larger than the sample size.
    """
    all_moments = cluster_moments(points, assignments)
    ring_assignments = [
        _stratify_by_ring(assignment, moments.means)
        for assignment, moments in zip(assignments, all_moments)
    ]
    all_samples = _draw_cluster_samples(
        points, ring_assignments, round((_SINGLE_SAMPLE_ERROR / error) ** 2)
    )

    def aggregate_block(block: Block) -> np.ndarray:
        sums = []
        for assignment, moments, samples in zip(assignments, all_moments, all_samples):
            labels = assignment.of(block)
            distance_sums = np.array(
                [_sum_weighted_distances(block.features, sample) for sample in samples]
            ).T
            silhouettes = _silhouette_terms(distance_sums, labels, moments.sizes)[2]
            sums.append(np.bincount(labels, silhouettes, assignment.clusters))
        return np.concatenate(sums)

    sums = _split_by_assignment(points.total(aggregate_block), assignments)
    return [
        (moments.sizes, total / np.maximum(moments.sizes, 1))
        for moments, total in zip(all_moments, sums)
    ]


def squared_silhouettes(
    vectors: DataFrame, label_col: str, moments: Moments
) -> DataFrame:
    """Compute each point's exact squared-Euclidean silhouette, which requires only the cluster moments."""

    def score_batch(features: np.ndarray, batch: pa.RecordBatch) -> dict:
        distance_sums = (
            np.array([squared_norms(features - mean) for mean in moments.means]).T
            * moments.sizes
        )
        terms = _silhouette_terms(
            distance_sums + moments.scatters, batch[label_col].to_numpy(), moments.sizes
        )
        names = ("own_mean", "other_mean", "silhouette")
        return {
            name: pa.array(values, from_pandas=True)
            for name, values in zip(names, terms)
        }

    added_schema = "own_mean double, other_mean double, silhouette double"
    return map_vectors(vectors, moments.means.shape[1], score_batch, added_schema)


def _silhouette_terms(
    distance_sums: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each point's mean intra-cluster distance, mean nearest-cluster distance and silhouette, or NaN."""
    is_own = labels[:, None] == np.arange(len(sizes))
    peer_counts = sizes - is_own
    means = np.divide(
        distance_sums,
        peer_counts,
        out=np.full(distance_sums.shape, np.nan),
        where=peer_counts > 0,
    )
    own_mean = means[is_own]
    other_mean = np.fmin.reduce(np.where(is_own, np.nan, means), axis=1)
    max_mean = np.maximum(own_mean, other_mean)
    silhouette = np.divide(
        other_mean - own_mean, max_mean, out=np.zeros(len(own_mean)), where=max_mean > 0
    )
    return own_mean, other_mean, np.where(np.isnan(other_mean), np.nan, silhouette)


def _split_by_assignment(
    rows: np.ndarray, assignments: Sequence[ClusterAssignment]
) -> list[np.ndarray]:
    return np.split(
        rows, np.cumsum([assignment.clusters for assignment in assignments])[:-1]
    )


def _stratify_by_ring(
    assignment: ClusterAssignment, means: np.ndarray
) -> ClusterAssignment:
    def assign_rings(block: Block) -> np.ndarray:
        labels = assignment.of(block)
        scaled_distance = np.maximum(
            squared_norms(block.features - means[labels]) / _MIN_RING_RADIUS, 1
        )
        return labels * _RINGS + np.minimum(
            2 * np.log2(scaled_distance), _RINGS - 1
        ).astype(np.intp)

    return ClusterAssignment(assignment.clusters * _RINGS, assign_rings)


def _draw_cluster_samples(
    points: Points, ring_assignments: Sequence[ClusterAssignment], sample_size: int
) -> list[list[_WeightedSample]]:
    ring_moments = cluster_moments(points, ring_assignments)
    sampling_rates = []
    for moments in ring_moments:
        sizes = moments.sizes.reshape(-1, _RINGS)
        proportional_rate = sample_size / np.maximum(
            sizes.sum(axis=1, keepdims=True), 1
        )
        sampling_rates.append(
            np.maximum(
                proportional_rate, _MIN_SAMPLES_PER_RING / np.maximum(sizes, 1)
            ).ravel()
        )

    def sample_block(block: Block) -> np.ndarray:
        samples = []
        for i, (assignment, rates) in enumerate(zip(ring_assignments, sampling_rates)):
            ring = assignment.of(block)
            sampled = np.flatnonzero(block.draws < rates[ring])
            samples.append(
                np.c_[
                    block.draws[sampled],
                    np.full(len(sampled), i),
                    ring[sampled],
                    block.features[sampled],
                ]
            )
        return np.vstack(samples)

    sampled = points.pick(sample_block, points.width + 3)
    return [
        _calibrate_samples(sampled[sampled[:, 1] == i, 2:], moments)
        for i, moments in enumerate(ring_moments)
    ]


def _calibrate_samples(
    sampled: np.ndarray, ring_moments: Moments
) -> list[_WeightedSample]:
    """Return one weighted sample per cluster, calibrated to match the exact moments of each ring."""
    ring, features = sampled[:, 0].astype(np.intp), sampled[:, 1:]
    sample_moments = Moments.from_sums(
        group_sums(summands(features), ring, len(ring_moments.sizes)), features.shape[1]
    )
    weights = ring_moments.sizes[ring] / sample_moments.sizes[ring]
    sample_scatter = sample_moments.scatters[ring] * weights
    scatter_ratio = np.divide(
        ring_moments.scatters[ring],
        sample_scatter,
        out=np.ones(len(ring)),
        where=sample_scatter > _MIN_RING_RADIUS,
    )
    features = (
        ring_moments.means[ring]
        + (features - sample_moments.means[ring]) * np.sqrt(scatter_ratio)[:, None]
    )
    cluster_masks = [
        ring // _RINGS == cluster
        for cluster in range(len(ring_moments.sizes) // _RINGS)
    ]
    return [_WeightedSample(features[mask], weights[mask]) for mask in cluster_masks]


def _sum_weighted_distances(
    features: np.ndarray, sample: _WeightedSample
) -> np.ndarray:
    """Compute each point's weighted sum of distances to the sample, in batches that fit in the CPU cache."""
    batches = (
        features[start : start + _POINTS_PER_BATCH]
        for start in range(0, len(features), _POINTS_PER_BATCH)
    )
    return np.concatenate(
        [
            np.sqrt(squared_distances(batch, sample.features)) @ sample.weights
            for batch in batches
        ]
    )
