"""Fit, refine and evaluate customer segments on scaled features."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketloom.customers.personas import PersonaMatcher, collect_personas
from marketloom.customers.prepare import (
    REFERENCE_YEAR,
    CustomerCleaner,
    get_feature_columns,
    impute_keeping_outliers,
)
from marketloom.operators.kmeans import (
    Clustering,
    closest,
    elbow,
    fit_kmeans,
    nearest_centre,
    refine_labels,
)
from marketloom.operators.points import Moments, Points, map_vectors, packed_points
from marketloom.operators.scaling import Scaler
from marketloom.operators.silhouette import (
    ClusterAssignment,
    cluster_moments,
    mean_silhouettes,
    squared_silhouettes,
)
from marketloom.runtime import SizedDataFrame, literal_table, measure
from marketloom.sources.store import Table

log = logging.getLogger(__name__)

DEFAULT_NUM_SEGMENTS = 5
K_SWEEP_RANGE = range(2, 11)


@dataclass(frozen=True)
class SegmentModel:
    """Fitted centroids with their cleaner and scaler. Segments are numbered in ascending order of spending."""

    cleaner: CustomerCleaner
    scaler: Scaler
    clustering: Clustering
    fit_seconds: float

    def assign(self, prepared_df: DataFrame) -> DataFrame:
        """Add each prepared customer's nearest ``segment``."""
        return self.locate(prepared_df).drop("distance")

    def locate(self, prepared_df: DataFrame) -> DataFrame:
        """Add the nearest ``segment`` and the ``distance`` to its centroid. An empty model returns no rows."""
        centroids = self.clustering.centres
        vectors_df = prepared_df.filter(str(len(centroids) > 0)).selectExpr(
            "*", f"{self.scaler.vector()} AS features"
        )

        def assign_batch(features: np.ndarray, _: pa.RecordBatch) -> dict:
            labels = nearest_centre(features, centroids).astype(np.int32)
            return {
                "segment": labels,
                "distance": np.linalg.norm(features - centroids[labels], axis=1),
            }

        return map_vectors(
            vectors_df,
            len(self.scaler.columns),
            assign_batch,
            "segment int, distance double",
        )

    def centres(self, spark: SparkSession) -> DataFrame:
        return _create_centroids_df(spark, self.clustering)

    def save(self, spark: SparkSession, path: str) -> None:
        metadata = {
            "cleaner": asdict(self.cleaner),
            "scaler": asdict(self.scaler),
            "fit_seconds": self.fit_seconds,
        }
        Table(spark, path).replace(self.centres(spark), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        centroids_df, metadata = Table(spark, path).read_with_notes()
        rows = sorted(centroids_df.collect())
        clustering = Clustering(
            *(
                np.array([row[name] for row in rows])
                for name in ("centre", "customers", "squared_error")
            )
        )
        return cls(
            CustomerCleaner(**metadata["cleaner"]),
            Scaler(**metadata["scaler"]),
            clustering,
            metadata["fit_seconds"],
        )


@dataclass(frozen=True)
class CustomerFeatureSpace:
    """Prepared customers as feature vectors, scaled so that all features have equal weight."""

    cleaner: CustomerCleaner
    scaler: Scaler
    prepared: SizedDataFrame

    @classmethod
    def of(
        cls, profiles_df: DataFrame, reference_year: int = REFERENCE_YEAR
    ) -> CustomerFeatureSpace:
        cleaner = CustomerCleaner.fit(profiles_df, reference_year)
        prepared = measure(cleaner.prepare(profiles_df))
        return cls(
            cleaner, Scaler.fit(prepared.df, get_feature_columns(prepared.df)), prepared
        )

    @property
    def spark(self) -> SparkSession:
        return self.prepared.df.sparkSession

    @property
    def width(self) -> int:
        return len(self.scaler.columns)

    def scaled(self) -> DataFrame:
        return self.scaler.transform(self.prepared.df, keep=["customer_id"])

    def vectors(self, customers_df: DataFrame, *keep: str) -> SizedDataFrame:
        """Select ``customer_id``, the ``keep`` expressions and ``features`` from prepared customers with any added columns."""
        return self.prepared.bounding(
            customers_df.selectExpr(
                "customer_id", *keep, f"{self.scaler.vector()} AS features"
            )
        )

    def fit(
        self, num_segments: int = DEFAULT_NUM_SEGMENTS, seed: int = 42
    ) -> SegmentModel:
        """Fit k-means, keeping the best of ten initialisations."""
        return self.fit_and_sweep(num_segments, (), seed)[0]

    def sweep(
        self, k_values: Sequence[int] = K_SWEEP_RANGE, seed: int = 42
    ) -> DataFrame:
        """Return squared error, silhouette, centroids and an elbow flag for each k up to the number of distinct points."""
        return self.fit_and_sweep(k_values[0], k_values, seed)[1]

    def fit_and_sweep(
        self, num_segments: int, k_values: Sequence[int], seed: int = 42
    ) -> tuple[SegmentModel, DataFrame]:
        """Run ``fit`` and ``sweep`` together, sharing the passes over the data."""
        vectors = self.vectors(self.prepared.df)
        spending_index = self.scaler.columns.index("total_spending")
        with packed_points(vectors, "customer_id", self.width, seed=seed) as points:
            start_time = time.perf_counter()
            clusterings = fit_kmeans(
                vectors,
                points,
                [num_segments, *k_values],
                seed=seed,
                order_by=spending_index,
            )
            fit_seconds = time.perf_counter() - start_time
            log.info(
                "k-means for k in %s over %d customers took %.2f s",
                list(clusterings),
                points.count,
                fit_seconds,
            )
            sweep_df = self._sweep_table(
                points,
                {
                    k: clustering
                    for k, clustering in clusterings.items()
                    if k in k_values
                },
            )
        return (
            SegmentModel(
                self.cleaner,
                self.scaler,
                clusterings[min(num_segments, max(clusterings))],
                fit_seconds,
            ),
            sweep_df,
        )

    def _sweep_table(
        self, points: Points, clusterings: dict[int, Clustering]
    ) -> DataFrame:
        rows = []
        if clusterings:
            elbow_k = elbow(
                {k: clustering.error for k, clustering in clusterings.items()}
            )
            scores = mean_silhouettes(
                points,
                [
                    _label_by_nearest_centroid(clustering.centres)
                    for clustering in clusterings.values()
                ],
            )
            rows = [
                (
                    k,
                    clustering.error,
                    _nan_to_none(np.average(silhouettes, weights=sizes)),
                    k == elbow_k,
                    clustering.centres.tolist(),
                )
                for (k, clustering), (sizes, silhouettes) in zip(
                    clusterings.items(), scores
                )
            ]
        schema = "k int, squared_error double, silhouette double, is_elbow boolean, centres array<array<double>>"
        return literal_table(self.spark, rows, schema)


@dataclass(frozen=True)
class PersonaSegments:
    """Segments formed by assigning each customer in a feature space to the nearest persona."""

    space: CustomerFeatureSpace
    matcher: PersonaMatcher
    members: SizedDataFrame

    @classmethod
    def of(cls, space: CustomerFeatureSpace, personas_df: DataFrame) -> PersonaSegments:
        matcher = PersonaMatcher(
            space.cleaner, space.scaler, collect_personas(personas_df)
        )
        persona_index_expr = f"{matcher.place_of('segment_id')} AS place"
        return cls(
            space,
            matcher,
            space.vectors(
                matcher.assign(space.prepared.df), "segment_id", persona_index_expr
            ),
        )

    @property
    def _labelling(self) -> ClusterAssignment:
        return ClusterAssignment(len(self.matcher.personas), lambda block: block.labels)

    def _points(self) -> AbstractContextManager[Points]:
        return packed_points(
            self.members, "customer_id", self.space.width, label="place"
        )

    def refined(self) -> DataFrame:
        """Reassign customers with k-means until convergence, preserving segment IDs and names."""
        with self._points() as points:
            centroids = (
                refine_labels(points, len(self.matcher.personas))
                if points.count
                else None
            )

        def assign_batch(features: np.ndarray, _: pa.RecordBatch) -> dict:
            return dict(zip(("final", "distance"), closest(features, centroids)))

        reassigned_df = map_vectors(
            self.members.df,
            self.space.width,
            assign_batch,
            "final bigint, distance double",
        )
        return reassigned_df.selectExpr(
            "customer_id",
            "segment_id AS start_segment_id",
            *self.matcher.describe("final"),
            "distance",
        )

    def silhouettes(self) -> DataFrame:
        """Compute the mean Euclidean silhouette score per segment and overall."""
        rows = []
        if self.members.rows:
            with self._points() as points:
                [(sizes, means)] = mean_silhouettes(points, [self._labelling])
            overall_score = _nan_to_none(np.average(means, weights=sizes))
            segment_stats = zip(self.matcher.personas, sizes, means)
            rows = [
                (persona["segment_id"], int(n), _nan_to_none(mean), overall_score)
                for persona, n, mean in segment_stats
                if n
            ]
        schema = "segment_id bigint, customers bigint, silhouette double, overall_silhouette double"
        return literal_table(self.space.spark, rows, schema)

    def squared_silhouettes(self) -> DataFrame:
        """Compute each customer's exact silhouette score using squared Euclidean distance."""
        moments = Moments.from_sums(np.empty(0), self.space.width)
        if self.members.rows:
            with self._points() as points:
                [moments] = cluster_moments(points, [self._labelling])
        return squared_silhouettes(self.members.df, "place", moments).drop("place")


def fit_segments_with_outliers(
    profiles_df: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS, seed: int = 42
) -> DataFrame:
    """Return k-means centroids fitted on the raw numeric columns, without outlier filtering or derived totals.

    Compare with the standard segments to see their sensitivity to outliers and feature selection. Segments are
    numbered in ascending order of income.
    """
    customers = measure(impute_keeping_outliers(profiles_df))
    scaler = Scaler.fit(customers.df, customers.df.drop("customer_id").columns)
    vectors = customers.bounding(
        customers.df.selectExpr("customer_id", f"{scaler.vector()} AS features")
    )
    with packed_points(
        vectors, "customer_id", len(scaler.columns), seed=seed
    ) as points:
        clusterings = fit_kmeans(
            vectors,
            points,
            [num_segments],
            seed=seed,
            order_by=scaler.columns.index("income"),
        )
    return _create_centroids_df(profiles_df.sparkSession, clusterings[max(clusterings)])


def _create_centroids_df(spark: SparkSession, clustering: Clustering) -> DataFrame:
    rows = zip(
        range(len(clustering.centres)),
        clustering.sizes.astype(int).tolist(),
        clustering.errors.tolist(),
        clustering.centres.tolist(),
    )
    return literal_table(
        spark,
        rows,
        "segment int, customers bigint, squared_error double, centre array<double>",
    )


def _label_by_nearest_centroid(centroids: np.ndarray) -> ClusterAssignment:
    return ClusterAssignment(
        len(centroids), lambda block: nearest_centre(block.features, centroids)
    )


def _nan_to_none(value: float) -> float | None:
    return None if np.isnan(value) else float(value)
