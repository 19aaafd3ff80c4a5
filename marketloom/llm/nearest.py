"""Approximate nearest neighbour search using stable random projections (Sun et al., "SRS", 2014).

Vectors are projected onto a few Gaussian directions, so the ratio of squared projected distance to squared original
distance follows a chi-square distribution. A search reads candidates from a kd-tree in ascending order of projected
distance and computes the exact distance for each. It stops early once the next candidate is far enough that, at the
chosen confidence, any vector closer than the current k-th best would already have been visited. Each true neighbour is
therefore found with at least that probability.

The top levels of the kd-tree are fitted on a sample and partition the index into cells; oversized cells are split into
several shards. A query first searches one shard of its own cell, then only the shards that the same test cannot prune.

Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or non-finite component.
Shorter vectors are zero-padded. Rows with the same id as a query are excluded from its candidates; other duplicate rows
count separately. Queries are deduplicated by id, keeping the smallest vector. Other columns are ignored, and empty input
produces empty output.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode_outer, expr

from marketloom.functions.arrays import (
    concat_ranges,
    find_runs,
    splitmix64,
    get_run_offsets,
    to_matrix,
)
from marketloom.functions.expressions import to_columns, quoted
from marketloom.llm.kd_tree import KdTree, PointIndex, compute_tree_depth, squared_norms
from marketloom.operators.ranking import top_k
from marketloom.runtime import collect_at_most, materialize, task_count

_UNBOUNDED = "double('inf')"
_SAMPLED_PER_CELL = 16
_SHARDS_PER_TASK = 4


def chi_square_quantile(dof: int, probability: float) -> float:
    """Return the chi-square quantile for ``dof`` degrees of freedom, by bisection on the CDF's series expansion."""
    if probability >= 1:
        return math.inf
    low, high = 0.0, 100.0 + 10 * dof
    powers = dof / 2 + np.arange(int(2 * high))
    log_factorials = np.array([math.lgamma(power + 1) for power in powers])
    for _ in range(60):
        mid = (low + high) / 2
        cdf = np.exp(powers * math.log(mid / 2) - mid / 2 - log_factorials).sum()
        low, high = (mid, high) if cdf < probability else (low, mid)
    return high


@dataclass(frozen=True)
class ProjectedKnnSearch:
    """Finds the ``k`` nearest neighbours by Euclidean distance.

    ``confidence`` is a lower bound on expected recall; 1 gives an exact search. ``shard_rows`` is the target number of
    vectors indexed together in a task. Cell boundaries are fitted on the projections of about ``sample_rows`` vectors,
    but every vector is indexed.
    """

    k: int = 10
    projections: int = 8
    confidence: float = 0.98
    shard_rows: int = 8_192
    sample_rows: int = 65_536
    seed: int = 42
    key: str = "vec_id"
    vector: str = "embedding"

    def neighbours(self, vectors_df: DataFrame, queries_df: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and the exact distance as ``score``. Ties go to the smaller id."""
        vectors_df, queries_df = self._usable(vectors_df), self._usable(queries_df)
        combined_df = vectors_df.selectExpr("vector", "true AS indexed").union(
            queries_df.selectExpr("vector", "false")
        )
        num_vectors, dim = combined_df.agg(
            *to_columns("count_if(indexed)", "coalesce(max(size(vector)), 1)")
        ).first()
        padded_vector = expr(f"concat(vector, array_repeat(0D, {dim} - size(vector)))")
        vectors_df = vectors_df.withColumn("vector", padded_vector)
        queries_df = queries_df.groupBy("id").agg(F.min(padded_vector).alias("vector"))

        directions = np.random.default_rng(self.seed).standard_normal(
            (dim, self.projections)
        )
        projection_filter = _ProjectionFilter(
            directions, chi_square_quantile(self.projections, self.confidence), self.k
        )
        tree = self._top_tree(vectors_df, num_vectors, projection_filter)
        cell = arrow_udf(
            lambda column: pa.array(tree.cell_of(projection_filter.project(column))),
            "bigint",
        )("vector")
        vectors_df, queries_df = (
            materialize(df.withColumn("cell", cell)) for df in (vectors_df, queries_df)
        )
        shard_counts = np.zeros(tree.cells, np.int64)
        for cell_id, count in collect_at_most(
            vectors_df.groupBy("cell").count(), tree.cells, "cells"
        ):
            shard_counts[cell_id] = math.ceil(count / self.shard_rows)
        index = _ShardIndex(projection_filter, tree, shard_counts)

        primary_shard = arrow_udf(lambda ids, cells: index.home(ids, cells), "int")(
            "id", "cell"
        )
        vectors_df, queries_df = (
            df.withColumn("shard", primary_shard) for df in (vectors_df, queries_df)
        )
        primary_matches_df = materialize(
            index.search(vectors_df, queries_df.withColumn("radius", expr(_UNBOUNDED)))
        )
        radii_df = primary_matches_df.groupBy(col("query_id").alias("id")).agg(
            expr(f"IF(count(*) = {self.k}, max(score), NULL) AS radius")
        )
        queries_df = queries_df.join(radii_df, "id", "left").withColumn(
            "radius", expr(f"coalesce(radius, {_UNBOUNDED})")
        )
        candidate_shards_udf = arrow_udf(
            lambda column, radius: index.within_reach(column, radius), "array<int>"
        )
        probes_df = queries_df.select(
            "*",
            explode_outer(candidate_shards_udf("vector", "radius")).alias("visited"),
        )
        other_matches_df = index.search(
            vectors_df,
            probes_df.filter("visited != shard").withColumn("shard", col("visited")),
        )
        ranked_df = top_k(
            primary_matches_df.union(other_matches_df),
            ["query_id"],
            ["score", "vec_id"],
            self.k,
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")

    def _usable(self, df: DataFrame) -> DataFrame:
        vector_sql = f"CAST({quoted(self.vector)} AS array<double>) AS vector"
        df = df.selectExpr(f"bigint({quoted(self.key)}) AS id", vector_sql)
        is_finite = f"forall(vector, x -> (abs(x) < {_UNBOUNDED}) IS TRUE)"
        return df.filter(
            f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
        )

    def _top_tree(
        self, vectors_df: DataFrame, num_vectors: int, test: _ProjectionFilter
    ) -> KdTree:
        depth = min(
            compute_tree_depth(num_vectors, self.shard_rows),
            compute_tree_depth(self.sample_rows, _SAMPLED_PER_CELL),
        )
        if depth == 0:
            return KdTree(np.empty((0, self.projections)), 0)
        sample_df = vectors_df.filter(
            f"pmod(xxhash64(id), {num_vectors}) < {self.sample_rows}"
        )
        project_udf = arrow_udf(
            lambda column: pa.array(list(test.project(column))), "array<double>"
        )
        projected = (
            sample_df.select(project_udf("vector"))
            .limit(2 * self.sample_rows)
            .toArrow()
        )
        return KdTree(to_matrix(projected.column(0), self.projections), depth)


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of the neighbours in ``exact_df`` that appear in ``approx_df``, or 1 if there are none."""
    exact_count = exact_df.count()
    return (
        exact_df.join(approx_df, ["query_id", "vec_id"], "left_semi").count()
        / exact_count
        if exact_count
        else 1.0
    )


@dataclass(frozen=True)
class _ProjectionFilter:
    """A random projection and the chi-square test used to prune candidates by projected distance."""

    directions: np.ndarray
    quantile: float
    k: int

    def matrix(self, column: pa.Array) -> np.ndarray:
        return to_matrix(column, len(self.directions))

    def project(self, column: pa.Array) -> np.ndarray:
        """Project the vectors. The summation order is fixed, so equal vectors get equal projections in any batch."""
        return np.einsum("ij,jk->ik", self.matrix(column), self.directions)

    def reach(self, radius: float) -> float:
        """Return the squared projected distance beyond which a vector is assumed to lie outside ``radius``."""
        return self.quantile * radius * radius if radius else 0.0


@dataclass(frozen=True)
class _ShardIndex:
    """The top levels of the kd-tree and the shard count of each cell. Shard ids are consecutive, in cell order."""

    test: _ProjectionFilter
    tree: KdTree
    shards: np.ndarray

    def home(self, ids: pa.Array, cells: pa.Array) -> pa.Array:
        """Assign each row to a shard of its cell by hashing its id, or to -1 if the cell is empty."""
        first_shards = get_run_offsets(self.shards)[cells.to_numpy()]
        shard_counts = self.shards[cells.to_numpy()]
        shard_ids = first_shards + splitmix64(ids.to_numpy()).view(
            np.int64
        ) % np.maximum(shard_counts, 1)
        return pa.array(np.where(shard_counts > 0, shard_ids, -1), pa.int32())

    def within_reach(self, queries: pa.Array, radii: pa.Array) -> pa.Array:
        first_shards = get_run_offsets(self.shards)
        pairs = zip(self.test.project(queries), radii.to_pylist())
        cell_masks = (
            self.tree.gaps(query) <= self.test.reach(radius) for query, radius in pairs
        )
        return pa.array(
            [
                concat_ranges(first_shards[mask], self.shards[mask])
                for mask in cell_masks
            ],
            pa.list_(pa.int32()),
        )

    def search(self, vectors_df: DataFrame, probes_df: DataFrame) -> DataFrame:
        """Search each probe's shard. Its vectors sort before its queries, so any number of queries can be streamed."""
        combined_df = vectors_df.selectExpr(
            "shard", "2L * shard AS turn", "id", "vector", "0D AS radius"
        ).union(
            probes_df.selectExpr("shard", "2L * shard + 1", "id", "vector", "radius")
        )
        num_partitions = task_count(
            vectors_df.sparkSession, int(self.shards.sum()), _SHARDS_PER_TASK
        )
        sorted_df = combined_df.repartitionById(
            num_partitions, "shard"
        ).sortWithinPartitions("turn", "id")
        return sorted_df.mapInArrow(
            partial(_search_shards, self.test),
            "query_id bigint, vec_id bigint, score double",
        )


class _Shard:
    def __init__(self, test: _ProjectionFilter, rows: pa.Table):
        self._test = test
        self._ids = rows["id"].to_numpy()
        self._vectors = test.matrix(rows["vector"])
        self._projected = PointIndex(test.project(rows["vector"]))

    def search(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = queries["id"].to_numpy()
        vectors = queries["vector"]
        radii = queries["radius"].to_pylist()
        search_args = zip(
            query_ids, self._test.matrix(vectors), self._test.project(vectors), radii
        )
        ids, scores = zip(*itertools.starmap(self._nearest, search_args))
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        return pa.record_batch(
            {
                "query_id": repeated_query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    def _nearest(
        self, query_id: int, vector: np.ndarray, projection: np.ndarray, radius: float
    ) -> tuple:
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for candidates, projected_sq_dists in self._projected.nearest_first(projection):
            if projected_sq_dists[0] > self._test.reach(radius):
                break
            candidates = candidates[
                (projected_sq_dists <= self._test.reach(radius))
                & (self._ids[candidates] != query_id)
            ]
            distances = np.sqrt(
                squared_norms(self._vectors.take(candidates, axis=0) - vector)
            )
            if (in_radius := distances <= radius).any():
                ids = np.append(ids, self._ids[candidates[in_radius]])
                scores = np.append(scores, distances[in_radius])
                top_indices = np.lexsort((ids, scores))[: self._test.k]
                ids = ids[top_indices]
                scores = scores[top_indices]
                radius = scores[-1] if len(top_indices) == self._test.k else radius
        return ids, scores


def _search_shards(
    test: _ProjectionFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    runs = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(batch["turn"].to_numpy()))
    )
    shard, expected_query_key = None, None
    for sort_key, group_batches in itertools.groupby(
        runs, lambda run: run["turn"][0].as_py()
    ):
        if sort_key % 2 == 0:
            shard = _Shard(test, pa.Table.from_batches(group_batches))
            expected_query_key = sort_key + 1
        elif sort_key == expected_query_key:
            yield from map(shard.search, group_batches)
