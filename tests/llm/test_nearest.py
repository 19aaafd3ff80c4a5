import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketloom.llm import nearest, queries
from marketloom.llm.kd_tree import PointIndex
from marketloom.llm.nearest import ProjectedKnnSearch, chi_square_quantile, recall
from marketloom.llm.tables import SCHEMAS
from marketloom.runtime import literal_table, materialize
from tests.support import assert_same_rows

NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def brute_force_neighbours(rows: list[tuple], query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        query = dict(rows)[query_id]
        scored = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbours


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(0, 5, (30, 24))[rng.integers(30, size=count)] + rng.normal(
        0, 0.3, (count, 24)
    )


def test_query_meets_recall_target_with_exact_scores(spark, tables):
    table = pq.read_table(f"{tables}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    expected = brute_force_neighbours(
        list(vectors.items()), [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    actual = materialize(queries.embedding_neighbours(spark, tables))
    assert recall(actual, literal_table(spark, expected, NEIGHBOUR_SCHEMA)) >= 0.9
    assert sorted(row[:2] for row in actual.collect()) == sorted(
        row[:2] for row in expected
    )
    for row in actual.collect():
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-14
        )


def test_search_across_many_shards_with_duplicate_vectors(spark):
    points = make_clustered_vectors(3_000)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors = literal_table(spark, rows, SCHEMAS["embeddings"])
    actual = ProjectedKnnSearch(shard_rows=200, sample_rows=500).neighbours(
        vectors, vectors.filter("vec_id % 20 = 0")
    )
    actual, expected = actual.collect(), brute_force_neighbours(
        rows, range(0, 3_000, 20), 10
    )
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.95 * len(expected)
    assert sorted(tuple(row) for row in actual if row.query_id % 3 == 0) == [
        row for row in expected if row[0] % 3 == 0
    ]


def test_full_confidence_search_matches_brute_force_on_edge_cases(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (3, [4.0, 0.0]),
        (3, [4.0, 0.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [0.0, -0.0]),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [math.inf, 1.0]),
        (9, []),
    ]
    rows = [(0, [1.0]), *valid_rows[1:], *invalid_rows, (None, [1.0, 0.0])]
    vectors = literal_table(spark, rows, SCHEMAS["embeddings"]).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS score"
    )
    expected = literal_table(
        spark, brute_force_neighbours(valid_rows, range(4), 10), NEIGHBOUR_SCHEMA
    )
    assert_same_rows(
        ProjectedKnnSearch(confidence=1, shard_rows=2).neighbours(vectors, vectors),
        expected,
    )


def test_empty_input(spark):
    vectors = literal_table(spark, [], SCHEMAS["embeddings"])
    assert ProjectedKnnSearch().neighbours(vectors, vectors).collect() == []


def test_kd_tree_returns_all_points_by_ascending_distance():
    points = np.random.default_rng(2).normal(size=(2_000, 4)).round(1)
    indices, distances = map(
        np.concatenate, zip(*PointIndex(points).nearest_first(points[7]))
    )
    assert sorted(indices) == list(range(2_000)) and (np.diff(distances) >= 0).all()
    assert distances == pytest.approx(((points[indices] - points[7]) ** 2).sum(axis=1))


def test_early_termination_skips_most_vectors_in_clustered_data(monkeypatch):
    points = make_clustered_vectors(4_000)
    verified_counts = []
    monkeypatch.setattr(
        nearest,
        "squared_norms",
        lambda rows: verified_counts.append(len(rows)) or (rows**2).sum(axis=1),
    )
    projection_filter = nearest._ProjectionFilter(
        np.random.default_rng(3).normal(size=(24, 8)), chi_square_quantile(8, 0.98), 10
    )
    rows = pa.table(
        {"id": range(4_000), "vector": points.tolist(), "radius": [math.inf] * 4_000}
    )
    assert (
        len(
            nearest._Shard(projection_filter, rows).search(
                rows.slice(0, 50).to_batches()[0]
            )
        )
        == 500
    )
    assert sum(verified_counts) < 0.1 * 50 * 4_000


@pytest.mark.parametrize(
    "degrees, probability, tabled",
    [(1, 0.95, 3.841), (8, 0.99, 20.090), (15, 0.5, 14.339)],
)
def test_chi_square_quantiles(degrees, probability, tabled):
    assert chi_square_quantile(degrees, probability) == pytest.approx(tabled, abs=1e-3)
