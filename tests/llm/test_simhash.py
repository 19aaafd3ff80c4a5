import itertools

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash

from marketloom.llm import bk_trees, queries
from marketloom.llm.components import connected_components
from marketloom.llm.simhash import SimHash
from marketloom.runtime import literal_table
from marketloom.settings import BROADCAST_BYTES
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import session_settings


def fingerprint_by_hand(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def find_pairs_within_radius(
    fingerprints: list[int], radius: int = 2
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        if dst not in component_by_node.get(src, ()):
            merged = frozenset(
                {*component_by_node.get(src, [src]), *component_by_node.get(dst, [dst])}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate a dense cluster of near-duplicate fingerprints that differ in a few bits, plus scattered pairs."""
    rng = np.random.default_rng(seed)
    bit_masks = np.int64(1) << np.arange(64)
    cluster = (
        np.bitwise_xor.reduce(
            bit_masks[-14:][rng.integers(14, size=(count, 7))], axis=1
        )
        ^ 0x5DEECE66D
    )
    scattered = rng.integers(-(2**63), 2**63, count // 2)
    perturbed = scattered ^ np.bitwise_xor.reduce(
        rng.choice(np.r_[bit_masks, [0] * 20], (count // 2, 3)), axis=1
    )
    return np.unique(np.r_[cluster, scattered, perturbed]).tolist()


def test_query_matches_brute_force(spark, larger_tables, tmp_path):
    docs = pq.read_table(f"{larger_tables}/documents.parquet").to_pylist()
    docs += [
        doc | {"doc_id": -1 - doc["doc_id"], "text": doc["text"] + " Added."}
        for doc in docs[:200]
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    fingerprints = {doc["doc_id"]: fingerprint_by_hand(doc["text"]) for doc in docs}
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    canonical_ids = {
        member: min(component)
        for component in reference_connected_components(edges)
        for member in component
    }
    expected = [
        (doc_id, f"{value:016x}", canonical_ids.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(
        map(tuple, queries.near_duplicates(spark, str(tmp_path)).collect())
    ) == sorted(expected)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)


def test_fingerprints_match_reference_on_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie of two", generate_text(1, 70_000)]
    actual = SimHash().fingerprints(documents(spark, enumerate(texts))).collect()
    assert [row.fingerprint % 2**64 for row in sorted(actual)] == list(
        map(fingerprint_by_hand, texts)
    )


def test_bk_trees_find_all_pairs_within_radius_and_prune_most_nodes():
    values = make_clustered_fingerprints(1, 600)
    trees = pa.array([values, [5], values[:50]], pa.list_(pa.int64()))
    forest = bk_trees.BKForest(trees, bk_trees.grow(trees))
    actual = {
        tuple(sorted(pair))
        for pairs in forest.search(trees, 2)
        for pair in pairs.tolist()
    }
    assert actual == set(find_pairs_within_radius(values))
    assert forest.visits < len(values) ** 2 / 3


def test_splitting_and_sharding_skewed_buckets_preserves_components(spark):
    values = make_clustered_fingerprints(2, 160)
    fingerprints = literal_table(spark, zip(values), "fingerprint bigint")
    edges = SimHash(shard_rows=8, max_shards=2).links(fingerprints).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        find_pairs_within_radius(values)
    )


def test_connected_components_of_path_and_star_graphs_without_broadcast(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(-1, -leaf) for leaf in range(2, 300)]
        + [(900, 901)] * 2
    )
    with session_settings(spark, {BROADCAST_BYTES.key: 100}):
        actual = connected_components(
            literal_table(spark, edges, "a bigint, b bigint").repartition(4)
        ).collect()
    assert len(actual) == len({node for edge in edges for node in edge})
    assert reference_connected_components(actual) == reference_connected_components(
        edges
    )
    assert len({row.component for row in actual}) == 3


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 3_000) for seed in range(4))
    rows = [
        (9, text_a),
        (5, text_a.upper()),
        (7, text_a + " end"),
        (None, text_a),
        (3, text_b),
        (3, text_b),
        (9, text_c),
    ]
    rows += [
        (None, text_d),
        (21, None),
        (20, ""),
        *((100 + i, "the same words again") for i in range(500)),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "'mine' AS fingerprint", "1 AS text_hash", "2 AS rank"
    )
    deduplicated = SimHash().keep(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (5, text_a.upper()),
        (3, text_b),
        (9, text_c),
        (None, text_d),
        (20, ""),
        (100, "the same words again"),
    ]
    assert sorted(map(tuple, deduplicated.collect()), key=str) == sorted(
        ((*row, "mine", 1, 2) for row in expected), key=str
    )


def test_empty_input(spark):
    assert SimHash().keep(documents(spark, [])).collect() == []
