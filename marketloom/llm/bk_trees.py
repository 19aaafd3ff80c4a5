"""BK-trees over 64-bit fingerprints. All trees in an Arrow batch are built and searched together, level by level.

A tree is stored as a list of fingerprints, root first, and a list of parent indices. A child is keyed by its Hamming
distance to the parent, and its whole subtree lies at that same distance from the parent. By the triangle inequality, a
query at distance ``d`` from a node can only match in the subtrees keyed ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marketloom.functions.arrays import concat_ranges, find_runs
from marketloom.llm.batches import to_values_and_offsets

_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 1 << 21


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def grow(trees: pa.Array) -> pa.Array:
    """Insert each list's fingerprints in order and return their parent indices within the list (-1 for the root)."""
    values, offsets = to_values_and_offsets(trees)
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    is_root = roots == np.arange(len(values))
    parents = roots - is_root
    pending = np.flatnonzero(~is_root)
    while len(pending):
        edges = parents[pending] * _NUM_DISTANCES + hamming_distance(
            values[pending], values[parents[pending]]
        )
        _, first_indices, edge_ids = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices][edge_ids]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return pa.ListArray.from_arrays(offsets, (parents - roots).astype(np.int32))


class BKForest:
    """A collection of BK-trees that share one edge table, sorted by parent and distance."""

    def __init__(self, trees: pa.ListArray, parents: pa.ListArray):
        self._values, self._bounds = to_values_and_offsets(trees)
        parents = to_values_and_offsets(parents)[0]
        children = np.flatnonzero(parents >= 0)
        parents = (parents + np.repeat(self._bounds[:-1], np.diff(self._bounds)))[
            children
        ]
        edges = parents * _NUM_DISTANCES + hamming_distance(
            self._values[children], self._values[parents]
        )
        order = np.argsort(edges)
        self._edges = edges[order]
        self._children = children[order]
        self.visits = 0

    def search(self, queries: pa.ListArray, radius: int) -> Iterator[np.ndarray]:
        """Search each tree for its queries. Yield bounded batches of (query, match) pairs, excluding exact matches."""
        values, offsets = to_values_and_offsets(queries)
        trees = np.repeat(np.arange(len(queries)), np.diff(offsets))
        batch_ids = np.cumsum(np.diff(self._bounds)[trees]) // _VISIT_BATCH_SIZE
        for start, size in zip(*find_runs(batch_ids)):
            yield self._descend(
                values[start : start + size],
                self._bounds[trees[start : start + size]],
                radius,
            )

    def _descend(
        self, queries: np.ndarray, nodes: np.ndarray, radius: int
    ) -> np.ndarray:
        pairs = []
        while len(queries):
            self.visits += len(queries)
            distances = hamming_distance(queries, self._values[nodes])
            is_match = (distances <= radius) & (distances > 0)
            pairs.append(
                np.column_stack([queries[is_match], self._values[nodes[is_match]]])
            )
            starts = np.searchsorted(
                self._edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            ends = np.searchsorted(
                self._edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES),
            )
            queries = np.repeat(queries, ends - starts)
            nodes = self._children[concat_ranges(starts, ends - starts)]
        return np.concatenate(pairs)
