"""A fixed-depth kd-tree with incremental nearest-neighbour search."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from marketloom.functions.arrays import concat_ranges, get_run_offsets

_LEAF_SIZE = 64


def compute_tree_depth(num_points: int, leaf_size: int) -> int:
    return math.ceil(math.log2(max(num_points / leaf_size, 1)))


class KdTree:
    """A kd-tree of ``depth`` levels, split at the median of the widest axis. Node n has children 2n and 2n + 1."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, self.cells = depth, 2**depth
        self._axes, self._cuts = np.zeros(self.cells, np.int64), np.full(
            self.cells, np.inf
        )
        lows, highs = (
            np.full((2 * self.cells, points.shape[1]), bound)
            for bound in (-np.inf, np.inf)
        )
        points_by_node = {1: points}
        for node in range(1, self.cells):
            node_points = points_by_node.pop(node)
            children = slice(2 * node, 2 * node + 2)
            lows[children], highs[children] = lows[node], highs[node]
            if len(node_points):
                axis = self._axes[node] = np.ptp(node_points, axis=0).argmax()
                self._cuts[node] = highs[2 * node, axis] = lows[2 * node + 1, axis] = (
                    np.median(node_points[:, axis])
                )
            is_above = node_points[:, self._axes[node]] > self._cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
        self._lows, self._highs = lows[self.cells :], highs[self.cells :]

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] > self._cuts[nodes]
            )
        return nodes - self.cells

    def gaps(self, query: np.ndarray) -> np.ndarray:
        """Return the squared distance from the query to each cell's bounding box."""
        return squared_norms(np.clip(query, self._lows, self._highs) - query)


class PointIndex:
    """A nearest-neighbour index that groups points by kd-tree leaf."""

    def __init__(self, points: np.ndarray):
        self._tree = KdTree(points, compute_tree_depth(len(points), _LEAF_SIZE))
        cells = self._tree.cell_of(points)
        self._numbers = np.argsort(cells, kind="stable")
        self._points = points[self._numbers]
        self._sizes = np.bincount(cells, minlength=self._tree.cells)
        self._starts = get_run_offsets(self._sizes)

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield growing batches of point indices and squared distances, nearest first. Leaves are scanned lazily."""
        cell_distances = self._tree.gaps(query)
        leaves = np.argsort(cell_distances)
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        num_visited = 0
        batch_size = _LEAF_SIZE // 2
        while num_visited < len(leaves):
            next_leaves = leaves[num_visited : 4 * num_visited + 1]
            num_visited = 4 * num_visited + 1
            positions = concat_ranges(
                self._starts[next_leaves], self._sizes[next_leaves]
            )
            candidates = np.concatenate([candidates, self._numbers[positions]])
            distances = np.concatenate(
                [distances, squared_norms(self._points.take(positions, axis=0) - query)]
            )
            # The distance to an unvisited leaf's cell is a lower bound for every point in it.
            is_ready = distances <= (
                cell_distances[leaves[num_visited]]
                if num_visited < len(leaves)
                else np.inf
            )
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready):
                yield candidates[ready[:batch_size]], distances[ready[:batch_size]]
                ready = ready[batch_size:]
                batch_size = 2 * batch_size
            candidates = candidates[~is_ready]
            distances = distances[~is_ready]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
