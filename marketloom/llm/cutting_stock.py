"""Cutting-stock solver that packs pieces of given lengths into fixed-capacity sequences (Gilmore and Gomory, 1961).

The solver works on a histogram of lengths, whose size depends on the capacity rather than on the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# The LP solver stops once it is provably within half a sequence, or this relative gap, of the optimum.
_OPTIMALITY_GAP = 3e-4
# Every basis is a feasible plan, so hitting the pivot limit can only cost some extra padding.
_PIVOTS_PER_SIZE = 20


class CuttingPattern(NamedTuple):
    """A pattern used for ``repeats`` sequences, each holding ``pieces[i]`` pieces of the i-th size."""

    pieces: np.ndarray
    repeats: int


def select_size_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> np.ndarray:
    """Select up to ``max_classes`` of the ascending ``lengths``, including the largest, as sizes to round up to.

    Padding is minimized when the classes are spaced according to the square root of the density.
    """
    if len(lengths) <= max_classes:
        return lengths
    cum_weights = np.cumsum(np.sqrt(counts[:-1] * np.diff(lengths)))
    return np.union1d(
        lengths[
            np.searchsorted(
                cum_weights, cum_weights[-1] * np.arange(1, max_classes) / max_classes
            )
        ],
        lengths[-1:],
    )


def solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the piece count for each of the ascending ``sizes``."""
    best_value = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        # Binary splitting: 0/1 bundles of 1, 2, 4, ... pieces cover every count. Skip those dominated by smaller pieces.
        while size <= capacity and price > best_value[size]:
            np.maximum(
                best_value[size:], best_value[:-size] + price, out=best_value[size:]
            )
            size, price = 2 * size, 2 * price
    pieces = np.zeros(len(sizes), np.int64)
    free_space = capacity
    prices = np.where(prices > 0, prices, -np.inf)
    while best_value[free_space] > 0:
        num_fitting = np.searchsorted(sizes, free_space, "right")
        best_index = np.argmax(
            prices[:num_fitting] + best_value[free_space - sizes[:num_fitting]]
        )
        pieces[best_index] += 1
        free_space -= sizes[best_index]
    return pieces


def build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis of linearly independent patterns and their repeat counts.

    Each pattern includes the largest remaining piece and is repeated until the demand for one size is exhausted.
    """
    patterns = np.zeros((len(sizes), len(sizes)), np.int64)
    repeats = np.zeros(len(sizes))
    remaining = demand.astype(float)
    is_active = np.ones(len(sizes), bool)
    for row in range(len(sizes)):
        largest = np.flatnonzero(is_active)[-1]
        # Slightly superlinear prices favour large pieces, saving the small ones for the gaps that need them.
        patterns[row] = solve_knapsack(
            sizes, sizes**1.02 * is_active, capacity - sizes[largest]
        )
        patterns[row, largest] += 1
        used = np.flatnonzero(patterns[row])
        exhausted = used[np.argmin(remaining[used] / patterns[row, used])]
        repeats[row], is_active[exhausted] = (
            remaining[exhausted] / patterns[row, exhausted],
            False,
        )
        remaining -= repeats[row] * patterns[row]
    return patterns, repeats


def invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix by Gauss-Jordan elimination.

    Avoids ``numpy.linalg.inv``, whose threads can deadlock in a process that has forked, such as one that starts Spark.
    """
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for col in range(len(matrix)):
        pivot_index = col + np.abs(augmented[col:, col]).argmax()
        augmented[[col, pivot_index]] = augmented[[pivot_index, col]]
        pivot_row = augmented[col] / augmented[col, col]
        augmented -= np.outer(augmented[:, col], pivot_row)
        augmented[col] = pivot_row
    return augmented[:, len(matrix) :].copy()


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional repeat counts that meet the demand with the fewest sequences.

    Uses the revised simplex method with column generation: the dual prices of the sizes define a knapsack subproblem,
    whose solution enters the basis if its value exceeds the cost of one sequence.
    """
    # Perturb the demand to break ties between leaving patterns, which prevents cycling.
    patterns, repeats = build_greedy_basis(
        sizes, demand + 1e-6 * np.sqrt(np.arange(2, len(sizes) + 2)), capacity
    )
    inverse = invert_matrix(patterns.T)
    lower_bound = sizes @ demand / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = solve_knapsack(sizes, prices, capacity)
        lower_bound = max(lower_bound, repeats.sum() / (prices @ entering))
        if repeats.sum() - lower_bound <= max(0.5, _OPTIMALITY_GAP * lower_bound):
            break
        direction = inverse[:, entering > 0] @ entering[entering > 0]
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(repeats[candidates] / direction[candidates])]
        step = repeats[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        repeats -= step * direction
        inverse -= np.outer(direction, pivot_row)
        patterns[leaving], repeats[leaving], inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )
    return patterns, repeats


def plan(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[CuttingPattern]:
    """Return patterns that meet the demand exactly: round the LP solution down, then pack the rest largest first."""
    patterns, remaining = [], demand.copy()

    def add_pattern(pieces: np.ndarray, max_repeats: float) -> None:
        repeats = int(
            min(max_repeats, (remaining[pieces > 0] // pieces[pieces > 0]).min())
        )
        if repeats > 0:
            patterns.append(CuttingPattern(pieces, repeats))
            remaining[:] -= repeats * pieces

    for pieces, repeats in zip(*solve_lp_relaxation(sizes, demand, capacity)):
        add_pattern(pieces, repeats + 1e-3)
    while remaining.any():
        pieces, free_space = np.zeros_like(remaining), capacity
        for index in np.flatnonzero(remaining)[::-1]:
            pieces[index] = min(remaining[index], free_space // sizes[index])
            free_space -= pieces[index] * sizes[index]
        add_pattern(pieces, np.inf)
    return patterns
