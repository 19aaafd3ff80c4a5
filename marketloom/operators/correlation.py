"""Pairwise column statistics: Pearson correlations and joint value counts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketloom.functions.expressions import to_columns, literal, literal_array, quoted
from marketloom.runtime import literal_table

_MOMENT_COLUMNS = (
    "mean_a",
    "mean_b",
    "scatter_a",
    "scatter_b",
    "scatter_ab",
    "low_a",
    "low_b",
    "high_a",
    "high_b",
)
_MOMENTS_SCHEMA = "a bigint, b bigint, n double, " + ", ".join(
    f"{name} double" for name in _MOMENT_COLUMNS
)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate each column pair over the rows where both have a value; null if either is constant over those rows.

    Hundreds of ``corr`` aggregates would be too wide for code generation. Instead, each partition reduces its rows to
    one set of moments per pair with a few matrix products, and Spark merges the partial results.
    """
    names = sorted(columns)
    values = df.selectExpr(
        *(f"double({quoted(name)}) AS c{index}" for index, name in enumerate(names))
    )
    pair_stats = (
        values.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
        .selectExpr(
            "*",
            *(
                f"mean_{side} - sum(n * mean_{side}) OVER (PARTITION BY a, b) / sum(n) OVER (PARTITION BY a, b)"
                f" AS off_{side}"
                for side in "ab"
            ),
        )
        .groupBy("a", "b")
        .agg(
            *to_columns(
                "bigint(sum(n)) AS n",
                "max(high_a) > min(low_a) AND max(high_b) > min(low_b) AS varies",
                "try_divide(sum(scatter_ab + n * off_a * off_b),"
                " sqrt(sum(scatter_a + n * off_a * off_a)) * sqrt(sum(scatter_b + n * off_b * off_b))) AS r",
            )
        )
    )
    pairs = literal_table(
        df.sparkSession, combinations(range(len(names)), 2), "a bigint, b bigint"
    )
    return pairs.join(pair_stats, ["a", "b"], "left").selectExpr(
        f"{literal_array(names)}[a] AS column_a",
        f"{literal_array(names)}[b] AS column_b",
        "coalesce(n, 0) AS n",
        "CASE WHEN varies AND r IS NOT NULL AND NOT isnan(r) THEN greatest(-1D, least(1D, r)) END AS correlation",
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute pairwise moments. Matrix entry ``[i, j]`` covers column ``i`` over rows where column ``j`` is present."""
    shift = None
    totals = 0.0
    minimums = np.inf
    maximums = -np.inf
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_finite = np.isfinite(values)
        values[~is_finite] = np.nan
        if shift is None:
            # Shift by the first batch's median to avoid catastrophic cancellation in the sums of squares.
            shift = np.ma.median(np.ma.masked_invalid(values), axis=1).filled(0.0)
        centred = np.where(is_finite, values - shift[:, None], 0.0)
        mask = is_finite.astype(float)
        totals = totals + np.array(
            [mask @ mask.T, centred @ mask.T, centred**2 @ mask.T, centred @ centred.T]
        )
        subsets = [values.compress(row_mask, axis=1) for row_mask in is_finite]
        minimums = np.minimum(
            minimums,
            np.array(
                [np.fmin.reduce(subset, axis=1, initial=np.inf) for subset in subsets]
            ).T,
        )
        maximums = np.maximum(
            maximums,
            np.array(
                [np.fmax.reduce(subset, axis=1, initial=-np.inf) for subset in subsets]
            ).T,
        )
    if shift is None:
        return
    counts, sums, sum_squares, sum_products = totals
    a, b = np.nonzero(np.triu(counts, 1))
    n = counts[a, b]
    moments = {"scatter_ab": sum_products[a, b] - sums[a, b] * sums[b, a] / n}
    for side, i, j in (("a", a, b), ("b", b, a)):
        moments[f"mean_{side}"] = shift[i] + sums[i, j] / n
        moments[f"scatter_{side}"] = sum_squares[i, j] - sums[i, j] ** 2 / n
        moments[f"low_{side}"], moments[f"high_{side}"] = minimums[i, j], maximums[i, j]
    yield pa.record_batch(
        {"a": a, "b": b, "n": n} | {name: moments[name] for name in _MOMENT_COLUMNS}
    )


def compute_joint_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows with each combination of non-null values, for every pair of ``columns``."""
    pairs = [
        f"{literal(a)}, {literal(b)}, {quoted(a)}, {quoted(b)}"
        for a, b in combinations(columns, 2)
    ]
    return (
        df.selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_a, column_b, value_a, value_b)"
        )
        .filter("value_a IS NOT NULL AND value_b IS NOT NULL")
        .groupBy("column_a", "column_b", "value_a", "value_b")
        .count()
    )
