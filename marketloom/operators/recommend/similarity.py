"""Similarity of two entities over the counterparts that both have rated.

Every measure is computed from a few sums, which are additive across any partitioning of the shared counterparts.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from marketloom.functions.expressions import to_columns, safe_divide
from marketloom.operators.joins import lookup_join, tiled_join, tiled_pairs
from marketloom.runtime import SizedDataFrame, materialize, measure

_SHRINKAGE = 100

_TERMS = {
    "n_common": "1",
    "sum_a": "rating_a",
    "sum_b": "rating_b",
    "sum_aa": "rating_a * rating_a",
    "sum_bb": "rating_b * rating_b",
    "sum_ab": "rating_a * rating_b",
    "residual_aa": "residual_a * residual_a",
    "residual_bb": "residual_b * residual_b",
    "residual_ab": "residual_a * residual_b",
}
_SPREAD_A = "(n_common * sum_aa - sum_a * sum_a)"
_SPREAD_B = "(n_common * sum_bb - sum_b * sum_b)"

MEASURES = {
    "cosine": f"least({safe_divide('sum_ab', 'sqrt(sum_aa * sum_bb)')}, 1D)",
    "msd": safe_divide(
        "n_common", "n_common + greatest(sum_aa + sum_bb - 2 * sum_ab, 0D)"
    ),
    # A variance within rounding error of 0 means that side's ratings are constant.
    "pearson": f"IF({_SPREAD_A} > 1e-13 * n_common * sum_aa AND {_SPREAD_B} > 1e-13 * n_common * sum_bb,"
    f" greatest(-1D, least(1D, (n_common * sum_ab - sum_a * sum_b) / sqrt({_SPREAD_A} * {_SPREAD_B}))), 0D)",
    # Cosine of the baseline residuals, shrunk towards 0 when there are few co-ratings. Requires a ``residual`` column.
    "pearson_baseline": f"{safe_divide('residual_ab', 'sqrt(residual_aa * residual_bb)')}"
    f" * (n_common - 1) / (n_common - 1 + {_SHRINKAGE})",
}


class PairKey(NamedTuple):
    """SQL expressions that encode ``a`` and ``b`` as a single ``pair`` key and decode each from it."""

    of_pair: str
    a: str
    b: str


# Spark sorts and hashes one integer much faster than a struct, but both numbers must be below 2 ** 31.
PACKED_KEY = PairKey(
    "shiftleft(a, 32) + b", "shiftright(pair, 32)", "pair & 4294967295"
)
STRUCT_KEY = PairKey("struct(a, b)", "pair.a", "pair.b")


def get_required_sums(measures: Sequence[str]) -> list[str]:
    """Return the names of the sums needed to compute the measures."""
    if unknown := set(measures) - set(MEASURES):
        raise ValueError(
            f"unknown similarity measures {sorted(unknown)}; choose from {list(MEASURES)}"
        )
    referenced = {
        "n_common",
        *re.findall(r"\w+", " ".join(MEASURES[name] for name in measures)),
    }
    return [name for name in _TERMS if name in referenced]


def similarities_from_co_ratings(
    pairs: np.ndarray,
    count: int,
    values: Mapping[str, np.ndarray],
    measures: Sequence[str],
    rounded: bool = True,
) -> dict[str, np.ndarray]:
    """Compute ``n_common`` and the measures for ``count`` indexed pairs from their co-ratings.

    If ``rounded``, the measures are integers scaled by 1e9. The order of operations matches ``MEASURES``, so that NumPy
    and SQL round identically.
    """
    n = np.bincount(pairs, minlength=count)
    terms = {
        name: map(values.get, _TERMS[name].split(" * "))
        for name in get_required_sums(measures)
        if name != "n_common"
    }
    sums = {
        name: np.bincount(pairs, reduce(np.multiply, term), count)
        for name, term in terms.items()
    }

    def divide_or_zero(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.divide(
            numerator, denominator, out=np.zeros(count), where=denominator != 0
        )

    def cosine(prefix: str) -> np.ndarray:
        return divide_or_zero(
            sums[f"{prefix}_ab"], np.sqrt(sums[f"{prefix}_aa"] * sums[f"{prefix}_bb"])
        )

    def pearson() -> np.ndarray:
        a, b, aa, bb, ab = (
            sums[f"sum_{name}"] for name in ("a", "b", "aa", "bb", "ab")
        )
        spread_a = n * aa - a * a
        spread_b = n * bb - b * b
        has_variance = (spread_a > 1e-13 * n * aa) & (spread_b > 1e-13 * n * bb)
        return np.clip(
            divide_or_zero(
                n * ab - a * b, np.sqrt(np.where(has_variance, spread_a * spread_b, 0))
            ),
            -1,
            1,
        )

    formulas = {
        "cosine": lambda: np.minimum(cosine("sum"), 1),
        "msd": lambda: divide_or_zero(
            n, n + np.maximum(sums["sum_aa"] + sums["sum_bb"] - 2 * sums["sum_ab"], 0)
        ),
        "pearson": pearson,
        "pearson_baseline": lambda: cosine("residual") * (n - 1) / (n - 1 + _SHRINKAGE),
    }
    if not rounded:
        return {"n_common": n} | {name: formulas[name]() for name in measures}
    return {"n_common": n} | {
        name: np.floor(formulas[name]() * 1e9 + 0.5).astype(np.int64)
        for name in measures
    }


def _sum_aggregates(measures: Sequence[str]) -> list[Column]:
    return to_columns(
        *(f"sum({_TERMS[name]}) AS {name}" for name in get_required_sums(measures))
    )


def _get_value_columns(ratings: DataFrame) -> list[str]:
    return [name for name in ("rating", "residual") if name in ratings.columns]


def _select_pair_side(ratings: DataFrame, side: str) -> DataFrame:
    value_exprs = (f"{name} AS {name}_{side}" for name in _get_value_columns(ratings))
    return ratings.selectExpr("counterpart", f"entity AS {side}", *value_exprs)


def pair_sums(
    ratings: DataFrame,
    measures: Sequence[str],
    both_ways: bool = False,
    key: PairKey | None = None,
) -> DataFrame:
    """Aggregate the sums for entity pairs ``a < b`` that share a counterpart; ``both_ways`` adds ``a >= b``.

    Skewed counterparts are joined in tiles distributed across the cluster, and pre-aggregated before the next shuffle.
    If ``key`` is given, the result is partitioned by it and includes it as ``pair``.
    """
    sums = _sum_aggregates(measures)
    if both_ways:
        co_ratings = tiled_join(
            _select_pair_side(ratings, "a"),
            _select_pair_side(ratings, "b"),
            "counterpart",
        )
    else:
        co_ratings = tiled_pairs(
            ratings.select("counterpart", "entity", *_get_value_columns(ratings)),
            "counterpart",
            "entity",
        )
        co_ratings = co_ratings.withColumnsRenamed({"entity_a": "a", "entity_b": "b"})
    if key is None:
        return co_ratings.groupBy("a", "b").agg(*sums)
    aggregated = co_ratings.groupBy(*to_columns(f"{key.of_pair} AS pair")).agg(*sums)
    return aggregated.selectExpr("*", f"{key.a} AS a", f"{key.b} AS b")


def aggregate_against_all(
    subset: DataFrame, ratings: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Aggregate the sums between each entity ``a`` in a ratings ``subset`` and every ``b`` sharing a counterpart."""
    co_ratings = tiled_join(
        _select_pair_side(subset, "a"), _select_pair_side(ratings, "b"), "counterpart"
    )
    return co_ratings.groupBy("a", "b").agg(*_sum_aggregates(measures))


def aggregate_for_pairs(
    pairs: DataFrame, ratings: SizedDataFrame, measures: Sequence[str]
) -> DataFrame:
    """Aggregate the sums for the given distinct ``(a, b)`` pairs, omitting those with no shared counterpart."""
    with_a_ratings = tiled_join(pairs, _select_pair_side(ratings.df, "a"), "a")
    co_ratings = lookup_join(
        with_a_ratings,
        ratings.bounding(_select_pair_side(ratings.df, "b")),
        ["b", "counterpart"],
    )
    return co_ratings.groupBy("a", "b").agg(*_sum_aggregates(measures))


def all_similarities(ratings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``a``, ``b``, ``n_common`` and the unrounded measures for every entity pair that shares a counterpart.

    The output is quadratic in the number of raters per counterpart. Models use ``Neighbourhood``, which is not.
    """
    formulas = (f"{MEASURES[name]} AS {name}" for name in measures)
    return pair_sums(ratings, measures).selectExpr("a", "b", "n_common", *formulas)


def similarities_with_min_two_common(
    ratings: SizedDataFrame, measures: Sequence[str]
) -> DataFrame:
    """Like ``all_similarities``, but restricted to pairs that share at least two counterparts.

    Such a pair always shares a counterpart that is neither entity's most rated, so each entity's most rated counterpart
    is excluded from the self-join, and a best seller never generates pairs of its raters. Of a pair's two excluded
    counterparts, only the less rated can be common to both; its terms are added back afterwards.
    """
    with_counts = lookup_join(
        ratings.df, ratings.df.groupBy("counterpart").count(), ["counterpart"]
    )
    most_rated = measure(
        with_counts.groupBy("entity").agg(
            *to_columns("max(struct(count, counterpart)) AS top")
        )
    )
    remaining = materialize(
        lookup_join(ratings.df, most_rated, ["entity"])
        .filter("counterpart != top.counterpart")
        .drop("top")
    )
    pairs = materialize(pair_sums(remaining, measures))
    for side in "ab":
        pairs = lookup_join(
            pairs, most_rated.bounding(most_rated.df.toDF(side, f"top_{side}")), [side]
        )
    pairs = pairs.selectExpr(
        "* EXCEPT (top_a, top_b)", "least(top_a, top_b).counterpart AS counterpart"
    )
    for side in "ab":
        side_ratings = ratings.bounding(
            _select_pair_side(ratings.df, side).selectExpr("*", f"true AS by_{side}")
        )
        pairs = lookup_join(pairs, side_ratings, [side, "counterpart"], "left")
    sums = (
        f"{name} + IF(by_a AND by_b, {_TERMS[name]}, 0) AS {name}"
        for name in get_required_sums(measures)
    )
    formulas = (f"{MEASURES[name]} AS {name}" for name in measures)
    return (
        pairs.selectExpr("a", "b", *sums)
        .filter("n_common >= 2")
        .selectExpr("a", "b", "n_common", *formulas)
    )
