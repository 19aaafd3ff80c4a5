"""Nearest-neighbour search and k-NN rating prediction."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from marketloom.functions.arrays import find_runs, to_list_array
from marketloom.functions.expressions import (
    to_fixed_point,
    to_columns,
    literal,
    literal_array,
)
from marketloom.operators.joins import lookup_join, union_all, tiled_join
from marketloom.operators.ranking import top_k
from marketloom.operators.recommend.baselines import Baselines
from marketloom.operators.recommend.entity_blocks import EntityBlocks, max_block_entries
from marketloom.operators.recommend.hubs import HubProfileGroups
from marketloom.operators.recommend.matrix import CELL_KEYS, other_side
from marketloom.operators.recommend.rater_lists import RaterLists, top_k_by_weight
from marketloom.operators.recommend.similarity import (
    MEASURES,
    PACKED_KEY,
    STRUCT_KEY,
    PairKey,
    pair_sums,
    similarities_with_min_two_common,
    get_required_sums,
    aggregate_against_all,
)
from marketloom.runtime import SizedDataFrame, materialize, measure, run_concurrently
from marketloom.settings import HUB_ROWS

_BOTH_WAYS = "stack(2, a, b, b, a) AS (entity, neighbour)"
_AS_RATER = ("counterpart", "entity AS neighbour", "rating")
_TARGET = ["entity", "counterpart"]


class KnnSetting(NamedTuple):
    """k-NN hyperparameters: average up to ``k`` neighbours' ratings, or use the fallback with fewer than ``min_k``."""

    based_on: str
    measure: str = "cosine"
    k: int = 40
    min_k: int = 1


def to_entity_columns(side: str, df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {f"{side}_no": "entity", f"{other_side(side)}_no": "counterpart"}
    )


def to_cell_columns(side: str, df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"entity": f"{side}_no", "counterpart": f"{other_side(side)}_no"}
    )


@dataclass(frozen=True)
class Neighbourhood:
    """Pairwise similarities between the entities on one side of the rating matrix.

    Similarities are fixed-point integers (scaled by 1e9) so that ties are exact, in a column named after their measure.
    ``sums`` covers the non-hub ratings in ``ordinary``; any hub ratings are handled by the profile groups in ``twins``.
    Without profile groups, searches and estimates run on entity blocks and never compute ``sums``.
    """

    ratings: SizedDataFrame
    ordinary: DataFrame
    raters: SizedDataFrame
    pair_key: PairKey
    max_pairs: float
    twins: HubProfileGroups | None
    measures: tuple[str, ...]

    @classmethod
    def of(
        cls, training: SizedDataFrame, side: str, measures: Sequence[str] = ("cosine",)
    ) -> Neighbourhood:
        if "residual_ab" in get_required_sums(measures):
            training = Baselines.fit(training, *CELL_KEYS).residuals(training.df)
        ratings = training.bounding(
            to_entity_columns(side, training.df.drop("deviation"))
        )
        is_hub = f"count > {HUB_ROWS.of(training.df.sparkSession)}"
        rater_stats = measure(
            ratings.df.groupBy("counterpart").agg(
                *to_columns(
                    "count(*) AS count",
                    "max(entity) AS highest",
                    "min(hash(entity)) AS anchor",
                )
            ),
            hub_pairs=f"coalesce(sum(IF({is_hub}, double(count) * count, 0)), 0)",
            longest="coalesce(max(count), 0)",
            pairs=f"coalesce(sum(IF({is_hub}, 0, double(count) * count)), 0)",
            is_narrow=f"max(highest) < {1 << 31}",
        )
        pair_key = PACKED_KEY if rater_stats.observed["is_narrow"] else STRUCT_KEY
        non_hub_df, hub_groups = ratings.df, None
        # Profile groups require materializing all non-hub pairs. Large matrices skip them if hubs at most double the work.
        num_pairs, num_hub_pairs, max_raters = (
            rater_stats.observed[name] for name in ("pairs", "hub_pairs", "longest")
        )
        if num_hub_pairs and (
            ratings.fits_window
            or num_hub_pairs > num_pairs
            or max_raters > max_block_entries(ratings)
        ):
            hub_groups = HubProfileGroups.of(
                ratings.df,
                measure(rater_stats.df.filter(is_hub).select("counterpart")),
                measures,
            )
            non_hub_df = materialize(
                lookup_join(ratings.df, hub_groups.hubs, ["counterpart"], "left_anti")
            )
        return cls(
            ratings,
            non_hub_df,
            rater_stats,
            pair_key,
            num_pairs,
            hub_groups,
            tuple(measures),
        )

    @cached_property
    def sums(self) -> DataFrame:
        sums_df = pair_sums(self.ordinary, self.measures, key=self.pair_key)
        return materialize(sums_df) if self.twins else sums_df

    @property
    def _formulas(self) -> list[str]:
        return [
            f"{to_fixed_point(f'IF(a = b, 1D, {MEASURES[name]})')} AS {name}"
            for name in self.measures
        ]

    def acquainted(self) -> DataFrame:
        """Return the similarities of all pairs that share a non-hub counterpart, in both directions."""
        sums_df = (
            self.twins.add_hub_sums(self.sums, get_required_sums(self.measures))
            if self.twins
            else self.sums
        )
        scored_df = sums_df.selectExpr("a", "b", "n_common", *self._formulas)
        return scored_df.selectExpr(_BOTH_WAYS, "n_common", *self.measures)

    def blocks(self, *targets: DataFrame) -> EntityBlocks:
        return EntityBlocks.of(self.ratings, self.raters, *targets)

    def heavy_links(self, blocks: EntityBlocks) -> DataFrame:
        """Return the similarities of each entity too large for a block to itself and to all of its co-raters."""
        sums_df = aggregate_against_all(
            blocks.left_over(self.ratings.df), self.ratings.df, self.measures
        )
        return sums_df.selectExpr(
            "a AS entity", "b AS neighbour", "n_common", *self._formulas
        )

    def _heavy_candidates(self, blocks: EntityBlocks, targets: DataFrame) -> DataFrame:
        raters_df = self.ratings.df.selectExpr(*_AS_RATER)
        pairs = tiled_join(
            blocks.left_over(targets.select(*_TARGET)), raters_df, "counterpart"
        )
        return pairs.join(
            self.heavy_links(blocks).hint("merge"), ["entity", "neighbour"]
        )

    def _scored(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_common`` and similarities to ``entity``, ``neighbour`` pairs, dropping non-self pairs with no overlap."""
        keyed_df = pairs.selectExpr(
            "*", "least(entity, neighbour) AS a", "greatest(entity, neighbour) AS b"
        )
        sums_df = self.sums.drop("a", "b").hint("merge")
        joined_df = (
            keyed_df.selectExpr("*", f"{self.pair_key.of_pair} AS pair")
            .join(sums_df, "pair", "left")
            .drop("pair")
        )
        if self.twins:
            joined_df = self.twins.add_hub_sums(
                joined_df, get_required_sums(self.measures)
            )
        return joined_df.filter("n_common > 0 OR a = b").selectExpr(
            *pairs.columns, "n_common", *self._formulas
        )

    def _shortlist(self, k: int, hub_targets: DataFrame | None = None) -> DataFrame:
        """Return candidate pairs that include each entity's ``k`` nearest, overall or among its ``hub_targets``' raters."""
        co_raters_df = self.sums.selectExpr(_BOTH_WAYS)
        self_pairs_df = self.twins.members.df.select("entity", "entity")
        return (
            co_raters_df.union(self.twins.front_runners(co_raters_df, k, hub_targets))
            .union(self_pairs_df)
            .distinct()
        )

    def nearest(self, k: int, by: str = "cosine") -> DataFrame:
        """Return each entity's ``k`` nearest neighbours, excluding itself, with their ``rank``."""
        order = [desc(by), "neighbour"]
        measures = self.measures
        if self.twins:
            return top_k(
                self._scored(self._shortlist(k).filter("entity != neighbour")),
                ["entity"],
                order,
                k,
            )

        def search_block(members: pa.Table, lists: pa.Table) -> Iterator[dict]:
            entities = members["entity"].to_numpy()
            for batch in RaterLists(lists, measures).links(entities):
                top_idx, ranks = top_k_by_weight(batch["row"], batch[by], k)
                top_rows = {
                    name: column.take(top_idx) for name, column in batch.items()
                }
                yield top_rows | {
                    "entity": entities.take(top_rows["row"]),
                    "rank": ranks,
                }

        blocks = self.blocks()
        schema = _bigint_ddl("entity", "neighbour", "n_common", *measures)
        result_df = blocks.meet(
            blocks.members(), blocks.lists(), search_block, f"{schema}, rank int"
        )
        if blocks.heavy:
            result_df = result_df.union(
                top_k(
                    self.heavy_links(blocks).filter("entity != neighbour"),
                    ["entity"],
                    order,
                    k,
                )
            )
        return materialize(result_df)

    def sharing_two(self) -> DataFrame:
        """Return the same rows as ``similarities_with_min_two_common``.

        When running on blocks, each pair is emitted only by the task that holds its smaller entity.
        """
        measures = self.measures
        if self.twins:
            return similarities_with_min_two_common(self.ratings, measures)

        def search_block(members: pa.Table, lists: pa.Table) -> Iterator[dict]:
            entities = members["entity"].to_numpy()
            for batch in RaterLists(lists, measures, rounded=False).links(entities):
                pairs = batch | {
                    "a": entities.take(batch["row"]),
                    "b": batch["neighbour"],
                }
                selected_idx = np.flatnonzero(
                    (pairs["a"] < pairs["b"]) & (pairs["n_common"] >= 2)
                )
                yield {
                    name: column.take(selected_idx) for name, column in pairs.items()
                }

        schema = ", ".join(
            [
                _bigint_ddl("a", "b", "n_common"),
                *(f"{name} double" for name in measures),
            ]
        )
        blocks = self.blocks()
        result_df = blocks.meet(blocks.members(), blocks.lists(), search_block, schema)
        if blocks.heavy:
            sums_df = aggregate_against_all(
                blocks.left_over(self.ratings.df), self.ratings.df, measures
            )
            measure_exprs = (f"{MEASURES[name]} AS {name}" for name in measures)
            result_df = result_df.union(
                sums_df.filter("a < b AND n_common >= 2").selectExpr(
                    "a", "b", "n_common", *measure_exprs
                )
            )
        return result_df

    def candidates(self, targets: DataFrame, k: int) -> DataFrame:
        """Return neighbours that rated the counterpart, with their ``rating``, for distinct entity-counterpart targets.

        The ``k`` most similar are always included. An entity that has rated the counterpart is its own neighbour.
        """
        targets = targets.select("entity", "counterpart")
        pairs = tiled_join(targets, self.ordinary.selectExpr(*_AS_RATER), "counterpart")
        if self.twins:
            hub_targets = materialize(
                lookup_join(targets, self.twins.hubs, ["counterpart"], "left_semi")
            )
            hub_candidates_df = tiled_join(
                hub_targets, materialize(self._shortlist(k, hub_targets)), "entity"
            )
            raters_df = self.twins.ratings.selectExpr(*_AS_RATER).hint("merge")
            pairs = pairs.unionByName(
                hub_candidates_df.join(raters_df, ["counterpart", "neighbour"])
            )
        return self._scored(pairs)

    def closest(
        self, targets: DataFrame, min_rating: float, by: str = "cosine"
    ) -> DataFrame:
        """Return, per distinct target, the most similar ``neighbour`` that rated the counterpart at least ``min_rating``."""

        def select_best(candidates_df: DataFrame) -> DataFrame:
            eligible_df = candidates_df.filter(
                f"rating >= {literal(float(min_rating))}"
            )
            return top_k(eligible_df, _TARGET, [desc(by), "neighbour"], 1).select(
                *_TARGET, "neighbour", by, "rating"
            )

        def search_block(block_targets: pa.Table, lists: pa.Table) -> Iterator[dict]:
            target_arrays = {name: block_targets[name].to_numpy() for name in _TARGET}
            for batch in RaterLists(lists, [by]).candidates(*target_arrays.values()):
                eligible_idx = np.flatnonzero(batch["rating"] >= min_rating)
                top_idx = eligible_idx[
                    top_k_by_weight(
                        batch["row"][eligible_idx], batch[by][eligible_idx], 1
                    )[0]
                ]
                top_rows = {name: column[top_idx] for name, column in batch.items()}
                yield top_rows | {
                    name: column[top_rows["row"]]
                    for name, column in target_arrays.items()
                }

        if self.twins:
            return select_best(self.candidates(targets, 1))
        blocks = self.blocks(targets)
        schema = f"{_bigint_ddl(*_TARGET, 'neighbour', by)}, rating double"
        result_df = blocks.meet(
            blocks.placed(targets.select(*_TARGET)),
            blocks.lists(),
            search_block,
            schema,
        )
        return (
            result_df.union(select_best(self._heavy_candidates(blocks, targets)))
            if blocks.heavy
            else result_df
        )

    def estimates(
        self, targets: DataFrame, settings: Mapping[str | int, KnnSetting]
    ) -> DataFrame:
        """Return the ``weighted_means`` rows for the distinct targets that have at least one neighbour."""
        if self.twins:
            return weighted_means(
                self.candidates(
                    targets, max(setting.k for setting in settings.values())
                ),
                settings,
            )
        return self.estimates_of_all(targets.select(*_TARGET), settings).filter(
            "neighbours > 0"
        )

    def estimates_of_all(
        self, targets: DataFrame, settings: Mapping[str | int, KnnSetting]
    ) -> DataFrame:
        """Like ``estimates``, but include targets without neighbours and keep all columns of ``targets``."""

        def join_estimates(targets_df: DataFrame, estimates_df: DataFrame) -> DataFrame:
            per_model_df = targets_df.selectExpr(
                "*", f"explode({literal_array(settings)}) AS model"
            )
            joined_df = per_model_df.join(estimates_df, [*_TARGET, "model"], "left")
            return joined_df.selectExpr(
                *targets.columns,
                "model",
                "coalesce(neighbours, 0) AS neighbours",
                "estimate",
            )

        if self.twins:
            return join_estimates(targets, self.estimates(targets, settings))
        blocks = self.blocks(targets)
        compute_means = partial(
            _compute_block_means, self.measures, list(settings.values())
        )
        schema = f"{targets.schema.toNullable().toDDL()}, _found array<int>, _means array<double>"
        result_df = (
            blocks.meet(blocks.placed(targets), blocks.lists(), compute_means, schema)
            .selectExpr("*", f"posexplode({literal_array(settings)}) AS (_at, model)")
            .selectExpr(
                *targets.columns,
                "model",
                "_found[_at] AS neighbours",
                "nanvl(_means[_at], NULL) AS estimate",
            )
        )
        if blocks.heavy:
            heavy_estimates_df = weighted_means(
                self._heavy_candidates(blocks, targets), settings
            )
            result_df = result_df.union(
                join_estimates(blocks.left_over(targets), heavy_estimates_df)
            )
        return result_df


def _bigint_ddl(*columns: str) -> str:
    return ", ".join(f"{name} bigint" for name in columns)


def _compute_block_means(
    measures: Sequence[str],
    settings: Sequence[KnnSetting],
    targets: pa.Table,
    lists: pa.Table,
) -> Iterator[dict]:
    """Yield the targets with each setting's neighbour count and weighted mean rating (NaN below ``min_k`` neighbours)."""
    neighbour_counts = np.zeros((len(targets), len(settings)), np.int32)
    means = np.full(neighbour_counts.shape, np.nan)
    for batch in RaterLists(lists, measures).candidates(
        *(targets[name].to_numpy() for name in _TARGET)
    ):
        for name in {setting.measure for setting in settings}:
            k_values = {setting.k for setting in settings if setting.measure == name}
            positive_idx = np.flatnonzero(batch[name] > 0)
            top_idx, ranks = top_k_by_weight(
                batch["row"].take(positive_idx),
                batch[name].take(positive_idx),
                max(k_values),
            )
            for k in k_values:
                neighbour_idx = positive_idx.take(top_idx[ranks <= k])
                rows, weights, ratings = (
                    batch[column].take(neighbour_idx)
                    for column in ("row", name, "rating")
                )
                starts, counts = find_runs(rows)
                model_idx = [
                    i
                    for i, setting in enumerate(settings)
                    if (setting.measure, setting.k) == (name, k)
                ]
                output_idx = np.ix_(rows[starts], model_idx)
                neighbour_counts[output_idx] = counts[:, None]
                means[output_idx] = (
                    np.add.reduceat(weights * ratings, starts)
                    / np.add.reduceat(weights, starts)
                )[:, None]
    means[neighbour_counts < [setting.min_k for setting in settings]] = np.nan
    yield dict(zip(targets.column_names, targets.columns)) | {
        "_found": to_list_array(neighbour_counts),
        "_means": to_list_array(means),
    }


def weighted_means(
    candidates_df: DataFrame, settings: Mapping[str | int, KnnSetting]
) -> DataFrame:
    """Return the number of ``neighbours`` and their weighted mean rating per target and ``model``.

    The mean is null with fewer than ``min_k`` neighbours. Candidates are ranked once per measure, and that ranking is
    reused for every ``k``.
    """
    measures = sorted({setting.measure for setting in settings.values()})
    k_values = sorted({setting.k for setting in settings.values()})
    keys = ["entity", "counterpart", "measure"]
    per_measure_df = candidates_df.selectExpr(
        "entity",
        "counterpart",
        "neighbour",
        "rating",
        f"posexplode(array({', '.join(measures)})) AS (measure, weight)",
    )
    mean_exprs = (
        f"sum(IF(rank <= {k}, weight * rating, 0)) / sum(IF(rank <= {k}, weight, 0)) AS mean_{k}"
        for k in k_values
    )
    model_structs = ", ".join(
        f"struct({literal(model)} AS model, {measures.index(setting.measure)} AS uses,"
        f" least(found, {setting.k}) AS neighbours, {setting.min_k} AS needed, mean_{setting.k} AS mean)"
        for model, setting in settings.items()
    )
    return (
        top_k(
            per_measure_df.filter("weight > 0"),
            keys,
            [desc("weight"), "neighbour"],
            k_values[-1],
        )
        .groupBy(*keys)
        .agg(*to_columns("max(rank) AS found", *mean_exprs))
        .selectExpr(*keys, f"inline(array({model_structs}))")
        .filter("uses = measure")
        .selectExpr(
            "entity",
            "counterpart",
            "model",
            "neighbours",
            "IF(neighbours >= needed, mean, NULL) AS estimate",
        )
    )


def knn_estimates(
    training: SizedDataFrame,
    targets: DataFrame,
    settings: Mapping[str | int, KnnSetting],
    fallback_expr: str,
) -> DataFrame:
    """Return one row per distinct target and ``model``, with ``estimate``, ``neighbours`` and ``is_fallback``.

    ``fallback_expr`` is a SQL expression over the target columns, used as the estimate when there are too few neighbours.
    """

    def estimate_side(side: str) -> DataFrame:
        side_settings = {
            model: setting
            for model, setting in settings.items()
            if setting.based_on == side
        }
        neighbourhood = Neighbourhood.of(
            training,
            side,
            sorted({setting.measure for setting in side_settings.values()}),
        )
        return to_cell_columns(
            side,
            neighbourhood.estimates_of_all(
                to_entity_columns(side, targets), side_settings
            ),
        )

    sides = sorted({setting.based_on for setting in settings.values()})
    estimates_df = union_all(
        run_concurrently(
            targets.sparkSession, *(partial(estimate_side, side) for side in sides)
        )
    )
    estimate_expr = f"coalesce(estimate, {fallback_expr}) AS estimate"
    return estimates_df.selectExpr(
        *targets.columns,
        "model",
        estimate_expr,
        "neighbours",
        "estimate IS NULL AS is_fallback",
    )
