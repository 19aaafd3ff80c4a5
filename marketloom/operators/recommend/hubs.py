"""Exact nearest-neighbour search that avoids self-joining the raters of *hubs*, counterparts rated by nearly everyone.

A hub such as a best seller makes all of its raters neighbours of one another. However, the similarity of two entities
that share only hubs depends only on their hub ratings. Entities with identical hub ratings form a *profile group*
(the ``twin`` column), so the hub contribution to each sum is computed once per pair of groups. Since ties are broken
by the smaller index, only the first few members of a group can be selected on hub ratings alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketloom.functions.expressions import to_fixed_point
from marketloom.operators.joins import lookup_join, tiled_join
from marketloom.operators.ranking import explode_range, add_running_totals
from marketloom.operators.recommend.hub_queues import (
    find_groups_sharing_two_hubs,
    find_top_candidate_groups,
    self_join_size,
)
from marketloom.operators.recommend.similarity import (
    MEASURES,
    pair_sums,
    get_required_sums,
    aggregate_for_pairs,
)
from marketloom.runtime import SizedDataFrame, materialize, measure
from marketloom.settings import TASK_ROWS


@dataclass(frozen=True)
class HubProfileGroups:
    """Entities grouped by identical hub ratings.

    ``members`` holds each rater's group (``twin``) and ``position`` in it, and ``profiles`` each group's hub ratings.
    ``meetings`` is the row count of the self-join that pairs all groups, which searches avoid if a cheaper plan exists.
    """

    hubs: SizedDataFrame
    ratings: DataFrame
    members: SizedDataFrame
    profiles: SizedDataFrame
    meetings: float
    measures: tuple[str, ...]

    @classmethod
    def of(
        cls, ratings_df: DataFrame, hubs: SizedDataFrame, measures: Sequence[str]
    ) -> HubProfileGroups:
        hub_ratings_df = materialize(
            lookup_join(ratings_df, hubs, ["counterpart"], "left_semi")
        )
        hash_cols = ", ".join(name for name in ratings_df.columns if name != "entity")
        fingerprint = expr(
            f"struct(bit_xor(xxhash64(1, {hash_cols})), bit_xor(xxhash64(2, {hash_cols}))) AS fingerprint"
        )
        raters = measure(hub_ratings_df.groupBy("entity").agg(fingerprint))

        # The member with the smallest index provides the group id, and its hub ratings represent the whole group.
        groups_df = raters.df.groupBy("fingerprint").agg(expr("min(entity) AS twin"))
        grouped = raters.bounding(
            lookup_join(raters.df, groups_df, ["fingerprint"]).drop("fingerprint")
        )
        members = measure(
            add_running_totals(grouped, ["twin"], ["entity"], position="1"),
            groups="count_if(position = 1)",
        )
        representatives = members.bounding(
            members.df.filter("position = 1").select("entity")
        )
        profiles = measure(
            lookup_join(hub_ratings_df, representatives, ["entity"], "left_semi")
        )
        return cls(
            hubs,
            hub_ratings_df,
            members,
            profiles,
            self_join_size(profiles.df, "counterpart"),
            tuple(measures),
        )

    @property
    def are_few(self) -> bool:
        return self.meetings <= TASK_ROWS.of(self.ratings.sparkSession)

    @cached_property
    def sums(self) -> SizedDataFrame:
        """The pairwise sums for all groups that share a hub."""
        return self._between_groups(
            pair_sums(self.profiles.df, self.measures, both_ways=True)
        )

    def _sums_covering(self, group_pairs_df: DataFrame) -> SizedDataFrame:
        """Return the pairwise sums for at least the group pairs in ``group_pairs_df``."""
        if self.are_few:
            return self.sums
        required_pairs = measure(
            group_pairs_df.selectExpr("twin AS a", "other_twin AS b")
            .dropna()
            .distinct()
        )
        if (
            required_pairs.rows * self.profiles.rows / self.members.observed["groups"]
            >= self.meetings
        ):
            return self.sums
        return self._between_groups(
            aggregate_for_pairs(required_pairs.df, self.profiles, self.measures)
        )

    def _between_groups(self, sums_df: DataFrame) -> SizedDataFrame:
        aliases = (f"{name} AS hub_{name}" for name in get_required_sums(self.measures))
        return measure(sums_df.selectExpr("a AS twin", "b AS other_twin", *aliases))

    def with_twin(
        self,
        df: DataFrame,
        entity_col: str,
        group_col: str = "twin",
        how: str = "inner",
    ) -> DataFrame:
        """Add the profile group of the entity in ``entity_col`` as ``group_col``."""
        groups = self.members.bounding(
            self.members.df.selectExpr(
                f"entity AS {entity_col}", f"twin AS {group_col}"
            )
        )
        return lookup_join(df, groups, [entity_col], how)

    def similarities(self, measure_name: str) -> DataFrame:
        """Return the hub-only similarity of each ``twin``, ``other_twin`` pair, in fixed point (scaled by 1e9)."""
        sums_df = self.sums.df.withColumnsRenamed(
            {f"hub_{name}": name for name in get_required_sums([measure_name])}
        )
        return sums_df.selectExpr(
            "twin",
            "other_twin",
            f"{to_fixed_point(MEASURES[measure_name])} AS {measure_name}",
        )

    def add_hub_sums(self, pairs_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
        """Add the hub contribution to the sums of pairs ``a``, ``b`` that were computed over non-hub counterparts."""
        if not (
            self.are_few and self.members.fits_broadcast and self.sums.fits_broadcast
        ):
            pairs_df = materialize(pairs_df)
        group_pairs_df = self.with_twin(
            self.with_twin(pairs_df, "a", "twin", "left"), "b", "other_twin", "left"
        )
        totals = {
            name: expr(f"coalesce({name}, 0) + coalesce(hub_{name}, 0)")
            for name in sum_cols
        }
        joined_df = lookup_join(
            group_pairs_df,
            self._sums_covering(group_pairs_df),
            ["twin", "other_twin"],
            "left",
        )
        return joined_df.withColumns(totals).select(*pairs_df.columns)

    def front_runners(
        self, co_raters_df: DataFrame, k: int, targets: DataFrame | None = None
    ) -> DataFrame:
        """Return, for each entity, the group members that could be among its ``k`` nearest on hub ratings alone.

        ``co_raters_df`` lists the ``entity``, ``neighbour`` pairs that also share a non-hub counterpart. Their similarity
        differs from their group's, so one extra member is fetched for each of them and for the entity itself. If
        ``targets`` (entity-hub pairs) is given, the search runs over the raters of each target hub instead.
        """
        group_sizes_df = self.members.df.filter("position = 1").selectExpr(
            "twin AS other_twin", "position_total"
        )
        known_df = (
            self.with_twin(co_raters_df, "neighbour", "other_twin")
            .groupBy("entity", "other_twin")
            .count()
        )
        depths_df = (
            lookup_join(
                self._groups_to_search(known_df, k, targets),
                self.members.bounding(group_sizes_df),
                ["other_twin"],
            )
            .join(known_df, ["entity", "other_twin"], "left")
            .selectExpr(
                "entity",
                "other_twin",
                f"least({k} + 1 + coalesce(count, 0), position_total) AS depth",
            )
        )
        positions_df = explode_range(depths_df, "depth", "position")
        members_df = self.members.df.selectExpr(
            "twin AS other_twin", "position", "entity AS neighbour"
        )
        return lookup_join(
            positions_df, self.members.bounding(members_df), ["other_twin", "position"]
        ).select("entity", "neighbour")

    def _groups_to_search(
        self, known_df: DataFrame, k: int, targets: DataFrame | None
    ) -> DataFrame:
        """Return distinct pairs of an ``entity`` and a group (``other_twin``) that may contain a nearest neighbour."""
        members_df = self.members.df.select("entity", "twin")
        pair_cols = ["entity", "other_twin"]
        multi_hub_df = (
            None
            if self.are_few
            else find_groups_sharing_two_hubs(self.profiles.df, self.meetings)
        )
        if multi_hub_df is None:
            return tiled_join(
                members_df, self.sums.df.select("twin", "other_twin"), "twin"
            ).select(pair_cols)
        known_df = materialize(
            tiled_join(members_df, multi_hub_df, "twin")
            .select(pair_cols)
            .union(known_df.select(pair_cols))
            .distinct()
        )
        return materialize(
            known_df.union(
                find_top_candidate_groups(
                    self.profiles.df, self.ratings, known_df, k, targets
                )
            ).distinct()
        )
