"""Candidate generation for data with so many hubs that nearly every entity has a unique hub profile.

When two profile groups share exactly one hub, their similarity depends only on their two ratings of it. Groups are
therefore ranked by id in one *queue* per hub and rating, and an entity only needs the first entries of the queues for
the hubs it rated. Only groups that share at least two hubs are paired explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.operators.joins import lookup_join, tiled_join, tiled_pairs
from marketloom.operators.ranking import explode_range, add_running_totals
from marketloom.runtime import materialize, measure

_QUEUE_KEYS = ["scope", "counterpart", "rating"]


def self_join_size(df: DataFrame, key: str) -> float:
    return (
        df.groupBy(key)
        .count()
        .selectExpr("coalesce(sum(double(count) * count), 0D)")
        .first()[0]
    )


def find_groups_sharing_two_hubs(
    profiles_df: DataFrame, max_join_rows: float
) -> DataFrame | None:
    """Pair each profile group (``twin``) with itself and every group (``other_twin``) sharing at least two hubs.

    Return None if this needs a join of ``max_join_rows`` rows or more, which happens when most groups rated most hubs.
    """
    rated_df = profiles_df.select("entity", "counterpart")
    if self_join_size(rated_df, "entity") >= max_join_rows:
        return None
    hub_pairs_df = tiled_pairs(rated_df, "entity", "counterpart")
    hub_pairs_df = materialize(
        hub_pairs_df.selectExpr(
            "entity", "struct(counterpart_a, counterpart_b) AS hubs"
        )
    )
    if self_join_size(hub_pairs_df, "hubs") >= max_join_rows:
        return None
    symmetric_expr = (
        "stack(2, entity_a, entity_b, entity_b, entity_a) AS (twin, other_twin)"
    )
    group_pairs_df = tiled_pairs(hub_pairs_df, "hubs", "entity").selectExpr(
        symmetric_expr
    )
    return materialize(
        group_pairs_df.union(rated_df.select("entity", "entity")).distinct()
    )


def find_top_candidate_groups(
    profiles_df: DataFrame,
    hub_ratings_df: DataFrame,
    known_df: DataFrame,
    k: int,
    targets: DataFrame | None,
) -> DataFrame:
    """Pair each ``entity`` with the first groups (``other_twin``) in its queues, covering ``k`` not in ``known_df``.

    If ``targets`` (entity-hub pairs) is given, the raters of each target hub get separate queues, keyed by ``scope``.
    """
    groups_df = profiles_df.selectExpr("entity AS other_twin", "counterpart", "rating")
    rated_df = hub_ratings_df.select("entity", "counterpart")
    if targets is None:
        groups_df, rated_df, known_df = (
            df.selectExpr("*", "0L AS scope") for df in (groups_df, rated_df, known_df)
        )
    else:
        scopes_df = targets.selectExpr("entity", "counterpart AS scope")
        groups_df = tiled_join(
            groups_df,
            groups_df.selectExpr("other_twin", "counterpart AS scope"),
            "other_twin",
        )
        rated_df, known_df = (
            materialize(tiled_join(df, scopes_df, "entity"))
            for df in (rated_df, known_df)
        )
    queues = measure(
        add_running_totals(groups_df, _QUEUE_KEYS, ["other_twin"], turn="1")
    )

    group_key = "struct(scope, other_twin) AS seat"
    hub_key = "struct(scope, counterpart) AS hub"
    known_entries_df = tiled_join(
        known_df.selectExpr("entity", group_key),
        queues.df.selectExpr(group_key, *_QUEUE_KEYS),
        "seat",
    )
    queue_sizes_df = queues.df.filter("turn = 1").selectExpr(
        hub_key, *_QUEUE_KEYS, "turn_total"
    )
    depths_df = (
        tiled_join(rated_df.selectExpr("entity", hub_key), queue_sizes_df, "hub")
        .join(
            known_entries_df.groupBy("entity", *_QUEUE_KEYS).count(),
            ["entity", *_QUEUE_KEYS],
            "left",
        )
        .selectExpr(
            "entity",
            *_QUEUE_KEYS,
            f"least({k} + coalesce(count, 0), turn_total) AS depth",
        )
    )
    return lookup_join(
        explode_range(depths_df, "depth", "turn"), queues, [*_QUEUE_KEYS, "turn"]
    ).select("entity", "other_twin")
