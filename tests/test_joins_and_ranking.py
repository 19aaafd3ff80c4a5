from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, spark_partition_id

from marketloom import settings
from marketloom.operators.joins import (
    SALT,
    filter_by_min_count,
    lookup_join,
    salt_hot_keys,
    tiled_join,
    tiled_pairs,
)
from marketloom.operators.ranking import (
    explode_range,
    find_free_positions,
    get_latest_records,
    add_running_totals,
    top_k,
)
from marketloom.runtime import measure
from tests.support import (
    DISTRIBUTED_PATH_CONF,
    assert_same_rows,
    physical_plan,
    session_settings,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and some keys are null."""
    return spark.range(12_000, numPartitions=6).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 = 1 THEN NULL ELSE id % 700 END AS key",
        "id % 11 AS amount",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, both_routes, how):
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "string(id) AS label")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, ["key"], how),
    )


def test_lookup_join_broadcasts_only_below_size_threshold(spark, skewed):
    wide_rows_df = spark.range(3).selectExpr("id AS key", "repeat('x', 5000) AS label")
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(skewed, wide_rows_df, ["key"])
    )
    with session_settings(spark, {settings.BROADCAST_BYTES.key: 10_000}):
        assert "Broadcast" not in physical_plan(
            lookup_join(skewed, wide_rows_df, ["key"])
        )


def test_salting_splits_hot_key(spark, skewed):
    salted_df, replicated_df = salt_hot_keys(
        skewed, spark.range(2).toDF("key"), ["key"], 500
    )
    assert salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0] < 650
    assert dict(replicated_df.groupBy("key").count().collect()) == {
        0: math.ceil(skewed.filter("key = 0").count() / 500),
        1: 1,
    }


def test_salting_distributes_null_keys(spark):
    null_keys_df = spark.range(900).selectExpr("id", "bigint(NULL) AS key")
    salted_df, _ = salt_hot_keys(null_keys_df, spark.range(1).toDF("key"), ["key"], 9)
    assert salted_df.select(SALT).distinct().count() > 800


def test_tiled_join_matches_builtin_join_and_balances_partitions(spark):
    left_df = spark.range(600).selectExpr(
        "id AS a", "IF(id % 3 = 0, 0, id % 100) AS key"
    )
    right_df = spark.range(450).selectExpr(
        "id AS b", "IF(id % 3 = 0, 0, id % 130) AS key"
    )
    with session_settings(spark, DISTRIBUTED_PATH_CONF):
        joined_df = tiled_join(left_df, right_df, "key")
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_tiled_pairs_are_unique_with_smaller_id_first(spark, both_routes):
    df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 100, 7)) AS key", "id", "nullif(id % 5, 0) AS v"
    )
    expected = (
        df.toDF("key", "id_a", "v_a")
        .join(df.toDF("key", "id_b", "v_b"), "key")
        .filter("id_a < id_b")
    )
    assert_same_rows(tiled_pairs(df, "key", "id"), expected)
    assert tiled_pairs(df.filter("id < 0"), "key", "id").count() == 0


def test_filter_by_min_count(skewed, both_routes):
    df = skewed.dropna()
    expected = (
        df.selectExpr("*", "count(*) OVER (PARTITION BY key) AS n")
        .filter("n >= 12")
        .drop("n")
    )
    assert_same_rows(filter_by_min_count(measure(df), "key", 12).df, expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_window_function(skewed, both_routes, keys):
    partition_by = "PARTITION BY key" if keys else ""
    expected = skewed.selectExpr(
        "*",
        f"sum(amount) OVER ({partition_by} ORDER BY id DESC) AS seen",
        f"sum(amount) OVER ({partition_by}) AS seen_total",
    )
    assert_same_rows(
        add_running_totals(skewed, keys, [desc("id")], seen="amount"), expected
    )


def test_running_totals_avoid_single_partition_sort_on_large_tables(spark, skewed):
    with session_settings(spark, DISTRIBUTED_PATH_CONF):
        assert "SinglePartition" not in physical_plan(
            add_running_totals(skewed, [], ["id"], seen="1")
        )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k(skewed, k):
    expected = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY amount, id) AS rank"
    )
    assert_same_rows(
        top_k(skewed, ["key"], ["amount", "id"], k), expected.filter(f"rank <= {k}")
    )


def test_top_k_limits_groups_before_shuffle(skewed):
    assert "Partial" in physical_plan(top_k(skewed, ["key"], ["id"], 3))


def test_get_latest_records_treats_null_as_oldest(spark):
    df = spark.createDataFrame(
        [(1, None, 5), (1, -7, 1), (1, -7, 2), (2, None, 3)],
        "key int, at int, value int",
    )
    assert sorted(get_latest_records(df, ["key"], ["at", "value"]).collect()) == [
        (1, -7, 2),
        (2, None, 3),
    ]


def test_explode_range_splits_long_range_across_partitions(spark):
    lengths_df = spark.createDataFrame([(0,), (3,), (50_000,)], "length long")
    exploded_df = explode_range(lengths_df, "length", "step")
    actual = exploded_df.groupBy("length").agg(
        F.count("*"), count_distinct("step"), F.min("step"), F.max("step")
    )
    assert sorted(actual.collect()) == [
        (3, 3, 3, 1, 3),
        (50_000, 50_000, 50_000, 1, 50_000),
    ]
    assert (
        exploded_df.filter("length > 3").select(spark_partition_id()).distinct().count()
        > 1
    )


@pytest.mark.parametrize("count", [1, 10, 70])
def test_find_free_positions_matches_brute_force(spark, count):
    occupied_by_owner = {
        "nothing": [],
        "scattered": [1, 2, 2, 5, 64, 65, 1000],
        "full words": list(range(1, 193)),
        "one gap per word": [position for position in range(1, 900) if position % 64],
    }
    owners_df = spark.createDataFrame(
        [(owner,) for owner in occupied_by_owner], "owner string"
    )
    pairs = [
        (owner, position)
        for owner, positions in occupied_by_owner.items()
        for position in positions
    ]
    occupied_df = spark.createDataFrame(pairs, "owner string, position long")
    expected = [
        (owner, position, rank)
        for owner, positions in occupied_by_owner.items()
        for rank, position in enumerate(
            sorted(set(range(1, 2000)) - set(positions))[:count], start=1
        )
    ]
    assert sorted(
        find_free_positions(owners_df, occupied_df, count).collect()
    ) == sorted(expected)
