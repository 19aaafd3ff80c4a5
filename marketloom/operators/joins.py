"""Skew-resistant joins that keep tasks balanced when one join key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from marketloom.functions.expressions import to_columns, quoted
from marketloom.runtime import SizedDataFrame, measure, task_count
from marketloom.settings import TASK_ROWS, TILE_ROWS

SALT = "_salt"


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def lookup_join(
    rows: DataFrame,
    table: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with at most one row per key.

    The table is broadcast when its measured size allows. Otherwise both sides are shuffled with the hot keys
    salted, which scans the key columns of ``rows`` a second time. If that would recompute an upstream join, pass a
    cheaper DataFrame with the same keys as ``like`` to scan instead.
    """
    table = measure(table)
    if table.fits_broadcast:
        return rows.join(broadcast(table.df), list(keys), how)
    salted, replicated = salt_hot_keys(
        rows, table.df, keys, TASK_ROWS.of(rows.sparkSession), like
    )
    return salted.join(replicated.hint("merge"), [*keys, SALT], how).drop(SALT)


def salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    limit: int,
    like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt each key of ``rows`` into buckets of about ``limit`` rows, and replicate ``table`` to every bucket.

    Rows with a null key never match, so they can take any salt. The salt hash includes the input partition ID, so
    that even exact duplicate rows are spread out.
    """
    keys, key_source = list(keys), rows if like is None else like
    bucket_counts = (
        key_source.dropna(subset=keys)
        .groupBy(*keys)
        .agg(expr(f"int(ceil(count(*) / {limit})) AS _parts"))
    )
    hot_keys = measure(bucket_counts.filter("_parts > 1"))
    if not hot_keys.fits_broadcast:
        return salt_hot_keys(rows, table, keys, limit * 8, like)

    def with_bucket_count(df: DataFrame) -> DataFrame:
        if hot_keys.rows == 0:
            return df.selectExpr("*", "1 AS _parts")
        return df.join(broadcast(hot_keys.df), keys, "left").fillna({"_parts": 1})

    row_hash = f"hash({', '.join(map(quoted, rows.columns))}, spark_partition_id())"
    has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    salt = f"CASE WHEN {has_null_key} THEN {row_hash} WHEN _parts > 1 THEN pmod({row_hash}, _parts) ELSE 0 END"
    return (
        with_bucket_count(rows).selectExpr("* EXCEPT (_parts)", f"{salt} AS {SALT}"),
        with_bucket_count(table).selectExpr(
            "* EXCEPT (_parts)", f"explode(sequence(0, _parts - 1)) AS {SALT}"
        ),
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join of distinct rows, distributing the output evenly across tasks.

    The cross product for each hot key is split into tiles that are joined independently. The task count is based on
    the computed output size, since input size is a poor predictor of it. Both inputs are scanned twice.
    """
    spark = left.sparkSession
    tile_size = TILE_ROWS.of(spark)
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    counts = measure(
        tagged_keys.groupBy(key)
        .agg(
            *to_columns("count_if(is_left) AS lefts", "count_if(NOT is_left) AS rights")
        )
        .filter("lefts > 0 AND rights > 0"),
        matches="sum(double(lefts) * rights)",
        crowded=f"count_if(greatest(lefts, rights) > {tile_size})",
    )
    keys = [key]
    if counts.observed["crowded"]:
        grid = measure(
            counts.df.filter(f"greatest(lefts, rights) > {tile_size}").selectExpr(
                key,
                f"ceil(lefts / {tile_size}) AS _downs",
                f"ceil(rights / {tile_size}) AS _overs",
            )
        )
        left = _replicate_to_tiles(left, grid, key, "_down", "_over")
        right = _replicate_to_tiles(right, grid, key, "_over", "_down")
        keys += ["_down", "_over"]
    return _sort_merge_join(left, right, keys, counts.observed["matches"]).drop(
        "_down", "_over"
    )


def tiled_pairs(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Return each unordered pair of rows that share a ``key``. ``member`` must be non-null and unique within a key.

    Non-key columns are returned as ``<name>_a`` for the row with the smaller member and ``<name>_b`` for the other.
    The self-join covers only the tiles on and above the diagonal, about half of what ``tiled_join`` would replicate
    and compare. The input is scanned three times.
    """
    tile_size = TILE_ROWS.of(rows.sparkSession)
    value_columns = [name for name in rows.columns if name != key]
    counts = measure(
        rows.groupBy(key).agg(expr("count(*) AS _size")).filter("_size > 1"),
        matches=f"sum(double(_size) * (_size + least(_size, {tile_size})) / 2)",
        crowded=f"count_if(_size > {tile_size})",
    )
    aliases_a, aliases_b = (
        [f"{name} AS {name}_{suffix}" for name in value_columns] for suffix in "ab"
    )
    matches = counts.observed["matches"]
    is_ordered = f"{member}_a < {member}_b"
    if not counts.observed["crowded"]:
        return _sort_merge_join(
            rows.selectExpr(key, *aliases_a),
            rows.selectExpr(key, *aliases_b),
            [key],
            matches,
        ).filter(is_ordered)

    grid = counts.df.filter(f"_size > {tile_size}").selectExpr(
        key, f"ceil(_size / {tile_size}) AS _bands"
    )
    bucketed = lookup_join(rows, grid, [key], "left").fillna({"_bands": 1})
    bucket = f"pmod(xxhash64({member}), _bands)"
    left = bucketed.selectExpr(
        key,
        *aliases_a,
        f"{bucket} AS _down",
        f"explode(sequence({bucket}, _bands - 1)) AS _over",
    )
    right = bucketed.selectExpr(
        key,
        *aliases_b,
        f"{bucket} AS _over",
        f"explode(sequence(0L, {bucket})) AS _down",
    )
    joined = _sort_merge_join(left, right, [key, "_down", "_over"], matches).filter(
        f"_down < _over OR {is_ordered}"
    )
    ordered_exprs = (
        f"IF({is_ordered}, {name}_{suffix}, {name}_{other}) AS {name}_{suffix}"
        for suffix, other in ("ab", "ba")
        for name in value_columns
    )
    return joined.selectExpr(key, *ordered_exprs)


def _sort_merge_join(
    left: DataFrame, right: DataFrame, keys: list[str], matches: float | None
) -> DataFrame:
    num_partitions = task_count(left.sparkSession, matches or 0)
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), keys
    )


def _replicate_to_tiles(
    rows: DataFrame, grid: SizedDataFrame, key: str, axis: str, other: str
) -> DataFrame:
    """Hash each row to a bucket along ``axis`` of its key's grid and replicate it across the ``other`` axis."""
    columns = [quoted(name) for name in rows.columns]
    return lookup_join(rows, grid, [key], "left").selectExpr(
        *columns,
        f"pmod(xxhash64({', '.join(columns)}), coalesce({axis}s, 1)) AS {axis}",
        f"explode(sequence(0L, coalesce({other}s, 1) - 1)) AS {other}",
    )


def cogroup_by_block(
    left: DataFrame,
    right: DataFrame,
    block_column: str,
    num_partitions: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by ``block_column`` and apply ``func`` to each block. The caller must bound the block size.

    Blocks are partitioned by ID rather than by hash, so no task gets two while another gets none.
    """
    left, right = (
        df.toDF(*df.columns)
        .repartitionById(num_partitions, block_column)
        .groupBy(block_column)
        for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def filter_by_min_count(
    rows: SizedDataFrame, key: str, min_count: int
) -> SizedDataFrame:
    """Keep the rows whose ``key`` occurs at least ``min_count`` times."""
    if rows.fits_window:
        with_counts = rows.df.selectExpr(
            "*", f"count(*) OVER (PARTITION BY {quoted(key)}) AS _occurrences"
        )
        return rows.bounding(
            with_counts.filter(f"_occurrences >= {min_count}").drop("_occurrences")
        )
    frequent_keys = (
        rows.df.groupBy(key).count().filter(f"count >= {min_count}").select(key)
    )
    return rows.bounding(
        lookup_join(rows.df, frequent_keys, [key], "left_semi").select(*rows.df.columns)
    )
