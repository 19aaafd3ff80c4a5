"""Skew-safe ranking, running totals and top-k selection that never sort a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, desc_nulls_last, expr, row_number

from marketloom.functions.expressions import to_columns, quoted
from marketloom.runtime import SizedDataFrame, materialize, measure, task_count

SortOrder = Sequence[Column | str]

_EXPLODE_CHUNK_SIZE = 4096


def add_running_totals(
    df: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    order: SortOrder,
    **sum_exprs: str,
) -> DataFrame:
    """For each named SQL expression, add its inclusive running total as ``<name>`` and group total as ``<name>_total``.

    Small inputs use a plain window function; larger ones are range-partitioned. ``order`` should be unique within
    each group.
    """
    df = measure(df)
    if df.fits_window:
        group_window = Window.partitionBy(*keys)
        totals = {
            f"{name}_total": expr(f"sum({sql})").over(group_window)
            for name, sql in sum_exprs.items()
        }
        return df.df.withColumns(
            _cumulative_sum_columns(keys, order, sum_exprs) | totals
        )
    return add_range_partitioned_totals(df, keys, order, **sum_exprs)


def add_range_partitioned_totals(
    sized_df: SizedDataFrame, keys: Sequence[str], order: SortOrder, **sum_exprs: str
) -> DataFrame:
    """Compute ``add_running_totals`` per range partition, offsetting each by the totals of the preceding partitions."""
    # Range boundaries are sampled, so materialize the partitioning to keep it consistent across both reads.
    ranged_df = sized_df.df.repartitionByRange(
        task_count(sized_df.df.sparkSession, sized_df.rows), *keys, *order
    )
    group_expr = f"struct({', '.join(map(quoted, keys)) or 0}) AS _group"
    ranged_df = materialize(
        ranged_df.selectExpr("*", group_expr, "spark_partition_id() AS _range")
    )
    offsets = measure(
        ranged_df.groupBy("_group", "_range")
        .agg(*to_columns(*(f"sum({sql}) AS {name}" for name, sql in sum_exprs.items())))
        .selectExpr(
            "_group",
            "_range",
            *(
                f"sum({name}) OVER (PARTITION BY _group ORDER BY _range) - {name} AS _{name}_lift"
                for name in sum_exprs
            ),
            *(
                f"sum({name}) OVER (PARTITION BY _group) AS {name}_total"
                for name in sum_exprs
            ),
        )
    )
    return (
        ranged_df.withColumns(
            _cumulative_sum_columns(["_range", "_group"], order, sum_exprs)
        )
        .join(
            (
                broadcast(offsets.df)
                if offsets.fits_broadcast
                else offsets.df.hint("merge")
            ),
            ["_range", "_group"],
        )
        .withColumns({name: expr(f"{name} + _{name}_lift") for name in sum_exprs})
        .drop("_group", "_range", *(f"_{name}_lift" for name in sum_exprs))
    )


def _cumulative_sum_columns(
    keys: Sequence[str], order: SortOrder, sum_exprs: dict[str, str]
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return {name: expr(f"sum({sql})").over(window) for name, sql in sum_exprs.items()}


def add_row_number(
    df: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    order: SortOrder,
    rank_col: str = "rank",
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group. Scales to groups of any size."""
    return add_running_totals(df, keys, order, **{rank_col: "1"}).drop(
        f"{rank_col}_total"
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank.

    Spark pushes a limit on ``row_number`` below the shuffle, so each input partition emits at most ``k`` rows for a
    hot key. This only applies up to ``windowGroupLimitThreshold``; a larger ``k`` falls back to ``add_row_number``.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return (
            add_row_number(df, keys, order, rank_col)
            .filter(f"{rank_col} <= {k}")
            .withColumn(rank_col, expr(f"int({rank_col})"))
        )
    if not keys:
        df = df.orderBy(*order).limit(k)
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(f"{rank_col} <= {k}")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``recency_cols``. Nulls are treated as oldest."""
    return top_k(
        df, keys, [desc_nulls_last(column) for column in recency_cols], 1, "_age"
    ).drop("_age")


def explode_range(df: DataFrame, length_col: str, index_col: str) -> DataFrame:
    """Repeat each row with ``index_col`` running from 1 to ``length_col``. Long ranges are split across tasks."""
    sized_df = measure(
        df.filter(f"{length_col} > 0"), total=f"coalesce(sum({length_col}), 0)"
    )
    return (
        sized_df.df.selectExpr(
            "*", f"explode(sequence(1L, {length_col}, {_EXPLODE_CHUNK_SIZE})) AS _from"
        )
        .repartition(
            task_count(df.sparkSession, sized_df.observed["total"]),
            *df.columns,
            "_from",
        )
        .selectExpr(
            *df.columns,
            f"explode(sequence(_from, least(_from + {_EXPLODE_CHUNK_SIZE - 1}, {length_col}))) AS {index_col}",
        )
    )


def find_free_positions(
    keys_df: DataFrame, occupied_df: DataFrame, count: int
) -> DataFrame:
    """Return, for each key in ``keys_df``, the ``count`` smallest 1-based positions missing from ``occupied_df``.

    ``occupied_df`` must have the columns of ``keys_df`` plus ``position``, and contain no other keys. This finds each
    key's top unseen entries in a shared ranked list without a cross join: occupied positions are packed into a bitmap
    of 64-bit words, and free positions lie either in a partially filled word or in the empty words after a used one.
    """
    keys = keys_df.columns
    full_mask = "-1L"
    bits_df = occupied_df.selectExpr(
        *keys,
        "(position - 1) div 64 AS marked",
        "shiftleft(1L, int((position - 1) % 64)) AS bit",
    )
    bitmap_df = (
        bits_df.union(keys_df.selectExpr(*keys, "-1L", full_mask))
        .selectExpr(
            "*", f"explode(sequence(marked, marked + {math.ceil(count / 64)})) AS word"
        )
        .groupBy(*keys, "word")
        .agg(expr("bit_or(IF(word = marked, bit, 0L)) AS bits"))
        .filter(f"bits != {full_mask}")
    )
    free_df = (
        top_k(bitmap_df, keys, ["word"], count)
        .selectExpr(*keys, "word", "bits", "explode(sequence(0, 63)) AS place")
        .filter("bit_get(bits, place) = 0")
        .selectExpr(*keys, "word * 64 + place + 1 AS position")
    )
    return top_k(free_df, keys, ["position"], count)
