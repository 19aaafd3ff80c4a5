"""Cogroup blocks of entities with the rater lists of their counterparts to avoid shuffling entity pairs.

Pairs outnumber ratings by a factor of the rater list length. Each block receives one copy of every list it needs, and
its pairs are generated, consumed and discarded within a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.functions.expressions import to_columns
from marketloom.operators.joins import lookup_join, cogroup_by_block, union_all
from marketloom.operators.ranking import add_running_totals
from marketloom.operators.recommend.rater_lists import COMPACT_ENCODINGS
from marketloom.runtime import SizedDataFrame, measure, task_count
from marketloom.settings import TASK_ROWS

# List entries are much smaller than rows, and many are shared by the entities in a block.
_BLOCK_ENTRIES_PER_TASK_ROW = 4


def collect_rater_lists(ratings: SizedDataFrame) -> DataFrame:
    """Group by ``counterpart`` and collect every other column into an array sorted by entity index.

    Lists are replicated to many blocks, so an array is stored in compact form as ``narrow_<column>`` when that is lossless.
    """
    columns = ["entity", *ratings.df.drop("entity", "counterpart").columns]
    df = ratings.df.repartition(
        task_count(ratings.df.sparkSession, ratings.rows), "counterpart"
    )
    lists_df = df.groupBy("counterpart").agg(
        *to_columns(f"sort_array(collect_list(struct({', '.join(columns)}))) AS raters")
    )
    return lists_df.selectExpr(
        "counterpart",
        *(expr for column in columns for expr in _rater_array_exprs(column)),
    )


def _rater_array_exprs(column: str) -> list[str]:
    if column not in COMPACT_ENCODINGS:
        return [f"raters.{column} AS {column}"]
    sql_type, scale = COMPACT_ENCODINGS[column]
    cast_expr = f"try_cast(value * {scale} AS {sql_type})"
    is_lossless = f"forall(raters.{column}, value -> value * {scale} <=> {cast_expr})"
    return [
        f"IF({is_lossless}, NULL, raters.{column}) AS {column}",
        f"IF({is_lossless}, transform(raters.{column}, value -> {cast_expr}), NULL) AS narrow_{column}",
    ]


def max_block_entries(ratings: SizedDataFrame) -> int:
    return _BLOCK_ENTRIES_PER_TASK_ROW * TASK_ROWS.of(ratings.df.sparkSession)


@dataclass(frozen=True)
class EntityBlocks:
    """A partitioning of entities into blocks.

    ``homes`` maps each entity to its ``block``; it is None for a small matrix, which is hash-partitioned by entity.
    ``heavy`` holds the entities that are too large for any block.
    """

    ratings: SizedDataFrame
    needs: DataFrame
    count: int
    homes: SizedDataFrame | None = None
    heavy: SizedDataFrame | None = None

    @classmethod
    def of(
        cls, ratings: SizedDataFrame, rater_stats: SizedDataFrame, *targets: DataFrame
    ) -> EntityBlocks:
        """Assign entities to blocks, balancing the size of the rater lists needed for their ratings and ``targets``.

        ``rater_stats`` has each counterpart's rater ``count`` and ``anchor``, the MinHash of its raters. Entities with
        many co-raters in common tend to have the same minimum anchor, so they are co-located.
        """
        spark = ratings.df.sparkSession
        capacity = max_block_entries(ratings)
        required_df = union_all(
            df.select("entity", "counterpart") for df in (ratings.df, *targets)
        )
        if ratings.fits_window:
            return cls(
                ratings,
                required_df,
                task_count(spark, sum(df.count() for df in targets)),
            )
        list_sizes = rater_stats.bounding(
            rater_stats.df.select("counterpart", "count", "anchor")
        )
        loads = measure(
            lookup_join(required_df, list_sizes, ["counterpart"], "left")
            .groupBy("entity")
            .agg(
                *to_columns(
                    f"sum({_BLOCK_ENTRIES_PER_TASK_ROW} + coalesce(count, 0)) AS load",
                    "min(anchor) AS anchor",
                )
            ),
            light=f"coalesce(sum(IF(load > {capacity}, 0, load)), 0)",
            heavy=f"count_if(load > {capacity})",
        )
        num_blocks = task_count(spark, loads.observed["light"], capacity)
        within_capacity = loads.bounding(loads.df.where(f"load <= {capacity}"))
        cumulative_df = add_running_totals(
            within_capacity, [], ["anchor", "entity"], filled="load"
        )
        assignments = measure(
            cumulative_df.selectExpr(
                "entity", f"int((filled - load) / filled_total * {num_blocks}) AS block"
            )
        )
        oversized = (
            measure(loads.df.where(f"load > {capacity}").select("entity"))
            if loads.observed["heavy"]
            else None
        )
        return cls(ratings, required_df, num_blocks, assignments, oversized)

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the ``block`` of each row's ``entity``, dropping rows whose entity has no block."""
        if self.homes is None:
            return df.selectExpr(
                "*", f"int(pmod(xxhash64(bigint(entity)), {self.count})) AS block"
            )
        return lookup_join(df, self.homes, ["entity"])

    def left_over(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.heavy, ["entity"], "left_semi")

    def members(self) -> DataFrame:
        return (
            self.homes.df
            if self.homes
            else self.placed(self.ratings.df.select("entity").distinct())
        )

    def lists(self) -> DataFrame:
        """Return the rater lists, replicated to every ``block`` that needs them."""
        required_df = self.placed(self.needs).select("counterpart", "block")
        required_df = required_df.repartition(
            task_count(required_df.sparkSession, self.ratings.rows), "counterpart"
        ).distinct()
        return required_df.join(
            collect_rater_lists(self.ratings).hint("merge"), "counterpart"
        )

    def meet(
        self,
        df: DataFrame,
        lists_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``df`` and ``lists_df`` by block and apply ``func`` to each block.

        ``func`` receives the block's rows, sorted by entity, and its rater lists, and yields batches of output columns.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(block_rows: pa.Table, block_lists: pa.Table) -> pa.Table:
            batches = (
                func(block_rows.sort_by("entity"), block_lists)
                if len(block_rows)
                else []
            )
            tables = (
                pa.table({name: batch[name] for name in arrow_schema.names}).cast(
                    arrow_schema
                )
                for batch in batches
            )
            return pa.concat_tables([arrow_schema.empty_table(), *tables])

        return cogroup_by_block(
            df, lists_df, "block", self.count, process_block, schema
        )
