"""The rating matrix, with user and product ids mapped to integer indices to keep rows small in large joins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketloom.functions.expressions import literal
from marketloom.operators.joins import lookup_join
from marketloom.operators.ranking import add_row_number
from marketloom.runtime import SizedDataFrame, measure

SIDES = ("user", "product")
CELL_KEYS = ["user_no", "product_no"]

_ROW_BYTES_EXCLUDING_ID = 32


def other_side(side: str) -> str:
    return SIDES[1 - SIDES.index(side)]


@dataclass(frozen=True)
class RatingMatrix:
    """Ratings indexed by ``user_no`` and ``product_no``.

    Indices are 1-based and assigned in id order, so breaking ties by index is equivalent to breaking them by id.
    """

    cells: SizedDataFrame
    users: SizedDataFrame
    products: SizedDataFrame

    @classmethod
    def of(cls, ratings: DataFrame | SizedDataFrame) -> RatingMatrix:
        """Build the matrix from a table with one ``rating`` and ``is_test`` flag per ``user_id`` and ``product_id``."""
        ratings = measure(ratings)
        ids_df = ratings.df.selectExpr(
            "stack(2, 'user', user_id, 'product', product_id) AS (side, id)"
        ).distinct()
        indices = measure(
            add_row_number(
                ratings.bounding(ids_df) if ratings.fits_window else ids_df,
                ["side"],
                ["id"],
            ),
            **{f"{side}s": f"count_if(side = '{side}')" for side in SIDES},
            **{
                f"{side}_id_bytes": f"sum(IF(side = '{side}', octet_length(id), 0))"
                for side in SIDES
            },
        )
        users, products = (
            SizedDataFrame(
                indices.df.filter(f"side = '{side}'").selectExpr(
                    f"id AS {side}_id", f"rank AS {side}_no"
                ),
                indices.observed[f"{side}s"],
                _ROW_BYTES_EXCLUDING_ID * indices.observed[f"{side}s"]
                + (indices.observed[f"{side}_id_bytes"] or 0),
            )
            for side in SIDES
        )
        cells_df = lookup_join(
            lookup_join(ratings.df, users, ["user_id"]),
            products,
            ["product_id"],
            like=ratings.df,
        )
        return cls(
            measure(cells_df, training_mean="avg(IF(is_test, NULL, rating))"),
            users,
            products,
        )

    @property
    def training(self) -> SizedDataFrame:
        """The training set, with each ``rating`` and its ``deviation`` from the training mean."""
        deviation_expr = f"rating - {literal(self.training_mean)} AS deviation"
        return self.cells.bounding(
            self.cells.df.filter("NOT is_test").selectExpr(
                *CELL_KEYS, "rating", deviation_expr
            )
        )

    @property
    def test(self) -> DataFrame:
        return self.cells.df.filter("is_test")

    @property
    def training_mean(self) -> float | None:
        return self.cells.observed["training_mean"]

    def ids(self, side: str) -> SizedDataFrame:
        return self.users if side == "user" else self.products

    def with_id(self, df: DataFrame, side: str, prefix: str | None = None) -> DataFrame:
        """Replace ``<prefix>_no`` with ``<prefix>_id`` using the id mapping of ``side``, which is the default prefix."""
        prefix, ids = prefix or side, self.ids(side)
        id_lookup = ids.bounding(ids.df.toDF(f"{prefix}_id", f"{prefix}_no"))
        return lookup_join(df, id_lookup, [f"{prefix}_no"], "left").drop(f"{prefix}_no")

    def with_ids(self, df: DataFrame) -> DataFrame:
        return self.with_id(self.with_id(df, "user"), "product")

    def with_numbers(self, df: DataFrame) -> DataFrame:
        """Add the indices for ``user_id`` and ``product_id``. Ids that are not in the matrix get a null index."""
        return lookup_join(
            lookup_join(df, self.users, ["user_id"], "left"),
            self.products,
            ["product_id"],
            "left",
            like=df,
        )
