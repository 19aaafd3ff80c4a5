"""Baseline user and product biases relative to the global mean rating, regularised for those with few ratings."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketloom.functions.expressions import to_columns
from marketloom.operators.joins import SALT, lookup_join
from marketloom.runtime import SizedDataFrame, cached, measure, task_count
from marketloom.settings import TASK_ROWS


@dataclass(frozen=True)
class Baselines:
    """Per-user and per-product ``n_ratings`` and ``bias``, keyed by the columns passed to ``fit``."""

    users: SizedDataFrame
    products: SizedDataFrame

    @classmethod
    def fit(
        cls,
        deviations: SizedDataFrame,
        user_col: str,
        product_col: str,
        passes: int = 10,
        user_damping: int = 15,
        product_damping: int = 10,
    ) -> Baselines:
        """Fit product and user biases by alternating least squares on ``deviation`` (rating minus the global mean)."""
        ratings_df = deviations.df.select(user_col, product_col, "deviation")
        spark = ratings_df.sparkSession
        # If no key can overload a task, partition once per side and reuse that to avoid a shuffle in every pass.
        is_skew_safe = deviations.rows <= TASK_ROWS.of(spark)
        num_tasks = task_count(spark, deviations.rows)
        by_key = {
            key: ratings_df.repartition(num_tasks, key) if is_skew_safe else ratings_df
            for key in (user_col, product_col)
        }

        fitted: dict[str, SizedDataFrame] = {}
        salted_by_key: dict[str, DataFrame] = {}
        num_salts_expr = f"ceil(n_ratings / {TASK_ROWS.of(spark)})"

        def join_biases(key: str, other_key: str, cache_stack: ExitStack) -> DataFrame:
            """Join the biases of ``other_key`` to the ratings.

            Biases too large to broadcast use a sort-merge join, with the ratings salted, sorted and cached for all passes.
            Once ratings are partitioned by ``key``, each key's partial sum comes from one task instead of every task.
            """
            biases = fitted[other_key]
            if biases.fits_broadcast:
                return lookup_join(
                    salted_by_key.get(key, by_key[key]), biases, [other_key]
                )
            if other_key not in salted_by_key:
                salt_expr = f"pmod(xxhash64({key}), {num_salts_expr}) AS {SALT}"
                salted_df = lookup_join(ratings_df, biases, [other_key]).selectExpr(
                    *ratings_df.columns, salt_expr
                )
                sorted_df = salted_df.repartition(
                    num_tasks, other_key, SALT
                ).sortWithinPartitions(other_key, SALT)
                salted_by_key[other_key] = cache_stack.enter_context(cached(sorted_df))
            replicated_df = biases.df.selectExpr(
                other_key,
                "bias",
                f"explode(sequence(0L, {num_salts_expr} - 1)) AS {SALT}",
            )
            return salted_by_key[other_key].join(
                replicated_df.hint("merge"), [other_key, SALT]
            )

        with ExitStack() as cache_stack:
            for passes_left in reversed(range(passes)):
                for key, other_key, damping in (
                    (product_col, user_col, product_damping),
                    (user_col, product_col, user_damping),
                ):
                    df = (
                        join_biases(key, other_key, cache_stack)
                        if fitted
                        else by_key[key].selectExpr("*", "0D AS bias")
                    )
                    agg_cols = to_columns(
                        "count(*) AS n_ratings",
                        f"sum(deviation - bias) / ({damping} + count(*)) AS bias",
                    )
                    biases = df.groupBy(key).agg(*agg_cols)
                    can_defer = (
                        passes_left and key in fitted and fitted[key].fits_broadcast
                    )
                    fitted[key] = (
                        fitted[key].bounding(biases) if can_defer else measure(biases)
                    )
        return cls(fitted[user_col], fitted[product_col])

    def residuals(self, deviations_df: DataFrame) -> SizedDataFrame:
        """Return the fitted rows with ``deviation`` replaced by ``residual``, the deviation minus both biases."""
        df = deviations_df.withColumnRenamed("deviation", "residual")
        for biases in (self.users, self.products):
            df = lookup_join(
                df, biases, biases.df.columns[:1], like=deviations_df
            ).selectExpr(
                "* EXCEPT (residual, bias, n_ratings)", "residual - bias AS residual"
            )
        return measure(df)
