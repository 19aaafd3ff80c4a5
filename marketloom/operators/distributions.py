"""Exact quantiles, summary statistics, box plot statistics, histograms and density curves for numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from marketloom.functions.expressions import (
    to_columns,
    finite_or_null,
    literal,
    literal_array,
    map_values,
    quoted,
)
from marketloom.operators.joins import lookup_join
from marketloom.operators.ranking import add_running_totals
from marketloom.runtime import SizedDataFrame, measure

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9
# Binning at this resolution changes the density by far less than 1%; beyond the cutoff the kernel is below 1e-17.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = 9

# Clamp the mean to [min, max] so that the mean of a constant column is exactly that constant.
_LOCATION_STATS_EXPRS = (
    "sum(IF(value IS NULL, 0, weight)) AS n",
    "least(greatest(sum(value * weight) / sum(IF(value IS NULL, NULL, weight)), min(value)), max(value)) AS mean",
    "min(value) AS minimum",
    "max(value) AS maximum",
)


@dataclass(frozen=True)
class Distribution:
    """Value counts per column and group.

    Counting is the only scan of the source. It uses map-side aggregation, so even a heavily skewed value is reduced
    to a single row. All statistics are then derived from the counts.
    """

    counts: SizedDataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> Distribution:
        """Count the values of ``columns``, grouped by ``column_name`` and ``by``. Null group keys are dropped."""
        value_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
        counts = measure(
            df.selectExpr(*by, f"posexplode(array({value_exprs})) AS (_column, value)")
            .groupBy("_column", *by, expr(f"{finite_or_null('value')} AS value"))
            .count()
            .selectExpr(
                f"{literal_array(columns)}[_column] AS column_name",
                *by,
                "value",
                "count AS weight",
            )
        )
        return cls(
            counts.bounding(counts.df.dropna(subset=list(by))) if by else counts,
            ("column_name", *by),
        )

    def filled(self, fill_values: Mapping[str, float | None]) -> Distribution:
        """Return the distribution with each column's missing values replaced by its fill value."""
        value = expr(f"coalesce(value, {map_values('column_name', fill_values)})")
        return Distribution(
            self.counts.bounding(self.counts.df.withColumn("value", value)), self.keys
        )

    @property
    def _present(self) -> DataFrame:
        return self.counts.df.filter("value IS NOT NULL")

    def _beside(self, stats: DataFrame) -> DataFrame:
        """Join each non-null value to its group's statistics. Ungrouped ones (one row per column) are broadcast."""
        if len(self.keys) == 1:
            return self._present.join(broadcast(stats), list(self.keys))
        return lookup_join(self._present, stats, self.keys)

    def quantiles(self, **probabilities: float) -> DataFrame:
        """Compute the named exact, linearly interpolated quantiles for each group that has values.

        The result also includes ``n``, ``mean``, ``minimum``, ``maximum``, the ``missing`` count and ``scatter``,
        the sum of squared deviations from the mean.
        """
        running_total_exprs = {
            "seen": "IF(value IS NULL, 0, weight)",
            "mass": "coalesce(value * weight, 0D)",
        }
        sum_squares = "sum(weight * pow(value - try_divide(mass_total, seen_total), 2))"
        aggregates = [
            *_LOCATION_STATS_EXPRS,
            "sum(IF(value IS NULL, weight, 0)) AS missing",
            f"IF(min(value) = max(value), 0D, {sum_squares}) AS scatter",
        ]
        for name, probability in probabilities.items():
            rank = f"{literal(float(probability))} * (seen_total - 1)"
            lower, upper = (
                f"min(IF(seen > {round_func}({rank}), value, NULL))"
                for round_func in ("floor", "ceil")
            )
            aggregates.append(
                f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank})) AS {name}"
            )
        ranked = add_running_totals(
            self.counts, self.keys, ["value"], **running_total_exprs
        )
        return ranked.groupBy(*self.keys).agg(*to_columns(*aggregates)).filter("n > 0")

    def medians(self) -> dict[str, float]:
        """Collect the median of each column that has values. Only supported for ungrouped distributions."""
        if len(self.keys) > 1:
            raise ValueError("medians of groups stay in a table: use quantiles()")
        return dict(
            self.quantiles(median=0.5).select("column_name", "median").collect()
        )

    def summary(self) -> DataFrame:
        """Compute the count, mean, sample standard deviation, minimum, quartiles and maximum."""
        std_expr = "sqrt(try_divide(scatter, n - 1)) AS std"
        return self.quantiles(**QUARTILES).selectExpr(
            *self.keys, "n", "mean", std_expr, "minimum", *QUARTILES, "maximum"
        )

    def box_stats(self) -> DataFrame:
        """Compute the count, mean, quartiles, whiskers (outermost values within 1.5 IQR) and outlier count."""
        quartiles = self.quantiles(**QUARTILES).select(
            *self.keys, "n", "mean", *QUARTILES
        )
        fence_offset = f"{literal(_WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
        tolerance = literal(_FENCE_TOLERANCE)
        within_fences = f"value BETWEEN q1 - {fence_offset} - {tolerance} AND q3 + {fence_offset} + {tolerance}"
        return (
            self._beside(quartiles)
            .groupBy(*quartiles.columns)
            .agg(
                *to_columns(
                    f"min(IF({within_fences}, value, NULL)) AS whisker_low",
                    f"max(IF({within_fences}, value, NULL)) AS whisker_high",
                    f"sum(IF({within_fences}, 0, weight)) AS outliers",
                )
            )
        )

    def histogram(self, bins: Mapping[str, int]) -> DataFrame:
        """Return the count ``n`` per equal-width bin from each group's minimum to its maximum, including empty bins."""
        padding = "IF(min(value) = max(value), 0.5D, 0D)"
        ranges = self._present.groupBy(*self.keys).agg(
            *to_columns(
                f"min(value) - {padding} AS low",
                f"max(value) + {padding} AS high",
                f"{map_values('column_name', bins)} AS bins",
            )
        )
        binned = self._beside(ranges).selectExpr(
            *ranges.columns,
            "int(least(floor(try_divide((value - low) * bins, high - low)), bins - 1)) AS bin",
            "weight",
        )
        all_bins = ranges.selectExpr("*", "explode(sequence(0, bins - 1))", "0L")
        return (
            binned.union(all_bins)
            .groupBy(*ranges.columns, "bin")
            .agg(expr("sum(weight) AS n"))
            .selectExpr(
                *self.keys,
                "bin",
                "low + bin * (high - low) / bins AS bin_from",
                "low + (bin + 1) * (high - low) / bins AS bin_to",
                "n",
            )
        )

    def density(self, num_points: int = 200, margin: float = 0.0) -> DataFrame:
        """Compute a Gaussian KDE with Scott's bandwidth, on a grid extending ``margin`` bandwidths past the data.

        Values are binned into narrow cells, and each cell contributes only to grid points within the kernel cutoff.
        """
        padding = f"{literal(float(margin))} * bandwidth"
        location_stats = self._present.groupBy(*self.keys).agg(
            *to_columns(*_LOCATION_STATS_EXPRS)
        )
        grids = (
            self._beside(location_stats)
            .groupBy(*location_stats.columns)
            .agg(expr("sum(weight * pow(value - mean, 2)) AS scatter"))
            .filter("scatter > 0")
            .selectExpr(
                "*", "sqrt(try_divide(scatter, n - 1)) * pow(n, -0.2D) AS bandwidth"
            )
            .selectExpr(
                *self.keys,
                "n",
                "bandwidth",
                f"minimum - {padding} AS low",
                f"maximum + {padding} AS high",
            )
        )
        cells = (
            self._beside(grids)
            .groupBy(
                *grids.columns,
                expr(
                    f"floor((value - low) / bandwidth * {_CELLS_PER_BANDWIDTH}) AS cell"
                ),
            )
            .agg(
                *to_columns(
                    "sum(weight) AS mass", "sum(value * weight) / sum(weight) AS centre"
                )
            )
        )
        max_index = num_points - 1
        first_point, last_point = (
            f"(centre {sign} {_KERNEL_CUTOFF} * bandwidth - low) / (high - low) * {max_index}"
            for sign in "-+"
        )
        # Expand the lowest cell to the full grid so that points far from every value still get a row.
        is_lowest_cell = f"cell <= {literal(float(margin))} * {_CELLS_PER_BANDWIDTH}"
        point_indices = (
            f"IF({is_lowest_cell}, sequence(0, {max_index}), "
            f"sequence(int(greatest(floor({first_point}), 0)), int(least(ceil({last_point}), {max_index}))))"
        )
        kernel_sum = "sum(mass * exp(-0.5D * pow((x - centre) / bandwidth, 2)))"
        return (
            cells.selectExpr("*", f"explode({point_indices}) AS point")
            .selectExpr(
                "*",
                f"IF(point = {max_index}, high, low + point * (high - low) / {max_index}) AS x",
            )
            .groupBy(*self.keys, "point", "x", "bandwidth")
            .agg(
                expr(f"{kernel_sum} / (max(n) * bandwidth * sqrt(2 * pi())) AS density")
            )
        )
