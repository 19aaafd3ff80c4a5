"""Median imputation and standardisation, fitted once and reusable on new data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketloom.functions.expressions import finite_or_null, literal, quoted
from marketloom.operators.distributions import Distribution
from marketloom.sources.store import FittedParams


@dataclass(frozen=True)
class Scaler(FittedParams):
    """Each column's median, and its mean and population standard deviation after median imputation.

    A column that was constant or empty at fit time scales to 0.
    """

    columns: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        # Imputed values all equal the median, so their moments can be pooled with the observed ones in a single pass.
        stats = (
            Distribution.of(df, columns)
            .quantiles(median=0.5)
            .selectExpr(
                "*", "missing / (n + missing) AS filled", "median - mean AS gap"
            )
            .selectExpr(
                "column_name",
                "median",
                "mean + filled * gap AS mean",
                "sqrt((1 - filled) * (scatter / n + filled * gap * gap)) AS deviation",
            )
            .collect()
        )
        stats_by_column = (
            {row.column_name: row[name] for row in stats}
            for name in ("median", "mean", "deviation")
        )
        return cls(list(columns), *stats_by_column)

    def varies(self, name: str) -> bool:
        return bool(self.deviations.get(name))

    def z_score(self, name: str, value: float) -> float:
        return (value - self.means[name]) / self.deviations[name]

    def scaled(self, name: str) -> str:
        """Return the SQL expression for one column's z-score."""
        if not self.varies(name):
            return "0D"
        imputed = (
            f"coalesce({finite_or_null(quoted(name))}, {literal(self.medians[name])})"
        )
        return f"({imputed} - {literal(self.means[name])}) / {literal(self.deviations[name])}"

    def vector(self) -> str:
        """Return the SQL expression for an array of all z-scores."""
        return f"array({', '.join(map(self.scaled, self.columns))})"

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns followed by the z-scores, each named after its source column."""
        return df.selectExpr(
            *keep, *(f"{self.scaled(name)} AS {quoted(name)}" for name in self.columns)
        )
