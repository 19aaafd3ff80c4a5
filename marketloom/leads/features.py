"""Encode cleaned leads as model features, with scaling and categories learned from the training set."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marketloom.functions.expressions import literal, map_values
from marketloom.leads.prepare import FLAG_COLUMNS, MEASURE_COLUMNS
from marketloom.operators.trees.layout import NO_FLAG, FeatureLayout
from marketloom.runtime import literal_table, measure, run_concurrently
from marketloom.settings import BROADCAST_BYTES
from marketloom.sources.store import FittedParams

SCALED_COLUMNS = (*MEASURE_COLUMNS, "profile_completed_ord")
PASSTHROUGH_COLUMNS = (*FLAG_COLUMNS, "is_professional")
ONE_HOT_COLUMNS = ("current_occupation", "first_interaction", "last_activity")

# Columns with up to this many categories use a CASE expression; larger ones use a broadcast join.
_MAX_INLINE_VALUES = 64


@dataclass(frozen=True)
class LeadEncoder(FittedParams):
    """Fitted mean and standard deviation of each scaled column, and the categories to one-hot encode."""

    scales: dict[str, list[float | None]]
    categories: dict[str, list[str]]

    @classmethod
    def fit(cls, train_df: DataFrame, keep_first: bool = False) -> LeadEncoder:
        """Fit the encoder. Each column's first category is dropped as redundant unless ``keep_first`` is set.

        The categories are stored in the model, so their total size must be small enough to broadcast.
        """
        moments_df = train_df.selectExpr(
            *(
                f"array(avg({name}), stddev_pop({name})) AS {name}"
                for name in SCALED_COLUMNS
            )
        )
        distinct_df = train_df.unpivot(
            [], list(ONE_HOT_COLUMNS), "name", "value"
        ).distinct()
        scales, category_values = run_concurrently(
            train_df.sparkSession, moments_df.first, lambda: measure(distinct_df)
        )
        if not category_values.fits_broadcast:
            raise ValueError(
                f"the category values take {category_values.bytes} bytes, more than {BROADCAST_BYTES.key} allows"
            )
        rows = category_values.df.collect()
        num_dropped = 0 if keep_first else 1
        categories = {
            name: sorted(row.value for row in rows if row.name == name)[num_dropped:]
            for name in ONE_HOT_COLUMNS
        }
        return cls(scales.asDict(), categories)

    @property
    def _numbers(self) -> dict[str, str]:
        scaled_exprs = {
            name: f"coalesce(({name} - {literal(mean)}) / {literal(stddev or 1.0)}, 0D)"
            for name, (mean, stddev) in self.scales.items()
        }
        return scaled_exprs | {name: f"double({name})" for name in PASSTHROUGH_COLUMNS}

    @property
    def layout(self) -> FeatureLayout:
        return FeatureLayout(
            len(self._numbers),
            len(self.categories),
            sum(map(len, self.categories.values())),
        )

    @property
    def names(self) -> list[str]:
        return [
            *self._numbers,
            *(
                f"{name}_{value}"
                for name, values in self.categories.items()
                for value in values
            ),
        ]

    def name_of(self, index_expr: str) -> str:
        """Return a SQL expression for the feature name at ``index_expr``, which is null if out of range."""
        return f"get(from_json({literal(json.dumps(self.names))}, 'array<string>'), {index_expr})"

    def vectors(self, cleaned_df: DataFrame, *keep: str) -> DataFrame:
        """Select the ``keep`` expressions and ``features``, with one index per categorical column (``NO_FLAG`` if unseen)."""
        feature_exprs, offset = list(self._numbers.values()), self.layout.numbers
        for name, values in self.categories.items():
            index_by_value = {
                value: index for index, value in enumerate(values, offset)
            }
            if len(values) <= _MAX_INLINE_VALUES:
                index_expr = map_values(name, index_by_value)
            else:
                index_expr = f"_{name}_code"
                lookup_df = literal_table(
                    cleaned_df.sparkSession,
                    index_by_value.items(),
                    f"{name} string, {index_expr} int",
                )
                cleaned_df = cleaned_df.join(broadcast(lookup_df), name, "left")
            feature_exprs.append(f"double(coalesce({index_expr}, {NO_FLAG}))")
            offset += len(values)
        return cleaned_df.selectExpr(
            *keep, f"array({', '.join(feature_exprs)}) AS features"
        )

    def long_form(self, prepared_df: DataFrame) -> DataFrame:
        """Return one row per lead and feature, including zero values."""
        value_expr = f"{self.layout.value_in('features', 'position')} AS feature_value"
        return (
            self.vectors(prepared_df, "lead_id", "is_test")
            .selectExpr(
                "*", f"explode(sequence(0, {self.layout.width - 1})) AS position"
            )
            .selectExpr(
                "lead_id",
                f"{self.name_of('position')} AS feature",
                "is_test",
                value_expr,
            )
        )
