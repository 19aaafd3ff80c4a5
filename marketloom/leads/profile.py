"""Profile leads by priority band."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom.functions.expressions import to_columns, to_display_name
from marketloom.leads.prepare import CATEGORICAL_COLUMNS, FLAG_COLUMNS, MEASURE_COLUMNS
from marketloom.runtime import literal_table

PRIORITY_BANDS = ("high", "nurture", "low")
_NUMERIC_COLUMNS = (*MEASURE_COLUMNS, *FLAG_COLUMNS, "status")


def band_profile(banded_df: DataFrame) -> DataFrame:
    """Compute numeric column means and category shares per band, given prepared leads with a ``band`` column.

    Each row also includes the same statistic over all leads. Empty bands still get a full set of rows.
    """
    band_counts = dict.fromkeys(PRIORITY_BANDS, 0) | dict(
        banded_df.groupBy("band").count().collect()
    )
    column_stack_args = [
        f"'{name}', string(NULL), double({name})" for name in _NUMERIC_COLUMNS
    ]
    column_stack_args += [f"'{name}', {name}, 1D" for name in CATEGORICAL_COLUMNS]

    def build_stat_expr(value_expr: str, num_leads: int) -> str:
        return f"IF(category IS NULL, avg({value_expr}), try_divide(count({value_expr}), {num_leads}))"

    band_aggs = (
        build_stat_expr(f"IF(band = '{band}', value, NULL)", band_counts[band])
        + f" AS {band}"
        for band in PRIORITY_BANDS
    )
    band_stack_args = ", ".join(
        f"'{band}', {band_counts[band]}L, {band}" for band in PRIORITY_BANDS
    )
    label_expr = f"{to_display_name('column_name')} AS label"
    long_df = banded_df.selectExpr(
        "band",
        f"stack({len(column_stack_args)}, {', '.join(column_stack_args)}) AS (column_name, category, value)",
    )
    placeholders_df = literal_table(
        banded_df.sparkSession, zip(_NUMERIC_COLUMNS), "column_name string"
    )
    return (
        long_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name", "category")
        .agg(
            *to_columns(
                *band_aggs,
                f"{build_stat_expr('value', sum(band_counts.values()))} AS overall_value",
            )
        )
        .selectExpr(
            "*",
            f"stack({len(PRIORITY_BANDS)}, {band_stack_args}) AS (band, band_leads, band_value)",
        )
        .selectExpr(
            "band",
            "column_name",
            "category",
            label_expr,
            "band_leads",
            "band_value",
            "overall_value",
        )
    )
