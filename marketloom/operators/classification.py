"""Exact evaluation metrics for the scores of one or more binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    to_columns,
    finite_or_null,
    literal,
    safe_divide,
)
from marketloom.operators.ranking import add_running_totals
from marketloom.runtime import SizedDataFrame, literal_table, measure

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc")
CLASS_NAMES = {0: "Not Converted", 1: "Converted"}

# Minimum score for each sales priority band above "low".
BAND_THRESHOLDS = {"high": 0.7, "nurture": 0.4}
_LOWEST_BAND = "low"


def predicted_class(score: str) -> str:
    return f"int({score} > 0.5D)"


def priority_band(score: str) -> str:
    cases = " ".join(
        f"WHEN {score} >= {literal(threshold)} THEN '{band}'"
        for band, threshold in BAND_THRESHOLDS.items()
    )
    return f"CASE {cases} ELSE '{_LOWEST_BAND}' END"


_CONFUSION_MATRIX_EXPRS = [
    f"sum(IF({predicted_class('score')} = {predicted}, {actual}, 0)) AS {name}"
    for name, predicted, actual in (
        ("tp", 1, "positives"),
        ("fp", 1, "negatives"),
        ("fn", 0, "positives"),
        ("tn", 0, "negatives"),
    )
]


@dataclass(frozen=True)
class ScoreCounts:
    """Positive and negative label counts per model and distinct score, from which all metrics are derived."""

    tally: SizedDataFrame
    models: tuple[str, ...] = ()

    @classmethod
    def of(cls, scores: DataFrame, models: Sequence[str] = ()) -> ScoreCounts:
        """Aggregate a DataFrame with ``model``, ``label`` (0 or 1) and ``score`` columns.

        Fixed-layout reports include rows for the listed ``models`` even if they have no scores.
        """
        counts = (
            scores.filter(f"label IN (0, 1) AND {finite_or_null('score')} IS NOT NULL")
            .groupBy("model", "score")
            .agg(
                *to_columns(
                    "count_if(label = 1) AS positives",
                    "count_if(label = 0) AS negatives",
                )
            )
        )
        return cls(measure(counts), tuple(models))

    def _per_model(self, *aggregates: str) -> DataFrame:
        counts = self.tally.df
        if self.models:
            placeholder_rows = [(model, 0.0, 0, 0) for model in self.models]
            schema = "model string, score double, positives bigint, negatives bigint"
            counts = counts.union(
                literal_table(counts.sparkSession, placeholder_rows, schema)
            )
        return counts.groupBy("model").agg(*to_columns(*aggregates))

    def _by_falling_score(self) -> DataFrame:
        order_by = [self.tally.df.score.desc()]
        return add_running_totals(
            self.tally,
            ["model"],
            order_by,
            point="1",
            hits="positives",
            alarms="negatives",
        )

    def _curve(self) -> DataFrame:
        """Return cumulative counts at or above each threshold, plus an initial point with no predicted positives."""
        return (
            self._by_falling_score()
            .selectExpr("*", "explode(IF(point = 1, array(0, 1), array(1))) AS begun")
            .selectExpr(
                "model",
                "point * begun AS point",
                "IF(begun = 1, score, NULL) AS threshold",
                "hits * begun AS tp",
                "alarms * begun AS fp",
                "hits_total",
                "alarms_total",
            )
        )

    def confusion_matrix(self) -> DataFrame:
        """Return the four confusion matrix cells for each model, including zero counts."""
        cells = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, leads)"
        return self._per_model(*_CONFUSION_MATRIX_EXPRS).selectExpr("model", cells)

    def class_report(self) -> DataFrame:
        """Return per-class precision, recall and F1, their macro and support-weighted averages, and accuracy."""
        total = "tp + fp + fn + tn"
        negative = _class_metric_exprs("tn", "fn", "fp")
        positive = _class_metric_exprs("tp", "fp", "fn")
        macro_avg = [f"({a} + {b}) / 2" for a, b in zip(negative, positive)]
        weighted_avg = [
            safe_divide(f"{a} * (tn + fp) + {b} * (tp + fn)", total)
            for a, b in zip(negative, positive)
        ]
        report_rows = [
            (literal(CLASS_NAMES[0]), *negative, "tn + fp"),
            (literal(CLASS_NAMES[1]), *positive, "tp + fn"),
            ("'macro avg'", *macro_avg, total),
            ("'weighted avg'", *weighted_avg, total),
        ]
        return self._per_model(*_CONFUSION_MATRIX_EXPRS).selectExpr(
            "model",
            f"stack(4, {', '.join(map(', '.join, report_rows))}) AS (label, precision, recall, f1, support)",
            f"{safe_divide('tp + tn', total)} AS accuracy",
        )

    def priority_bands(self) -> DataFrame:
        """Return the lead count, conversion rate and mean score of each band, including empty bands."""
        bands = [*BAND_THRESHOLDS, _LOWEST_BAND]
        lead_count = "(positives + negatives)"
        value_exprs = {
            "leads": lead_count,
            "converted": "positives",
            "mass": f"score * {lead_count}",
        }
        sum_exprs = [
            f"sum(IF({priority_band('score')} = '{band}', {expr}, 0)) AS {band}_{name}"
            for band in bands
            for name, expr in value_exprs.items()
        ]
        stack_args = ", ".join(
            f"'{band}', {band}_leads, {band}_converted, {band}_mass" for band in bands
        )
        return (
            self._per_model(*sum_exprs)
            .selectExpr(
                "model",
                f"stack({len(bands)}, {stack_args}) AS (band, leads, converted, mass)",
            )
            .selectExpr(
                "*",
                "try_divide(converted, leads) AS rate",
                "try_divide(mass, leads) AS avg_score",
            )
            .drop("mass")
        )

    def roc_curve(self) -> DataFrame:
        rates = (
            "try_divide(tp, hits_total) AS tpr",
            "try_divide(fp, alarms_total) AS fpr",
        )
        return self._curve().selectExpr(
            "model", "point", "threshold", "tp", "fp", *rates
        )

    def pr_curve(self) -> DataFrame:
        return self._curve().selectExpr(
            "model",
            "point",
            "threshold",
            "tp + fp AS selected",
            "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
            f"{safe_divide('tp', 'hits_total')} AS recall",
        )

    def metrics(self) -> DataFrame:
        """Return confusion matrix counts and ``METRICS`` per model. AUCs are null unless both classes are present."""
        auc_exprs = (
            "try_divide(sum(negatives * (hits - positives / 2)), double(sum(positives)) * sum(negatives)) AS roc_auc",
            "try_divide(sum(positives * (hits / (hits + alarms))), sum(positives)) AS mean_precision",
        )
        metric_exprs = _class_metric_exprs("tp", "fp", "fn")
        return (
            self._by_falling_score()
            .groupBy("model")
            .agg(*to_columns(*_CONFUSION_MATRIX_EXPRS, *auc_exprs))
            .selectExpr(
                "model",
                "tp",
                "fp",
                "fn",
                "tn",
                "(tp + tn) / (tp + fp + fn + tn) AS accuracy",
                *(
                    f"{sql} AS {name}"
                    for name, sql in zip(("precision", "recall", "f1"), metric_exprs)
                ),
                "roc_auc",
                "IF(fp + tn > 0, mean_precision, NULL) AS pr_auc",
            )
        )

    def comparison(self) -> DataFrame:
        """Return each model's ``METRICS``, with ``best_in`` listing those on which no other model scores higher."""
        return with_best_metrics(
            self.metrics().select("model", *METRICS), highest=METRICS
        )


def _class_metric_exprs(tp: str, fp: str, fn: str) -> list[str]:
    """Build SQL expressions for a class's precision, recall and F1."""
    return [
        safe_divide(tp, f"{tp} + {fp}"),
        safe_divide(tp, f"{tp} + {fn}"),
        safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    ]


def with_best_metrics(
    models: DataFrame, highest: Sequence[str], lowest: Sequence[str] = ()
) -> DataFrame:
    """Given one row per model, add ``best_in``: the metrics on which the model is best or tied at 9 decimal places."""
    agg_by_metric = dict.fromkeys(lowest, "min") | dict.fromkeys(highest, "max")
    best_exprs = ", ".join(
        f"IF(round({name}, 9) = {agg_func}(round({name}, 9)) OVER (), '{name}', NULL)"
        for name, agg_func in agg_by_metric.items()
    )
    return models.selectExpr("*", f"array_compact(array({best_exprs})) AS best_in")
