"""Impute, clip and encode leads, and split them into a test set and cross-validation folds."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    to_columns,
    finite_or_null,
    literal,
    map_values,
    quoted,
)
from marketloom.operators.distributions import Distribution
from marketloom.operators.ranking import add_running_totals
from marketloom.runtime import SizedDataFrame, measure
from marketloom.sources.store import FittedParams

MEASURE_COLUMNS = (
    "age",
    "website_visits",
    "time_spent_on_website",
    "page_views_per_visit",
)
CATEGORICAL_COLUMNS = (
    "current_occupation",
    "first_interaction",
    "profile_completed",
    "last_activity",
)
FLAG_COLUMNS = (
    "print_media_type1",
    "print_media_type2",
    "digital_media",
    "educational_channels",
    "referral",
)
PROFILE_LEVELS = {"Low": 0, "Medium": 1, "High": 2}

TEST_FRACTION = 0.2
NUM_FOLDS = 5
CLIP_QUANTILES = (0.01, 0.99)

# Enumerating the case variants is cheaper than Unicode case folding.
_TRUTHY_VALUES = ("1", *map("".join, product("yY", "eE", "sS")))


def get_labelled_leads(leads_df: DataFrame) -> DataFrame:
    """Filter to leads with a known outcome and deduplicate by ``lead_id``."""
    return leads_df.filter("status IN (0, 1)").dropDuplicates(["lead_id"])


def encode_categoricals(leads_df: DataFrame) -> DataFrame:
    """Fill null categories, convert flags to 0/1, and add ``profile_completed_ord`` and ``is_professional``. Stateless."""
    replacements = {
        name: f"coalesce({name}, 'Unknown')" for name in CATEGORICAL_COLUMNS
    }
    replacements |= {
        name: f"IF(trim({name}) IN {_TRUTHY_VALUES}, 1, 0)" for name in FLAG_COLUMNS
    }
    return _replace_columns(leads_df, replacements).selectExpr(
        "*",
        f"{map_values('profile_completed', PROFILE_LEVELS)} AS profile_completed_ord",
        "int(current_occupation = 'Professional') AS is_professional",
    )


def _replace_columns(leads_df: DataFrame, replacements: dict[str, str]) -> DataFrame:
    return leads_df.selectExpr(
        *(
            f"{replacements.get(name, quoted(name))} AS {quoted(name)}"
            for name in leads_df.columns
        )
    )


@dataclass(frozen=True)
class LeadCleaner(FittedParams):
    """Fitted medians and clip bounds of the measure columns, stored so that new leads are cleaned consistently."""

    medians: dict[str, float]
    bounds: dict[str, list[float]]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        clip_quantiles: tuple[float, float] = CLIP_QUANTILES,
    ) -> LeadCleaner:
        distribution = Distribution.of(labelled_df, MEASURE_COLUMNS)
        medians = distribution.medians()
        bounds = (
            distribution.filled(medians)
            .quantiles(low=clip_quantiles[0], high=clip_quantiles[1])
            .collect()
        )
        return cls(medians, {row.column_name: [row.low, row.high] for row in bounds})

    def clean(self, leads_df: DataFrame) -> DataFrame:
        return encode_categoricals(
            _replace_columns(
                leads_df, {name: self._measure(name) for name in MEASURE_COLUMNS}
            )
        )

    def _measure(self, name: str) -> str:
        if name not in self.medians:
            return "double(NULL)"
        low, high = map(literal, self.bounds[name])
        return f"least(greatest(coalesce({finite_or_null(name)}, {literal(self.medians[name])}), {low}), {high})"


def clean_leads(leads_df: DataFrame) -> DataFrame:
    """Clean labelled leads without a train/test split, for reports on the full dataset."""
    labelled_df = get_labelled_leads(leads_df)
    return LeadCleaner.fit(labelled_df).clean(labelled_df)


def split_leads(
    labelled_df: DataFrame | SizedDataFrame,
    test_share: float = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add ``is_test`` and, for training leads, ``fold``. Both are exactly stratified by ``status``.

    Leads are assigned in order of their ID hash, so the split is independent of row order and partitioning.
    """
    ranked_df = add_running_totals(
        labelled_df, ["status"], to_columns("md5(lead_id)", "lead_id"), _turn="1"
    )
    test_size_expr = f"floor(_turn_total * {literal(float(test_share))} + 0.5D)"
    return ranked_df.selectExpr(
        "* EXCEPT (_turn, _turn_total)",
        f"_turn <= {test_size_expr} AS is_test",
        f"IF(_turn > {test_size_expr}, int((_turn - {test_size_expr} - 1) % {num_folds}), NULL) AS fold",
    )


@dataclass(frozen=True)
class PreparedLeads:
    """Cleaned leads with ``is_test`` and ``fold``, together with the fitted cleaner."""

    cleaner: LeadCleaner
    leads: SizedDataFrame

    @classmethod
    def of(
        cls,
        leads_df: DataFrame,
        test_share: float = TEST_FRACTION,
        fit_on_training: bool = False,
    ) -> PreparedLeads:
        """Split and clean leads. The cleaner is fitted on all labelled leads unless ``fit_on_training`` excludes the test set."""
        split = measure(split_leads(get_labelled_leads(leads_df), test_share))
        cleaner = LeadCleaner.fit(
            split.df.filter("NOT is_test") if fit_on_training else split.df
        )
        cleaned_df = cleaner.clean(split.df).selectExpr(
            "* EXCEPT (is_test, fold)", "is_test", "fold"
        )
        return cls(cleaner, split.bounding(cleaned_df))
