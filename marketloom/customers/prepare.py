"""Clean customer records and derive features for segmentation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketloom.functions.expressions import (
    parse_day_first_date,
    finite_or_null,
    literal,
    quoted,
    row_sum,
)
from marketloom.operators.distributions import Distribution
from marketloom.operators.profiling import (
    drop_constant_columns,
    get_numeric_columns,
    get_existing_columns,
)
from marketloom.runtime import materialize
from marketloom.sources.store import FittedParams

SPENDING_COLUMNS = (
    "mnt_wines",
    "mnt_fruits",
    "mnt_meat_products",
    "mnt_fish_products",
    "mnt_sweet_products",
    "mnt_gold_prods",
)
PURCHASE_COLUMNS = (
    "num_deals_purchases",
    "num_web_purchases",
    "num_catalog_purchases",
    "num_store_purchases",
)
CAMPAIGN_COLUMNS = (
    "accepted_cmp1",
    "accepted_cmp2",
    "accepted_cmp3",
    "accepted_cmp4",
    "accepted_cmp5",
    "response",
)
CHILDREN_COLUMNS = ("kidhome", "teenhome")
ACCOUNTING_COLUMNS = ("z_cost_contact", "z_revenue")

REFERENCE_YEAR = 2024
# Higher incomes and earlier birth years are treated as data entry errors.
VALID_CUSTOMER_CONDITION = "(income <= 200000 AND year_birth >= 1900)"
# Sort key for a customer's updates: the row with the highest values is the latest and takes precedence.
UPDATE_ORDER_COLUMNS = ("updated_at", "update_id")


@dataclass(frozen=True)
class CustomerCleaner(FittedParams):
    """Fitted parameters for row-level preprocessing, so new records are cleaned the same way as the training data."""

    median_income: float | None
    reference_year: int = REFERENCE_YEAR

    @classmethod
    def fit(
        cls, profiles: DataFrame, reference_year: int = REFERENCE_YEAR
    ) -> CustomerCleaner:
        return cls(
            Distribution.of(deduplicate_customers(profiles), ["income"])
            .medians()
            .get("income"),
            reference_year,
        )

    def derive(self, df: DataFrame) -> DataFrame:
        """Impute income and add the derived columns row by row. Totals skip missing columns and null values."""
        cleaned_exprs = {
            name: finite_or_null(quoted(name)) if dtype == "double" else quoted(name)
            for name, dtype in df.dtypes
        }
        cleaned_exprs["income"] = (
            f"coalesce({finite_or_null('income')}, {literal(self.median_income)})"
        )
        num_children_expr = " + ".join(
            ["0L", *get_existing_columns(df, CHILDREN_COLUMNS)]
        )
        return (
            df.selectExpr(
                *(f"{sql} AS {quoted(name)}" for name, sql in cleaned_exprs.items())
            )
            .drop(*ACCOUNTING_COLUMNS)
            .selectExpr(
                "*",
                f"int(try_subtract({self.reference_year}, year_birth)) AS age",
                f"datediff(make_date({self.reference_year}, 1, 1), {parse_day_first_date('dt_customer')}) AS tenure",
                f"{row_sum(get_existing_columns(df, SPENDING_COLUMNS), 'double')} AS total_spending",
                f"{row_sum(get_existing_columns(df, PURCHASE_COLUMNS), 'bigint')} AS total_purchases",
                f"{row_sum(get_existing_columns(df, CAMPAIGN_COLUMNS), 'bigint')} AS total_campaigns",
            )
            .selectExpr(
                "*",
                "try_divide(total_spending, total_purchases + 1) AS spending_per_purchase",
                f"IF({num_children_expr} > 0, 1, 0) AS has_children",
            )
        )

    def prepare(self, profiles: DataFrame) -> DataFrame:
        return self.derive(deduplicate_customers(profiles)).filter(
            VALID_CUSTOMER_CONDITION
        )


def deduplicate_customers(profiles: DataFrame) -> DataFrame:
    """Deduplicate on ``customer_id``. Rows sharing an ID are identical, and using only the ID allows column pruning."""
    return profiles.dropDuplicates(["customer_id"])


def prepare_customers(
    profiles: DataFrame, reference_year: int = REFERENCE_YEAR
) -> DataFrame:
    """Return one row per valid customer, with imputed income and derived age, tenure, totals and household features."""
    return CustomerCleaner.fit(profiles, reference_year).prepare(profiles)


def get_feature_columns(prepared: DataFrame) -> list[str]:
    """Return the feature columns used to compute distances. Birth year is excluded as redundant with age."""
    return get_numeric_columns(prepared, without=["customer_id", "year_birth"])


def select_non_constant_numeric_columns(profiles: DataFrame) -> DataFrame:
    """Return each customer's ID and the numeric columns with at least two distinct values. NaN becomes null."""
    numeric_cols = get_numeric_columns(profiles, without=["customer_id"])
    dtypes = dict(profiles.dtypes)
    non_constant_cols = drop_constant_columns(profiles.select(*numeric_cols)).columns
    cleaned_exprs = (
        f"nanvl({name}, NULL) AS {name}" if dtypes[name] == "double" else name
        for name in non_constant_cols
    )
    return deduplicate_customers(profiles.selectExpr("customer_id", *cleaned_exprs))


def impute_keeping_outliers(profiles: DataFrame) -> DataFrame:
    """Impute missing values with medians, keeping outliers. ``tenure_days`` is relative to the latest enrollment."""
    numeric_cols = get_numeric_columns(
        profiles, without=["customer_id", *ACCOUNTING_COLUMNS]
    )
    customers = materialize(
        deduplicate_customers(
            profiles.selectExpr(
                "customer_id",
                *(f"{finite_or_null(name)} AS {name}" for name in numeric_cols),
                f"double(unix_date({parse_day_first_date('dt_customer')})) AS enrolled",
            )
        )
    )
    quantiles = (
        Distribution.of(customers, [*numeric_cols, "enrolled"])
        .quantiles(median=0.5, maximum=1)
        .collect()
    )
    medians = {row.column_name: row.median for row in quantiles}
    latest_enrollment = next(
        (row.maximum for row in quantiles if row.column_name == "enrolled"), None
    )
    return customers.selectExpr(
        "customer_id",
        *(
            f"coalesce({name}, {literal(medians.get(name))}) AS {name}"
            for name in numeric_cols
        ),
        f"{literal(latest_enrollment)} - coalesce(enrolled, {literal(medians.get('enrolled'))}) AS tenure_days",
    )
