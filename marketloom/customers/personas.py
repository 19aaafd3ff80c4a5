"""Assign customers to personas, the named segments used by marketing."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketloom.customers.prepare import (
    VALID_CUSTOMER_CONDITION,
    UPDATE_ORDER_COLUMNS,
    CustomerCleaner,
)
from marketloom.functions.expressions import to_columns, literal, literal_array, quoted
from marketloom.operators.ranking import get_latest_records
from marketloom.operators.scaling import Scaler
from marketloom.runtime import collect_at_most
from marketloom.sources.store import Table
from marketloom.sources.tables import PERSONA_MEASURES

ASSIGNMENT_COLUMNS = ("segment_id", "segment_name", "distance")

_MAX_PERSONAS = 200


def collect_personas(personas: DataFrame) -> list[dict]:
    """Collect the manually defined personas to the driver, sorted by ascending ``segment_id``."""
    rows = collect_at_most(personas, _MAX_PERSONAS, "personas")
    return sorted(
        (row.asDict() for row in rows), key=lambda persona: persona["segment_id"]
    )


@dataclass(frozen=True)
class PersonaMatcher:
    """Assigns the nearest persona using only a projection, so it works on both batch and streaming DataFrames."""

    cleaner: CustomerCleaner
    scaler: Scaler
    personas: list[dict]

    def __post_init__(self):
        if not self.personas:
            raise ValueError("at least one persona is needed")

    @classmethod
    def fit(cls, profiles: DataFrame, personas: DataFrame) -> PersonaMatcher:
        """Fit medians and standard deviations on ``profiles``. They stay fixed when later records are assigned."""
        cleaner = CustomerCleaner.fit(profiles)
        return cls(
            cleaner,
            Scaler.fit(cleaner.prepare(profiles), PERSONA_MEASURES),
            collect_personas(personas),
        )

    @classmethod
    def fit_once(
        cls, profiles: DataFrame, personas: DataFrame, path: str
    ) -> PersonaMatcher:
        """Load the matcher from ``path``, fitting and saving it first if missing. Later input changes are ignored."""
        table = Table(profiles.sparkSession, path)
        if not table.exists():
            table.replace(None, asdict(cls.fit(profiles, personas)))
        metadata = table.notes()
        return cls(
            CustomerCleaner(**metadata["cleaner"]),
            Scaler(**metadata["scaler"]),
            metadata["personas"],
        )

    def assign(self, cleaned_df: DataFrame) -> DataFrame:
        """Add ``ASSIGNMENT_COLUMNS`` to cleaned records. The columns are null for invalid records.

        Distances are compared at 9 decimal places, and ties are broken by the lowest ``segment_id``.
        """
        features = [name for name in PERSONA_MEASURES if self.scaler.varies(name)]
        distance_exprs = {
            f"_to_{index}": self._distance(persona, features)
            for index, persona in enumerate(self.personas)
        }
        rounded_distances = ", ".join(
            f"rint({distance_col} * 1e9)" for distance_col in distance_exprs
        )
        nearest_index = f"int(array_position(array({rounded_distances}), least({rounded_distances}, double('inf')))) - 1"
        return (
            cleaned_df.selectExpr(
                "*", *(f"{self.scaler.scaled(name)} AS _z_{name}" for name in features)
            )
            .selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in distance_exprs.items())
            )
            .selectExpr(
                "*", f"IF({VALID_CUSTOMER_CONDITION}, {nearest_index}, NULL) AS _place"
            )
            .selectExpr(
                *map(quoted, cleaned_df.columns),
                *self.describe("_place"),
                f"get(array({', '.join(distance_exprs)}), _place) AS distance",
            )
        )

    def assign_raw(self, raw_df: DataFrame) -> DataFrame:
        return self.assign(self.cleaner.derive(raw_df))

    def describe(self, index_expr: str) -> list[str]:
        """Return SQL expressions for the ``segment_id`` and ``segment_name`` of the persona at ``index_expr``."""
        return [
            f"bigint(get({self._listed('segment_id')}, {index_expr})) AS segment_id",
            f"get({self._listed('segment_name')}, {index_expr}) AS segment_name",
        ]

    def place_of(self, segment_id: str) -> str:
        return f"int(array_position({self._listed('segment_id')}, {segment_id})) - 1"

    def _listed(self, column: str) -> str:
        return literal_array(persona[column] for persona in self.personas)

    def _distance(self, persona: dict, features: list[str]) -> str:
        squared_diffs = (
            f"pow(_z_{name} - {literal(self.scaler.z_score(name, persona[name]))}, 2)"
            for name in features
        )
        return f"sqrt({' + '.join(squared_diffs) or '0D'})"


def count_segment_migrations(
    profiles: DataFrame, updates: DataFrame, matcher: PersonaMatcher
) -> DataFrame:
    """Count customers by their segment before and after their latest update. A null segment means unassigned."""
    before_df = matcher.assign_raw(profiles).selectExpr(
        "customer_id", "segment_id", "false AS is_update"
    )
    after_df = matcher.assign_raw(updates).select(
        "customer_id", "segment_id", *UPDATE_ORDER_COLUMNS
    )
    after_df = get_latest_records(
        after_df, ["customer_id"], UPDATE_ORDER_COLUMNS
    ).selectExpr("customer_id", "segment_id", "true")
    migration_aggs = to_columns(
        "max(IF(is_update, NULL, segment_id)) AS from_segment_id",
        "max_by(segment_id, is_update) AS to_segment_id",
    )
    return (
        before_df.union(after_df)
        .groupBy("customer_id")
        .agg(*migration_aggs)
        .groupBy("from_segment_id", "to_segment_id")
        .agg(expr("count(*) AS customers"))
        .selectExpr(
            "*",
            "customers / sum(customers) OVER (PARTITION BY from_segment_id) AS share",
        )
    )
