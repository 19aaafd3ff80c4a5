"""Test jobs and reports that use a saved model against results computed from that model in pandas."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from marketloom.customers import plain_sql as customer_sql
from marketloom.customers.queries import fitted_segment_report
from marketloom.customers.segments import SegmentModel
from marketloom.plans.lead_conversion import likely_lead_profile_run
from marketloom.plans.plain_sql import CUSTOMERS_INGEST
from marketloom.plans.segmentation import new_customers_segment_run
from marketloom.ratings.plain_sql import RATINGS_PREPARE
from marketloom.sources.store import Table
from marketloom.sources.tables import read_table
from tests.support import run_sql


def distances_to_centres(model: SegmentModel, prepared: pd.DataFrame) -> np.ndarray:
    scaler = model.scaler
    imputed = prepared[scaler.columns].astype(float).fillna(scaler.medians)
    scaled = (
        (imputed - pd.Series(scaler.means))
        / pd.Series(scaler.deviations).replace(0, np.inf)
    )[scaler.columns]
    return np.linalg.norm(scaled.to_numpy()[:, None] - model.clustering.centres, axis=2)


def test_new_customer_segments_and_segment_report_match_saved_model(
    spark, odd_tables, tmp_path
):
    assignments = (
        new_customers_segment_run(spark, odd_tables, str(tmp_path))
        .toPandas()
        .sort_values("customer_id")
    )
    model = SegmentModel.load(spark, f"{tmp_path}/segment_model")
    ingested_sql = f"""(SELECT * EXCLUDE (line_id, verdict) FROM ({CUSTOMERS_INGEST})
        ANTI JOIN customers USING (customer_id)
        WHERE verdict = 'ok' QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id))"""
    new_sql = f"SELECT *, true AS is_new FROM ({customer_sql.prepare_records_sql(ingested_sql)})"
    customers = run_sql(
        f"{customer_sql.CUSTOMERS_PREPARE} UNION ALL BY NAME {new_sql} ORDER BY 1",
        odd_tables,
    ).to_pandas()
    distances = distances_to_centres(model, customers)
    assert (
        list(assignments.customer_id) == list(customers.customer_id)
        and assignments.is_new.sum() > 50
    )
    assert list(assignments.is_new) == list(customers.is_new.notna())
    assert list(assignments.segment) == list(distances.argmin(axis=1))
    assert list(assignments.distance) == pytest.approx(distances.min(axis=1))

    existing_customers = customers.assign(segment=distances.argmin(axis=1))[
        customers.is_new.isna()
    ]
    report = fitted_segment_report(
        spark, odd_tables, f"{tmp_path}/segment_model"
    ).collect()
    assert len(report) == 5 * 19
    for row in report:
        values = existing_customers[row.metric][
            existing_customers.segment == row.segment
        ]
        means = existing_customers.groupby("segment")[row.metric].mean()
        assert (row.customers, row.n) == (len(values), values.count())
        assert row.centre == model.clustering.centres[row.segment].tolist()
        if row.n:
            assert (row.mean_value, row.q1, row.median) == pytest.approx(
                (values.mean(), *values.quantile([0.25, 0.5]))
            )
            assert row.z_score == pytest.approx(
                (values.mean() - means.mean()) / (means.std() + 1e-9), abs=1e-6
            )


def test_band_profile_matches_written_scores(spark, larger_tables, tmp_path):
    profile = likely_lead_profile_run(spark, larger_tables, str(tmp_path)).collect()
    scored = Table(spark, f"{tmp_path}/scored_leads").read().toPandas()
    for row in profile:
        values = (
            scored[row.column_name]
            if row.category is None
            else scored[row.column_name] == row.category
        )
        band_values = values[scored.band == row.band]
        assert row[-3:] == pytest.approx(
            (len(band_values), band_values.mean(), values.mean())
        )
    assert len(profile) == 3 * len({(row.column_name, row.category) for row in profile})
    assert "Time Spent On Website" in {row.label for row in profile}
    conversion_rates = {
        row.band: row.band_value for row in profile if row.column_name == "status"
    }
    assert conversion_rates["high"] - conversion_rates["low"] > 0.5
