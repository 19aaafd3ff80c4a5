from __future__ import annotations

from pyspark.sql import DataFrame

from marketloom import settings
from marketloom.operators import joins
from marketloom.operators.recommend.baselines import Baselines
from marketloom.runtime import measure
from tests.support import assert_same_rows, physical_plan, session_settings


def test_ratings_are_salted_once_per_join_key_when_biases_cannot_be_broadcast(
    spark, monkeypatch
):
    columns = (
        "id div 3 AS user_no",
        "IF(id % 3 = 0, -1, id % 11) AS product_no",
        "sin(id) AS deviation",
    )
    deviations = measure(spark.range(120).selectExpr(*columns))
    expected = Baselines.fit(deviations, "user_no", "product_no", passes=3)

    salted_keys = []
    salt_hot_keys = joins.salt_hot_keys
    monkeypatch.setattr(
        joins,
        "salt_hot_keys",
        lambda *args: salted_keys.append(args[2]) or salt_hot_keys(*args),
    )
    with session_settings(
        spark, {settings.BROADCAST_BYTES.key: 100, settings.TASK_ROWS.key: 30}
    ):
        actual = Baselines.fit(deviations, "user_no", "product_no", passes=3)
    assert salted_keys == [["product_no"], ["user_no"]]
    assert_same_rows(actual.users.df, expected.users.df)
    assert_same_rows(actual.products.df, expected.products.df)


def test_residuals_count_hot_keys_without_recomputing_joins(spark, monkeypatch):
    columns = ("id div 3 AS user_no", "id % 11 AS product_no", "sin(id) AS deviation")
    deviations = measure(spark.range(120).selectExpr(*columns))
    baselines = Baselines.fit(deviations, "user_no", "product_no", passes=1)
    expected = baselines.residuals(deviations.df)
    measured_tables = []
    monkeypatch.setattr(
        joins, "measure", lambda table: measured_tables.append(table) or measure(table)
    )
    with session_settings(spark, {settings.BROADCAST_BYTES.key: 100}):
        assert_same_rows(baselines.residuals(deviations.df).df, expected.df)
    count_plans = [
        physical_plan(table)
        for table in measured_tables
        if isinstance(table, DataFrame)
    ]
    assert len(count_plans) == 2 and not any("Join" in plan for plan in count_plans)
