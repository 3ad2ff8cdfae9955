"""Tasks hold no more rows in a larger table."""

from __future__ import annotations

from stratus.operators import joins, quality
from stratus.operators.comfort import wind_comfort
from stratus.operators.features import weather_features
from stratus.plans.marts import in_write_order
from tests.test_skew import skewed_raw


def plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_key_check_deals_keys_before_counting_them(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000)
    features = weather_features(skewed_raw(spark))
    report = quality.run_checks("weather_features", features, {"unique": ["city", "date"]})
    assert f"{joins.tasks_for(features)}), REPARTITION_BY_NUM" in plan(report)
    assert report.first()["failures"] == 400  # the hot city's days


def test_comfort_mart_is_sorted_in_more_tasks_if_it_is_larger(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000)
    mart = wind_comfort(weather_features(skewed_raw(spark)))
    assert in_write_order(mart, "wind_comfort").rdd.getNumPartitions() == -(-mart.count() // 1000)
