"""Laws the models obey, approximate-threshold error bounds, and plan shape."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stratus.operators import anomalies, comfort, streaks, trends
from stratus.operators.features import weather_features
from stratus.operators.percentiles import exact_percentiles
from stratus.plans import marts
from stratus.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def features(spark):
    return marts.features_from(spark, data_dir("sf0.01"))


def test_scores_and_counts_stay_in_range(features):
    bad_scores = features.where((F.col("comfort_score") < 0) | (F.col("comfort_score") > 100))
    assert bad_scores.count() == 0
    mart = anomalies.monthly_anomalies(features)
    kinds = [F.col(f"{k}_days") for k in anomalies.KINDS]
    broken = mart.where(F.greatest(*kinds) > F.col("anomaly_days"))
    broken = broken.union(mart.where(F.col("anomaly_days") > F.col("total_days")))
    assert broken.count() == 0


def test_results_ignore_row_order_and_partitioning(spark, features):
    shuffled = features.orderBy(F.rand(11)).repartition(13)
    for build in (anomalies.monthly_anomalies, trends.monthly_trend, streaks.rain_streaks,
                  streaks.rain_streaks_exact):
        a, b = build(features), build(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def ranks_within(values: np.ndarray, p: float, got: float, tolerance: float) -> bool:
    s = np.sort(values)
    n = len(s)
    target = p * (n - 1)
    positions = np.nonzero(s == got)[0]
    return positions.size > 0 and np.min(np.abs(positions - target)) <= tolerance * n


def test_approximate_thresholds_within_rank_error(features):
    approx = anomalies.city_thresholds(features, approximate=True).toPandas().set_index("city")
    pdf = features.select("city", *anomalies.TEST_COLUMNS).toPandas()
    for city, rows in pdf.groupby("city"):
        for name, (column, p) in anomalies.THRESHOLDS.items():
            values = rows[column].dropna().to_numpy()
            got = approx.loc[city, name]
            if values.size == 0:
                assert pd.isna(got)
            else:
                assert ranks_within(values, p, got, 0.01), (city, name)


def test_approximate_counts_between_exact_bounds(features):
    approx = anomalies.monthly_anomalies(
        features, anomalies.city_thresholds(features, approximate=True))
    tight = {n: (c, p + 0.01 if p > 0.5 else p - 0.01) for n, (c, p) in anomalies.THRESHOLDS.items()}
    loose = {n: (c, p - 0.01 if p > 0.5 else p + 0.01) for n, (c, p) in anomalies.THRESHOLDS.items()}
    lo = anomalies.monthly_anomalies(features, exact_percentiles(features, ["city"], tight))
    hi = anomalies.monthly_anomalies(features, exact_percentiles(features, ["city"], loose))
    key = ["city", "year", "month"]
    joined = (approx.alias("a").join(lo.alias("l"), key).join(hi.alias("h"), key))
    for k in [f"{k}_days" for k in anomalies.KINDS] + ["anomaly_days"]:
        outside = joined.where((F.col(f"a.{k}") < F.col(f"l.{k}")) | (F.col(f"a.{k}") > F.col(f"h.{k}")))
        assert outside.count() == 0, k


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [anomalies.monthly_anomalies, streaks.rain_streaks,
                                   trends.monthly_trend, comfort.wind_comfort])
def test_marts_run_without_python_or_single_partition_steps(spark, build):
    raw = read_table(spark, data_dir("sf0.01"), "observations")
    plan = plan_text(build(weather_features(raw)))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "SinglePartition", "CartesianProduct"):
        assert forbidden not in plan


def test_feature_filters_reach_the_scan_and_columns_are_pruned(spark):
    raw = read_table(spark, data_dir("sf0.01"), "observations")
    df = trends.monthly_trend(weather_features(raw))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(temp_mean), IsNotNull(precipitation_sum)]" in plan
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("wind_speed_10m_max" not in line for line in scans)


def test_marts_written_as_tables_read_back_unchanged(spark):
    path = data_dir("sf0.01")
    for name in ("monthly_anomalies", "wind_comfort"):
        written = getattr(marts, f"{name}_table")(spark, path)
        lazy = getattr(marts, name)(spark, path)
        assert written.exceptAll(lazy).count() == 0 and lazy.exceptAll(written).count() == 0
