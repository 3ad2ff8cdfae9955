"""A hot city holding most rows: results stay exact when joins are split for skew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratus.operators import anomalies, joins, streaks, trends
from stratus.operators.features import weather_features
from stratus.operators.rain_outlook import forecast_days
from stratus.sources.schemas import RAW_COLUMNS, RAW_SCHEMA

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def skewed_raw(spark):
    """Made-up readings: 'Hot' has 40 coordinate pairs, five other cities have one each."""
    ids = spark.range(0, 45 * 400)
    listing = F.col("id") % 45
    day = (F.col("id") / 45).cast("int")
    city = F.when(listing < 40, F.lit("Hot")).otherwise(F.concat(F.lit("C"), listing.cast("string")))
    wave = F.sin(F.col("id") * 0.37)
    cols = {
        "latitude": listing.cast("double"), "longitude": (listing * 2).cast("double"),
        "date": F.date_add(F.lit("2024-01-01").cast("date"), day),
        "temp_max": F.round(20 + 10 * wave, 1), "temp_mean": F.round(15 + 8 * wave, 1),
        "temp_min": F.round(8 + 6 * wave, 1), "apparent_temp_max": F.round(19 + 10 * wave, 1),
        "apparent_temp_mean": F.round(14 + 8 * wave, 1), "apparent_temp_min": F.round(7 + 6 * wave, 1),
        "precipitation_sum": F.when(wave > 0.3, F.round(wave * 12, 1)).otherwise(F.lit(0.0)),
        "rain_sum": F.lit(0.0), "precipitation_hours": F.lit(0.0),
        "precipitation_probability_max": F.lit(50.0), "precipitation_probability_mean": F.lit(30.0),
        "precipitation_probability_min": F.lit(10.0), "weather_code": F.lit("3"),
        "wind_speed_10m_max": F.round(20 + 15 * F.cos(F.col("id") * 0.11), 1),
        "uv_index_max": F.round(5 + 3 * wave, 2), "uv_index_clear_sky_max": F.lit(8.0),
        "city": city,
    }
    return ids.select(*[cols[c].cast(RAW_SCHEMA[c].dataType).alias(c) for c in RAW_COLUMNS])


@pytest.mark.parametrize("build", [anomalies.monthly_anomalies, streaks.rain_streaks,
                                   trends.monthly_trend])
def test_skew_split_joins_give_the_same_rows(spark, build):
    raw = skewed_raw(spark)
    expected = build(weather_features(raw)).collect()
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        actual = build(weather_features(raw)).collect()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert sorted(map(tuple, actual)) == sorted(map(tuple, expected))


def test_streak_counters_sort_the_days_once(spark):
    days = weather_features(skewed_raw(spark)).select("city", "date", "is_rainy_day")
    assert streaks.streak_counters(days)._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_days_are_dealt_to_as_many_tasks_as_they_need(spark, monkeypatch):
    features = weather_features(skewed_raw(spark))
    monkeypatch.setattr(joins, "ROWS_PER_TASK", features.count() // 20)
    exact = streaks.rain_streaks_exact(features)
    assert exact.rdd.getNumPartitions() >= 20
    assert streaks.rain_streaks(features).rdd.getNumPartitions() >= 20
    assert forecast_days(exact, 20).rdd.getNumPartitions() >= 20
