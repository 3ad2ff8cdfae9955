"""Hand-worked cases for the models, built from small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from stratus.operators import anomalies, comfort, features, streaks, trends
from stratus.sources.schemas import RAW_COLUMNS, RAW_SCHEMA


def raw_rows(spark, rows):
    """Raw-table rows from partial dicts; unspecified measures are 1.0."""
    full = []
    for r in rows:
        base = {c: 1.0 for c in RAW_COLUMNS}
        base.update({"latitude": 1.0, "longitude": 2.0, "weather_code": "3", "city": "A"})
        base.update(r)
        full.append(tuple(base[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(full, RAW_SCHEMA)


D = dt.date


def test_comfort_score_and_bands(spark):
    cases = [  # temp_mean, wind, precipitation -> rainy, heavy, score, wind band, comfort band
        (20, 10, 0, 0, 0, 95, "Calm", "Very Comfortable"),
        (25, 12, 0, 0, 0, 94, "Breezy", "Very Comfortable"),
        (15, 40, 0, 0, 0, 80, "Windy", "Very Comfortable"),
        (30, 29, 0.1, 1, 0, 60.5, "Windy", "Comfortable"),
        (5, 60, 0, 0, 0, 40, "Very Windy", "Moderate"),
        (0, 50, 10, 1, 1, 20, "Very Windy", "Uncomfortable"),
        (-10, 75, 9.9, 1, 0, 0, "Storm", "Very Uncomfortable"),
        (20, None, 0, 0, 0, None, "Storm", "Very Uncomfortable"),
    ]
    rows = [{"date": D(2024, 1, i + 1), "temp_mean": float(t),
             "wind_speed_10m_max": None if w is None else float(w), "precipitation_sum": float(p)}
            for i, (t, w, p, *_rest) in enumerate(cases)]
    rows.append({"date": D(2024, 2, 1), "temp_mean": None, "precipitation_sum": 1.0})
    rows.append({"date": D(2024, 2, 2), "temp_mean": 1.0, "precipitation_sum": None})
    out = comfort.wind_comfort(features.weather_features(raw_rows(spark, rows)))
    feats = features.weather_features(raw_rows(spark, rows)).orderBy("date").collect()
    got = {r["date"]: r for r in out.collect()}
    assert len(got) == len(cases)
    for i, (_, _, _, rainy, heavy, score, wind, band) in enumerate(cases):
        r = got[D(2024, 1, i + 1)]
        f = feats[i]
        assert (f["is_rainy_day"], f["is_heavy_rain_day"]) == (rainy, heavy)
        assert r["comfort_score"] == (None if score is None else pytest.approx(score))
        assert (r["wind_strength"], r["comfort_category"]) == (wind, band)
    assert feats[0]["showers_sum"] is None and feats[0]["season"] == "Winter"


def test_streaks_original_and_exact(spark):
    rainy = [1, 1, 0, 0, 1, 1, 1, 0]
    rows = [{"date": D(2024, 3, i + 1), "temp_mean": 10.0, "precipitation_sum": 2.0 * r}
            for i, r in enumerate(rainy)]
    feats = features.weather_features(raw_rows(spark, rows))
    ref = streaks.rain_streaks(feats).orderBy("date").collect()
    assert [r["rainy_streak"] for r in ref] == [1, 2, 1, 1, 2, 3, 4, 1]
    assert [r["dry_streak"] for r in ref] == [1, 1, 2, 3, 1, 1, 1, 2]
    exact = streaks.rain_streaks_exact(feats).orderBy("date").collect()
    assert [r["rainy_streak"] for r in exact] == [1, 2, 0, 0, 1, 2, 3, 0]
    assert [r["dry_streak"] for r in exact] == [0, 0, 1, 2, 0, 0, 0, 1]


def test_streaks_share_values_on_repeated_dates_and_gaps(spark):
    # Two rows on day 2 (one rainy, one dry); day 4 missing.
    rows = [{"date": D(2024, 3, 1), "temp_mean": 1.0, "precipitation_sum": 1.0},
            {"date": D(2024, 3, 2), "temp_mean": 1.0, "precipitation_sum": 1.0},
            {"date": D(2024, 3, 2), "temp_mean": 1.0, "precipitation_sum": 0.0},
            {"date": D(2024, 3, 3), "temp_mean": 1.0, "precipitation_sum": 1.0},
            {"date": D(2024, 3, 5), "temp_mean": 1.0, "precipitation_sum": 1.0}]
    feats = features.weather_features(raw_rows(spark, rows))
    ref = streaks.rain_streaks(feats).orderBy("date", "is_rainy_day").collect()
    # rainy_group is 0, 1, 1, 1, 1: both rows of day 2 count, and share the value
    assert [r["rainy_streak"] for r in ref] == [1, 2, 2, 3, 4]
    exact = {r["date"]: r for r in streaks.rain_streaks_exact(feats).collect()}
    assert exact[D(2024, 3, 3)]["rainy_streak"] == 3
    assert exact[D(2024, 3, 5)]["rainy_streak"] == 1


def test_trend_with_missing_month(spark):
    temps = {D(2023, 11, 1): 10, D(2023, 11, 2): 11, D(2023, 12, 1): 8, D(2024, 1, 1): 5,
             D(2024, 1, 2): 5, D(2024, 1, 3): 6, D(2024, 3, 1): 12}
    rows = [{"date": d, "temp_mean": float(t), "apparent_temp_mean": float(t),
             "precipitation_sum": 0.0} for d, t in temps.items()]
    out = trends.monthly_trend(features.weather_features(raw_rows(spark, rows)))
    got = [(r["year"], r["month"], r["season"], r["avg_temp"], r["ma_3m_temp"])
           for r in out.orderBy("year", "month").collect()]
    assert got == [(2023, 11, "Fall", 10.5, 10.5), (2023, 12, "Winter", 8.0, 9.25),
                   (2024, 1, "Winter", 5.33, 7.94), (2024, 3, "Spring", 12.0, 8.44)]


def test_rounding_halves_away_from_zero(spark):
    # Means 0.125 and -0.125 round to 0.13 and -0.13 (binary floating point would not).
    rows = [{"date": D(2024, 5, 1), "temp_mean": 0.12, "precipitation_sum": 0.0},
            {"date": D(2024, 5, 2), "temp_mean": 0.13, "precipitation_sum": 0.0},
            {"date": D(2024, 6, 1), "temp_mean": -0.12, "precipitation_sum": 0.0},
            {"date": D(2024, 6, 2), "temp_mean": -0.13, "precipitation_sum": 0.0}]
    out = trends.monthly_trend(features.weather_features(raw_rows(spark, rows)))
    got = {r["month"]: r["avg_temp"] for r in out.collect()}
    assert got == {5: 0.13, 6: -0.13}


def anomaly_rows(precip=(0, 0, 0, 0, 5)):
    days = [(D(2024, 1, 1), 10, 0, 5, 1), (D(2024, 1, 2), 20, 1, 5, 2), (D(2024, 1, 3), 30, 2, 5, 3),
            (D(2024, 2, 1), 40, 3, 9, 4), (D(2024, 2, 2), 50, 4, 9, 5)]
    return [{"date": d, "temp_max": float(tx), "temp_min": float(tn), "temp_mean": 10.0,
             "precipitation_sum": float(p), "wind_speed_10m_max": float(w), "uv_index_max": float(u)}
            for (d, tx, tn, w, u), p in zip(days, precip)]


def test_thresholds_and_monthly_anomalies(spark):
    feats = features.weather_features(raw_rows(spark, anomaly_rows()))
    t = anomalies.city_thresholds(feats).collect()[0]
    assert t["p95_temp_max"] == pytest.approx(48)
    assert t["p05_temp_min"] == pytest.approx(0.2)
    assert t["p95_precip"] == pytest.approx(4)
    assert t["p95_wind"] == pytest.approx(9)
    assert t["p95_uv"] == pytest.approx(4.8)
    got = {r["month"]: tuple(r)[4:] for r in anomalies.monthly_anomalies(feats).collect()}
    assert got[1] == (3, 0, 1, 0, 0, 0, 1, 33.3)
    assert got[2] == (2, 1, 0, 1, 2, 1, 2, 100.0)


def test_zero_precipitation_threshold_flags_every_day(spark):
    feats = features.weather_features(raw_rows(spark, anomaly_rows(precip=(0, 0, 0, 0, 0))))
    got = {r["month"]: (r["heavy_rain_days"], r["anomaly_pct"])
           for r in anomalies.monthly_anomalies(feats).collect()}
    assert got == {1: (3, 100.0), 2: (2, 100.0)}


def test_percentile_of_all_null_measure_is_null(spark):
    rows = [{"date": D(2024, 1, i + 1), "temp_mean": 1.0, "precipitation_sum": 0.0,
             "uv_index_max": None} for i in range(3)]
    t = anomalies.city_thresholds(features.weather_features(raw_rows(spark, rows))).collect()
    assert len(t) == 1 and t[0]["p95_uv"] is None


def test_nan_readings_do_not_break_exact_means(spark):
    # A made-up NaN reading: kept by the feature filter, and the month's means become NaN.
    rows = [{"date": D(2024, 7, 1), "temp_mean": float("nan"), "precipitation_sum": 0.0},
            {"date": D(2024, 7, 2), "temp_mean": 10.0, "precipitation_sum": 0.0},
            {"date": D(2024, 8, 1), "temp_mean": 12.0, "precipitation_sum": 0.0}]
    out = {r["month"]: r for r in trends.monthly_trend(
        features.weather_features(raw_rows(spark, rows))).collect()}
    assert out[7]["avg_temp"] != out[7]["avg_temp"]
    assert out[8]["avg_temp"] == 12.0
    assert out[8]["ma_3m_temp"] != out[8]["ma_3m_temp"]
