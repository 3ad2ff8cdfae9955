"""Hand-worked cases for events, departures, merged city series and reported trends, from rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from stratus.operators.city_series import city_daily_series
from stratus.operators.departures import monthly_departures
from stratus.operators.events import extreme_weather_events
from stratus.operators.features import weather_features
from stratus.operators.forecast import fit_lines, temp_max_forecast
from stratus.operators.reported import trend_as_reported
from stratus.operators.reports import filtered_dashboard
from stratus.operators.warming import warming_trend
from tests.test_golden import raw_rows
from tests.test_skew import skewed_raw

D, T = dt.date, dt.datetime


def test_events_are_unbroken_runs_of_one_kind(spark):
    hot = {1: 40.0, 2: 42.0, 3: 41.0, 5: 40.0, 31: 45.0, 32: 44.0}  # by day from 1 January; day 4 has no row
    rows = [{"date": D(2024, 1, 1) + dt.timedelta(d - 1), "temp_max": hot.get(d, 10.0), "temp_min": -9.0 if d in (2, 3) else 5.0,
             "wind_speed_10m_max": None} for d in range(1, 41) if d != 4]
    # A second row of a hot day fails the test and a third is hotter; another city never meets these limits.
    rows += [{"date": D(2024, 1, 2), "temp_max": 1.0, "wind_speed_10m_max": None},
             {"date": D(2024, 1, 2), "temp_max": 43.0, "wind_speed_10m_max": None}, {"date": D(2024, 1, 2), "temp_max": 99.0, "city": "B"}]
    features = weather_features(raw_rows(spark, rows))
    limits = [("A", 40.0, -5.0, 2.0, 50.0, 1.5), ("B", 100.0, -5.0, None, 1.0, 1.5)]
    thresholds = spark.createDataFrame(limits, "city string, p95_temp_max double, p05_temp_min double, p95_precip double, "
                                               "p95_wind double, p95_uv double")
    got = sorted(tuple(r) for r in extreme_weather_events(features, thresholds).select(
        "city", "kind", "start_date", "end_date", "days", "peak").collect())
    assert got == [
        ("A", "cold_snap", D(2024, 1, 2), D(2024, 1, 3), 2, -9.0),
        ("A", "heat_wave", D(2024, 1, 1), D(2024, 1, 3), 3, 43.0),
        ("A", "heat_wave", D(2024, 1, 5), D(2024, 1, 5), 1, 40.0),
        ("A", "heat_wave", D(2024, 1, 31), D(2024, 2, 1), 2, 45.0),
        ("B", "high_wind", D(2024, 1, 2), D(2024, 1, 2), 1, 1.0)]
    assert extreme_weather_events(features.limit(0)).count() == 0


def test_departures_leave_out_the_own_year(spark):
    readings = [(2021, 1, 1.0, 0.0), (2022, 1, 2.0, 4.0), (2022, 1, 4.0, 0.0), (2024, 1, 9.0, 1.0), (2024, 2, 5.0, 0.0),
                (2023, 2, 6.0, 0.0)]
    rows = [{"date": D(y, m, 1), "temp_mean": t, "precipitation_sum": p} for y, m, t, p in readings]
    got = {(r.year, r.month): tuple(r)[3:] for r in monthly_departures(weather_features(raw_rows(spark, rows))).collect()}
    assert got == {
        (2021, 1): (1.0, 0.0, 2, 6.0, 1.5, -5.0, 0.0),
        (2022, 1): (3.0, 2.0, 2, 5.0, 0.5, -2.0, 4.0),
        (2024, 1): (9.0, 1.0, 2, 2.0, 1.0, 7.0, 1.0),
        (2024, 2): (5.0, 0.0, 1, 6.0, 0.0, -1.0, None),
        (2023, 2): (6.0, 0.0, 1, 5.0, 0.0, 1.0, None)}
    alone = monthly_departures(weather_features(raw_rows(spark, rows[:1]))).first()
    assert tuple(alone)[5:] == (0, None, None, None, None)


def test_warming_compares_the_same_month_of_other_years(spark):
    rows = [("A", 2020 + y, m, 10.0 * m + y / 2) for y in range(4) for m in (1, 7)]
    rows += [("B", 2020, 1, 5.0), ("B", 2022, 1, 4.0), ("B", 2023, 1, 4.0), ("B", 2021, 1, float("nan")), ("C", 2020, 1, 1.0), ("C", 2021, 2, 9.0)]
    got = {r.city: tuple(r)[1:] for r in warming_trend(
        spark.createDataFrame(rows, "city string, year int, month int, avg_temp double")).collect()}
    # A: 12 rising pairs, variance 2 * 4 * 3 * 13 / 18.  B: two of three pairs fall, variance (3 * 2 * 11 - 2 * 1 * 9) / 18.
    assert got == {"A": (12, 0.5, 12, pytest.approx(11 / (312 / 18) ** 0.5), "warming"),
                   "B": (3, -0.333333, -2, pytest.approx(-1 / (48 / 18) ** 0.5), "none")}


def test_forecast_line_counts_every_reading(spark):
    readings = [("A", 1, 1.0), ("A", 2, 2.0), ("A", 2, 4.0), ("A", 3, None), ("B", 1, 5.0), ("B", 1, 7.0), (None, 1, 1.0), (None, 2, 2.0)]
    features = spark.createDataFrame([(city, D(2024, 1, day), t) for city, day, t in readings], "city string, date date, temp_max double")
    # Readings lie at (-2, 1), (-1, 2) and (-1, 4) from 3 January; B's share a date.
    assert [tuple(r) for r in fit_lines(features).collect()] == [("A", D(2024, 1, 3), 5.0, 2.0)]
    assert [(r.horizon, r.temp_max_forecast) for r in temp_max_forecast(features, horizon_days=2).orderBy("horizon").collect()] == [(1, 7.0), (2, 9.0)]
    assert fit_lines(features, history_days=2).count() == 0 and fit_lines(features, holdout_days=1).first().a == 3.0


def test_city_series_counts_each_station_once(spark):
    day = {"date": D(2024, 5, 1), "city": "Old Town"}
    rows = [day | {"temp_max": 10.0}, day | {"temp_max": 10.0}, day | {"temp_max": 13.0},  # one station: 11.5
            day | {"latitude": 9.0, "temp_max": 20.5, "city": " old\tTOWN ", "weather_code": None},
            day | {"latitude": 8.0, "temp_max": None, "city": "Old  Town", "weather_code": "95"},
            day | {"date": D(2024, 5, 3), "temp_max": None, "weather_code": None}, day | {"city": "Öld Town", "temp_max": 1.0}]
    raw = raw_rows(spark, rows)
    got = {(r.city, r.date.day): (r.temp_max, r.temp_min, r.stations) for r in city_daily_series(raw).collect()}
    assert got == {("Old Town", 1): (16.0, 1.0, 3), ("Old Town", 3): (None, 1.0, 1), ("Öld Town", 1): (1.0, 1.0, 1)}
    twice = city_daily_series(raw.union(raw)).drop("weather_code")
    assert twice.exceptAll(city_daily_series(raw).drop("weather_code")).count() == 0
    codes = {(r.city, r.date.day): r.weather_code for r in city_daily_series(raw).collect()}
    assert codes[("Old Town", 1)] in ("3", "95") and codes[("Old Town", 3)] is None


def test_reported_trend_reads_the_history_of_a_moment(spark):
    history = [  # month, avg_temp, ma_3m_temp, valid_from, valid_to, version_id
        (1, 5.0, 5.0, T(2026, 1, 1), None, "a"), (2, 6.0, 5.5, T(2026, 1, 1), T(2026, 1, 10), "b"),
        (2, 7.0, 6.0, T(2026, 1, 10), None, "c"), (3, 8.0, 6.5, T(2026, 1, 11), None, "d"),
        (4, 9.0, 7.0, T(2026, 1, 2), T(2026, 1, 9), "e"), (5, 1.0, 1.0, T(2026, 1, 2), None, "f"),
        (5, 2.0, 1.0, T(2026, 1, 2), None, "g"), (6, 3.0, None, T(2026, 1, 2), None, "h")]
    history = spark.createDataFrame([("A", 2025, *r) for r in history],
                                    "city string, year int, month int, avg_temp double, ma_3m_temp double, "
                                    "valid_from timestamp_ntz, valid_to timestamp_ntz, version_id string")
    trend = [("A", 2025, 1, 5.0, 5.0), ("A", 2025, 2, 7.25, 6.0), ("A", 2025, 3, 8.0, 6.5), ("A", 2025, 6, 3.0, None)]
    trend = spark.createDataFrame(trend, "city string, year int, month int, avg_temp double, ma_3m_temp double")
    got = {r.month: (r.reported_avg_temp, r.current_avg_temp, r.change, r.status)
           for r in trend_as_reported(trend, history, T(2026, 1, 10)).collect()}
    assert got == {1: (5.0, 5.0, 0.0, "same"), 2: (7.0, 7.25, 0.25, "revised"), 3: (None, 8.0, None, "added"),
                   5: (2.0, None, None, "dropped"), 6: (3.0, 3.0, 0.0, "same")}


@pytest.fixture(scope="module")
def marts(spark):
    trend = [("A", 2024, "Winter", 2.0), ("A", 2024, "Summer", 20.0), ("A", 2024, "Spring", 9.0), ("B", 2024, "Winter", 4.0)]
    streaks = [("A", 2024, "Winter", 1, 5, 0, 4.0), ("A", 2024, "Summer", 0, 0, 7, 0.0), ("A", 2024, "Spring", 1, 9, 0, 8.0),
               ("B", 2024, "Winter", 1, 2, 0, 12.0)]
    anomalies = [("A", "Winter", 1, 2), ("A", "Fall", 3, 4), ("B", "Winter", 5, 6)]
    comfort = [("A", "Winter", "Calm", 50.0), ("A", "Fall", "Calm", None), ("B", "Winter", "Calm", 90.0)]
    kinds = ["heat_wave", "cold_snap", "heavy_rain", "high_wind", "extreme_uv"]
    return [
        spark.createDataFrame([(*r, r[3]) for r in trend], "city string, year int, season string, ma_3m_temp double, ma_3m_apparent_temp double"),
        spark.createDataFrame(streaks, "city string, year int, season string, is_rainy_day int, rainy_streak long, dry_streak long, "
                                       "precipitation_sum double"),
        spark.createDataFrame([(c, s, *[n] * 5, d) for c, s, n, d in anomalies],
                              "city string, season string, " + "".join(f"{k}_days long, " for k in kinds) + "anomaly_days long"),
        spark.createDataFrame(comfort, "city string, season string, wind_strength string, comfort_score double")]


def test_each_chart_obeys_its_own_filters(marts):
    rows = filtered_dashboard(*marts, ["A"], ["Winter", "Summer"]).collect()
    got = {(r.chart, r.city, r.year, r.season, r.category, r.measure): r.value for r in rows}
    assert len(got) == len(rows)
    assert {k: v for k, v in got.items() if k[0] in ("annual_temperature_trend", "annual_streaks")} == {
        ("annual_temperature_trend", "A", 2024, None, None, "avg_ma_temp"): 11.0,
        ("annual_temperature_trend", "A", 2024, None, None, "avg_ma_apparent_temp"): 11.0,
        ("annual_temperature_trend", "A", 2024, None, None, "months"): 2.0,
        ("annual_streaks", "A", 2024, None, None, "max_rainy_streak"): 5.0,
        ("annual_streaks", "A", 2024, None, None, "max_dry_streak"): 7.0}
    assert {k[3:]: v for k, v in got.items() if k[0] == "seasonal_comfort"} == {
        ("Winter", "Calm", "avg_comfort_score"): 50.0, ("Winter", "Calm", "days"): 1.0,
        ("Fall", "Calm", "avg_comfort_score"): None, ("Fall", "Calm", "days"): 1.0}
    assert {k[3:]: v for k, v in got.items() if k[0] == "anomalies_by_season" and k[4] == "high_wind"} == {
        ("Winter", "high_wind", "days"): 1.0, ("Fall", "high_wind", "days"): 3.0}
    assert {(k[1], k[5]): v for k, v in got.items() if k[0] == "rainfall_by_city"} == {
        ("A", "total_precipitation"): 4.0, ("A", "share"): 0.25, ("B", "total_precipitation"): 12.0, ("B", "share"): 0.75}
    assert {(k[1], k[5]): v for k, v in got.items() if k[0] == "mean_anomaly_days_by_city"} == {
        ("A", "mean_anomaly_days"): 2.0, ("A", "months"): 1.0, ("B", "mean_anomaly_days"): 6.0, ("B", "months"): 1.0}


def test_naming_every_city_and_season_filters_nothing(marts):
    everything = filtered_dashboard(*marts, None, None)
    named = filtered_dashboard(*marts, ["A", "B"], ["Winter", "Spring", "Summer", "Fall"])
    assert everything.exceptAll(named).count() == 0 and everything.count() == named.count()


def test_daily_series_gathers_readings_once(spark):
    series = city_daily_series(skewed_raw(spark))
    assert series._jdf.queryExecution().executedPlan().toString().count(" collect_set(") <= 1
