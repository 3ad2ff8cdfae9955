"""SQL forms of the jobs, for checking them against another engine.

Each query reads the input tables (``observations`` and so on) and the models
(``weather_features``, ``monthly_anomalies``, ``rain_streaks``,
``monthly_trend``, ``wind_comfort``) by name.  The SQL is written for DuckDB.
"""

from __future__ import annotations

from stratus.operators import (anomalies, city_series, departures, events, fetch_plan, forecast, quality, reported, reports,
                               streaks, trends, warming)

# Job name -> SQL.
QUERIES = {
    "city_thresholds": anomalies.CITY_THRESHOLDS_SQL,
    "daily_anomaly_flags": anomalies.DAILY_ANOMALY_FLAGS_SQL,
    "monthly_anomalies": anomalies.MONTHLY_ANOMALIES_SQL,
    "rain_streaks_exact": streaks.RAIN_STREAKS_EXACT_SQL,
    "monthly_trend": trends.MONTHLY_TREND_SQL,
    "annual_temperature_trend": reports.ANNUAL_TEMPERATURE_TREND_SQL,
    "seasonal_comfort": reports.SEASONAL_COMFORT_SQL,
    "most_comfortable_band": reports.MOST_COMFORTABLE_BAND_SQL,
    "annual_streaks": reports.ANNUAL_STREAKS_SQL,
    "dry_streak_by_season": reports.DRY_STREAK_BY_SEASON_SQL,
    "anomalies_by_season": reports.ANOMALIES_BY_SEASON_SQL,
    "top_anomaly_kind": reports.TOP_ANOMALY_KIND_SQL,
    "most_anomalous_season": reports.MOST_ANOMALOUS_SEASON_SQL,
    "mean_anomaly_days_by_city": reports.MEAN_ANOMALY_DAYS_BY_CITY_SQL,
    "rainfall_by_city": reports.RAINFALL_BY_CITY_SQL,
    "wettest_city": reports.WETTEST_CITY_SQL,
    "apparent_gap_by_city": reports.APPARENT_GAP_BY_CITY_SQL,
    "check_suite": quality.CHECK_SUITE_SQL,
    "raw_key_check": quality.RAW_KEY_CHECK_SQL,
    "coordinate_conflicts": quality.COORDINATE_CONFLICTS_SQL,
    "series_gaps": quality.SERIES_GAPS_SQL,
    "city_name_variants": quality.CITY_NAME_VARIANTS_SQL,
    "temp_max_forecast": forecast.TEMP_MAX_FORECAST_SQL,
    "forecast_backtest": forecast.FORECAST_BACKTEST_SQL,
    "history_with_forecast": forecast.HISTORY_WITH_FORECAST_SQL,
    "city_season_summary": reports.CITY_SEASON_SUMMARY_SQL,
    "annual_trend_filtered": reports.ANNUAL_TREND_FILTERED_SQL,
    "extreme_weather_events": events.EXTREME_WEATHER_EVENTS_SQL,
    "monthly_departures": departures.MONTHLY_DEPARTURES_SQL,
    "city_daily_series": city_series.CITY_DAILY_SERIES_SQL,
    "trend_as_reported": reported.TREND_AS_REPORTED_SQL,
    "warming_trend": warming.WARMING_TREND_SQL,
    "fetch_plan": fetch_plan.FETCH_PLAN_SQL,
    "rainfall_share_filtered": reports.RAINFALL_SHARE_FILTERED_SQL,
}
