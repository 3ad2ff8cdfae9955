"""Dashboard and findings jobs: ``job(spark, data_dir) -> DataFrame``.

Each builds its mart from the raw table and aggregates it.  The dashboard's
default filter selections are parameters with the values the charts use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import anomalies, comfort, departures, reported, reports, streaks, trends, warming
from stratus.plans import marts
from stratus.plans.marts import features_from
from stratus.sources.tables import read_table

# Default dashboard filter selections.
TREND_FILTER_CITIES = ["Velmora Bay"]
TREND_FILTER_SEASONS = ["Winter", "Summer"]
RAINFALL_FILTER_SEASONS = ["Winter"]
# The moment whose reported figures are compared with today's.
REPORTED_AT = dt.datetime(2026, 2, 27, 12)


def _trend(spark, data_dir):
    return trends.monthly_trend(features_from(spark, data_dir))


def _streaks(spark, data_dir):
    return streaks.rain_streaks(features_from(spark, data_dir))


def _anomalies(spark, data_dir):
    return anomalies.monthly_anomalies(features_from(spark, data_dir))


def _comfort(spark, data_dir):
    return comfort.wind_comfort(features_from(spark, data_dir))


def annual_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and year: mean of the three-month moving averages."""
    return reports.annual_temperature_trend(_trend(spark, data_dir))


def annual_trend_filtered(spark: SparkSession, data_dir: str,
                          cities=TREND_FILTER_CITIES, seasons=TREND_FILTER_SEASONS) -> DataFrame:
    """The annual trend over trend rows of the chosen cities and seasons."""
    return reports.annual_trend_filtered(_trend(spark, data_dir), cities, seasons)


def apparent_gap_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: mean apparent-minus-actual monthly temperature, cooler months."""
    return reports.apparent_gap_by_city(_trend(spark, data_dir))


def seasonal_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean comfort score per season and wind strength band."""
    return reports.seasonal_comfort(_comfort(spark, data_dir))


def most_comfortable_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season and wind band with the highest mean comfort score."""
    return reports.most_comfortable_band(reports.seasonal_comfort(_comfort(spark, data_dir)))


def annual_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest wet and dry streak counters per city and year."""
    return reports.annual_streaks(_streaks(spark, data_dir))


def dry_streak_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and longest dry streak counter per season."""
    return reports.dry_streak_by_season(_streaks(spark, data_dir))


def rainfall_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rainfall per city and its share of all rainfall."""
    return reports.rainfall_by_city(_streaks(spark, data_dir))


def rainfall_share_filtered(spark: SparkSession, data_dir: str,
                            seasons=RAINFALL_FILTER_SEASONS) -> DataFrame:
    """Rainfall totals and shares within the chosen seasons."""
    return reports.rainfall_by_city(_streaks(spark, data_dir), seasons=seasons)


def wettest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city with the most total rainfall."""
    return reports.wettest_city(_streaks(spark, data_dir))


def anomalies_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly days of each kind per season."""
    return reports.anomalies_by_season(_anomalies(spark, data_dir))


def top_anomaly_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent kind of extreme weather."""
    return reports.top_anomaly_kind(_anomalies(spark, data_dir))


def most_anomalous_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season with the most anomaly days."""
    return reports.most_anomalous_season(_anomalies(spark, data_dir))


def mean_anomaly_days_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean anomaly days per month for each city."""
    return reports.mean_anomaly_days_by_city(_anomalies(spark, data_dir))


def city_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard per city and season: days, temperature, rain, comfort, anomalies."""
    features = features_from(spark, data_dir)
    flagged = anomalies.flag_days(features, anomalies.city_thresholds(features))
    return reports.city_season_summary(flagged)


def filtered_dashboard(spark: SparkSession, data_dir: str, cities=TREND_FILTER_CITIES,
                       seasons=TREND_FILTER_SEASONS) -> DataFrame:
    """All six charts for the chosen cities and seasons; each mart is built and written once."""
    built = [build(spark, data_dir) for build in (
        marts.monthly_trend_table, marts.rain_streaks_table, marts.monthly_anomalies_table, marts.wind_comfort_table)]
    return reports.filtered_dashboard(*built, cities, seasons)


def monthly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's temperature and rain against the same month of the city's other years."""
    return departures.monthly_departures(features_from(spark, data_dir))


def trend_as_reported(spark: SparkSession, data_dir: str, moment: dt.datetime = REPORTED_AT) -> DataFrame:
    """The trend as the kept history reported it at ``moment``, beside the current mart."""
    return reported.trend_as_reported(_trend(spark, data_dir), read_table(spark, data_dir, "trend_history"), moment)


def warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's temperature change per year without the season, and whether it is more than chance."""
    return warming.warming_trend(_trend(spark, data_dir))
