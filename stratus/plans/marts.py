"""Runnable model jobs: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the input tables (``observations.parquet``
and friends).  Every job reads whole tables and returns a lazy DataFrame; the
caller decides whether to show, count or write it.  The feature model is
never materialized: each mart re-reads only the raw columns it needs, which
costs less than writing and re-reading all 26 feature columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import anomalies, city_series, comfort, events, monthly, streaks, trends
from stratus.operators.features import weather_features as _features
from stratus.operators.joins import tasks_for
from stratus.session import new_work_dir
from stratus.sources.tables import read_table, written

# Row order inside written mart files (a sort within partitions, no global sort).
WRITE_ORDER = {
    "monthly_anomalies": ["city", "year", "month"],
    "rain_streaks": ["city", "date"],
    "monthly_trend": ["city", "year", "month"],
    "wind_comfort": ["city", "date"],
}


def features_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature model over the raw table in ``data_dir``."""
    return _features(read_table(spark, data_dir, "observations"))


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base daily model over the raw table."""
    return features_from(spark, data_dir)


def city_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-city 95th/5th percentile thresholds over the whole history."""
    return anomalies.city_thresholds(features_from(spark, data_dir))


def city_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based thresholds with rank error at most n/1000 (limit n/100)."""
    return anomalies.city_thresholds(features_from(spark, data_dir), approximate=True)


def daily_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five extreme-weather tests per feature row against its city's thresholds."""
    features = features_from(spark, data_dir)
    return anomalies.daily_anomaly_flags(features, written_thresholds(spark, features))


def written_thresholds(spark: SparkSession, features: DataFrame) -> DataFrame:
    """City thresholds, written and read back.

    As a table they have a known size: unless there are very many cities,
    Spark sends them to the days instead of shuffling the days.
    """
    path = f"{new_work_dir(spark, 'thresholds')}/city_thresholds"
    anomalies.city_thresholds(features).write.parquet(path)
    return spark.read.parquet(path)


def extreme_weather_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of extreme weather per city and kind, with their length and peak."""
    features = features_from(spark, data_dir)
    return events.extreme_weather_events(features, written_thresholds(spark, features))


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly anomaly mart: days per test, days with any anomaly, exact share."""
    features = features_from(spark, data_dir)
    return anomalies.monthly_anomalies(features, written_thresholds(spark, features))


def monthly_anomalies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly anomaly mart against sketch-based thresholds."""
    features = features_from(spark, data_dir)
    return anomalies.monthly_anomalies(
        features, anomalies.city_thresholds(features, approximate=True))


def rain_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily precipitation mart with the original (off-by-one) streak counters."""
    return streaks.rain_streaks(features_from(spark, data_dir))


def rain_streaks_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run length of consecutive wet or dry calendar days per city and date."""
    return streaks.rain_streaks_exact(features_from(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means and trailing three-row moving averages, exactly rounded."""
    return trends.monthly_trend(features_from(spark, data_dir))


def city_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One averaged daily series per city, from all its stations and spellings."""
    return city_series.city_daily_series(read_table(spark, data_dir, "observations"))


def wind_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind strength band and comfort category per feature row."""
    return comfort.wind_comfort(features_from(spark, data_dir))


def heavy_rain_days_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and month: days, rainy days, heavy-rain days, total rain."""
    return monthly.heavy_rain_days_monthly(features_from(spark, data_dir))


def in_write_order(mart: DataFrame, name: str) -> DataFrame:
    """``mart`` sorted within its tasks as its readers want it.

    The comfort mart isn't shuffled when built, so its tasks would sort as many
    rows as they read.  It is dealt to more tasks first if it is large.
    """
    if name == "wind_comfort":
        mart = mart.repartition(tasks_for(mart), *WRITE_ORDER[name])
    return mart.sortWithinPartitions(*WRITE_ORDER[name])


def write_mart(mart: DataFrame, name: str, folder: str) -> DataFrame:
    """Write ``mart`` to a new folder in the order its readers want; return it read back."""
    return written(in_write_order(mart, name), folder)


def _as_table(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    mart = build(features_from(spark, data_dir))
    return write_mart(mart, name, f"{new_work_dir(spark, name)}/{name}")


def monthly_anomalies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly anomaly mart written as a table under the shared folder."""
    return write_mart(monthly_anomalies(spark, data_dir), "monthly_anomalies",
                      f"{new_work_dir(spark, 'monthly_anomalies')}/monthly_anomalies")


def rain_streaks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The precipitation streak mart written as a table under the shared folder."""
    return _as_table(spark, data_dir, "rain_streaks", streaks.rain_streaks)


def monthly_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trend mart written as a table under the shared folder."""
    return _as_table(spark, data_dir, "monthly_trend", trends.monthly_trend)


def wind_comfort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wind comfort mart written as a table under the shared folder."""
    return _as_table(spark, data_dir, "wind_comfort", comfort.wind_comfort)
