"""Forecast jobs: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import forecast, rain_outlook as outlook
from stratus.operators.joins import tasks_for
from stratus.operators.streaks import rain_streaks_exact
from stratus.plans.marts import features_from
from stratus.session import new_work_dir
from stratus.sources.tables import written


def temp_max_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day temp_max forecast per city from a line over its last 60 days."""
    return forecast.temp_max_forecast(features_from(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the line on each city's last seven days."""
    return forecast.forecast_backtest(features_from(spark, data_dir))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and forecast daily temp_max in one table, flagged by origin."""
    features = features_from(spark, data_dir)
    return forecast.history_with_forecast(features, forecast.temp_max_forecast(features))


def rain_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's chance of rain for the next seven days, and the forecasts of the twelve weeks before."""
    features = features_from(spark, data_dir)
    known = outlook.forecast_days(rain_streaks_exact(features), tasks_for(features))
    return outlook.rain_outlook(written(known, f"{new_work_dir(spark, 'rain_outlook')}/known"))
