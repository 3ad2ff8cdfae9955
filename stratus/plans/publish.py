"""Publish the marts as named tables for SQL users and dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.plans import marts
from stratus.session import new_work_dir
from stratus.sources.tables import point_table

# Published table -> the job that builds its mart, and the order of its rows.
PUBLISHED = {
    "anomaly_detection": (marts.monthly_anomalies, "monthly_anomalies"),
    "precipitation_analysis": (marts.rain_streaks, "rain_streaks"),
    "trend_seasonality_analysis": (marts.monthly_trend, "monthly_trend"),
    "wind_comfort_analysis": (marts.wind_comfort, "wind_comfort"),
}


def publish(spark: SparkSession, data_dir: str, namespace: str = "analytics") -> list[str]:
    """Build all marts, then show them under their names; returns the names.

    No name changes before every mart is written, and each then changes in one
    step.  If a build fails, readers keep the old tables.
    """
    folder = new_work_dir(spark, "published")
    for table, (build, order) in PUBLISHED.items():
        marts.in_write_order(build(spark, data_dir), order).write.parquet(f"{folder}/{table}")
    for table in PUBLISHED:
        point_table(spark, f"{namespace}.{table}", f"{folder}/{table}")
    return [f"{namespace}.{table}" for table in PUBLISHED]


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts; one row per table with what it holds, as read under its name."""
    held = [spark.table(name).agg(
        F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.count_distinct("city").alias("cities"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year")) for name in publish(spark, data_dir)]
    return reduce(DataFrame.unionByName, held)
