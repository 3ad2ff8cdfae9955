"""Data-quality jobs: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import quality
from stratus.plans import marts
from stratus.sources.tables import read_table


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 57 declared checks over the five models built from the raw table.

    Marts that aggregate are written first, side by side, as the checks read
    each of them twice.  The others are mere projections of the raw table.
    """
    builders = {"monthly_anomalies": marts.monthly_anomalies_table, "rain_streaks": marts.rain_streaks_table,
                "monthly_trend": marts.monthly_trend_table}
    with ThreadPoolExecutor(len(builders)) as pool:
        written = dict(zip(builders, pool.map(lambda build: build(spark, data_dir), builders.values()), strict=True))
    return quality.check_suite({"weather_features": marts.features_from(spark, data_dir), **written,
                                "wind_comfort": marts.wind_comfort(spark, data_dir)})


def raw_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_key_check(read_table(spark, data_dir, "observations"))


def coordinate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.coordinate_conflicts(read_table(spark, data_dir, "observations"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.series_gaps(read_table(spark, data_dir, "observations"))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names in the raw table that differ only in case or white space."""
    return quality.city_name_variants(read_table(spark, data_dir, "observations"))
