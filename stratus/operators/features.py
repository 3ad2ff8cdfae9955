"""Base daily model: cleaned raw rows with calendar, season, rain and comfort columns.

One output row per raw row whose ``temp_mean`` and ``precipitation_sum`` are
both present (NaN counts as present); repeated rows stay and coordinates are
dropped.  The model is a narrow projection of the raw table, so Catalyst
pushes the two null filters into the Parquet scan and prunes every column a
downstream mart does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import columns as C


def weather_features(raw: DataFrame, *carried: str) -> DataFrame:
    """Daily feature rows from a raw weather table, with its columns named in ``carried`` first."""
    showers = (F.col("showers_sum").cast("double") if "showers_sum" in raw.columns
               else F.lit(None).cast("double"))
    rainy = C.is_rainy("precipitation_sum")
    return (
        raw.where(F.col("temp_mean").isNotNull() & F.col("precipitation_sum").isNotNull())
        .select(
            *carried, "city", "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"),
            "temp_max", "temp_mean", "temp_min",
            "apparent_temp_max", "apparent_temp_mean", "apparent_temp_min",
            C.season("date").alias("season"),
            "weather_code", "uv_index_max", "uv_index_clear_sky_max",
            "wind_speed_10m_max", "precipitation_sum", "rain_sum",
            showers.alias("showers_sum"),
            "precipitation_hours", "precipitation_probability_max",
            "precipitation_probability_mean", "precipitation_probability_min",
            rainy.alias("is_rainy_day"),
            C.is_heavy_rain("precipitation_sum").alias("is_heavy_rain_day"),
            C.comfort_score("temp_mean", "wind_speed_10m_max", rainy).alias("comfort_score"),
        )
    )
