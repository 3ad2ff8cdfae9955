"""Daily wind and comfort mart: wind strength band and comfort category per row.

A pure projection of the feature rows (no shuffle).  A NULL wind reading
falls through to ``Storm`` and a NULL score to ``Very Uncomfortable``, as the
band definitions are written; the NULL itself is reported by the checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratus.functions import columns as C

WIND_COMFORT_COLUMNS = ["city", "date", "year", "month", "season", "wind_speed_10m_max",
                        "comfort_score", "wind_strength", "comfort_category"]


def wind_comfort(features: DataFrame) -> DataFrame:
    return features.select(
        "city", "date", "year", "month", "season", "wind_speed_10m_max", "comfort_score",
        C.wind_strength("wind_speed_10m_max").alias("wind_strength"),
        C.comfort_category("comfort_score").alias("comfort_category"),
    )
