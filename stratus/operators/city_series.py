"""One averaged daily series per city, from all its stations and spellings.

Names that differ only in letter case or white space are one city, shown
under its most frequent spelling.  Rows are averaged by station first, so
repeated rows change nothing and each station counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.sources.schemas import RAW_DOUBLE_MEASURES


def name_key(city: str = "city") -> Column:
    """What all spellings of a city's name have in common."""
    return F.lower(F.trim(F.regexp_replace(city, r"(?U)\s+", " ")))


def _station_mean(column: str) -> Column:
    """The mean of a measure's distinct values in ``readings``, of which most stations have one a day."""
    values = F.sort_array(F.array_distinct(F.array_compact(F.col("readings")[column])))
    mean = F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / F.nullif(F.size(values), F.lit(0))
    return F.when(F.size("readings") == 1, F.col("readings")[0][column]).otherwise(mean).alias(column)


def city_daily_series(raw: DataFrame) -> DataFrame:
    """One row per city and date: the mean over stations of each measure, and their number.

    A station (a coordinate pair) gives the mean of its distinct readings of
    the date.  A measure no station has is null.  The weather code is one of
    those reported.  Dates without rows are not filled in.
    """
    rows = raw.withColumn("name_key", name_key())
    names = rows.groupBy("name_key", "city").agg(F.count("*").alias("n")).groupBy("name_key").agg(
        F.min(F.struct(-F.col("n"), "city"))["city"].alias("city"))
    stations = rows.groupBy("name_key", "latitude", "longitude", "date").agg(
        F.collect_set(F.struct(*RAW_DOUBLE_MEASURES)).alias("readings"), F.min("weather_code").alias("weather_code")).select(
        "name_key", "date", *map(_station_mean, RAW_DOUBLE_MEASURES), "weather_code")
    days = stations.groupBy("name_key", "date").agg(
        *[F.round(F.avg(c), 9).alias(c) for c in RAW_DOUBLE_MEASURES],
        F.min("weather_code").alias("weather_code"), F.count("*").alias("stations"))
    return days.join(names, "name_key").select("city", "date", *RAW_DOUBLE_MEASURES, "weather_code", "stations")


def _sql() -> str:
    key = r"lower(trim(regexp_replace(city, '\s+', ' ', 'g')))"
    means = ", ".join(f"avg(DISTINCT {c}) AS {c}" for c in RAW_DOUBLE_MEASURES)
    rounded = ", ".join(f"round(avg({c}), 9) AS {c}" for c in RAW_DOUBLE_MEASURES)
    return f"""
WITH o AS (SELECT *, {key} AS k FROM observations),
n AS (SELECT k, city FROM (SELECT k, city, count(*) AS n FROM o GROUP BY k, city)
      QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, city) = 1),
s AS (SELECT k, latitude, longitude, date, {means}, min(weather_code) AS weather_code
      FROM o GROUP BY k, latitude, longitude, date),
d AS (SELECT k, date, {rounded}, min(weather_code) AS weather_code, count(*) AS stations FROM s GROUP BY k, date)
SELECT n.city, date, {", ".join(RAW_DOUBLE_MEASURES)}, weather_code, stations FROM d JOIN n ON d.k = n.k
"""


# The same series in SQL over ``observations``.
CITY_DAILY_SERIES_SQL = _sql()
