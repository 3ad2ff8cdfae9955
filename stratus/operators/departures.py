"""How far each month lies from the same calendar month of the city's other years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.numeric import exact_sum
from stratus.operators.trends import MONTHLY_TREND_SQL, monthly_trend


def _mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    return F.when(F.size(values) > 0, total / F.size(values))


def monthly_departures(features: DataFrame) -> DataFrame:
    """Per city and month: mean temperature and daily rain against the other years' normals.

    A year never enters its own normal; later years do, and each year counts
    once.  Without another year there is no normal.  The rain ratio is null
    where the normal is zero.
    """
    rain = features.groupBy("city", "year", "month").agg(
        (exact_sum("precipitation_sum") / F.count("precipitation_sum")).alias("rain_per_day"))
    months = monthly_trend(features).select("city", "year", "month", "avg_temp").join(rain, ["city", "year", "month"])
    # One row per year: the list stays as short as the record is long.
    years = F.sort_array(F.collect_list(F.struct("year", "avg_temp", "rain_per_day")).over(Window.partitionBy("city", "month")))
    months = months.withColumn("others", F.filter(years, lambda y: y["year"] != F.col("year")))
    months = months.withColumns({
        "other_years": F.size("others").cast("long"),
        "normal_temp": _mean(F.filter(F.col("others.avg_temp"), lambda x: x.isNotNull())),
        "normal_rain_per_day": _mean(F.filter(F.col("others.rain_per_day"), lambda x: x.isNotNull())),
    })
    return months.select(
        "city", "year", "month", "avg_temp", "rain_per_day", "other_years", "normal_temp", "normal_rain_per_day",
        F.round(F.col("avg_temp") - F.col("normal_temp"), 6).alias("temp_departure"),
        F.when(F.col("normal_rain_per_day") != 0, F.col("rain_per_day") / F.col("normal_rain_per_day")).alias("rain_ratio"))


# Departures in SQL over ``weather_features``: each month is joined to the other years' months.
MONTHLY_DEPARTURES_SQL = f"""
WITH t AS ({MONTHLY_TREND_SQL}),
r AS (SELECT city, year, month, avg(precipitation_sum) AS rain_per_day FROM weather_features GROUP BY city, year, month),
m AS (SELECT t.city, t.year, t.month, avg_temp, rain_per_day
      FROM t JOIN r ON t.city = r.city AND t.year = r.year AND t.month = r.month),
n AS (SELECT a.city, a.year, a.month, count(*) AS other_years, avg(b.avg_temp) AS normal_temp, avg(b.rain_per_day) AS normal_rain
      FROM m a JOIN m b ON a.city = b.city AND a.month = b.month AND a.year <> b.year GROUP BY a.city, a.year, a.month)
SELECT m.city, m.year, m.month, avg_temp, rain_per_day, coalesce(other_years, 0) AS other_years, normal_temp,
       normal_rain AS normal_rain_per_day, round(avg_temp - normal_temp, 6) AS temp_departure,
       CASE WHEN normal_rain <> 0 THEN rain_per_day / normal_rain END AS rain_ratio
FROM m LEFT JOIN n ON m.city = n.city AND m.year = n.year AND m.month = n.month
"""
