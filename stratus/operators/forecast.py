"""Straight-line temperature forecast per city, its backtest, and the combined table.

For each city with latest date L, a least-squares line temp_max = a + b*x is
fitted over the rows with a temp_max in [L-59, L], x being days from L (0 or
negative), each row one point.  The forecast for day L+h is a + b*h.  Cities
with fewer than two distinct dates in the window have no line.

Rows are first summed up by city and day, which is all that the fit needs.  So
the raw table is read once, and only one row for each of a city's days is
shuffled by city, however many stations it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_DAYS = 60
HORIZON_DAYS = 7


def fit_lines(features: DataFrame, history_days: int = HISTORY_DAYS,
              holdout_days: int = 0) -> DataFrame:
    """(city, origin, a, b) per city; origin = latest date minus ``holdout_days``."""
    days = (features.where(F.col("city").isNotNull()).groupBy("city", "date")
            .agg(F.count("temp_max").alias("n"), F.sum("temp_max").alias("y")))
    latest = F.max("date").over(Window.partitionBy("city"))
    x = F.datediff("date", "origin").cast("long")
    points = (days.withColumn("origin", F.date_sub(latest, holdout_days)).withColumn("x", x)
              .where((F.col("n") > 0) & F.col("x").between(1 - history_days, 0)))
    n, sum_x, sum_y = F.sum("n"), F.sum(F.col("n") * F.col("x")), F.sum("y")
    spread = n * F.sum(F.col("n") * F.col("x") * F.col("x")) - sum_x * sum_x  # 0 if all points share a date
    slope = (n * F.sum(F.col("x") * F.col("y")) - sum_x * sum_y) / F.nullif(spread, F.lit(0))
    return (points.groupBy("city", "origin").agg(slope.alias("b"), n.alias("n"), sum_x.alias("x"), sum_y.alias("y"))
            .where(F.col("b").isNotNull())
            .select("city", "origin", ((F.col("y") - F.col("b") * F.col("x")) / F.col("n")).alias("a"), "b"))


def temp_max_forecast(features: DataFrame, history_days: int = HISTORY_DAYS,
                      horizon_days: int = HORIZON_DAYS) -> DataFrame:
    lines = fit_lines(features, history_days)
    return lines.select(
        "city", "origin", "a", "b",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("horizon"),
    ).select("city", F.col("horizon").cast("int").alias("horizon"),
             F.date_add("origin", F.col("horizon")).alias("date"),
             (F.col("a") + F.col("b") * F.col("horizon")).alias("temp_max_forecast"))


def forecast_backtest(features: DataFrame, history_days: int = HISTORY_DAYS,
                      horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Fit as of each city's latest date minus the horizon; score the held-out days."""
    lines = fit_lines(features, history_days, holdout_days=horizon_days)
    actual = (features.where(F.col("temp_max").isNotNull())
              .groupBy("city", "date").agg(F.avg("temp_max").alias("actual")))
    scored = (lines.join(actual, "city")
              .withColumn("h", F.datediff("date", "origin"))
              .where(F.col("h").between(1, horizon_days))
              .withColumn("error", F.abs(F.col("a") + F.col("b") * F.col("h") - F.col("actual"))))
    return scored.groupBy("city").agg(F.count(F.lit(1)).alias("days_scored"),
                                      F.avg("error").alias("mae"))


def history_with_forecast(features: DataFrame, forecast: DataFrame) -> DataFrame:
    observed = features.select("city", "date", "temp_max", F.lit(False).alias("is_forecast"))
    predicted = forecast.select("city", "date", F.col("temp_max_forecast").alias("temp_max"),
                                F.lit(True).alias("is_forecast"))
    return observed.unionByName(predicted)


# Forecast in SQL over ``weather_features``.
TEMP_MAX_FORECAST_SQL = """
WITH l AS (SELECT city, max(date) AS origin FROM weather_features GROUP BY city),
p AS (SELECT f.city, l.origin, CAST(f.date - l.origin AS DOUBLE) AS x, f.temp_max AS y
      FROM weather_features f JOIN l ON f.city = l.city
      WHERE f.temp_max IS NOT NULL AND f.date BETWEEN l.origin - 59 AND l.origin),
fit AS (SELECT city, origin, regr_intercept(y, x) AS a, regr_slope(y, x) AS b FROM p
        GROUP BY city, origin HAVING min(x) < max(x))
SELECT city, CAST(h AS INTEGER) AS horizon, CAST(origin + CAST(h AS INTEGER) AS DATE) AS date,
       a + b * h AS temp_max_forecast
FROM fit, range(1, 8) t(h)
"""

FORECAST_BACKTEST_SQL = """
WITH l AS (SELECT city, max(date) - 7 AS origin FROM weather_features GROUP BY city),
p AS (SELECT f.city, l.origin, CAST(f.date - l.origin AS DOUBLE) AS x, f.temp_max AS y
      FROM weather_features f JOIN l ON f.city = l.city
      WHERE f.temp_max IS NOT NULL AND f.date BETWEEN l.origin - 59 AND l.origin),
fit AS (SELECT city, origin, regr_intercept(y, x) AS a, regr_slope(y, x) AS b FROM p
        GROUP BY city, origin HAVING min(x) < max(x)),
act AS (SELECT city, date, avg(temp_max) AS actual FROM weather_features
        WHERE temp_max IS NOT NULL GROUP BY city, date)
SELECT fit.city, count(*) AS days_scored, avg(abs(a + b * (act.date - fit.origin) - actual)) AS mae
FROM fit JOIN act ON fit.city = act.city
WHERE act.date - fit.origin BETWEEN 1 AND 7
GROUP BY fit.city
"""

HISTORY_WITH_FORECAST_SQL = (
    "SELECT city, date, temp_max, false AS is_forecast FROM weather_features UNION ALL "
    "SELECT city, date, temp_max_forecast, true FROM (" + TEMP_MAX_FORECAST_SQL + ")")
