"""Monthly temperature trend: rounded monthly means and trailing three-row averages.

Monthly means are rounded to two decimals of their exact decimal value,
halves away from zero.  The moving average runs over the current and up to
two preceding monthly rows of the city, counting rows rather than calendar
months (a missing month is skipped over), and is rounded the same way.  The
window sees one row per city-month, so its state is tiny for any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.numeric import is_special, micro_units, rounded_mean, rounded_quotient

TREND_COLUMNS = ["city", "year", "month", "season", "avg_temp", "avg_apparent_temp",
                 "ma_3m_temp", "ma_3m_apparent_temp"]


def _mean_or_nan(total: str, n: str, special: str) -> F.Column:
    return F.when(F.col(special) > 0, F.lit(float("nan"))).otherwise(
        rounded_mean(F.col(total), F.col(n) - F.col(special), 2))


def _hundredths(c: str) -> F.Column:
    return F.when(~is_special(c), F.round(F.col(c) * 100).cast("long"))


def _trailing_mean(c: str, frame) -> F.Column:
    total = F.sum(_hundredths(c)).over(frame)
    n = F.count(F.col(c)).over(frame)
    special = F.count_if(is_special(c)).over(frame)
    mean = F.when(n > 0, rounded_quotient(total, n).cast("double") / 100)
    return F.when(special > 0, F.lit(float("nan"))).otherwise(mean)


def monthly_trend(features: DataFrame, window_rows: int = 3) -> DataFrame:
    """One row per (city, year, month) with rounded means and moving averages."""
    monthly = features.groupBy("city", "year", "month", "season").agg(
        F.sum(micro_units("temp_mean")).alias("_t_sum"),
        F.count("temp_mean").alias("_t_n"),
        F.count_if(is_special("temp_mean")).alias("_t_nan"),
        F.sum(micro_units("apparent_temp_mean")).alias("_a_sum"),
        F.count("apparent_temp_mean").alias("_a_n"),
        F.count_if(is_special("apparent_temp_mean")).alias("_a_nan"),
    ).select(
        "city", "year", "month", "season",
        _mean_or_nan("_t_sum", "_t_n", "_t_nan").alias("avg_temp"),
        _mean_or_nan("_a_sum", "_a_n", "_a_nan").alias("avg_apparent_temp"),
    )
    frame = Window.partitionBy("city").orderBy("year", "month").rowsBetween(
        -(window_rows - 1), Window.currentRow)
    return monthly.select(
        "city", "year", "month", "season", "avg_temp", "avg_apparent_temp",
        _trailing_mean("avg_temp", frame).alias("ma_3m_temp"),
        _trailing_mean("avg_apparent_temp", frame).alias("ma_3m_apparent_temp"),
    )


# Monthly trend in SQL over ``weather_features``, with the same exact rounding.
MONTHLY_TREND_SQL = """
WITH m AS (
    SELECT city, year, month, season,
           SUM(CAST(round(temp_mean * 1000000) AS BIGINT)) AS ts, COUNT(temp_mean) AS tn,
           SUM(CAST(round(apparent_temp_mean * 1000000) AS BIGINT)) AS a_s, COUNT(apparent_temp_mean) AS an
    FROM weather_features GROUP BY city, year, month, season),
r AS (
    SELECT city, year, month, season,
           CASE WHEN tn > 0 THEN sign(ts) * ((abs(ts) * 2 + tn * 10000) // (tn * 20000)) / 100 END AS avg_temp,
           CASE WHEN an > 0 THEN sign(a_s) * ((abs(a_s) * 2 + an * 10000) // (an * 20000)) / 100 END AS avg_apparent_temp
    FROM m),
w AS (
    SELECT *,
           SUM(CAST(round(avg_temp * 100) AS BIGINT)) OVER f AS st, COUNT(avg_temp) OVER f AS nt,
           SUM(CAST(round(avg_apparent_temp * 100) AS BIGINT)) OVER f AS sa, COUNT(avg_apparent_temp) OVER f AS na
    FROM r
    WINDOW f AS (PARTITION BY city ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT city, year, month, season,
       CAST(avg_temp AS DOUBLE) AS avg_temp, CAST(avg_apparent_temp AS DOUBLE) AS avg_apparent_temp,
       CASE WHEN nt > 0 THEN CAST(sign(st) * ((abs(st) * 2 + nt) // (nt * 2)) AS DOUBLE) / 100 END AS ma_3m_temp,
       CASE WHEN na > 0 THEN CAST(sign(sa) * ((abs(sa) * 2 + na) // (na * 2)) AS DOUBLE) / 100 END AS ma_3m_apparent_temp
FROM w
"""
