"""Whether a city is getting warmer, with the season taken out.

Each month is compared only with the same month of other years.  The change
per year is the median slope of all such pairs, which single odd months don't
move.  Whether it is more than chance follows from how many pairs rise and how
many fall (the seasonal Mann-Kendall test).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.trends import MONTHLY_TREND_SQL

CERTAIN = 1.96  # standard deviations that chance exceeds in one of twenty cases


def _spread(n: Column) -> Column:
    return n * (n - 1) * (2 * n + 5)


def warming_trend(trend: DataFrame) -> DataFrame:
    """One row per city with two years of some month: change per year, test statistic and verdict.

    Months without a mean temperature don't count.
    """
    months = trend.where(F.col("avg_temp").isNotNull() & ~F.isnan("avg_temp")).select("city", "month", "year", "avg_temp")
    later = months.select("city", "month", F.col("year").alias("later"), F.col("avg_temp").alias("then"))
    # A city's month has one row per year, so there are few pairs of it.
    slopes = months.join(later, ["city", "month"]).where("later > year").select(
        "city", ((F.col("then") - F.col("avg_temp")) / (F.col("later") - F.col("year"))).alias("slope"))
    found = slopes.groupBy("city").agg(F.count("*").alias("pairs"), F.round(F.percentile("slope", 0.5), 6).alias("change_per_year"),
                                       F.sum(F.signum("slope")).cast("long").alias("s"))
    ties = months.groupBy("city", "month", "avg_temp").agg(F.count("*").alias("n")).groupBy("city", "month").agg(
        _spread(F.sum("n")).alias("all"), F.sum(_spread(F.col("n"))).alias("equal"))
    deviation = ties.groupBy("city").agg(F.sqrt(F.sum(F.col("all") - F.col("equal")) / 18).alias("deviation"))
    s = F.col("s")
    z = F.when(s != 0, (s - F.signum(s)) / F.col("deviation")).otherwise(0.0)
    verdict = F.when(F.col("z") > CERTAIN, "warming").when(F.col("z") < -CERTAIN, "cooling").otherwise("none")
    return found.join(deviation, "city").withColumn("z", z).select(
        "city", "pairs", "change_per_year", "s", "z", verdict.alias("trend"))


# The same test in SQL over ``weather_features``.
WARMING_TREND_SQL = f"""
WITH t AS (SELECT * FROM ({MONTHLY_TREND_SQL}) WHERE avg_temp IS NOT NULL),
p AS (SELECT a.city, (b.avg_temp - a.avg_temp) / (b.year - a.year) AS slope
      FROM t a JOIN t b ON a.city = b.city AND a.month = b.month AND b.year > a.year),
g AS (SELECT city, month, avg_temp, count(*) AS n FROM t GROUP BY city, month, avg_temp),
m AS (SELECT city, month, sum(n) AS n, sum(n * (n - 1) * (2 * n + 5)) AS f FROM g GROUP BY city, month),
v AS (SELECT city, sum((n * (n - 1) * (2 * n + 5) - f) / 18) AS v FROM m GROUP BY city),
r AS (SELECT city, count(*) AS pairs, round(median(slope), 6) AS change_per_year,
             CAST(count_if(slope > 0) - count_if(slope < 0) AS BIGINT) AS s FROM p GROUP BY city),
z AS (SELECT r.*, CASE WHEN s > 0 THEN (s - 1) / sqrt(v) WHEN s < 0 THEN (s + 1) / sqrt(v) ELSE 0 END AS z
      FROM r JOIN v ON r.city = v.city)
SELECT *, CASE WHEN z > 1.96 THEN 'warming' WHEN z < -1.96 THEN 'cooling' ELSE 'none' END AS trend FROM z
"""
