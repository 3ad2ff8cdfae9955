"""Chance of rain for the next seven days, learned from each city's past days.

A forecast weighs four things known at its origin, the day on which it is made:
the city's share of rainy days so far, that share in the month of the forecast
day, whether the origin was rainy, and the share of the week up to it.  The
weights come from a least-squares fit over all cities, one for each origin and
distance, to the days up to that origin.  So no forecast knows what came later,
and earlier forecasts show what the present ones are worth.

The fit needs only sums over the days.  They are added up by week, and an
origin's sums are those of all weeks before it, so the days are read once for
all fits.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.joins import tasks_for

HORIZON_DAYS = 7
PAST_ORIGINS = 12  # weekly origins before the latest day
FACTORS = ["one", "usual", "seasonal", "today", "week"]
SEASON_WEIGHT = 10  # days that the city's usual share counts for in its share of a month
PRIOR_DAYS = 20  # days' worth of trust in the usual share before any were seen


def forecast_days(days: DataFrame, tasks: int | None = None) -> DataFrame:
    """What was known before each day: one row per city, day and distance to the origin.

    ``days`` has one row per ``city`` and ``date`` with ``is_rainy_day``.  The
    days to forecast are added; ``weeks`` tells how many weekly origins before
    the latest one a day's outcome was known at, and is null for days to come.
    Give ``tasks`` if the number of tasks for the days is known.
    """
    tasks = tasks or tasks_for(days)
    latest = days.agg(F.max("date").alias("latest"))
    first = days.where("date is not null").groupBy("city").agg(F.min("date").alias("first")).crossJoin(F.broadcast(latest))
    start = F.date_sub("latest", HORIZON_DAYS * PAST_ORIGINS)
    coming = first.select("city", F.explode(F.sequence(F.greatest("first", start), F.date_add("latest", HORIZON_DAYS))).alias("date"))
    known = days.where("date is not null").select("city", "date", "is_rainy_day").unionByName(
        coming.withColumn("is_rainy_day", F.lit(None).cast("int"))).repartition(tasks, "city")
    known = known.groupBy("city", "date").agg(F.max("is_rainy_day").alias("rain")).crossJoin(F.broadcast(latest))
    known = known.withColumn("day", F.unix_date("date")).withColumn("month", F.month("date"))

    city = Window.partitionBy("city").orderBy("day")
    month = Window.partitionBy("city", "month").orderBy("day").rangeBetween(Window.unboundedPreceding, -HORIZON_DAYS)

    def before(h: int) -> Column:
        usual = F.avg("rain").over(city.rangeBetween(Window.unboundedPreceding, -h))
        return F.struct(F.lit(h).alias("horizon"), usual.alias("usual"),
                        F.coalesce(F.max("rain").over(city.rangeBetween(-h, -h)), usual).alias("today"),
                        F.coalesce(F.avg("rain").over(city.rangeBetween(-h - 6, -h)), usual).alias("week"))

    seen = known.withColumns({
        "before": F.array(*(before(h) for h in range(1, HORIZON_DAYS + 1))),
        "rainy_then": F.coalesce(F.sum("rain").over(month), F.lit(0)), "days_then": F.count("rain").over(month)})
    rows = seen.select("city", "date", "latest", "rain", "rainy_then", "days_then", F.inline("before")).where("usual is not null")
    weeks = F.when(F.col("rain").isNotNull(), F.least(F.floor(F.datediff("latest", "date") / HORIZON_DAYS), F.lit(PAST_ORIGINS)))
    return rows.select(
        "city", "date", "latest", "horizon", F.col("rain").alias("is_rainy_day"), weeks.cast("int").alias("weeks"),
        F.lit(1.0).alias("one"), "usual",
        ((F.col("rainy_then") + SEASON_WEIGHT * F.col("usual")) / (F.col("days_then") + SEASON_WEIGHT)).alias("seasonal"),
        F.col("today").cast("double").alias("today"), "week")


def fitted_weights(known: DataFrame) -> DataFrame:
    """The weight of each factor per distance and origin (``weeks`` before the latest day)."""
    pairs = list(combinations_with_replacement(FACTORS, 2))
    sums = known.where("weeks is not null").groupBy("horizon", "weeks").agg(
        *(F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs),
        *(F.sum(F.col(a) * F.col("is_rainy_day")).alias(a) for a in FACTORS)).collect()  # at most 7 * 13 rows
    usual = np.array([float(f == "usual") for f in FACTORS])
    rows = []
    for horizon in range(1, HORIZON_DAYS + 1):
        left, right = PRIOR_DAYS * np.eye(len(FACTORS)), PRIOR_DAYS * usual
        for weeks in range(PAST_ORIGINS, -1, -1):
            for row in sums:
                if (row["horizon"], row["weeks"]) == (horizon, weeks):
                    for a, b in pairs:
                        i, j = FACTORS.index(a), FACTORS.index(b)
                        left[i, j] += row[f"{a}_{b}"]
                        left[j, i] = left[i, j]
                    right = right + [row[f] for f in FACTORS]
            rows.append((horizon, weeks, *np.linalg.solve(left, right).tolist()))
    return known.sparkSession.createDataFrame(
        rows, "horizon int, origin int, " + ", ".join(f"{f}_weight double" for f in FACTORS))


def rain_outlook(known: DataFrame) -> DataFrame:
    """The forecasts of the latest origin and of those before it, beside what was observed.

    ``known`` is the result of ``forecast_days``, which this reads twice.
    """
    ahead = F.datediff("date", "latest") + HORIZON_DAYS * PAST_ORIGINS
    rows = known.where((ahead > 0) & (F.col("horizon") == F.pmod(ahead - 1, F.lit(HORIZON_DAYS)) + 1)).withColumn(
        "origin", (PAST_ORIGINS - F.floor((ahead - 1) / HORIZON_DAYS)).cast("int"))
    chance = sum(F.col(f) * F.col(f"{f}_weight") for f in FACTORS)
    return rows.join(F.broadcast(fitted_weights(known)), ["horizon", "origin"]).select(
        "city", "date", "horizon", F.greatest(F.lit(0.0), F.least(F.lit(1.0), chance)).alias("rain_probability"), "is_rainy_day")
