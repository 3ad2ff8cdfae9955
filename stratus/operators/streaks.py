"""Wet and dry streak counters.

``rain_streaks`` reproduces the long-standing mart definition, off-by-one
included: ``rainy_group`` is the running count of dry rows and ``dry_group``
the running count of rainy rows (rows sharing a date share the value), and
each streak is the running row count within its group.  So on consecutive
single days a dry day has ``rainy_streak`` 1 and the k-th rainy day after a
dry day has k+1; missing dates do not break a run.

``rain_streaks_exact`` is the corrected counter: the length of the current
run of consecutive calendar days of the same kind, 0 on the other kind.

Both are computed on one row per (city, date) — counts, not rows — so the
window state per city is bounded by the calendar, never by how many rows a
hot city holds.  Row-level results join back on (city, date).  Rows are dealt
to as many tasks as their number asks for, so a task sorts and counts about as
many in a large table as in a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.joins import tasks_for

STREAK_COLUMNS = [
    "city", "date", "year", "month", "season", "precipitation_sum",
    "precipitation_probability_mean", "is_rainy_day", "rainy_streak", "dry_streak",
]


def streak_counters(days: DataFrame, tasks: int | None = None) -> DataFrame:
    """(city, date, rainy_streak, dry_streak) from per-row rain flags.

    ``days`` holds ``city``, ``date`` and ``is_rainy_day`` (0/1), one row per
    reading; repeats of a date all count.  Give ``tasks`` if the number of tasks
    for the days is known.
    """
    tasks = tasks or tasks_for(days)
    per_day = days.repartition(tasks, "city", "date").groupBy("city", "date").agg(
        F.count(F.lit(1)).cast("long").alias("_rows"),
        F.sum("is_rainy_day").cast("long").alias("_rainy"),
    ).repartition(tasks, "city")
    by_date = Window.partitionBy("city").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = (per_day
           .withColumn("_upto", F.sum("_rows").over(by_date))
           .withColumn("_before", F.col("_upto") - F.col("_rows")))

    def since(starts: Column) -> Column:
        """Rows from the latest date on at which a group started; the first date starts one anyway."""
        return F.col("_upto") - F.coalesce(F.max(F.when(starts, F.col("_before"))).over(by_date), F.lit(0))

    # Groups are stretches of dates, so the cities' days needn't be sorted again by group.
    return cum.select(
        "city", "date",
        since(F.col("_rows") > F.col("_rainy")).alias("rainy_streak"),
        since(F.col("_rainy") > 0).alias("dry_streak"),
    )


def rain_streaks(features: DataFrame) -> DataFrame:
    """Daily precipitation mart with the original streak counters (off by one)."""
    rows = features.select(
        "city", "date", "year", "month", "season", "precipitation_sum",
        "precipitation_probability_mean", "is_rainy_day")
    tasks = tasks_for(features)
    counters = streak_counters(rows.select("city", "date", "is_rainy_day"), tasks)
    return rows.repartition(tasks, "city", "date").join(counters, ["city", "date"], "left").select(*STREAK_COLUMNS)


def rain_streaks_exact(features: DataFrame) -> DataFrame:
    """One row per (city, date): run length of consecutive wet or dry days."""
    tasks = tasks_for(features)
    per_day = features.select("city", "date", "precipitation_sum").repartition(tasks, "city", "date").groupBy("city", "date").agg(
        F.max(F.when(F.col("precipitation_sum") > 0, 1).otherwise(0)).alias("is_rainy_day")).repartition(tasks, "city")
    kind = Window.partitionBy("city", "is_rainy_day").orderBy("date")
    # Consecutive calendar days of one kind share date - row_number.
    islands = per_day.withColumn(
        "_island", F.date_sub(F.col("date"), F.row_number().over(kind).cast("int")))
    run = Window.partitionBy("city", "is_rainy_day", "_island")
    length = (F.datediff(F.col("date"), F.min("date").over(run)) + 1).cast("long")
    return islands.select(
        "city", "date", "is_rainy_day",
        F.when(F.col("is_rainy_day") == 1, length).otherwise(F.lit(0).cast("long")).alias("rainy_streak"),
        F.when(F.col("is_rainy_day") == 0, length).otherwise(F.lit(0).cast("long")).alias("dry_streak"),
    )


# Corrected streaks in SQL over ``weather_features``.
RAIN_STREAKS_EXACT_SQL = """
WITH d AS (
    SELECT city, date, MAX(CASE WHEN precipitation_sum > 0 THEN 1 ELSE 0 END) AS is_rainy_day
    FROM weather_features GROUP BY city, date),
i AS (
    SELECT *, date - CAST(ROW_NUMBER() OVER (PARTITION BY city, is_rainy_day ORDER BY date) AS INTEGER) AS island
    FROM d),
r AS (
    SELECT *, CAST(date - MIN(date) OVER (PARTITION BY city, is_rainy_day, island) + 1 AS BIGINT) AS len
    FROM i)
SELECT city, date, is_rainy_day,
       CASE WHEN is_rainy_day = 1 THEN len ELSE 0 END AS rainy_streak,
       CASE WHEN is_rainy_day = 0 THEN len ELSE 0 END AS dry_streak
FROM r
"""
