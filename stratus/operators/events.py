"""Spells of extreme weather: runs of days that pass the same test, with their peak.

Days come from the anomaly tests, so an event is as extreme as its city's own
history makes it.  Rows are reduced to one per city, date and kind before any
window runs, so a city with a great many rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.anomalies import DAILY_ANOMALY_FLAGS_SQL, KINDS, TEST_COLUMNS, TESTS, city_thresholds, flag_days


def extreme_days(features: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """One row per city, date and kind that a row of the day passes, with the most extreme passing reading."""
    thresholds = city_thresholds(features) if thresholds is None else thresholds
    flagged = flag_days(features.select("city", "date", *TEST_COLUMNS), thresholds)
    peaks = []
    for kind in KINDS:
        column, comparison, _ = TESTS[kind]
        passing = F.when(F.col(kind), F.col(column))
        peaks.append((F.max(passing) if comparison == ">=" else F.min(passing)).alias(kind))
    days = flagged.groupBy("city", "date").agg(*peaks)
    return days.unpivot(["city", "date"], KINDS, "kind", "peak").where(F.col("peak").isNotNull())


def extreme_weather_events(features: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """One row per unbroken run of calendar days of a kind in a city.

    A day without rows, or whose rows all fail the test, ends a run.  Runs of
    different kinds may overlap, and go on across months and years.
    """
    by_date = Window.partitionBy("city", "kind").orderBy("date")
    # Consecutive dates less their position give the same date.
    runs = extreme_days(features, thresholds).withColumn("run", F.date_sub("date", F.row_number().over(by_date)))
    lowest = [kind for kind in KINDS if TESTS[kind][1] == "<="]
    return runs.groupBy("city", "kind", "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"),
        F.when(F.col("kind").isin(lowest), F.min("peak")).otherwise(F.max("peak")).alias("peak")).drop("run")


# Events in SQL over ``weather_features``: a day starts one if the day before has none of its kind.
EXTREME_WEATHER_EVENTS_SQL = (
    "WITH f AS (" + DAILY_ANOMALY_FLAGS_SQL.replace("b.date,", "b.date, " + ", ".join(f"b.{c}" for c in TEST_COLUMNS) + ",", 1)
    + "), d AS (" + " UNION ALL ".join(
        f"SELECT city, date, '{kind}' AS kind, {'max' if op == '>=' else 'min'}({column}) AS peak FROM f WHERE {kind} GROUP BY city, date"
        for kind, (column, op, _) in TESTS.items())
    + """), s AS (SELECT a.*, CASE WHEN b.date IS NULL THEN 1 ELSE 0 END AS starts
    FROM d a LEFT JOIN d b ON a.city = b.city AND a.kind = b.kind AND b.date = a.date - 1),
r AS (SELECT *, sum(starts) OVER (PARTITION BY city, kind ORDER BY date) AS run FROM s)
SELECT city, kind, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
       CASE WHEN kind = 'cold_snap' THEN min(peak) ELSE max(peak) END AS peak
FROM r GROUP BY city, kind, run
""")
