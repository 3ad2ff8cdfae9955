"""Plan which missing days to request, instead of loading every place's whole history again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.sources.locations import LOCATION_LIST_SQL, location_list

PLACE = ["city", "latitude", "longitude"]


def fetch_plan(locations: DataFrame, observations: DataFrame, run_date: dt.date, days: int = 1095) -> DataFrame:
    """One row per place and unbroken run of days to request.

    The window is the ``days`` days that end the day before ``run_date``.  A day
    is held if some row of the place has both a mean temperature and a
    precipitation sum for it, as the models drop other rows.  Listings with the
    same name and coordinates are one place, planned under the smallest id;
    those without usable coordinates can't be requested.
    """
    first, after = run_date - dt.timedelta(days), run_date
    places = location_list(locations).where("valid").groupBy(F.col("name").alias("city"), "latitude", "longitude").agg(
        F.min("location_id").alias("location_id"))
    held = observations.where(
        F.col("temp_mean").isNotNull() & F.col("precipitation_sum").isNotNull() & (F.col("date") >= F.lit(first))
        & (F.col("date") < F.lit(after))).select(*PLACE, "date").distinct()
    # The days beside the window count as held, so that every gap lies between two held days.
    edges = places.select(*PLACE, F.explode(F.array(F.lit(first - dt.timedelta(1)), F.lit(after))).alias("date"))
    held = held.join(places, PLACE, "left_semi").unionByName(edges)
    gaps = held.withColumn("next", F.lead("date").over(Window.partitionBy(*PLACE).orderBy("date"))).where(F.datediff("next", "date") > 1)
    return gaps.join(places, PLACE).select(
        "location_id", *PLACE, F.date_add("date", 1).alias("start_date"), F.date_sub("next", 1).alias("end_date"),
        (F.datediff("next", "date") - 1).cast("long").alias("days"))


# The plan in SQL over ``locations`` and ``observations``, for the run of 1 March 2026: days are listed, then joined.
FETCH_PLAN_SQL = f"""
WITH p AS (SELECT name AS city, latitude, longitude, min(location_id) AS location_id
           FROM ({LOCATION_LIST_SQL}) WHERE valid GROUP BY ALL),
d AS (SELECT p.*, CAST(day AS DATE) AS date
      FROM p, (SELECT unnest(generate_series(DATE '2026-03-01' - 1095, DATE '2026-03-01' - 1, INTERVAL 1 DAY)) AS day)),
m AS (SELECT * FROM d WHERE NOT EXISTS (
          SELECT 1 FROM observations o WHERE o.city = d.city AND o.latitude = d.latitude AND o.longitude = d.longitude
          AND o.date = d.date AND o.temp_mean IS NOT NULL AND o.precipitation_sum IS NOT NULL)),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INTEGER) AS run FROM m)
SELECT location_id, city, latitude, longitude, min(date) AS start_date, max(date) AS end_date, count(*) AS days
FROM r GROUP BY location_id, city, latitude, longitude, run
"""
