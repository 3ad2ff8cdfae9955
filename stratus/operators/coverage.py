"""Alerts for listings whose latest response leaves recent days without usable readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.sources.payloads import decode, latest_per, verdict


def station_coverage_alerts(fetches: DataFrame, most_missing: int = 3, recent_days: int = 30) -> DataFrame:
    """One row per listing: how many recent days its latest response lacks, and whether that is too many.

    Recent days end the day before the response's run.  A day is covered if
    the response is usable and has both a mean temperature and a precipitation
    sum for it, as the models drop other days.  The latest response counts
    whatever its status, so one failed request raises an alert.
    """
    daily = F.col("payload.daily")
    latest = verdict(decode(latest_per(fetches, ["location_id"]))).select(
        "location_id", "city", "run_date", "status", "verdict", "usable", daily["time"].alias("day"),
        daily["temperature_2m_mean"].alias("temp"), daily["precipitation_sum"].alias("rain"))
    days = F.transform(F.arrays_zip("day", "temp", "rain"),
                       lambda x: F.when(x["temp"].isNotNull() & x["rain"].isNotNull(), x["day"].try_cast("date")))
    age = F.transform(F.array_distinct(days), lambda day: F.datediff("run_date", day))
    covered = F.size(F.filter(age, lambda n: n.between(1, recent_days)))
    missing = F.when(F.col("usable") & age.isNotNull(), recent_days - covered).otherwise(recent_days)
    return latest.select("location_id", "city", "run_date", "status", "verdict", missing.cast("int").alias("missing_days"),
                         (missing > most_missing).alias("alert"))
