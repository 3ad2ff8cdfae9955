"""Percentile anomalies: per-city thresholds, daily flags and the monthly mart.

Thresholds span each city's whole history (one new day can move all of
them).  Daily rows are tested against their city's thresholds with inclusive
comparisons; a NULL reading or threshold fails its test.  The join of days to
thresholds is salted (see ``joins``): a city holding a third of all rows is
spread over many tasks, and adaptive execution still broadcasts the small
side when its measured size allows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.numeric import rounded_share_pct
from stratus.operators.joins import join_to_groups
from stratus.operators.percentiles import approx_percentiles, exact_percentiles

# Threshold name -> (feature column, percentile).
THRESHOLDS = {
    "p95_temp_max": ("temp_max", 0.95),
    "p05_temp_min": ("temp_min", 0.05),
    "p95_precip": ("precipitation_sum", 0.95),
    "p95_wind": ("wind_speed_10m_max", 0.95),
    "p95_uv": ("uv_index_max", 0.95),
}

# Anomaly kind -> (feature column, comparison, threshold column).
TESTS = {
    "heat_wave": ("temp_max", ">=", "p95_temp_max"),
    "cold_snap": ("temp_min", "<=", "p05_temp_min"),
    "heavy_rain": ("precipitation_sum", ">=", "p95_precip"),
    "high_wind": ("wind_speed_10m_max", ">=", "p95_wind"),
    "extreme_uv": ("uv_index_max", ">=", "p95_uv"),
}
KINDS = list(TESTS)
TEST_COLUMNS = list(dict.fromkeys(c for c, _, _ in TESTS.values()))

MONTH_KEY = ["city", "year", "month", "season"]
MONTHLY_COLUMNS = ["city", "year", "month", "season", "total_days"] + [
    f"{k}_days" for k in KINDS] + ["anomaly_days", "anomaly_pct"]


def city_thresholds(features: DataFrame, approximate: bool = False,
                    accuracy: int = 1000) -> DataFrame:
    """One row per city with its five extreme-weather thresholds."""
    if approximate:
        return approx_percentiles(features, ["city"], THRESHOLDS, accuracy)
    return exact_percentiles(features, ["city"], THRESHOLDS)


def _test(kind: str) -> F.Column:
    column, op, threshold = TESTS[kind]
    value, limit = F.col(column), F.col(threshold)
    cond = value >= limit if op == ">=" else value <= limit
    return F.coalesce(cond, F.lit(False))


def flag_days(features: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Feature rows with the five test columns and ``any_anomaly`` appended."""
    joined = join_to_groups(features, thresholds, ["city"], "left",
                            spread=[c for c in ["date", *TEST_COLUMNS] if c in features.columns])
    flags = {kind: _test(kind) for kind in KINDS}
    return joined.withColumns(flags).withColumn(
        "any_anomaly", reduce(or_, [F.col(k) for k in KINDS])).drop(*THRESHOLDS)


def extreme_days(features: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One row for each test that a feature row passes: its columns, ``kind``, ``reading`` and ``threshold``."""
    joined = join_to_groups(features, thresholds, ["city"], "inner", spread=["date", *TEST_COLUMNS])
    passed = F.array(*(F.when(_test(kind), F.struct(F.lit(kind).alias("kind"), F.col(column).alias("reading"),
                                                    F.col(threshold).alias("threshold")))
                       for kind, (column, _, threshold) in TESTS.items()))
    return joined.select(*features.columns, F.inline(F.array_compact(passed)))


def daily_anomaly_flags(features: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """One row per feature row: city, date, the five tests and their OR."""
    thresholds = city_thresholds(features) if thresholds is None else thresholds
    return flag_days(features.select("city", "date", *TEST_COLUMNS),
                     thresholds).select("city", "date", *KINDS, "any_anomaly")


def monthly_anomalies(features: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Per city and month: days, days per test, days with any anomaly, share."""
    thresholds = city_thresholds(features) if thresholds is None else thresholds
    needed = features.select(*MONTH_KEY, *TEST_COLUMNS)
    flagged = flag_days(needed, thresholds)
    counts = flagged.groupBy(*MONTH_KEY).agg(
        F.count(F.lit(1)).alias("total_days"),
        *[F.count_if(F.col(k)).alias(f"{k}_days") for k in KINDS],
        F.count_if(F.col("any_anomaly")).alias("anomaly_days"),
    )
    return counts.withColumn(
        "anomaly_pct", rounded_share_pct(F.col("anomaly_days"), F.col("total_days"), 1)
    ).select(*MONTHLY_COLUMNS)


def _sql_thresholds() -> str:
    parts = [f"quantile_cont({c}, {p}) AS {name}" for name, (c, p) in THRESHOLDS.items()]
    return "SELECT city, " + ", ".join(parts) + " FROM weather_features GROUP BY city"


def sql_test(kind: str, alias: str = "") -> str:
    column, op, threshold = TESTS[kind]
    return f"coalesce({alias}{column} {op} t.{threshold}, false)"


# Thresholds in SQL over a relation named ``weather_features``.
CITY_THRESHOLDS_SQL = _sql_thresholds()

# Daily flags in SQL over ``weather_features``.
DAILY_ANOMALY_FLAGS_SQL = (
    f"WITH t AS ({CITY_THRESHOLDS_SQL}) SELECT b.city, b.date, "
    + ", ".join(f"{sql_test(k, 'b.')} AS {k}" for k in KINDS)
    + ", (" + " OR ".join(sql_test(k, "b.") for k in KINDS) + ") AS any_anomaly"
    + " FROM weather_features b LEFT JOIN t ON b.city = t.city"
)

# Monthly mart in SQL over ``weather_features``; the share is rounded with
# integer arithmetic, halves away from zero.
MONTHLY_ANOMALIES_SQL = (
    f"WITH f AS ({DAILY_ANOMALY_FLAGS_SQL.replace('SELECT b.city, b.date,', 'SELECT b.city, b.year, b.month, b.season,', 1)}), "
    "g AS (SELECT city, year, month, season, count(*) AS total_days, "
    + ", ".join(f"count_if({k}) AS {k}_days" for k in KINDS)
    + ", count_if(any_anomaly) AS anomaly_days FROM f GROUP BY ALL) "
    "SELECT city, year, month, season, total_days, "
    + ", ".join(f"{k}_days" for k in KINDS)
    + ", anomaly_days, CAST((anomaly_days * 2000 + total_days) // (total_days * 2) AS DOUBLE) / 10"
    " AS anomaly_pct FROM g"
)
