"""Dashboard charts, their filters, and the headline findings.

Each report is a small aggregate over a mart.  Filters apply to mart rows,
never to the input days, so thresholds, streaks and moving averages are
those of the full history.  Grand totals come from a one-row aggregate
broadcast back (exactly one row), never from a window over the whole table,
which would pull every row into one task.  Findings keep the
top row with ``orderBy(...).limit(1)``, which Spark runs as a per-partition
top-k and a merge, not a full sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.numeric import exact_sum
from stratus.operators.anomalies import CITY_THRESHOLDS_SQL as _THRESHOLDS_SQL
from stratus.operators.anomalies import KINDS, sql_test


def _annual_trend(trend: DataFrame) -> DataFrame:
    return trend.groupBy("city", "year").agg(
        F.avg("ma_3m_temp").alias("avg_ma_temp"),
        F.avg("ma_3m_apparent_temp").alias("avg_ma_apparent_temp"),
        F.count(F.lit(1)).alias("months"),
    )


def annual_temperature_trend(trend: DataFrame) -> DataFrame:
    """Per city and year: mean of both three-month moving averages."""
    return _annual_trend(trend)


def filter_mart(mart: DataFrame, cities: list[str] | None = None,
                seasons: list[str] | None = None) -> DataFrame:
    """Dashboard filters on mart rows; exact text match, ``None`` keeps all."""
    if cities is not None:
        mart = mart.where(F.col("city").isin(list(cities)))
    if seasons is not None:
        mart = mart.where(F.col("season").isin(list(seasons)))
    return mart


def annual_trend_filtered(trend: DataFrame, cities: list[str] | None,
                          seasons: list[str] | None) -> DataFrame:
    return _annual_trend(filter_mart(trend, cities, seasons))


def seasonal_comfort(comfort: DataFrame) -> DataFrame:
    """Mean comfort score per (season, wind strength band)."""
    return comfort.groupBy("season", "wind_strength").agg(
        F.avg("comfort_score").alias("avg_comfort_score"),
        F.count(F.lit(1)).alias("days"),
    )


def most_comfortable_band(seasonal: DataFrame) -> DataFrame:
    return (seasonal.where(F.col("avg_comfort_score").isNotNull())
            .orderBy(F.col("avg_comfort_score").desc(), "season", "wind_strength")
            .limit(1).select("season", "wind_strength", "avg_comfort_score"))


def annual_streaks(streaks: DataFrame) -> DataFrame:
    """Longest wet and dry streak counters per city and year."""
    return streaks.groupBy("city", "year").agg(
        F.coalesce(F.max(F.when(F.col("is_rainy_day") == 1, F.col("rainy_streak"))),
                   F.lit(0).cast("long")).alias("max_rainy_streak"),
        F.coalesce(F.max(F.when(F.col("is_rainy_day") == 0, F.col("dry_streak"))),
                   F.lit(0).cast("long")).alias("max_dry_streak"),
    )


def dry_streak_by_season(streaks: DataFrame) -> DataFrame:
    return streaks.where(F.col("is_rainy_day") == 0).groupBy("season").agg(
        F.avg("dry_streak").alias("avg_dry_streak"),
        F.max("dry_streak").alias("max_dry_streak"),
        F.count(F.lit(1)).alias("dry_days"),
    )


def anomalies_by_season(anomalies: DataFrame) -> DataFrame:
    """Anomaly days of each kind per season (long format: season, kind, days)."""
    per_season = anomalies.groupBy("season").agg(
        *[F.sum(f"{k}_days").alias(k) for k in KINDS])
    return per_season.unpivot("season", KINDS, "kind", "days").select(
        "season", "kind", F.col("days").cast("long").alias("days"))


def top_anomaly_kind(anomalies: DataFrame) -> DataFrame:
    totals = anomalies.agg(*[F.sum(f"{k}_days").alias(k) for k in KINDS])
    return (totals.unpivot([], KINDS, "kind", "days")
            .orderBy(F.col("days").desc(), "kind").limit(1)
            .select("kind", F.col("days").cast("long").alias("days")))


def most_anomalous_season(anomalies: DataFrame) -> DataFrame:
    return (anomalies.groupBy("season").agg(F.sum("anomaly_days").alias("anomaly_days"))
            .orderBy(F.col("anomaly_days").desc(), "season").limit(1))


def mean_anomaly_days_by_city(anomalies: DataFrame) -> DataFrame:
    return anomalies.groupBy("city").agg(
        F.avg("anomaly_days").alias("mean_anomaly_days"),
        F.count(F.lit(1)).alias("months"),
    )


def rainfall_by_city(streaks: DataFrame, seasons: list[str] | None = None) -> DataFrame:
    """Total rainfall per city and its share of the total over all cities."""
    rows = filter_mart(streaks, seasons=seasons)
    per_city = rows.groupBy("city").agg(exact_sum("precipitation_sum").alias("total_precipitation"))
    grand = per_city.agg(exact_sum("total_precipitation").alias("_grand"), F.lit(1).alias("_one"))
    return per_city.withColumn("_one", F.lit(1)).join(F.broadcast(grand), "_one").select(
        "city", "total_precipitation",
        F.when(F.col("_grand") != 0, F.col("total_precipitation") / F.col("_grand")).alias("share"))


def _long(chart: str, rows: DataFrame, category: str | None = None) -> DataFrame:
    """A chart's rows with one row per measure: its keys side by side, null where it has none."""
    keys = {"city": "string", "year": "int", "season": "string"}
    measures = [c for c in rows.columns if c not in (*keys, category)]
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    held = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in keys.items()]
    named = (F.col(category) if category else F.lit(None)).cast("string").alias("category")
    return rows.select(F.lit(chart).alias("chart"), *held, named, F.inline(values))


def filtered_dashboard(trend: DataFrame, streaks: DataFrame, anomalies: DataFrame, comfort: DataFrame,
                       cities: list[str] | None, seasons: list[str] | None) -> DataFrame:
    """All six charts as one long table, each under the filters that it has on the dashboard.

    The temperature trend and the streaks obey both filters, comfort and
    anomalies by season only the cities, rainfall and mean anomaly days only
    the seasons.
    """
    charts = [
        _long("annual_temperature_trend", annual_temperature_trend(filter_mart(trend, cities, seasons))),
        _long("annual_streaks", annual_streaks(filter_mart(streaks, cities, seasons))),
        _long("seasonal_comfort", seasonal_comfort(filter_mart(comfort, cities)), "wind_strength"),
        _long("anomalies_by_season", anomalies_by_season(filter_mart(anomalies, cities)), "kind"),
        _long("rainfall_by_city", rainfall_by_city(streaks, seasons)),
        _long("mean_anomaly_days_by_city", mean_anomaly_days_by_city(filter_mart(anomalies, seasons=seasons))),
    ]
    return reduce(DataFrame.unionByName, charts)


def wettest_city(streaks: DataFrame) -> DataFrame:
    return (streaks.groupBy("city").agg(exact_sum("precipitation_sum").alias("total_precipitation"))
            .orderBy(F.col("total_precipitation").desc_nulls_last(), "city").limit(1))


def apparent_gap_by_city(trend: DataFrame) -> DataFrame:
    """How much cooler or warmer it feels than it is, per city."""
    return trend.groupBy("city").agg(
        F.avg(F.col("avg_apparent_temp") - F.col("avg_temp")).alias("mean_gap"),
        F.count_if(F.col("avg_apparent_temp") < F.col("avg_temp")).alias("cooler_months"),
        F.count(F.lit(1)).alias("months"),
    )


def city_season_summary(flagged: DataFrame) -> DataFrame:
    """Scorecard per (city, season) from flagged feature rows."""
    return flagged.groupBy("city", "season").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("temp_mean").alias("avg_temp"),
        (F.sum("is_rainy_day") / F.count(F.lit(1))).alias("rainy_share"),
        F.avg("comfort_score").alias("avg_comfort"),
        F.count_if(F.col("any_anomaly")).alias("anomaly_days"),
    )


_ANY_SQL = " OR ".join(sql_test(k, "b.") for k in KINDS)

# SQL forms of the reports over relations named after their input marts.
ANNUAL_TEMPERATURE_TREND_SQL = """
SELECT city, year, avg(ma_3m_temp) AS avg_ma_temp, avg(ma_3m_apparent_temp) AS avg_ma_apparent_temp,
       count(*) AS months
FROM monthly_trend GROUP BY city, year
"""

SEASONAL_COMFORT_SQL = """
SELECT season, wind_strength, avg(comfort_score) AS avg_comfort_score, count(*) AS days
FROM wind_comfort GROUP BY season, wind_strength
"""

ANNUAL_STREAKS_SQL = """
SELECT city, year,
       coalesce(max(CASE WHEN is_rainy_day = 1 THEN rainy_streak END), 0) AS max_rainy_streak,
       coalesce(max(CASE WHEN is_rainy_day = 0 THEN dry_streak END), 0) AS max_dry_streak
FROM rain_streaks GROUP BY city, year
"""

DRY_STREAK_BY_SEASON_SQL = """
SELECT season, avg(dry_streak) AS avg_dry_streak, max(dry_streak) AS max_dry_streak, count(*) AS dry_days
FROM rain_streaks WHERE is_rainy_day = 0 GROUP BY season
"""

ANOMALIES_BY_SEASON_SQL = " UNION ALL ".join(
    f"SELECT season, '{k}' AS kind, CAST(sum({k}_days) AS BIGINT) AS days FROM monthly_anomalies GROUP BY season"
    for k in KINDS)

TOP_ANOMALY_KIND_SQL = (
    "SELECT kind, days FROM (" + ANOMALIES_BY_SEASON_SQL.replace(
        "SELECT season, ", "SELECT ").replace(" GROUP BY season", "")
    + ") ORDER BY days DESC, kind LIMIT 1")

MOST_ANOMALOUS_SEASON_SQL = """
SELECT season, sum(anomaly_days) AS anomaly_days FROM monthly_anomalies
GROUP BY season ORDER BY anomaly_days DESC, season LIMIT 1
"""

MEAN_ANOMALY_DAYS_BY_CITY_SQL = """
SELECT city, avg(anomaly_days) AS mean_anomaly_days, count(*) AS months
FROM monthly_anomalies GROUP BY city
"""

RAINFALL_BY_CITY_SQL = """
WITH c AS (SELECT city, CAST(sum(CAST(precipitation_sum AS DECIMAL(38, 9))) AS DOUBLE) AS total_precipitation
           FROM rain_streaks GROUP BY city),
g AS (SELECT CAST(sum(CAST(total_precipitation AS DECIMAL(38, 9))) AS DOUBLE) AS grand FROM c)
SELECT city, total_precipitation, CASE WHEN grand <> 0 THEN total_precipitation / grand END AS share
FROM c, g
"""

WETTEST_CITY_SQL = """
SELECT city, CAST(sum(CAST(precipitation_sum AS DECIMAL(38, 9))) AS DOUBLE) AS total_precipitation
FROM rain_streaks GROUP BY city ORDER BY total_precipitation DESC NULLS LAST, city LIMIT 1
"""

APPARENT_GAP_BY_CITY_SQL = """
SELECT city, avg(avg_apparent_temp - avg_temp) AS mean_gap,
       count_if(avg_apparent_temp < avg_temp) AS cooler_months, count(*) AS months
FROM monthly_trend GROUP BY city
"""

MOST_COMFORTABLE_BAND_SQL = (
    "SELECT season, wind_strength, avg_comfort_score FROM (" + SEASONAL_COMFORT_SQL
    + ") WHERE avg_comfort_score IS NOT NULL ORDER BY avg_comfort_score DESC, season, wind_strength LIMIT 1")

ANNUAL_TREND_FILTERED_SQL = ANNUAL_TEMPERATURE_TREND_SQL.replace(
    "FROM monthly_trend", "FROM monthly_trend WHERE city IN ('Velmora Bay') AND season IN ('Winter', 'Summer')")

RAINFALL_SHARE_FILTERED_SQL = RAINFALL_BY_CITY_SQL.replace(
    "FROM rain_streaks", "FROM rain_streaks WHERE season IN ('Winter')")

# Scorecard over ``weather_features`` with the daily anomaly flags inlined.
CITY_SEASON_SUMMARY_SQL = (
    "WITH t AS (" + _THRESHOLDS_SQL + "), f AS (SELECT b.*, (" + _ANY_SQL + ") AS any_anomaly "
    "FROM weather_features b LEFT JOIN t ON b.city = t.city) "
    "SELECT city, season, count(*) AS days, avg(temp_mean) AS avg_temp, "
    "sum(is_rainy_day) / count(*) AS rainy_share, avg(comfort_score) AS avg_comfort, "
    "count_if(any_anomaly) AS anomaly_days FROM f GROUP BY city, season")
