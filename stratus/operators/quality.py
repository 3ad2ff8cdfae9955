"""Declarative data checks and raw-table diagnostics.

A check suite is data: per model, the columns that must not be NULL, the
columns restricted to a list of values (NULL passes), and the key that must
be unique.  All checks of a model run in one grouped pass over it.  The
report has one row per check; only that small report is ever collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.columns import COMFORT_CATEGORIES, SEASONS, WIND_STRENGTHS
from stratus.operators.anomalies import MONTHLY_COLUMNS
from stratus.operators.comfort import WIND_COMFORT_COLUMNS
from stratus.operators.joins import tasks_for
from stratus.operators.streaks import STREAK_COLUMNS
from stratus.operators.trends import TREND_COLUMNS
from stratus.sources.schemas import RAW_COLUMNS, RAW_KEY

# The declared checks of the five models: 47 not-null, 5 accepted-values and
# 5 uniqueness checks.
CHECK_SUITE = {
    "weather_features": {
        "not_null": ["city", "date", "temp_max", "temp_mean", "temp_min",
                     "precipitation_sum", "weather_code", "season"],
        "accepted_values": {"season": SEASONS},
        "unique": ["city", "date"],
    },
    "monthly_anomalies": {
        "not_null": MONTHLY_COLUMNS,
        "accepted_values": {},
        "unique": ["city", "year", "month"],
    },
    "rain_streaks": {
        "not_null": STREAK_COLUMNS,
        "accepted_values": {"is_rainy_day": [0, 1]},
        "unique": ["city", "date"],
    },
    "monthly_trend": {
        "not_null": TREND_COLUMNS,
        "accepted_values": {"season": SEASONS},
        "unique": ["city", "year", "month"],
    },
    "wind_comfort": {
        "not_null": WIND_COMFORT_COLUMNS,
        "accepted_values": {"wind_strength": WIND_STRENGTHS,
                            "comfort_category": COMFORT_CATEGORIES},
        "unique": ["city", "date"],
    },
}


def run_checks(model: str, df: DataFrame, spec: dict, tasks: int | None = None) -> DataFrame:
    """Report rows (model, check, columns, failures, passed) for one model.

    NULLs and values are counted in one aggregate without keys, of which each
    task sends one row.  Only the unique key's columns are shuffled.  They are
    dealt to tasks before they are counted, so that no task holds more keys in a
    larger table.  Give ``tasks`` if their number is known.
    """
    entries = [("not_null", c, F.count_if(F.col(c).isNull())) for c in spec.get("not_null", [])]
    entries += [("accepted_values", c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(values))))
                for c, values in spec.get("accepted_values", {}).items()]
    reports = []
    if entries:
        totals = df.agg(*[failures.alias(f"_{i}") for i, (_, _, failures) in enumerate(entries)])
        reports.append(totals.select(F.inline(F.array(*[
            F.struct(F.lit(check).alias("check"), F.lit(c).alias("columns"), F.col(f"_{i}").alias("failures"))
            for i, (check, c, _) in enumerate(entries)]))))
    if keys := spec.get("unique"):
        dealt = df.select(*keys).repartition(tasks or tasks_for(df), *keys)
        repeated = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).agg(F.count_if(F.col("_rows") > 1).alias("failures"))
        reports.append(repeated.select(F.lit("unique").alias("check"), F.lit(",".join(keys)).alias("columns"), "failures"))
    return reduce(DataFrame.unionByName, reports).select(
        F.lit(model).alias("model"), "check", "columns", "failures", (F.col("failures") == 0).alias("passed"))


def check_suite(models: dict[str, DataFrame], suite: dict | None = None) -> DataFrame:
    """Run every declared check over the given models; one row per check."""
    suite = CHECK_SUITE if suite is None else suite
    # No mart has more rows than the features that it is built from.
    tasks = tasks_for(models["weather_features"]) if "weather_features" in models else None
    reports = [run_checks(name, models[name], spec, tasks) for name, spec in suite.items()]
    return reduce(DataFrame.unionByName, reports)


def raw_key_check(raw: DataFrame, key: list[str] = RAW_KEY) -> DataFrame:
    """Nulls and repeats of the raw table's declared key, plus exact repeat rows.

    One scan: equal rows are counted first, then added up per key.
    """
    columns = [c for c in RAW_COLUMNS if c in raw.columns]
    per_key = (raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
               .groupBy(*key).agg(F.sum("_n").alias("_rows"), F.sum(F.col("_n") - 1).alias("_repeats")))
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    totals = {"total_rows": F.sum("_rows"), "null_key_rows": F.sum(F.when(null_key, F.col("_rows"))),
              "duplicate_key_groups": F.count_if(F.col("_rows") > 1),
              "extra_rows": F.sum(F.col("_rows") - 1), "exact_repeat_rows": F.sum("_repeats")}
    return per_key.agg(*[F.coalesce(total, F.lit(0)).cast("long").alias(name) for name, total in totals.items()]).withColumn(
        "passed", (F.col("null_key_rows") == 0) & (F.col("duplicate_key_groups") == 0))


def coordinate_conflicts(raw: DataFrame) -> DataFrame:
    """Cities with more than one coordinate pair, which break the (city, date) key."""
    pairs = (raw.groupBy("city", "latitude", "longitude").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("city").agg(F.count(F.lit(1)).alias("pairs"),
                                  F.sum("_n").cast("long").alias("rows")))
    days = (raw.groupBy("city", "date").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("city").agg(F.count_if(F.col("_n") > 1).alias("repeated_days")))
    return (pairs.where(F.col("pairs") > 1).join(days, "city", "left")
            .select("city", "pairs", "rows", "repeated_days"))


def series_gaps(raw: DataFrame) -> DataFrame:
    """Span, observed days, missing days and longest gap per location series."""
    location = ["city", "latitude", "longitude"]
    dates = raw.select(*location, "date").distinct()
    previous = F.lag("date").over(Window.partitionBy(*location).orderBy("date"))
    gaps = dates.withColumn("_gap", F.datediff(F.col("date"), previous) - 1)
    return gaps.groupBy(*location).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap"),
    ).select(*location, "first_date", "last_date", "days",
             (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("long")
             .alias("missing_days"), "longest_gap")


def city_name_variants(raw: DataFrame) -> DataFrame:
    """City names that differ only in letter case or white space.

    Names compare exactly everywhere else, so such variants split one place
    into several series; this lists them with their row counts.  Work is one
    aggregate per distinct name, then one per normalized name.
    """
    key = F.lower(F.trim(F.regexp_replace(F.col("city"), r"\s+", " ")))
    per_name = raw.groupBy("city").agg(F.count(F.lit(1)).alias("_rows"))
    return (per_name.withColumn("name_key", key).groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.array_join(F.sort_array(F.collect_list("city")), " | ").alias("names"),
                 F.sum("_rows").cast("long").alias("rows"))
            .where(F.col("variants") > 1))


CITY_NAME_VARIANTS_SQL = r"""
WITH n AS (SELECT city, count(*) AS r FROM observations GROUP BY city)
SELECT lower(trim(regexp_replace(city, '\s+', ' ', 'g'))) AS name_key, count(*) AS variants,
       array_to_string(list_sort(list(city)), ' | ') AS names, CAST(sum(r) AS BIGINT) AS rows
FROM n GROUP BY 1 HAVING count(*) > 1
"""


def _check_suite_sql() -> str:
    """The declared checks as one SQL statement over relations named after the models."""
    parts = []
    for model, spec in CHECK_SUITE.items():
        for c in spec.get("not_null", []):
            parts.append(f"SELECT '{model}' AS model, 'not_null' AS \"check\", '{c}' AS columns, "
                         f"count_if({c} IS NULL) AS failures FROM {model}")
        for c, values in spec.get("accepted_values", {}).items():
            listed = ", ".join(repr(v) for v in values)
            parts.append(f"SELECT '{model}', 'accepted_values', '{c}', "
                         f"count_if({c} IS NOT NULL AND {c} NOT IN ({listed})) FROM {model}")
        keys = ", ".join(spec["unique"])
        parts.append(f"SELECT '{model}', 'unique', '{','.join(spec['unique'])}', count(*) FROM "
                     f"(SELECT {keys} FROM {model} GROUP BY {keys} HAVING count(*) > 1)")
    return ("SELECT model, \"check\", columns, CAST(failures AS BIGINT) AS failures, "
            "failures = 0 AS passed FROM (" + " UNION ALL ".join(parts) + ")")


# Every declared check in SQL; one row per check, as ``check_suite`` returns.
CHECK_SUITE_SQL = _check_suite_sql()

RAW_KEY_CHECK_SQL = """
WITH t AS (SELECT count(*) AS total_rows,
                  count_if(latitude IS NULL OR longitude IS NULL OR date IS NULL OR city IS NULL) AS null_key_rows
           FROM observations),
k AS (SELECT count(*) AS duplicate_key_groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
      FROM (SELECT count(*) AS n FROM observations GROUP BY latitude, longitude, date, city) WHERE n > 1),
r AS (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS exact_repeat_rows
      FROM (SELECT count(*) AS n FROM observations GROUP BY ALL) WHERE n > 1)
SELECT total_rows, null_key_rows, duplicate_key_groups, extra_rows, exact_repeat_rows,
       null_key_rows = 0 AND duplicate_key_groups = 0 AS passed
FROM t, k, r
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(RAW_COLUMNS))

COORDINATE_CONFLICTS_SQL = """
WITH p AS (SELECT city, count(*) AS pairs, CAST(sum(n) AS BIGINT) AS rows
           FROM (SELECT city, latitude, longitude, count(*) AS n FROM observations GROUP BY ALL)
           GROUP BY city),
d AS (SELECT city, count_if(n > 1) AS repeated_days
      FROM (SELECT city, date, count(*) AS n FROM observations GROUP BY ALL) GROUP BY city)
SELECT p.city, pairs, rows, repeated_days FROM p LEFT JOIN d ON p.city = d.city WHERE pairs > 1
"""

SERIES_GAPS_SQL = """
WITH d AS (SELECT DISTINCT city, latitude, longitude, date FROM observations),
g AS (SELECT *, date - lag(date) OVER (PARTITION BY city, latitude, longitude ORDER BY date) - 1 AS gap FROM d)
SELECT city, latitude, longitude, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY city, latitude, longitude
"""
