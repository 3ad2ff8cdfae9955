"""Reading a kept history as it stood at a past moment, and comparing it with today's mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.snapshots import timestamp
from stratus.operators.trends import MONTHLY_TREND_SQL

MONTH = ["city", "year", "month"]


def as_of(history: DataFrame, moment, keys: list[str]) -> DataFrame:
    """The history rows valid at ``moment``, one per key.

    Where several are, the one that began last counts, and of these the one
    with the greatest version.
    """
    at = timestamp(moment)
    valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    rest = [c for c in history.columns if c not in (*keys, "valid_from", "version_id")]
    newest = F.max(F.struct("valid_from", "version_id", *rest)).alias("row")
    return valid.groupBy(*keys).agg(newest).select(*keys, "row.*").select(*history.columns)


def trend_as_reported(trend: DataFrame, history: DataFrame, moment) -> DataFrame:
    """Per city and month: the temperatures reported at ``moment`` beside the current ones.

    ``status`` tells rows that were ``dropped``, ``added`` or ``revised`` since
    from those that are the ``same``.
    """
    measures = ["avg_temp", "ma_3m_temp"]
    old = as_of(history, moment, MONTH).select(*MONTH, *[F.col(c).alias(f"reported_{c}") for c in measures], F.lit(True).alias("old"))
    new = trend.select(*MONTH, *[F.col(c).alias(f"current_{c}") for c in measures], F.lit(True).alias("new"))
    same = [F.col(f"reported_{c}").eqNullSafe(F.col(f"current_{c}")) for c in measures]
    status = (F.when(F.col("new").isNull(), "dropped").when(F.col("old").isNull(), "added")
              .when(same[0] & same[1], "same").otherwise("revised"))
    return old.join(new, MONTH, "full_outer").select(
        *MONTH, "reported_avg_temp", "current_avg_temp", "reported_ma_3m_temp", "current_ma_3m_temp",
        F.round(F.col("current_avg_temp") - F.col("reported_avg_temp"), 2).alias("change"), status.alias("status"))


# The comparison in SQL over ``weather_features`` and ``trend_history``, at noon of 27 February 2026.
TREND_AS_REPORTED_SQL = f"""
WITH h AS (SELECT * FROM trend_history
           WHERE valid_from <= TIMESTAMP '2026-02-27 12:00:00' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-02-27 12:00:00')
           QUALIFY row_number() OVER (PARTITION BY city, year, month ORDER BY valid_from DESC, version_id DESC) = 1),
t AS ({MONTHLY_TREND_SQL})
SELECT coalesce(h.city, t.city) AS city, coalesce(h.year, t.year) AS year, coalesce(h.month, t.month) AS month,
       h.avg_temp AS reported_avg_temp, t.avg_temp AS current_avg_temp,
       h.ma_3m_temp AS reported_ma_3m_temp, t.ma_3m_temp AS current_ma_3m_temp, round(t.avg_temp - h.avg_temp, 2) AS change,
       CASE WHEN t.city IS NULL THEN 'dropped' WHEN h.city IS NULL THEN 'added'
            WHEN h.avg_temp IS DISTINCT FROM t.avg_temp OR h.ma_3m_temp IS DISTINCT FROM t.ma_3m_temp THEN 'revised'
            ELSE 'same' END AS status
FROM h FULL JOIN t ON h.city = t.city AND h.year = t.year AND h.month = t.month
"""
