"""The daily work, run for every date of landed responses, with a log.

Each run loads the raw table from that day's responses, builds and checks the
marts, and takes the history snapshots if every check passes.  A run that
loads nothing leaves everything as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.plans.pipeline import RUN_TIME, gated_refresh_to
from stratus.session import new_work_dir
from stratus.sources.payloads import checked_run, unnest
from stratus.sources.tables import point_table, read_table, remove_folder


def run_days(spark: SparkSession, fetches: DataFrame, trend_history: DataFrame, root: str, keep: int = 3,
             table: str = "raw.observations") -> DataFrame:
    """Run the daily work for each run date under ``root``, a new folder; one log row per date.

    ``root`` gets, for each date, the checked responses with the reason why
    some are unusable, the raw rows, the marts and the check report.  Catalog
    table ``table`` shows the newest complete load.  Of the loads made here,
    the newest ``keep`` stay readable; older raw rows and marts are removed.
    """
    dates = [row.run_date for row in fetches.select("run_date").distinct().orderBy("run_date").collect()]
    log, loads = [], []
    for date in dates:
        folder = f"{root}/run_date={date}"
        # Written with their parsed bodies, so that these are parsed once.
        checked_run(fetches, date).write.parquet(f"{folder}/responses")
        responses = spark.read.parquet(f"{folder}/responses")
        chosen, unusable = responses.agg(F.count("*"), F.count_if(~F.col("usable"))).first()
        unnest(responses.where("usable")).write.parquet(f"{folder}/observations")
        raw = spark.read.parquet(f"{folder}/observations")
        n_rows = raw.count()
        failed, taken = None, False
        if n_rows:
            point_table(spark, table, f"{folder}/observations")
            outcome = gated_refresh_to(spark, raw, folder, dt.datetime.combine(date, RUN_TIME), trend_history,
                                       snapshot_dir=f"{root}/snapshots")
            failed, taken = outcome.failed_checks, outcome.snapshots_taken
            loads.append(date)
            for old in loads[:-keep][-1:]:
                for part in ("observations", "marts"):
                    remove_folder(spark, f"{root}/run_date={old}/{part}")
        log.append((date, chosen, unusable, n_rows, failed, taken))
    rows = [(*row, row[0] in loads[-keep:]) for row in log]
    return spark.createDataFrame(rows, "run_date date, responses bigint, quarantined bigint, rows_loaded bigint, "
                                       "failed_checks bigint, snapshots_taken boolean, kept boolean")


def daily_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily work for every date of the landed responses; returns the log."""
    return run_days(spark, read_table(spark, data_dir, "fetches"), read_table(spark, data_dir, "trend_history"),
                    new_work_dir(spark, "daily_runs"))
