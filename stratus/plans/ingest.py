"""Ingest jobs: location list, response validation, full refresh and upsert.

Jobs that replace the raw table write the new rows first and then have the
catalog table show them, so a failed write leaves the old rows in place.  They
return the rows as loaded.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import coverage, refresh
from stratus.operators import fetch_plan as planned
from stratus.session import new_work_dir
from stratus.sources import locations as loc
from stratus.sources import payloads
from stratus.sources.schemas import RAW_COLUMNS
from stratus.sources.tables import read_table, replace_table, written

DEFAULT_RUN_DATE = dt.date(2026, 3, 7)
PLAN_DATE = dt.date(2026, 3, 1)  # the day after the raw table's last one
RAW_TABLE = "raw.observations"
log = logging.getLogger("stratus.ingest")


@dataclass
class LoadReport:
    rows: DataFrame  # as loaded
    rows_loaded: int
    quarantine_path: str  # unusable responses with the reason


def location_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed location list with a validity flag per listing.

    Listings with unusable coordinates are also written to a quarantine
    folder under the shared folder, so they can be fixed at the source.
    """
    typed = loc.location_list(read_table(spark, data_dir, "locations"))
    typed.where(~F.col("valid")).write.mode("errorifexists").parquet(
        new_work_dir(spark, "locations") + "/quarantine")
    return typed


def fetch_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per distinct landed response, before any unnest."""
    return payloads.validation_report(read_table(spark, data_dir, "fetches"))


class UnusableResponses(RuntimeError):
    """Raised by a strict ingest when a chosen response cannot be loaded."""


def ingest(spark: SparkSession, data_dir: str, folder: str, run_date: dt.date = DEFAULT_RUN_DATE,
           strict: bool = False, table: str = RAW_TABLE) -> LoadReport:
    """Full refresh of the raw table from one run's responses, written to the new folder ``folder``.

    By default unusable responses are quarantined and the rest load.  With
    ``strict`` the run fails before touching the table, naming the first
    unusable locations and their status, as an all-or-nothing load would.
    """
    fetches = read_table(spark, data_dir, "fetches").where(F.col("run_date") == F.lit(run_date))
    responses = written(refresh.parsed(payloads.latest_per(fetches, ["location_id"])), f"{folder}/responses")
    if strict:
        bad = refresh.unusable(responses).limit(5).collect()
        if bad:
            listed = ", ".join(f"{r['city']} ({r['status']}, {r['verdict']})" for r in bad)
            raise UnusableResponses(f"unusable responses for {listed}")
    return load(spark, payloads.unnest(responses.where("usable")), responses, folder, table)


def load(spark: SparkSession, rows: DataFrame, responses: DataFrame, folder: str, table: str) -> LoadReport:
    """Replace the raw table with ``rows`` and set the unusable responses aside."""
    refresh.unusable(responses).write.parquet(f"{folder}/quarantine")
    loaded = replace_table(spark, table, rows.select(*RAW_COLUMNS), f"{folder}/observations")
    log.info("loaded %d rows into %s", loaded, table)
    return LoadReport(spark.table(table), loaded, f"{folder}/quarantine")


def weather_ingest(spark: SparkSession, data_dir: str,
                   run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Load one run into the raw table; return the loaded rows."""
    return ingest(spark, data_dir, new_work_dir(spark, "raw"), run_date).rows


def refresh_locations_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table after upserting every landed response; written, then read back."""
    folder = new_work_dir(spark, "upsert")
    responses = written(refresh.parsed(read_table(spark, data_dir, "fetches")), f"{folder}/responses")
    rows = refresh.refreshed(read_table(spark, data_dir, "observations"), responses)
    return load(spark, rows, responses, folder, RAW_TABLE).rows


def revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the latest usable responses revise relative to the loaded raw table."""
    folder = new_work_dir(spark, "revised")
    responses = written(refresh.parsed(read_table(spark, data_dir, "fetches")), f"{folder}/responses")
    # Only rows of these locations can be revised.  Written, their size is known, and the other rows aren't shuffled.
    locations = written(refresh.replaced_locations(responses), f"{folder}/locations")
    loaded = read_table(spark, data_dir, "observations").join(locations, refresh.LOCATION, "left_semi")
    return refresh.revised_readings(loaded, refresh.latest_rows(responses))


def station_coverage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose latest response leaves more than three of the last thirty days uncovered."""
    return coverage.station_coverage_alerts(read_table(spark, data_dir, "fetches"))


def fetch_plan(spark: SparkSession, data_dir: str, run_date: dt.date = PLAN_DATE) -> DataFrame:
    """The missing days to request for each listed place."""
    return planned.fetch_plan(read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "observations"), run_date)
