"""Parallel fetch of daily weather from an HTTP weather service.

The location list is split over executor tasks with ``mapInPandas``; each
task sends one GET per listing and lands every attempt as a row with its
status and body, exactly like the ``fetches`` table.  Retryable statuses
(429 and 5xx) are retried with back-off, each attempt landing its own row.
The number of partitions bounds the number of concurrent requests.

The transport is injectable: any picklable callable ``(params) -> (status,
body)``.  ``HttpTransport`` calls a real service with ``urllib``; tests pass
a deterministic stand-in, so nothing here needs the network to be checked.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.sources.locations import split_locations
from stratus.sources.schemas import DAILY_VARIABLES, FETCHES_SCHEMA

PAST_DAYS = 1095
TIMEZONE = "America/Los_Angeles"
RETRYABLE = {429, 500, 502, 503, 504}


def request_params(lat: str, lon: str, past_days: int = PAST_DAYS,
                   timezone: str = TIMEZONE) -> dict:
    """Query parameters of one daily request: history only, no forecast days."""
    return {
        "latitude": lat,
        "longitude": lon,
        "past_days": past_days,
        "forecast_days": 0,
        "daily": ",".join(DAILY_VARIABLES),
        "timezone": timezone,
    }


class HttpTransport:
    """GET ``base_url`` with the request parameters; returns (status, body)."""

    def __init__(self, base_url: str, timeout: float = 60.0):
        self.base_url = base_url
        self.timeout = timeout

    def __call__(self, params: dict) -> tuple[int, str | None]:
        url = f"{self.base_url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body
        except (urllib.error.URLError, TimeoutError) as err:
            return 503, json.dumps({"error": True, "reason": str(err)})


HELD_RESPONSES = 32  # kept in memory by a task at most
RESPONSE_COLUMNS = ["location_id", "city", "latitude", "longitude", "run_date", "requested_at",
                    "landed_at", "status", "body", "attempt"]


def _fetch_partition(transport: Callable, run_date: dt.date, past_days: int,
                     max_attempts: int, backoff_seconds: float):
    def run(batches):
        for pdf in batches:
            out = []  # responses not yet handed on
            for row in pdf.itertuples(index=False):
                if len(out) >= HELD_RESPONSES:
                    yield pd.DataFrame(out, columns=RESPONSE_COLUMNS)
                    out = []
                params = request_params(row.lat, row.lon, past_days)
                for attempt in range(1, max_attempts + 1):
                    requested = pd.Timestamp.now(tz="UTC")
                    status, body = transport(params)
                    landed = pd.Timestamp.now(tz="UTC")
                    out.append((row.location_id, row.name, row.lat, row.lon, run_date,
                                requested, landed, int(status), body, attempt))
                    if status not in RETRYABLE or attempt == max_attempts:
                        break
                    time.sleep(backoff_seconds * attempt)
            yield pd.DataFrame(out, columns=RESPONSE_COLUMNS)
    return run


def fetch_weather(locations: DataFrame, transport: Callable, run_date: dt.date,
                  partitions: int | None = None, past_days: int = PAST_DAYS,
                  max_attempts: int = 3, backoff_seconds: float = 60.0,
                  skip_invalid: bool = False) -> DataFrame:
    """Landed responses (``fetches`` schema) for every listing of ``locations``.

    ``locations`` has ``location_id``, ``name``, ``lat`` and ``lon`` (text).
    ``fetch_id`` hashes the listing, run date and attempt number.  With
    ``skip_invalid`` listings whose coordinates cannot be used are left out
    (see ``locations.split_locations`` for the quarantined ones) instead of
    being sent to the service, which would answer 400.  ``partitions`` tasks
    ask the service at the same time, by default one for each core.

    The result is lazy and every action would call the service again, so
    land it once with ``land_responses``.
    """
    listings = locations.select("location_id", "name", "lat", "lon")
    if skip_invalid:
        valid, _ = split_locations(listings)
        listings = listings.join(valid.select("location_id"), "location_id", "left_semi")
    listings = listings.repartition(partitions or listings.sparkSession.sparkContext.defaultParallelism)
    schema = ("location_id bigint, city string, latitude string, longitude string, "
              "run_date date, requested_at timestamp, landed_at timestamp, status int, "
              "body string, attempt int")
    landed = listings.mapInPandas(
        _fetch_partition(transport, run_date, past_days, max_attempts, backoff_seconds), schema)
    return landed.withColumn(
        "fetch_id", F.abs(F.xxhash64("location_id", "run_date", "attempt"))
    ).select(*FETCHES_SCHEMA.names)


def land_responses(landed: DataFrame, landing_dir: str) -> DataFrame:
    """Write fetched responses once to a new folder and return them read back.

    The streaming upsert reads such folders; downstream steps never call the
    service again.
    """
    landed.write.mode("errorifexists").parquet(landing_dir)
    return landed.sparkSession.read.schema(FETCHES_SCHEMA).parquet(landing_dir)
