"""Ingest, validation and upsert checked against plain-Python versions on the small tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from stratus.plans import ingest
from stratus.sources.schemas import MEASURE_FIELDS, RAW_SCHEMA
from stratus.sources.tables import replace_table
from tests.conftest import data_dir
from tests.helpers import same_rows

FOLDERS = ["sf0.01", "odd"]
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
STORED = [f for f, _ in MEASURE_FIELDS]


def folder_or_skip(name):
    path = data_dir(name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def number(text):
    t = (text or "").strip()
    return float(t) if DECIMAL.match(t) else None


def brute_verdict(status, body):
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    daily = obj.get("daily") if isinstance(obj, dict) else None
    if status != 200:
        return "http_error", None if daily is None else len(daily.get("time") or [])
    if not isinstance(obj, dict):
        return "not_json", None
    if daily is None:
        return "no_daily", None
    time = daily.get("time")
    n = len(time or [])
    if not time:
        return "empty_time", n
    arrays = [daily.get(m) for m in STORED]
    if any(a is None for a in arrays):
        return "missing_measure", n
    if any(len(a) < n for a in arrays):
        return "short_measure", n
    if any(len(a) > n for a in arrays):
        return "long_measure", n
    return "ok", n


def brute_rows(r):
    daily = json.loads(r["body"]).get("daily") or {}
    out = []
    for i, day in enumerate(daily.get("time") or []):
        row = {"latitude": number(r["latitude"]), "longitude": number(r["longitude"]),
               "date": dt.date.fromisoformat(day), "city": r["city"]}
        for field, column in MEASURE_FIELDS:
            v = daily[field][i]
            row[column] = (None if v is None else str(v)) if column == "weather_code" else v
        out.append(row)
    return out


def fetches_pdf(spark, path):
    return spark.read.parquet(f"{path}/fetches.parquet").toPandas()


@pytest.mark.parametrize("folder", FOLDERS)
def test_validation_report_matches_plain_python(spark, folder):
    path = folder_or_skip(folder)
    raw = fetches_pdf(spark, path).drop_duplicates("fetch_id")
    expected = pd.DataFrame(
        [(r.fetch_id, r.location_id, r.run_date, r.status, *brute_verdict(r.status, r.body))
         for r in raw.itertuples()],
        columns=["fetch_id", "location_id", "run_date", "status", "verdict", "n_days"])
    actual = ingest.fetch_validation_report(spark, path).toPandas()
    assert same_rows(actual, expected) == []


ROW = tuple([1.0, 2.0, dt.date(2024, 1, 1)] + [1.0] * 12 + ["3"] + [1.0] * 3 + ["A"])


def test_failed_refresh_keeps_the_old_table(spark, tmp_path):
    good = spark.createDataFrame([ROW], RAW_SCHEMA)
    failing = good.withColumn("temp_max", F.raise_error(F.lit("boom")).cast("double"))
    with pytest.raises(Exception, match="boom"):
        replace_table(spark, "raw_test.kept", failing, f"{tmp_path}/first")
    assert spark.table("raw_test.kept").count() == 0  # created with its columns all the same
    assert replace_table(spark, "raw_test.kept", good.union(good), f"{tmp_path}/second") == 2
    with pytest.raises(Exception, match="boom"):
        replace_table(spark, "raw_test.kept", failing, f"{tmp_path}/third")
    assert spark.table("raw_test.kept").count() == 2
    assert replace_table(spark, "raw_test.kept", good, f"{tmp_path}/fourth") == spark.table("raw_test.kept").count() == 1
    with pytest.raises(ValueError, match="columns"):
        replace_table(spark, "raw_test.kept", good.drop("city"), f"{tmp_path}/fifth")


def test_strict_ingest_fails_naming_the_location(spark, tmp_path):
    path = folder_or_skip("sf0.01")
    fetches = spark.read.parquet(f"{path}/fetches.parquet")
    bad_runs = [r["run_date"] for r in fetches.where("status <> 200").select("run_date").distinct().collect()]
    before = 0
    for run_date in bad_runs:
        try:
            ingest.ingest(spark, path, f"{tmp_path}/{run_date}", run_date, strict=True, table="raw_test.strict")
            before = spark.table("raw_test.strict").count()
        except ingest.UnusableResponses as err:
            assert "(" in str(err)
            loaded = spark.table("raw_test.strict").count() if spark.catalog.tableExists("raw_test.strict") else 0
            assert loaded == before
            return
    pytest.skip("every failed attempt was followed by a usable retry")


def test_only_rows_of_answered_locations_are_compared(spark):
    plan = ingest.revised_readings(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 2  # one picks the latest responses, the other the loaded rows
