"""The streaming upsert when responses are delivered again, and small defects of exact arithmetic."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from stratus.functions import columns as C
from stratus.functions.numeric import exact_sum, micro_units
from stratus.operators.features import weather_features
from stratus.operators.trends import monthly_trend
from tests.conftest import data_dir


def test_a_missing_reading_gives_no_comfort_score(spark):
    rows = spark.createDataFrame([(20.0, float("nan")), (float("nan"), 5.0), (20.0, None), (20.0, 10.0)], "t double, w double")
    scores = [r[0] for r in rows.select(C.comfort_score("t", "w", F.lit(0))).collect()]
    assert math.isnan(scores[0]) and math.isnan(scores[1]) and scores[2:] == [None, 95.0]


def test_version_text_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        plain = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:45:00' AS t").select(C.iso_seconds("t"))
        assert plain.first()[0] == "2026-03-08T02:45:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_readings_are_never_rounded_silently(spark):
    good = spark.createDataFrame([(12.3,), (-0.000001,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in good.select(micro_units("x")).collect()] == [12_300_000, -1, None, None]
    bad = spark.createDataFrame([(0.12345678912,)], "x double")
    for value in (micro_units("x"), exact_sum("x")):
        with pytest.raises(Exception, match="decimals"):
            bad.select(value).collect()
