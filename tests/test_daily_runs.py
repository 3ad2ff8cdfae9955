"""The daily work, coverage alerts and published tables, over responses and rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql.utils import AnalysisException

from stratus.operators.coverage import station_coverage_alerts
from stratus.operators.fetch_plan import fetch_plan
from stratus.plans import publish
from stratus.plans.daily_runs import run_days
from stratus.session import new_work_dir
from stratus.sources.schemas import DAILY_VARIABLES, TABLE_SCHEMAS
from tests.test_golden import raw_rows

D = dt.date
RUN = D(2026, 3, 1)


def body(run_date=RUN, days=40, code=3, **changes):
    """A good response: the given number of days that end the day before the run."""
    time = [str(run_date - dt.timedelta(n)) for n in range(days, 0, -1)]
    daily = {"time": time} | {v: [code if v == "weather_code" else 5.0] * days for v in DAILY_VARIABLES}
    return json.dumps({"daily": daily | changes})


def landed(spark, rows):
    """Responses from (location_id, city, run_date, minute, status, body)."""
    full = [(n, i, city, str(i), "2.5", run, dt.datetime(run.year, run.month, run.day, 3, minute), dt.datetime(2026, 4, 1), status, text)
            for n, (i, city, run, minute, status, text) in enumerate(rows)]
    return spark.createDataFrame(full, "fetch_id long, location_id long, city string, latitude string, longitude string, run_date date, "
                                       "requested_at timestamp, landed_at timestamp, status int, body string")


def test_coverage_counts_recent_days_of_the_latest_response(spark):
    hole = [5.0] * 36 + [None] * 4
    rows = [(1, "A", RUN, 0, 200, body()), (2, "B", RUN, 0, 200, body(temperature_2m_mean=hole)),
            (3, "C", RUN, 0, 200, body(precipitation_sum=[None] * 12 + [1.0] * 28)),
            (4, "D", RUN, 0, 200, body()), (4, "D", RUN, 5, 503, "busy"), (5, "E", RUN, 0, 503, None), (5, "E", RUN, 5, 200, body(days=29)),
            (6, "F", RUN, 0, 200, "{}"), (7, "G", RUN, 0, 200, body(uv_index_max=[1.0])), (8, "H", RUN, 0, 200, body(D(2026, 2, 25))),
            (9, "I", RUN, 0, 200, body(time=[]))]
    fetches = landed(spark, rows)
    got = {r.location_id: (r.status, r.verdict, r.missing_days, r.alert) for r in station_coverage_alerts(fetches.union(fetches)).collect()}
    assert got == {
        1: (200, "ok", 0, False), 2: (200, "ok", 4, True), 3: (200, "ok", 2, False), 4: (503, "http_error", 30, True),
        5: (200, "ok", 1, False), 6: (200, "no_daily", 30, True), 7: (200, "short_measure", 30, True), 8: (200, "ok", 4, True),
        9: (200, "empty_time", 30, True)}


def test_plan_asks_only_for_days_that_are_missing(spark):
    listings = spark.createDataFrame([(7, "A", " 1.0", "2"), (5, "A", "+1", "2.00"), (8, "B", "3", "4"), (9, "C", "1,5", "2")],
                                     "location_id long, name string, lat string, lon string")
    rows = [{"date": D(2026, 2, d)} for d in (18, 20, 21, 21, 24)] + [
        {"date": D(2026, 2, 22), "temp_mean": None}, {"date": D(2026, 2, 23), "city": "B"}, {"date": D(2026, 3, 1)}]
    plan = fetch_plan(listings, raw_rows(spark, rows), D(2026, 2, 26), days=7)
    assert sorted((r.location_id, r.city, r.start_date.day, r.end_date.day, r.days) for r in plan.collect()) == [
        (5, "A", 19, 19, 1), (5, "A", 22, 23, 2), (5, "A", 25, 25, 1), (8, "B", 19, 25, 7)]


@pytest.fixture(scope="module")
def runs(spark):
    """Five days: clean, two stations in one city, nothing usable, clean, clean."""
    days = [RUN + dt.timedelta(n) for n in range(5)]
    rows = [(1, "A", days[0], 0, 200, body()), (2, "B", days[0], 0, 200, body()), (3, "x" * 101, days[0], 0, 200, body()),
            (4, "D", days[0], 0, 200, body(code=1000)),
            (1, "A", days[1], 0, 200, body()), (2, "A", days[1], 0, 200, body()),
            (1, "A", days[2], 0, 200, body()), (1, "A", days[2], 9, 500, None),
            (1, "A", days[3], 0, 200, body(days[3])), (2, "y" * 100, days[4], 0, 200, body(code=999))]
    fetches = landed(spark, rows)
    root = new_work_dir(spark, "test-runs")
    history = spark.createDataFrame([], TABLE_SCHEMAS["trend_history"])
    log = run_days(spark, fetches.union(fetches), history, root, table="test_raw.observations")
    return root, days, [tuple(r) for r in log.orderBy("run_date").collect()]


def test_log_tells_what_each_run_did(runs):
    _, days, log = runs
    assert log == [(days[0], 4, 2, 80, 0, True, False), (days[1], 2, 0, 80, 3, False, True), (days[2], 1, 1, 0, None, False, False),
                   (days[3], 1, 0, 40, 0, True, True), (days[4], 1, 0, 40, 0, True, True)]


def test_newest_loads_stay_and_failed_runs_leave_the_histories(spark, runs):
    root, days, _ = runs
    assert spark.table("test_raw.observations").select("city").distinct().first().city == "y" * 100
    assert spark.read.parquet(f"{root}/run_date={days[1]}/observations").count() == 80
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{root}/run_date={days[0]}/observations")
    reasons = spark.read.parquet(f"{root}/run_date={days[0]}/responses").where("not usable")
    assert [r.verdict for r in reasons.collect()] == ["too_long"] * 2
    # Three snapshots were taken, none of them by the run whose checks failed.
    folder = f"{root}/snapshots/snapshot_anomalies".removeprefix("file:")
    assert len([name for name in os.listdir(folder) if name.startswith("run=2")]) == 3


def test_published_tables_change_only_after_every_mart_is_built(spark, tmp_path, monkeypatch):
    for name, cities in (("old", "A"), ("new", "AB")):
        rows = [{"date": D(2024, 1, d), "city": c} for d in (1, 2) for c in cities]
        raw_rows(spark, rows).write.parquet(f"{tmp_path}/{name}/observations.parquet")
    names = publish.publish(spark, f"{tmp_path}/old", "test_marts")
    counts = lambda: [spark.table(name).count() for name in names]
    assert names[0] == "test_marts.anomaly_detection" and counts() == [1, 2, 1, 2]

    def broken(*_):
        raise RuntimeError("no such mart")

    with monkeypatch.context() as patch:
        patch.setitem(publish.PUBLISHED, "wind_comfort_analysis", (broken, "wind_comfort"))
        with pytest.raises(RuntimeError):
            publish.publish(spark, f"{tmp_path}/new", "test_marts")
    assert counts() == [1, 2, 1, 2]
    assert publish.publish(spark, f"{tmp_path}/new", "test_marts") == names and counts() == [2, 4, 2, 4]
