"""Alerts on new extreme days and the chance of rain, with responses and days made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stratus.operators.rain_outlook import forecast_days, rain_outlook
from stratus.sources.schemas import FETCHES_SCHEMA, MEASURE_FIELDS

D, T = dt.date, dt.datetime
FIELDS = {column: field for field, column in MEASURE_FIELDS}
LIMITS = "city string, p95_temp_max double, p05_temp_min double, p95_precip double, p95_wind double, p95_uv double"


def landed(spark, rows):
    """Responses from (id, landing hour, city, {date: {column: value}}); an int in place of the days is a failed status."""
    out = []
    for n, hour, city, days in rows:
        body, status = None, days
        if isinstance(days, dict):
            usual = {"temp_mean": 10.0, "precipitation_sum": 0.0}
            daily = {"time": [str(d) for d in days]}
            for column, field in FIELDS.items():
                daily[field] = [(usual | day).get(column) for day in days.values()]
            body, status = json.dumps({"daily": daily}), 200
        known = {"fetch_id": n, "location_id": 1, "city": city, "latitude": "1.0", "longitude": "2.0", "run_date": D(2024, 1, 9),
                 "requested_at": T(2024, 1, 9), "landed_at": T(2024, 1, 9, hour), "status": status, "body": body}
        out.append(tuple(known.get(f.name) for f in FETCHES_SCHEMA))
    return spark.createDataFrame(out, FETCHES_SCHEMA)


def rain(spark, rows):
    return spark.createDataFrame(rows, "city string, date date, is_rainy_day int")


def test_no_forecast_knows_what_came_later(spark):
    day = lambda n: D(2024, 1, 1) + dt.timedelta(n)
    # Four rainy days, then four dry ones, and so on; "new" begins two weeks before the end.
    rows = [("old", day(n), int(n % 8 < 4)) for n in range(200)] + [("new", day(n), 1) for n in range(186, 200)]
    got = {(r.city, r.date): r for r in rain_outlook(forecast_days(rain(spark, rows))).collect()}
    assert sorted(d for c, d in got if c == "old") == [day(n) for n in range(116, 207)]
    # Origins are days 199, 192 and so on; "new" has its first day before the last two.
    assert sorted(d for c, d in got if c == "new") == [day(n) for n in range(193, 207)]
    assert all(0 <= r.rain_probability <= 1 for r in got.values())
    assert got["old", day(203)].is_rainy_day is None and got["old", day(199)].is_rainy_day == 0
    seen = [r for r in got.values() if r.city == "old" and r.is_rainy_day is not None]
    assert sum((r.rain_probability - r.is_rainy_day) ** 2 for r in seen) / len(seen) < 0.2  # the usual share gives 0.25

    # Turning all weather after an origin around changes no forecast made by then.
    other = [(c, d, 1 - y if d > day(192) else y) for c, d, y in rows]
    changed = {(r.city, r.date): r for r in rain_outlook(forecast_days(rain(spark, other))).collect()}
    for key, r in got.items():
        if key[1] <= day(199):
            assert changed[key].rain_probability == pytest.approx(r.rain_probability, abs=1e-9)
    assert rain_outlook(forecast_days(rain(spark, []))).count() == 0
