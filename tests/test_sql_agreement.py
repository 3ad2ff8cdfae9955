"""Every job with an SQL statement of its result agrees with DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from stratus.plans import forecast, ingest, marts, quality, reports
from stratus.plans.sql import QUERIES
from stratus.sources.locations import LOCATION_LIST_SQL
from tests.conftest import data_dir, duck
from tests.helpers import same_rows

MODULES = [marts, reports, quality, forecast, ingest]
STATEMENTS = {**QUERIES, "location_list": LOCATION_LIST_SQL}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, folder, name):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    actual = job(name)(spark, path).toPandas()
    expected = duck(path, spark).sql(STATEMENTS[name]).df()
    assert same_rows(actual, expected) == []
