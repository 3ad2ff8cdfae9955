from __future__ import annotations

import functools
import os
import tempfile

import duckdb
import pytest

from stratus.plans import marts
from stratus.session import local_session

TABLES = ["observations", "locations", "fetches", "trend_history"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="stratus-tests", cores=8, shuffle_partitions=8)
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


MODELS = ["weather_features", "monthly_anomalies", "rain_streaks", "monthly_trend", "wind_comfort"]


@functools.cache
def written_models(spark, folder: str) -> dict[str, str]:
    """The models of a folder's raw table as Parquet, for SQL that reads them by name."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in MODELS:
        getattr(marts, name)(spark, folder).write.parquet(f"{root}/{name}")
    return {name: f"{root}/{name}/*.parquet" for name in MODELS}


def duck(folder: str, spark):
    con = duckdb.connect()
    for name, path in written_models(spark, folder).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con
