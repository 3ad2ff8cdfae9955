"""The command-line runner lists and runs jobs."""

from __future__ import annotations

from stratus.__main__ import jobs


def test_models_are_queryable_as_views(spark):
    from stratus.plans.views import register_views
    from tests.conftest import data_dir

    names = register_views(spark, data_dir("sf0.001"))
    assert "monthly_anomalies" in names and "observations" in names
    top = spark.sql("SELECT city, sum(anomaly_days) AS n FROM monthly_anomalies "
                    "GROUP BY city ORDER BY n DESC, city LIMIT 1").collect()
    assert len(top) == 1
