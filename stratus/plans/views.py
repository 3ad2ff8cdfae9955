"""Expose the input tables and the models to SQL as temporary views.

Views are lazy: each query over a model view plans the model from the raw
table again, so Catalyst prunes columns and pushes filters per query.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from stratus.plans import marts
from stratus.sources.schemas import TABLE_SCHEMAS
from stratus.sources.tables import read_table

MODEL_VIEWS = ["weather_features", "monthly_anomalies", "rain_streaks", "rain_streaks_exact",
               "monthly_trend", "wind_comfort", "heavy_rain_days_monthly", "city_thresholds"]


def register_views(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> list[str]:
    """Register the input tables and the models as temp views; returns their names."""
    names = []
    for table in TABLE_SCHEMAS:
        read_table(spark, data_dir, table).createOrReplaceTempView(table)
        names.append(table)
    for model in MODEL_VIEWS if models is None else models:
        getattr(marts, model)(spark, data_dir).createOrReplaceTempView(model)
        names.append(model)
    return names
