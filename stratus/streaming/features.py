"""Row-level feature model kept current as raw rows stream in.

The feature model is a per-row projection and filter, so it streams as is:
each micro-batch of new raw files is appended to a Parquet sink.  The file
sink and the checkpoint make the output exactly-once across stops and
restarts: a restarted query resumes after the last committed batch, and
readers of the sink see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators.features import weather_features
from stratus.sources.schemas import RAW_SCHEMA


def stream_features(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the streaming feature job; returns the running ``StreamingQuery``."""
    raw = (spark.readStream.schema(RAW_SCHEMA)
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(source_dir))
    writer = (weather_features(raw).writeStream.format("parquet")
              .option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def run_features_stream(spark: SparkSession, source_dir: str, out_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Consume everything available in ``source_dir``, then return the sink table."""
    query = stream_features(spark, source_dir, out_dir, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(out_dir)
