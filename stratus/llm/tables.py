"""Reading input tables, keeping intermediate ones, and grouping linked rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.functions import arrow_udf

from stratus.llm.words import slices
from stratus.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kept(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    This cuts the plan and survives lost executors.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def text_column(function: Callable[[pa.Array], pa.Array], kind: str, text: Column) -> Column:
    """Apply ``function`` to a text column, some hundred kilobytes of text at a time.

    The result counts as nondeterministic, so that a filter on it does not
    make Spark compute it a second time.
    """
    def whole(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], ["text"])
        parts = [function(part.column("text")) for part in slices(batch, "text")]
        return pa.concat_arrays(parts) if parts else function(texts)

    return arrow_udf(whole, kind).asNondeterministic()(text)


def rows_at_least(frame: DataFrame, n: int) -> bool:
    return frame.limit(n).count() >= n


def components(links: DataFrame) -> DataFrame:
    """Connected groups of an undirected graph.

    ``links`` has two long columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, the smallest node that can be reached from it; nodes without
    a link to another node are absent.  Each round ties every neighbour of a
    node to the smallest one around (first the larger neighbours, then the
    smaller), until nothing changes; rounds grow with the logarithm of the
    group size.  No group is gathered in one task.
    """
    edges = kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = kept(smaller.where("a != b").unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
        # Done when each node is tied to one other only, which isn't tied to a smaller one.
        ties = edges.groupBy("a").agg(F.count("*").alias("n"), F.lit(0).alias("below")).unionByName(
            edges.groupBy(F.col("b").alias("a")).agg(F.lit(0).cast("bigint").alias("n"), F.lit(1).alias("below")))
        ties = ties.groupBy("a").agg(F.sum("n").alias("n"), F.sum("below").alias("below"))
        if ties.where("n > 1 or (n > 0 and below > 0)").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def summed(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None], pieces: int = 16,
           kind: type = np.float64) -> np.ndarray | None:
    """Add up one array for each task, as ``function`` makes it from the task's rows; None if there are none.

    The arrays meet in pieces, batch by batch, so only one array's worth of
    numbers reaches the driver.  They travel as ``kind`` and add up in double
    precision.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = function(batches)
        if own is not None:
            parts = [part.astype(kind).tobytes() for part in np.array_split(own, pieces)]
            yield pa.record_batch([pa.array(range(pieces), pa.int32()), pa.array(parts, pa.binary())], ["piece", "part"])

    def add(piece: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(part.as_buffer(), kind).astype(np.float64) for batch in batches for part in batch["part"])
        yield pa.record_batch([pa.array([piece[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["piece", "part"])

    columns = "piece int, part binary"
    found = sorted(rows.mapInArrow(make, columns).groupBy("piece").applyInArrow(add, columns).collect())
    return np.frombuffer(b"".join(row["part"] for row in found), np.float64).copy() if found else None


def labelled_sample(labels: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """At most ``most`` rows with a key, the same ones each time: those with the lowest hashes."""
    return labels.where(F.col(key).isNotNull()).dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(most)
