"""Joining many rows to one value row per group, when one group may be huge.

A plain equi-join on the group key sends all rows of a group to one task.
When the join feeds an aggregate on the same key, adaptive execution cannot
split that task either (the split would break the partitioning the
aggregate relies on).  ``join_to_groups`` therefore salts: each large-side
row gets a salt derived from its own content (deterministic, so a lost task
recomputes the same rows), and each small-side row is repeated once per salt
value with ``explode(sequence(...))``.  A group's rows spread over
``buckets`` tasks; the small side grows by the same fixed factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 32
ROWS_PER_TASK = 250_000
LISTED_ROWS = 1_000_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` to: one for each core at least, and more if a task's memory would grow otherwise."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def listed(keys: DataFrame) -> DataFrame:
    """A list of keys that rows are kept or dropped by, sent to every task unless it is very long.

    So the rows needn't be shuffled, even if Spark can't tell how short the list is.
    """
    return F.broadcast(keys) if keys.count() <= LISTED_ROWS else keys


def join_to_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "left",
                   buckets: int = SALT_BUCKETS, spread: list[str] | None = None) -> DataFrame:
    """``rows`` joined to ``groups`` (one row per key) on ``keys``, salted over ``buckets``.

    ``spread`` names the ``rows`` columns the salt is hashed from (default:
    all columns of ``rows``).
    """
    if how not in ("left", "inner"):
        raise ValueError("only left and inner joins keep every large-side row in one place")
    spread = list(rows.columns) if spread is None else spread
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(buckets)).cast("int"))
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")
