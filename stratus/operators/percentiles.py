"""Grouped percentiles, exact and approximate, in one pass over the rows.

Exact percentiles use the continuous definition: the value at rank p(n-1)
(from 0) of the n non-null values sorted ascending, interpolated linearly
between its two neighbours.  The aggregate counts distinct values map-side, so
its state is bounded by the number of distinct readings, not rows: readings
carry one or two decimals, and one group holding a third of all rows costs no
more than any other.

Approximate percentiles use Spark's ``percentile_approx`` sketch, whose rank
error is at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: list[str],
                      specs: dict[str, tuple[str, float]]) -> DataFrame:
    """One row per distinct ``keys`` with a column per spec ``name: (column, p)``.

    A percentile is NULL when its column has no non-null value in the group.
    """
    return df.groupBy(*keys).agg(
        *[F.percentile(F.col(c).cast("double"), p).alias(name) for name, (c, p) in specs.items()])


def approx_percentiles(df: DataFrame, keys: list[str], specs: dict[str, tuple[str, float]],
                       accuracy: int = 1000) -> DataFrame:
    """Like ``exact_percentiles`` with rank error at most n / ``accuracy``."""
    return df.groupBy(*keys).agg(
        *[F.percentile_approx(F.col(c).cast("double"), p, accuracy).alias(name)
          for name, (c, p) in specs.items()])
