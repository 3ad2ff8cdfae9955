"""Exact decimal arithmetic for rounded means and shares.

Readings are decimal numbers stored as doubles.  Means are rounded "of the
exact decimal value, halves away from zero": each reading is scaled to a
whole number of millionths, sums stay integral (so they do not depend on row
order or partitioning), and one integral division does the rounding.  The
result is the double nearest to the rounded decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions.columns import col

MICRO = 1_000_000  # readings carry at most six decimals


def is_special(x) -> Column:
    """True for NaN and infinite readings, which have no decimal value."""
    v = col(x)
    return F.isnan(v) | (F.abs(v) == float("inf"))


def micro_units(x) -> Column:
    """A reading as a whole number of millionths (NULL, NaN and infinity give NULL).

    A reading with more decimals raises an error instead of being rounded.
    """
    v = col(x).cast("double")
    whole = F.round(v * MICRO)
    return F.when(~is_special(v), F.when(whole / MICRO == v, whole.cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("more than six decimals: "), v.cast("string"))).cast("long")))


def special_or(x, exact: Column) -> Column:
    """NaN if any reading of ``x`` in the group is NaN or infinite, else ``exact``.

    For aggregates: keeps the IEEE result of a plain mean or sum when a
    reading has no decimal value.
    """
    return F.when(F.count_if(is_special(x)) > 0, F.lit(float("nan"))).otherwise(exact)


def int_div(a: Column, b: Column) -> Column:
    """Integral division of longs (truncates toward zero)."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def rounded_quotient(num: Column, den: Column) -> Column:
    """The integer nearest to num / den for den > 0, halves away from zero."""
    num, den = num.cast("long"), den.cast("long")
    magnitude = int_div(F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -magnitude).otherwise(magnitude)


def rounded_mean(micro_sum: Column, count: Column, decimals: int) -> Column:
    """Mean of readings given as a sum of millionths, rounded to ``decimals``.

    NULL when ``count`` is 0 or NULL.
    """
    scale = 10 ** decimals
    if MICRO % scale:
        raise ValueError("decimals must not exceed six")
    q = rounded_quotient(micro_sum, count.cast("long") * (MICRO // scale))
    return F.when(count > 0, q.cast("double") / scale)


def rounded_share_pct(part: Column, total: Column, decimals: int = 1) -> Column:
    """100 * part / total rounded to ``decimals``, halves away from zero, exactly."""
    scale = 10 ** decimals
    q = rounded_quotient(part.cast("long") * (100 * scale), total)
    return F.when(total > 0, q.cast("double") / scale)


def exact_sum(x) -> Column:
    """Sum of decimal readings independent of row order, as a double.

    Adds the values as decimals with nine fractional digits, so every
    partitioning of the rows gives the same result.  NaN or infinite readings
    make the sum NaN; a reading with more decimals raises an error.
    """
    v = col(x).cast("double")
    exact = v.cast("decimal(38,9)")
    total = F.sum(F.when(~is_special(v), F.when(exact.cast("double") == v, exact).otherwise(
        F.raise_error(F.concat(F.lit("more than nine decimals: "), v.cast("string"))).cast("decimal(38,9)")))
    ).cast("double")
    return special_or(v, total)
