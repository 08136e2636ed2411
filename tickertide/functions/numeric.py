"""Arithmetic with explicit rules for missing values and zero denominators."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    covar_pop,
    lit,
    nanvl,
    stddev_pop,
    try_divide,
    when,
)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def relative_change(value: Column, base: Column) -> Column:
    """Return ``value / base - 1``, or null when the base is 0 or null."""
    return try_divide(value, base) - 1


def positive_part(value: Column) -> Column:
    """Clip negative values to 0, preserving nulls."""
    return when(value <= 0, 0.0).otherwise(value)


def ceil_fraction(count: Column, ratio: float) -> Column:
    """Compute ``ceil(count * ratio)`` with an integer ratio, since 100 * 0.55 > 55 in floats."""
    if not 0 < ratio <= 1:
        raise ValueError(f"ratio must be above 0 and at most 1, not {ratio}")
    fraction = Fraction(ratio).limit_denominator(1_000_000)
    return ceil(count.cast("bigint") * fraction.numerator / fraction.denominator)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, aggregated over rows where both values are non-null.

    The result is null for fewer than three such rows or a constant column. Constants are detected
    with min and max, because a variance merged across partitions may not be exactly 0.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    is_defined = (F.count(x) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
