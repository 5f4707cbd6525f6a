"""Null-safe arithmetic.

Every ratio in the library goes through :func:`ratio`, so a zero or missing
denominator yields NULL instead of raising (ANSI mode) or producing infinity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)


def finite_or_null(col: Column) -> Column:
    """Turn NaN and +-infinity into NULL so NULL is the only missing value."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def change(current: Column, previous: Column) -> Column:
    """Relative change current / previous - 1, NULL on a zero or NULL base."""
    return ratio(current, previous) - F.lit(1.0)
