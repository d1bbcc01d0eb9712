"""Comparisons and ratios for meter readings and counts.

Spark orders NaN above every number, so ``NaN > 0`` is true. Use :func:`above` and :func:`at_least`
for lower bounds so that NaN readings are not treated as large values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def above(value: Column, bound: float) -> Column:
    return (value > bound) & ~F.isnan(value)


def at_least(value: Column, bound: float) -> Column:
    return (value >= bound) & ~F.isnan(value)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is zero.

    Dividing last preserves ties such as 1.005 for later rounding.
    """
    return F.try_divide(100 * part, total)
