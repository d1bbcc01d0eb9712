"""Shares of totals, period-over-period changes and rankings.

These helpers expect pre-aggregated input. Their windows then span days or locations, whose
cardinality does not grow with the number of trips.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.numeric import percent


def total_of(measure: Column | str, *within: str) -> Column:
    """Sum ``measure`` over a window partitioned by ``within``."""
    return F.sum(measure).over(Window.partitionBy(*within))


def share_of_total(measure: str, *within: str) -> Column:
    """Return each row's fraction of its group's total, or null if the total is zero."""
    return F.try_divide(measure, total_of(measure, *within))


def percent_of_total(measure: str) -> Column:
    """Return each row's percentage of the grand total, rounded to two decimal places."""
    return F.round(percent(F.col(measure), total_of(measure)), 2)


def period_change(
    df: DataFrame, order_by: str, measure: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous`` (the measure in the preceding available period) and ``pct_change``."""
    previous = F.lag(measure).over(Window.partitionBy(*within).orderBy(order_by))
    return df.withColumn("previous", previous).withColumn(
        "pct_change", percent(F.col(measure) - F.col("previous"), F.col("previous"))
    )


def top_k(
    df: DataFrame, measure: Column | str, tiebreakers: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows by descending measure; ``tiebreakers`` make it deterministic."""
    return df.orderBy(*_descending_order(measure, tiebreakers)).limit(k)


def top_n_per_group(
    df: DataFrame,
    group_by: str,
    measure: Column | str,
    tiebreakers: Sequence[str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows per group by measure, with a 1-based row number in ``rn``."""
    window = Window.partitionBy(group_by).orderBy(
        *_descending_order(measure, tiebreakers)
    )
    return (
        df.withColumn("rn", F.row_number().over(window))
        .filter(F.col("rn") <= n)
        .withColumn("rn", F.col("rn").cast("long"))
    )


def _descending_order(
    measure: Column | str, tiebreakers: Sequence[str]
) -> list[Column]:
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tiebreakers)]
