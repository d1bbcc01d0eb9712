"""Filters that select the trips for which a measure is meaningful."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.schema import METERED, PAYMENT_CODES, Feed


def from_feeds(feeds: Iterable[Feed]) -> Column:
    return F.col("trip_type").isin([feed.name for feed in feeds])


def is_metered() -> Column:
    return from_feeds(METERED)


def filter_feeds(trips: DataFrame, *feeds: Feed) -> DataFrame:
    return trips.filter(from_feeds(feeds))


def filter_metered(trips: DataFrame) -> DataFrame:
    """Keep yellow and green trips, the only ones with fares, distances and passenger counts."""
    return trips.filter(is_metered())


def filter_card_payments(trips: DataFrame) -> DataFrame:
    """Keep metered trips paid by card. Cash tips are recorded as zero and would lower averages."""
    return filter_metered(trips).filter(F.col("payment_type") == PAYMENT_CODES["card"])


def filter_located(trips: DataFrame, *location_cols: str) -> DataFrame:
    """Drop trips with a null in any of ``location_cols``, as nulls would top every ranking."""
    for column in location_cols:
        trips = trips.filter(F.col(column).isNotNull())
    return trips
