"""Wall-clock date and time arithmetic that is independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``date_format`` first convert a ``timestamp_ntz`` to an
instant, which shifts times around DST transitions. These expressions avoid that conversion.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
SUNDAY, SATURDAY = 1, 7
MINUTES_PER_DAY = 1_440


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def in_period(timestamp: Column, start: date, end: date) -> Column:
    """Check whether ``timestamp`` is in the half-open date range ``[start, end)``."""
    return (timestamp >= midnight(start)) & (timestamp < midnight(end))


def in_year(timestamp: Column, year: int) -> Column:
    return in_period(timestamp, date(year, 1, 1), date(year + 1, 1, 1))


def on_dates(timestamp: Column, dates: Sequence[date]) -> Column:
    """Match timestamps on any of ``dates`` (non-empty). A range check enables row group pruning."""
    in_range = in_period(timestamp, min(dates), max(dates) + timedelta(days=1))
    return in_range & F.to_date(timestamp).isin(*dates)


def month_bounds(year: int, month: int) -> tuple[date, date]:
    """Return the first day of the month and the first day of the next month."""
    return date(year, month, 1), date(year + month // 12, month % 12 + 1, 1)


def dates_between(start: date, end: date) -> Column:
    """Return an array of dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.sequence(
        F.to_date(midnight(start)), F.date_sub(F.to_date(midnight(end)), 1)
    )


def days_in_month(year: Column, month: Column) -> Column:
    return F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))


def days_in_year(year: Column) -> Column:
    return F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, truncated towards zero."""
    return (end - start).cast("long")


def epoch_second(timestamp: Column) -> Column:
    """Convert ``timestamp`` to whole seconds since the Unix epoch."""
    return F.unix_timestamp(timestamp)


def epoch_hour(timestamp: Column) -> Column:
    """Convert ``timestamp`` to hours since the Unix epoch, rounded down."""
    return F.floor(epoch_second(timestamp) / 3_600)


def epoch_hour_to_timestamp(hours: Column) -> Column:
    return midnight(date(1970, 1, 1)) + F.make_dt_interval(hours=hours.cast("int"))


def duration_in_range(
    start: Column, end: Column, min_seconds: int, max_seconds: int
) -> Column:
    """Check whether :func:`seconds_between` is within an inclusive range.

    Subtracting epoch seconds is several times cheaper and overestimates by at most one second, so
    the exact check only runs for trips near or outside the bounds.
    """
    fast_check = (epoch_second(end) - epoch_second(start)).between(
        min_seconds + 1, max_seconds
    )
    return fast_check | seconds_between(start, end).between(min_seconds, max_seconds)


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.regexp_replace(day.cast("string"), r"-\d\d$", "")


def day_name(day: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, DAY_NAMES)), F.dayofweek(day))


def day_type(day: Column) -> Column:
    return F.when(F.dayofweek(day).isin(SUNDAY, SATURDAY), "weekend").otherwise(
        "weekday"
    )
