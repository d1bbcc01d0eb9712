"""The four data quality rules used to filter out invalid trips.

For-hire bases report no amounts or distance and often no locations. They are exempt from those
rules, because dropping such rows would remove most of the service from volume metrics. Trips with
zero passengers, zero fares, very long distances or unknown location ids are all kept.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import in_year, duration_in_range, seconds_between
from kerbflow.functions.numeric import above, at_least
from kerbflow.operators.selections import is_metered
from kerbflow.schema import DEFAULT_YEAR
from kerbflow.session import built_once

MAX_TRIP_SECONDS = 86_400
# Longer distances are meter errors. Cleaning keeps them; reports treat them as outliers.
MAX_PLAUSIBLE_MILES = 100


@built_once
def trip_seconds() -> Column:
    return seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))


def valid_pickup(year: int = DEFAULT_YEAR) -> Column:
    return in_year(F.col("pickup_datetime"), year)


def valid_locations() -> Column:
    has_locations = (
        F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull()
    )
    return ~is_metered() | has_locations


def valid_duration(max_seconds: int = MAX_TRIP_SECONDS) -> Column:
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    return dropoff.isNull() | duration_in_range(pickup, dropoff, 1, max_seconds)


def valid_amounts() -> Column:
    return ~is_metered() | (
        above(F.col("trip_distance"), 0)
        & at_least(F.col("fare_amount"), 0)
        & above(F.col("total_amount"), 0)
    )


@built_once
def rules(year: int = DEFAULT_YEAR) -> Mapping[str, Column]:
    """Return the rules by name, in reporting order. A null result counts as a violation."""
    return {
        "pickup": valid_pickup(year),
        "location": valid_locations(),
        "duration": valid_duration(),
        "amounts": valid_amounts(),
    }


def rule_violations(year: int = DEFAULT_YEAR) -> dict[str, Column]:
    """Return a non-null boolean column per rule that is true when a row violates it."""
    return {name: ~rule.eqNullSafe(True) for name, rule in rules(year).items()}


@built_once
def is_clean(year: int = DEFAULT_YEAR) -> Column:
    return reduce(and_, rules(year).values())


def is_rejected(year: int = DEFAULT_YEAR) -> Column:
    """Return a predicate matching exactly the rows that :func:`clean` drops."""
    return ~is_clean(year).eqNullSafe(True)


def clean(unified: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return the unified trips that pass every rule."""
    return unified.filter(is_clean(year))
