"""Hourly and route rollups used by most reports.

Trips are grouped by numeric hour and location keys. Calendar columns and location names are added
after aggregation, for a few thousand hours or routes instead of for every trip.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import epoch_hour, epoch_hour_to_timestamp
from kerbflow.operators.counting import count_trips
from kerbflow.operators.enrich import add_calendar
from kerbflow.schema import ROUTE


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per service and pickup hour, and add the calendar columns for that hour."""
    counts = count_trips(
        trips, "trip_type", epoch_hour(F.col("pickup_datetime")).alias("hour")
    )
    hour_start = epoch_hour_to_timestamp(F.col("hour")).alias("pickup_datetime")
    return add_calendar(counts.select("trip_type", hour_start, "trips"))


def route_counts(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per service and pair of location IDs, either of which may be null."""
    return count_trips(trips, "trip_type", *ROUTE)
