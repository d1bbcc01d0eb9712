"""Count trips from trip-level or pre-aggregated data.

A DataFrame with a ``trips`` column is a rollup: each row represents that many trips. Reports that
only need counts accept either form, so one scan of the fact table can serve many of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numeric import zero_if_null
from kerbflow.schema import SIDES


def trip_weight(trips: DataFrame) -> Column:
    """Return the number of trips per row: the ``trips`` column for a rollup, otherwise 1."""
    return F.col("trips") if "trips" in trips.columns else F.lit(1)


def count_trips(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Count trips grouped by ``keys``. Null keys form their own group."""
    return trips.groupBy(*keys).agg(F.sum(trip_weight(trips)).alias("trips"))


def count_trips_where(condition: Column) -> Column:
    """Build an aggregate that counts a rollup's trips matching ``condition``, or 0 if none do."""
    return zero_if_null(F.sum(F.when(condition, F.col("trips"))))


def explode_trip_endpoints(
    trips: DataFrame, **columns: tuple[Column | str, Column | str]
) -> DataFrame:
    """Explode trips into pickup and dropoff rows with ``side`` and ``location_id`` in one scan.

    Each keyword argument adds a column from a ``(pickup, dropoff)`` pair of values.
    """
    pairs = {"location_id": tuple(SIDES.values()), **columns}
    endpoints = [
        F.struct(
            F.lit(side).alias("side"),
            *(_to_column(pair[index]).alias(name) for name, pair in pairs.items()),
        )
        for index, side in enumerate(SIDES)
    ]
    return trips.select("*", F.inline(F.array(*endpoints)))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
