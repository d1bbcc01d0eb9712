"""Checks for unknown or missing locations, which exclude trips from geographic reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.text import base_number
from kerbflow.operators.counting import (
    count_trips,
    explode_trip_endpoints,
    count_trips_where,
)
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.operators.selections import filter_feeds, filter_located
from kerbflow.schema import FHV
from kerbflow.sources.scratch import materialize


def unknown_location_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip counts and date ranges for location ids not in the lookup, per feed and side."""
    known_ids = zones.select(F.col("LocationID").alias("location_id"))
    return (
        filter_located(explode_trip_endpoints(trips), "location_id")
        .join(broadcast_if_small(known_ids), "location_id", "left_anti")
        .groupBy("trip_type", "side", "location_id")
        .agg(
            F.count("*").alias("trips"),
            F.min("pickup_date").alias("first_date"),
            F.max("pickup_date").alias("last_date"),
        )
    )


def base_coverage(trips: DataFrame) -> DataFrame:
    """Return each dispatch base's location coverage and share of all trips missing a location."""
    has_pickup = F.col("has_pickup")
    has_dropoff = F.col("has_dropoff")
    raw_base_counts = count_trips(
        filter_feeds(trips, FHV),
        "dispatching_base_num",
        F.isnotnull("pu_location_id").alias("has_pickup"),
        F.isnotnull("do_location_id").alias("has_dropoff"),
    )
    base_counts = materialize(
        raw_base_counts.groupBy(base_number("dispatching_base_num").alias("base")).agg(
            F.sum("trips").alias("trips"),
            count_trips_where(has_pickup).alias("with_pickup"),
            count_trips_where(has_dropoff).alias("with_dropoff"),
            count_trips_where(has_pickup & has_dropoff).alias("with_both"),
        )
    )
    missing_count = F.col("trips") - F.col("with_both")
    # Base numbers are free text, so cardinality may be too high for an unpartitioned window.
    total_missing = base_counts.select(F.sum(missing_count)).scalar()
    return base_counts.withColumns(
        {
            "located_share": F.col("with_both") / F.col("trips"),
            "share_of_missing": F.try_divide(missing_count, total_missing),
        }
    )
