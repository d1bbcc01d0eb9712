"""Defect counts for the unified trips before cleaning.

All audits derive from :func:`count_defects`. Run individually, each reads only the columns and
feeds it needs; materializing the counts first lets them share a single scan. A row can have
multiple defects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import MINUTES_PER_DAY, in_period, in_year, month_bounds
from kerbflow.functions.labels import count_by_condition
from kerbflow.functions.numeric import above, zero_if_null
from kerbflow.operators.cleaning import MAX_PLAUSIBLE_MILES, trip_seconds
from kerbflow.operators.selections import filter_feeds, filter_metered
from kerbflow.schema import DEFAULT_YEAR, FHV


def place_and_time_defects(year: int = DEFAULT_YEAR) -> dict[str, Column]:
    """Return predicates for the location and timestamp defects that apply to every feed.

    The duration checks are looser than the cleaning rule: they round down to whole minutes and
    allow zero-duration trips.
    """
    pickup = F.col("pickup_datetime")
    return {
        "null_location": F.col("pu_location_id").isNull()
        | F.col("do_location_id").isNull(),
        "null_pickup_ts": pickup.isNull(),
        f"pickup_outside_{year}": ~in_year(pickup, year),
        "dropoff_before_pickup": F.col("dropoff_datetime") < pickup,
        "duration_over_24h": F.floor(trip_seconds() / 60) > MINUTES_PER_DAY,
    }


def meter_defects() -> dict[str, Column]:
    """Return predicates for invalid meter readings. Null and NaN match none of them."""
    return {
        "distance_zero_or_neg": F.col("trip_distance") <= 0,
        "distance_over_100mi": above(F.col("trip_distance"), MAX_PLAUSIBLE_MILES),
        "fare_negative": F.col("fare_amount") < 0,
        "total_zero_or_neg": F.col("total_amount") <= 0,
        "passenger_zero": F.col("passenger_count") == 0,
    }


def dropoff_gaps() -> dict[str, Column]:
    return {
        "null_dolocation": F.col("do_location_id").isNull(),
        "null_dropoff": F.col("dropoff_datetime").isNull(),
    }


def count_defects(unified: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return ``rows_total`` and the number of rows with each defect, per feed."""
    defects = {**place_and_time_defects(year), **dropoff_gaps(), **meter_defects()}
    return unified.groupBy("trip_type").agg(
        F.count("*").alias("rows_total"), *count_by_condition(defects)
    )


def audit_bad_rows(defect_counts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return per-feed counts of rows with missing locations or invalid timestamps."""
    columns = place_and_time_defects(year)
    return defect_counts.select("trip_type", "rows_total", *columns).orderBy(
        "trip_type"
    )


def audit_metered(defect_counts: DataFrame) -> DataFrame:
    """Report invalid distances, amounts and passenger counts per metered feed."""
    columns = meter_defects()
    return (
        filter_metered(defect_counts)
        .select("trip_type", "rows_total", *columns)
        .orderBy("trip_type")
    )


def audit_fhv(defect_counts: DataFrame) -> DataFrame:
    """Return a one-row summary of for-hire trips missing a dropoff time or location."""
    return filter_feeds(defect_counts, FHV).agg(
        zero_if_null(F.sum("rows_total")).alias("fhv_rows"),
        zero_if_null(F.sum("null_dropoff")).alias("fhv_null_dropoff"),
        zero_if_null(F.sum("null_dolocation")).alias("fhv_null_dolocation"),
    )


def audit_month(unified: DataFrame, year: int, month: int) -> DataFrame:
    """Run all audits on one pickup month, regardless of source file, as a cheap smoke test."""
    in_month = in_period(F.col("pickup_datetime"), *month_bounds(year, month))
    columns = [
        "null_location",
        *dropoff_gaps(),
        "dropoff_before_pickup",
        "duration_over_24h",
        *meter_defects(),
    ]
    defect_counts = count_defects(unified.filter(in_month), year)
    return defect_counts.select("trip_type", "rows_total", *columns).orderBy(
        "trip_type"
    )
