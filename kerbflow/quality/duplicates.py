"""Rows that repeat or cancel other rows. Both are measured here; the build removes neither.

Matching rows are counted by grouping, never paired by a join, so a row that occurs a billion times
costs no more than one that occurs twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.labels import count_by_condition
from kerbflow.functions.numeric import above
from kerbflow.operators.cleaning import is_clean
from kerbflow.operators.selections import filter_metered
from kerbflow.schema import DEFAULT_YEAR, ROUTE, UNIFIED_SCHEMA


def repeated_trips(unified: DataFrame) -> DataFrame:
    """Per feed, how much volume comes from rows that agree in all 25 columns.

    ``unified`` must carry ``file_month``, which shows repeats that span files.
    """
    # A fixed-width stand-in for the file name keeps the aggregation hash-based instead of sorted.
    file_id = F.xxhash64("file_month")
    groups = unified.groupBy(*UNIFIED_SCHEMA.names).agg(
        F.count("*").alias("copies"),
        (F.min(file_id) != F.max(file_id)).alias("cross_file"),
    )
    return groups.groupBy("trip_type").agg(
        F.sum("copies").alias("rows_total"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.col("copies") - 1).alias("surplus_rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_groups"),
        F.count_if("cross_file").alias("cross_file_groups"),
        F.max("copies").alias("max_copies"),
    )


def voided_trips(unified: DataFrame) -> DataFrame:
    """Metered voids beside the charges that they mirror, one row per voided trip.

    A void repeats a charge with negated fare and total. Cleaning drops the void and keeps the
    charge, so ``cancelled`` trips still count in the fact table.
    """
    is_charge = above(F.col("fare_amount"), 0) & above(F.col("total_amount"), 0)
    return (
        _match_voids_to_charges(unified, is_charge)
        .filter(F.col("voids") > 0)
        .withColumn("unmatched_voids", F.col("voids") - F.col("cancelled"))
    )


def net_takings(unified: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per metered service and month: the fact table's takings, and what voids leave of them."""
    total = F.col("total_amount")

    def takings(trips: Column) -> Column:
        return F.sum(F.when(trips > 0, trips * total).otherwise(0))

    charges = F.col("charges")
    cancelled = F.col("cancelled")
    return (
        _match_voids_to_charges(unified, is_clean(year))
        .filter(charges > 0)
        .groupBy(
            "trip_type", F.month("pickup_datetime").cast("long").alias("pickup_month")
        )
        .agg(
            F.sum(charges).alias("trips"),
            F.sum(cancelled).alias("cancelled_trips"),
            takings(charges).alias("billed_total"),
            takings(charges - cancelled).alias("net_total"),
        )
    )


def _match_voids_to_charges(unified: DataFrame, is_charge: Column) -> DataFrame:
    """The ``voids`` and ``charges`` of each metered trip. A void cancels one charge at most."""
    fare = F.col("fare_amount")
    total = F.col("total_amount")
    is_void = (fare < 0) & (total < 0)
    return (
        filter_metered(unified)
        .filter(is_void | is_charge)
        .groupBy(
            "trip_type",
            "vendor_id",
            "pickup_datetime",
            "dropoff_datetime",
            *ROUTE,
            F.abs(fare).alias("fare_amount"),
            F.abs(total).alias("total_amount"),
        )
        .agg(*count_by_condition({"voids": is_void, "charges": ~is_void}))
        .withColumn("cancelled", F.least("voids", "charges"))
    )
