"""Checks for invalid meter readings that the cleaning rules do not catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.labels import count_by_condition, first_matching_label
from kerbflow.functions.numeric import zero_if_null
from kerbflow.operators.cleaning import MAX_PLAUSIBLE_MILES
from kerbflow.operators.joins import join_lookup
from kerbflow.operators.quantiles import MEDIAN, exact_quantiles
from kerbflow.operators.selections import filter_metered
from kerbflow.schema import ROUTE
from kerbflow.sources.scratch import materialize

# Itemized charges that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "ehail_fee",
)
MAX_DISCREPANCY_DOLLARS = 1_000_000_000


def find_distance_outliers(trips: DataFrame, route_factor: float = 10) -> DataFrame:
    """Return metered trips over the distance limit or ``route_factor`` times the route median."""
    metered = filter_metered(trips)
    route_medians = materialize(
        exact_quantiles(metered, ROUTE, "trip_distance", {"route_median_mi": MEDIAN})
    )
    distance = F.col("trip_distance")
    reason = first_matching_label(
        {
            "over_100_miles": distance > MAX_PLAUSIBLE_MILES,
            "far_above_route": distance > route_factor * F.col("route_median_mi"),
        }
    )
    trip_columns = (
        "trip_type",
        "pickup_datetime",
        *ROUTE,
        "trip_distance",
        "fare_amount",
    )
    return (
        join_lookup(metered.select(*trip_columns), route_medians, ROUTE)
        .select(*trip_columns, "route_median_mi", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def total_amount_discrepancies(trips: DataFrame) -> DataFrame:
    """Summarize discrepancies in cents between totals and itemized charges, per feed and vendor.

    Null charges count as zero. Trips whose discrepancy is NaN or exceeds
    ``MAX_DISCREPANCY_DOLLARS`` are excluded.
    """
    itemized_total = sum(zero_if_null(charge) for charge in CHARGE_COLUMNS)
    discrepancy = F.col("gap_cents").cast("long")
    return (
        filter_metered(trips)
        .withColumn("gap_cents", F.rint(100 * (F.col("total_amount") - itemized_total)))
        .filter(F.abs("gap_cents") <= 100 * MAX_DISCREPANCY_DOLLARS)
        .groupBy("trip_type", "vendor_id")
        .agg(
            F.count("*").alias("trips"),
            *count_by_condition(
                {"over_trips": discrepancy > 0, "under_trips": discrepancy < 0}
            ),
            F.sum(discrepancy).alias("net_gap_cents"),
            F.sum(F.abs(discrepancy)).alias("abs_gap_cents"),
        )
    )
