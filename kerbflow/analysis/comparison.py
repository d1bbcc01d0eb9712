"""Compare the metered services while controlling for route mix."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numeric import zero_if_null
from kerbflow.operators.cleaning import MAX_PLAUSIBLE_MILES
from kerbflow.schema import METERED, PAYMENT_CODES, ROUTE


def compare_on_shared_routes(
    trips: DataFrame, max_miles: float = MAX_PLAUSIBLE_MILES
) -> DataFrame:
    """Compare yellow and green means per measure, overall and weighted by green's shared-route mix.

    Uses direct standardisation: ``yellow_matched_mean`` weights yellow's mean on each shared route
    by green's trip count. It equals ``green_shared_mean`` when the per-route means match, even if
    the overall means differ. Non-finite values are ignored, tip rates use only card payments, and
    distances above ``max_miles`` are excluded.
    """
    measure_filters = {
        "fare_amount": F.lit(True),
        "trip_duration_min": F.lit(True),
        "trip_distance": F.col("trip_distance") <= max_miles,
        "tip_rate": F.col("payment_type") == PAYMENT_CODES["card"],
    }
    route_aggs = []
    for measure, condition in measure_filters.items():
        for feed in METERED:
            is_valid = (
                condition
                & (F.abs(measure) < math.inf)
                & (F.col("trip_type") == feed.name)
            )
            value = F.when(is_valid, F.col(measure))
            totals = F.struct(
                F.count(value).alias("trips"), F.sum(value).alias("total")
            )
            route_aggs.append(totals.alias(f"{feed.name}_{measure}"))
    comparison_rows = F.array(*map(_build_comparison_agg, measure_filters)).alias(
        "rows"
    )
    return (
        trips.groupBy(*ROUTE)
        .agg(*route_aggs)
        .agg(comparison_rows)
        .select(F.inline("rows"))
    )


def _build_comparison_agg(measure: str) -> Column:
    """Build an expression that aggregates per-route totals into one measure's comparison row."""
    yellow = F.col(f"yellow_{measure}")
    green = F.col(f"green_{measure}")
    is_shared = (yellow.trips > 0) & (green.trips > 0)

    def sum_if_shared(value: Column) -> Column:
        return F.sum(F.when(is_shared, value))

    yellow_weighted_sum = sum_if_shared(
        F.try_divide(yellow.total, yellow.trips) * green.trips
    )
    return F.struct(
        F.lit(measure).alias("measure"),
        F.try_divide(F.sum(yellow.total), F.sum(yellow.trips)).alias("yellow_mean"),
        F.try_divide(F.sum(green.total), F.sum(green.trips)).alias("green_mean"),
        F.count_if(is_shared).alias("shared_routes"),
        zero_if_null(sum_if_shared(green.trips)).alias("green_shared_trips"),
        F.try_divide(sum_if_shared(green.total), sum_if_shared(green.trips)).alias(
            "green_shared_mean"
        ),
        F.try_divide(yellow_weighted_sum, sum_if_shared(green.trips)).alias(
            "yellow_matched_mean"
        ),
    )
