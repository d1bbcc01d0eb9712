"""Estimate the metered base fare and price per mile from trip data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.analysis.fares import FARE_CURVE_MILES
from kerbflow.operators.selections import filter_metered


def fare_distance_fit(
    trips: DataFrame, max_miles: float = FARE_CURVE_MILES
) -> DataFrame:
    """Fit a least-squares regression of fare on distance per metered service in a single pass.

    The fit is null if distance is constant, and ``r_squared`` is also null if fare is constant.
    """
    fare, distance = "fare_amount", "trip_distance"
    distances_vary = F.min(distance) < F.max(distance)
    fares_vary = F.min(fare) < F.max(fare)
    return (
        filter_metered(trips)
        .filter(F.col(distance) <= max_miles)
        .groupBy("trip_type")
        .agg(
            F.count("*").alias("trips"),
            F.when(distances_vary, F.regr_intercept(fare, distance)).alias("base_fare"),
            F.when(distances_vary, F.regr_slope(fare, distance)).alias("fare_per_mile"),
            F.when(distances_vary & fares_vary, F.regr_r2(fare, distance)).alias(
                "r_squared"
            ),
        )
    )
