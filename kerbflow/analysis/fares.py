"""Distance, duration, fare, tip and fee statistics for metered trips."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.labels import first_matching_label
from kerbflow.functions.numeric import above, zero_if_null
from kerbflow.operators.cleaning import MAX_PLAUSIBLE_MILES
from kerbflow.operators.enrich import add_places
from kerbflow.operators.quantiles import MEDIAN, exact_quantiles
from kerbflow.operators.ranking import share_of_total
from kerbflow.operators.selections import (
    filter_card_payments,
    filter_located,
    filter_metered,
)
from kerbflow.schema import PAYMENT_CODES, ROUTE

MEASURES = ("trip_distance", "trip_duration_min", "fare_amount")
FARE_CURVE_MILES = 30
CONGESTION_FEE_START = date(2025, 1, 5)
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000


def trip_profile(trips: DataFrame, max_miles: float = MAX_PLAUSIBLE_MILES) -> DataFrame:
    """Compute approximate medians and exact means per metered service.

    A few distance outliers dominate the raw mean. The capped mean excludes, rather than clamps,
    distances above ``max_miles``; the difference between the two shows the outliers' impact.
    """

    def approx_median(column: str) -> Column:
        return F.percentile_approx(column, 0.5, SKETCH_ACCURACY)

    def rounded_mean(column: Column | str, scale: int = 2) -> Column:
        return F.round(F.avg(column), scale)

    distance = F.col("trip_distance")
    return (
        filter_metered(trips)
        .groupBy("trip_type")
        .agg(
            F.count("*").alias("trips"),
            approx_median("trip_distance").alias("median_distance_mi"),
            rounded_mean(F.when(distance <= max_miles, distance)).alias(
                "mean_distance_mi_capped"
            ),
            rounded_mean(distance).alias("mean_distance_mi_raw"),
            approx_median("trip_duration_min").alias("median_duration_min"),
            rounded_mean("trip_duration_min", scale=1).alias("mean_duration_min_raw"),
            approx_median("fare_amount").alias("median_fare"),
            rounded_mean("fare_amount").alias("mean_fare"),
            rounded_mean("total_amount").alias("mean_total"),
        )
    )


def exact_trip_profile(
    trips: DataFrame, max_miles: float = MAX_PLAUSIBLE_MILES
) -> DataFrame:
    """Compute :func:`trip_profile` with exact lower medians, for use in published figures.

    Approximate medians can vary with task completion order. Exact medians are deterministic but
    require a few extra scans.
    """
    unpivoted = filter_metered(trips).select("trip_type", _unpivot_measures())
    medians = (
        exact_quantiles(
            unpivoted, ["trip_type", "measure"], "value", {"median": MEDIAN}
        )
        .groupBy("trip_type")
        .agg(
            _get_measure_statistic("trip_distance", "median").alias(
                "median_distance_mi"
            ),
            _get_measure_statistic("trip_duration_min", "median").alias(
                "median_duration_min"
            ),
            _get_measure_statistic("fare_amount", "median").alias("median_fare"),
        )
    )
    profile = trip_profile(trips, max_miles)
    means = profile.drop(*medians.drop("trip_type").columns)
    return means.join(medians, "trip_type").select(*profile.columns)


def quantile_table(trips: DataFrame) -> DataFrame:
    """Compute percentiles 0 to 100 of distance, duration and fare per metered service.

    Percentiles 0 and 100 are the exact min and max; the rest use one mergeable sketch per measure.
    """
    inner_percentiles = F.expr(
        f"array({', '.join(f'{p / 100}D' for p in range(1, 100))})"
    )
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("num_values"),
            F.concat(
                F.array(F.min(measure)),
                F.percentile_approx(measure, inner_percentiles, SKETCH_ACCURACY),
                F.array(F.max(measure)),
            ).alias("values"),
        )
        for measure in MEASURES
    ]
    return (
        filter_metered(trips)
        .groupBy("trip_type")
        .agg(F.array(*summaries).alias("summaries"))
        .select("trip_type", F.inline("summaries"))
        .select("*", F.posexplode("values").alias("percentile", "value"))
        .select(
            "trip_type",
            "measure",
            F.col("percentile").cast("long"),
            "num_values",
            "value",
        )
    )


def route_profile(trips: DataFrame) -> DataFrame:
    """Compute exact median distance, fare and duration, plus p90 duration, per metered route."""
    unpivoted = filter_metered(trips).select(*ROUTE, _unpivot_measures())
    quantiles = {"median": MEDIAN, "p90": Fraction(9, 10)}
    return (
        exact_quantiles(unpivoted, [*ROUTE, "measure"], "value", quantiles)
        .groupBy(*ROUTE)
        .agg(
            _get_measure_statistic("trip_distance", "num_values").alias("trips"),
            _get_measure_statistic("trip_distance", "median").alias(
                "median_distance_mi"
            ),
            _get_measure_statistic("fare_amount", "median").alias("median_fare"),
            _get_measure_statistic("trip_duration_min", "median").alias(
                "median_duration_min"
            ),
            _get_measure_statistic("trip_duration_min", "p90").alias(
                "p90_duration_min"
            ),
        )
    )


def fare_by_distance(
    trips: DataFrame, max_miles: float = FARE_CURVE_MILES
) -> DataFrame:
    """Compute the mean metered fare per one-mile bin for trips of up to ``max_miles``."""
    return (
        filter_metered(trips)
        .filter(F.col("trip_distance").between(0, max_miles))
        .groupBy(F.floor("trip_distance").alias("distance_mi_bin"))
        .agg(
            F.count("*").alias("trips"),
            F.round(F.avg("fare_amount"), 2).alias("avg_fare"),
        )
        .orderBy("distance_mi_bin")
    )


def flat_fare_routes(
    trips: DataFrame, zones: DataFrame, min_trips: int = 5
) -> DataFrame:
    """Find routes where more than half of trips have the same fare, regardless of distance."""
    fare_stats = (
        filter_metered(trips)
        .groupBy(*ROUTE, F.col("fare_amount").alias("flat_fare"))
        .agg(
            F.count("*").alias("flat_trips"),
            F.min("trip_distance").alias("min_distance_mi"),
            F.max("trip_distance").alias("max_distance_mi"),
        )
    )
    detail_cols = ["flat_fare", "flat_trips", "min_distance_mi", "max_distance_mi"]
    # A majority fare cannot be tied, so every max_by selects from the same row.
    routes = (
        fare_stats.groupBy(*ROUTE)
        .agg(
            F.sum("flat_trips").alias("trips"),
            *(F.max_by(column, "flat_trips").alias(column) for column in detail_cols),
        )
        .filter(
            (F.col("trips") >= min_trips) & (2 * F.col("flat_trips") > F.col("trips"))
        )
    )
    enriched_routes = add_places(routes, zones)
    return enriched_routes.select(
        *ROUTE, "pickup_zone", "dropoff_zone", "trips", *detail_cols
    )


def tip_profile(trips: DataFrame) -> DataFrame:
    """Summarize tips on card payments. The tip percentage is the mean of per-trip tip rates."""
    return (
        filter_card_payments(trips)
        .groupBy("trip_type")
        .agg(
            F.round(F.avg("tip_amount"), 2).alias("avg_tip"),
            F.round(100 * F.avg("tip_rate"), 2).alias("avg_tip_pct_of_fare"),
            F.count_if(above(F.col("tip_amount"), 0)).alias("trips_with_tip"),
            F.count("*").alias("card_trips"),
        )
    )


def payment_tip_mix(trips: DataFrame) -> DataFrame:
    """Aggregate trips, tips and revenue by payment method to check if only cards record tips."""
    methods = {
        name: F.col("payment_type") == code for name, code in PAYMENT_CODES.items()
    }
    tip = zero_if_null(F.nanvl("tip_amount", F.lit(0.0)))
    return (
        filter_metered(trips)
        .groupBy("trip_type", first_matching_label(methods, "other").alias("payment"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(tip > 0).alias("trips_with_tip"),
            F.sum(tip).alias("tip_sum"),
            F.sum("total_amount").alias("total_sum"),
        )
        .withColumn("share", share_of_total("trips", "trip_type"))
        .select(
            "trip_type",
            "payment",
            "trips",
            "share",
            "trips_with_tip",
            "tip_sum",
            "total_sum",
        )
    )


def congestion_fee_by_month(
    facts: DataFrame, start: date = CONGESTION_FEE_START
) -> DataFrame:
    """Aggregate congestion fees by month, service and borough; count charges before ``start``."""
    fee = F.col("cbd_congestion_fee")
    is_charged = above(fee, 0)
    return (
        filter_located(filter_metered(facts), "pickup_borough")
        .groupBy("pickup_month", "trip_type", "pickup_borough")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_charged).alias("charged_trips"),
            (F.count_if(is_charged) / F.count("*")).alias("charged_share"),
            zero_if_null(F.sum(F.when(is_charged, fee))).alias("fee_sum"),
            F.count_if(is_charged & (F.col("pickup_date") < start)).alias(
                "charged_early"
            ),
        )
    )


def _unpivot_measures() -> Column:
    """Unpivot each trip into three rows of ``measure`` (index into ``MEASURES``) and ``value``."""
    return F.posexplode(F.array(*MEASURES)).alias("measure", "value")


def _get_measure_statistic(measure: str, statistic: str) -> Column:
    """Return an aggregate that selects a measure's ``statistic`` from a group's unpivoted rows."""
    return F.max(F.when(F.col("measure") == MEASURES.index(measure), F.col(statistic)))
