"""Pre-aggregated tables that serve common queries without rescanning the trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.selections import is_metered, filter_located
from kerbflow.schema import ROUTE

CUBE_TABLE = "trip_summary_cube"
ROUTE_SKETCH_TABLE = "monthly_route_sketches"

CUBE_DIMENSIONS = ("trip_type", "pickup_month", "day_type", "pickup_borough")
WHOLE_YEAR = 0
# 2^15 HyperLogLog registers: 16 KB per sketch and a standard error of about 0.6%.
_SKETCH_BITS = 15


def build_summary_cube(facts: DataFrame) -> DataFrame:
    """Compute totals for all 16 grouping sets of service, month, day type and pickup borough.

    ``rolled_up`` is the grouping ID: a rolled-up dimension is null and adds 8, 4, 2 or 1, in that
    order. Trips are pre-aggregated by day, so the 16x expansion only applies to a small table.
    """
    daily_totals = facts.groupBy(*CUBE_DIMENSIONS, "pickup_date").agg(
        F.count("*").alias("trips"),
        F.count_if(is_metered()).alias("metered_trips"),
        F.sum("total_amount").alias("total_sum"),
    )
    measure_cols = ["trips", "metered_trips", "total_sum"]
    return (
        daily_totals.cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("long").alias("rolled_up"),
            *(F.sum(column).alias(column) for column in measure_cols),
            F.count_distinct("pickup_date").alias("days"),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, *measure_cols, "days")
    )


def build_route_sketches(trips: DataFrame) -> DataFrame:
    """Count trips with a known route and build a mergeable route sketch per service and month."""
    return (
        filter_located(trips, *ROUTE)
        .groupBy("trip_type", "pickup_month")
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE), _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per service and month from sketches. Month 0 is the full year."""
    return (
        sketches.withColumn(
            "pickup_month", F.explode(F.array("pickup_month", F.lit(WHOLE_YEAR)))
        )
        .groupBy("trip_type", "pickup_month")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
        )
    )
