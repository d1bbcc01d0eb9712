"""Entry points that run each analysis against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analysis import (
    anomalies,
    comparison,
    concurrency,
    fares,
    geography,
    sampling,
    speed,
    summaries,
    volume,
)
from kerbflow.dataset import open_trips
from kerbflow.operators.rollups import hourly_counts
from kerbflow.schema import METERED
from kerbflow.sources.warehouse import Warehouse


def volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and market share of each service."""
    return volume.volume_by_type(open_trips(spark, data_dir).by_hour())


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month and service."""
    return volume.monthly_volume(open_trips(spark, data_dir).by_hour())


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day."""
    return volume.daily_volume(open_trips(spark, data_dir).by_hour())


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trips per day on weekdays and weekends."""
    return volume.weekday_vs_weekend(open_trips(spark, data_dir).by_hour())


def day_of_week_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by day of week."""
    return volume.day_of_week_volume(open_trips(spark, data_dir).by_hour())


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by hour of day."""
    return volume.hourly_volume(open_trips(spark, data_dir).by_hour())


def hourly_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly demand on weekdays and weekends."""
    return volume.hourly_by_day_type(open_trips(spark, data_dir).by_hour())


def seasonality_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly seasonality of each service."""
    return volume.seasonality_by_type(open_trips(spark, data_dir).by_hour())


def daily_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest day-over-day changes in volume."""
    return anomalies.daily_swings(open_trips(spark, data_dir).by_hour())


def day_drilldown(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Count one day's trips by hour and service. Defaults to the day with the largest change."""
    data = open_trips(spark, data_dir)
    trips = data.trips()
    # Empty input has no largest change; any fallback date gives the same empty result.
    day = (
        day
        or anomalies.get_largest_change_date(hourly_counts(trips))
        or date(data.year, 1, 1)
    )
    return anomalies.day_drilldown(trips, day)


def holiday_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume changes joined with the holiday calendar."""
    data = open_trips(spark, data_dir)
    return anomalies.holiday_swings(data.by_hour(), data.holidays)


def zone_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most anomalous days per pickup location."""
    data = open_trips(spark, data_dir)
    return anomalies.zone_day_anomalies(data.trips(), data.year)


def pickups_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by pickup count."""
    return geography.pickups_by_borough(open_trips(spark, data_dir).by_named_route())


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pickup zones by trip count."""
    return geography.top_zones(open_trips(spark, data_dir).by_named_route(), "pickup")


def top_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 dropoff zones by trip count."""
    return geography.top_zones(open_trips(spark, data_dir).by_named_route(), "dropoff")


def top_borough_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 origin-destination borough pairs by trip count."""
    return geography.top_borough_pairs(open_trips(spark, data_dir).by_named_route())


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 routes by trip count."""
    return geography.top_routes(open_trips(spark, data_dir).by_named_route())


def top_routes_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 routes by trip count for each metered service."""
    return geography.top_routes_per_type(
        open_trips(spark, data_dir).by_named_route(METERED)
    )


def borough_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per borough and service."""
    return geography.borough_mix(open_trips(spark, data_dir).by_named_route())


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs for every zone in the lookup table."""
    data = open_trips(spark, data_dir)
    return geography.zone_flows(data.by_route(), data.zones)


def zone_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 zones with the highest dropoff-to-pickup ratio."""
    data = open_trips(spark, data_dir)
    return geography.zone_imbalance(data.by_route(), data.zones)


def zone_imbalance_by_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each zone's imbalance comes from trips with a missing endpoint."""
    data = open_trips(spark, data_dir)
    return geography.imbalance_by_reporting(data.cleaned(), data.zones)


def zone_flows_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net vehicle inflow per zone and hour of day."""
    data = open_trips(spark, data_dir)
    return geography.zone_flows_by_hour(data.cleaned(), data.zones)


def trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distance, duration and fare per metered service."""
    return fares.trip_profile(open_trips(spark, data_dir).trips(METERED))


def exact_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip profile with exact, deterministic medians."""
    return fares.exact_trip_profile(open_trips(spark, data_dir).trips(METERED))


def approx_quantile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles 0 to 100 of distance, duration and fare."""
    return fares.quantile_table(open_trips(spark, data_dir).trips(METERED))


def route_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median distance, fare and duration per route."""
    return fares.route_profile(open_trips(spark, data_dir).trips(METERED))


def fare_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fare per one-mile bin."""
    return fares.fare_by_distance(open_trips(spark, data_dir).cleaned(METERED))


def flat_fare_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes where more than half of trips have the same fare."""
    data = open_trips(spark, data_dir)
    return fares.flat_fare_routes(data.cleaned(METERED), data.zones)


def like_for_like_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yellow and green fares, durations, distances and tips on all and on shared routes."""
    return comparison.compare_on_shared_routes(
        open_trips(spark, data_dir).trips(METERED)
    )


def tip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tips on card payments."""
    return fares.tip_profile(open_trips(spark, data_dir).trips(METERED))


def payment_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips and recorded tips by payment method."""
    return fares.payment_tip_mix(open_trips(spark, data_dir).trips(METERED))


def congestion_fee_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate congestion fees by month, service and borough."""
    return fares.congestion_fee_by_month(open_trips(spark, data_dir).facts(METERED))


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average traffic speed per borough, day type and hour."""
    return speed.speed_by_hour(open_trips(spark, data_dir).facts(METERED))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent trip count per service and day."""
    return concurrency.peak_concurrent_trips(open_trips(spark, data_dir).trips())


def trip_summary_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the summary cube over service, month, day type and borough."""
    cube = summaries.build_summary_cube(open_trips(spark, data_dir).facts())
    return Warehouse.at(spark, target).store(summaries.CUBE_TABLE, cube)


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store monthly route sketches and use them to estimate distinct routes per month and year."""
    sketches = summaries.build_route_sketches(open_trips(spark, data_dir).trips())
    stored_sketches = Warehouse.at(spark, target).store(
        summaries.ROUTE_SKETCH_TABLE, sketches
    )
    return summaries.estimate_distinct_routes(stored_sketches)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 trips per service and month, with sampling weights."""
    return sampling.trip_sample(open_trips(spark, data_dir).trips())
