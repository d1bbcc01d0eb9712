"""Compute the standard reports from the fact table and write them to the same warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from kerbflow.analysis import anomalies, fares, geography, volume
from kerbflow.operators.counting import count_trips
from kerbflow.quality import build_reports
from kerbflow.session import run_concurrently
from kerbflow.sources.scratch import materialize
from kerbflow.sources.stored_facts import read_facts, read_zones
from kerbflow.sources.warehouse import Warehouse


def refresh_reports(warehouse: Warehouse) -> DataFrame:
    """Overwrite the build and analysis reports; return trip counts per service, date and hour.

    No raw files are read, so this can run after any load. All reports are derived from three
    rollups, except for the three that need trip-level rows.
    """
    facts = read_facts(warehouse)
    zones = read_zones(warehouse)
    rollups = [
        count_trips(facts, *volume.TIME_GRAIN),
        count_trips(facts, *geography.LOCATION_GRAIN),
        build_reports.count_nulls(facts),
    ]
    time_rollup, location_rollup, null_counts = run_concurrently(
        warehouse.spark, materialize, rollups
    )
    reports = {
        **trip_reports(facts),
        **null_reports(null_counts),
        **time_reports(time_rollup),
        **place_reports(location_rollup, zones),
    }
    write_reports(warehouse, reports)
    return time_rollup


def write_reports(warehouse: Warehouse, reports: Mapping[str, DataFrame]) -> None:
    """Overwrite one table per report, running the writes concurrently."""
    run_concurrently(
        warehouse.spark, lambda name: warehouse.replace(name, reports[name]), reports
    )


def trip_reports(facts: DataFrame) -> dict[str, DataFrame]:
    return {
        "trip_profile": fares.trip_profile(facts),
        "tip_profile": fares.tip_profile(facts),
        "fare_by_distance": fares.fare_by_distance(facts),
    }


def null_reports(counts: DataFrame) -> dict[str, DataFrame]:
    return {
        "report_nulls": build_reports.null_summary(counts),
        "report_nulls_by_type": build_reports.nulls_by_type(counts),
    }


def time_reports(rollup: DataFrame) -> dict[str, DataFrame]:
    return {
        "report_row_share": build_reports.row_share(rollup),
        "report_date_coverage": build_reports.date_coverage(rollup),
        "volume_by_type": volume.volume_by_type(rollup),
        "monthly_volume": volume.monthly_volume(rollup),
        "daily_volume": volume.daily_volume(rollup),
        "weekday_vs_weekend": volume.weekday_vs_weekend(rollup),
        "day_of_week_volume": volume.day_of_week_volume(rollup),
        "hourly_volume": volume.hourly_volume(rollup),
        "hourly_by_day_type": volume.hourly_by_day_type(rollup),
        "daily_swings": anomalies.daily_swings(rollup),
    }


def place_reports(rollup: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    return {
        "pickups_by_borough": geography.pickups_by_borough(rollup),
        "top_pickup_zones": geography.top_zones(rollup, "pickup"),
        "top_dropoff_zones": geography.top_zones(rollup, "dropoff"),
        "top_borough_pairs": geography.top_borough_pairs(rollup),
        "top_routes": geography.top_routes(rollup),
        "top_routes_per_type": geography.top_routes_per_type(rollup),
        "borough_mix": geography.borough_mix(rollup),
        "zone_imbalance": geography.zone_imbalance(rollup, zones),
    }
