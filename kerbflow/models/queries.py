"""Entry points that fit and apply each model to a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbflow.dataset import TripData, open_trips
from kerbflow.models import demand, duration, fare_fit, pickup_borough, rhythms, tipping
from kerbflow.models.features import LAST_QUARTER_START
from kerbflow.schema import FHV, METERED


def fare_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare and price per mile of each metered service."""
    return fare_fit.fare_distance_fit(open_trips(spark, data_dir).cleaned(METERED))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the durations of the last quarter's metered trips."""
    data = open_trips(spark, data_dir)
    return duration.predict_durations(data.trips(METERED), _last_quarter(data))


def card_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tip probability for each of the last quarter's card trips."""
    data = open_trips(spark, data_dir)
    return tipping.predict_tips(data.facts(METERED), _last_quarter(data))


def fhv_pickup_borough_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pickup boroughs of for-hire trips."""
    return pickup_borough.predict_pickup_boroughs(
        open_trips(spark, data_dir).facts([FHV])
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for December."""
    data = open_trips(spark, data_dir)
    return demand.forecast_demand(data.trips(), data.zones, data.holidays, data.year)


def zone_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by their weekday and weekend hourly profiles."""
    return rhythms.cluster_profiles(
        rhythms.build_hourly_profiles(open_trips(spark, data_dir).trips())
    )


def _last_quarter(data: TripData) -> date:
    return LAST_QUARTER_START.replace(year=data.year)
