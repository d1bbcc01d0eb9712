"""Enrich cleaned trips with the location, calendar and measure columns of the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import day_name, day_type
from kerbflow.operators.cleaning import clean, trip_seconds
from kerbflow.operators.conform import require_columns
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.schema import DEFAULT_YEAR, FACT_SCHEMA, SIDES, ZONE_SCHEMA
from kerbflow.session import built_once


def place_columns(side: str) -> list[str]:
    """Return the borough, zone and service zone column names for ``pickup`` or ``dropoff``."""
    return [f"{side}_borough", f"{side}_zone", f"{side}_service_zone"]


def add_place(trips: DataFrame, zones: DataFrame, side: str) -> DataFrame:
    """Left join the zone lookup to set one side's names. Null or unmatched IDs get null names."""
    fields = require_columns("zones", zones.schema, ZONE_SCHEMA.names)
    field_aliases = zip(fields, [SIDES[side], *place_columns(side)])
    lookup = zones.selectExpr(
        *(f"`{field.name}` AS {alias}" for field, alias in field_aliases)
    )
    return trips.drop(*place_columns(side)).join(
        broadcast_if_small(lookup), SIDES[side], "left"
    )


def add_places(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return add_place(add_place(trips, zones, "pickup"), zones, "dropoff")


def add_calendar(trips: DataFrame) -> DataFrame:
    """Add date parts of the pickup time. Days of the week run from Sunday (1) to Saturday (7)."""
    return trips.withColumns(_calendar_columns())


def add_measures(trips: DataFrame) -> DataFrame:
    """Add duration in minutes (null without a dropoff) and tip rate (null if the fare is 0)."""
    return trips.withColumns(_measure_columns())


def enrich(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Enrich cleaned trips, returning the 40 fact columns in order, then any extra columns."""
    extra_columns = [name for name in trips.columns if name not in FACT_SCHEMA.names]
    enriched = add_measures(add_calendar(add_places(trips, zones)))
    return enriched.selectExpr(
        *FACT_SCHEMA.names, *(f"`{name}`" for name in extra_columns)
    )


def build_facts(
    unified: DataFrame, zones: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Clean and enrich a batch or a stream of unified trips."""
    return enrich(clean(unified, year), zones)


@built_once
def _calendar_columns() -> dict[str, Column]:
    pickup_date = F.to_date("pickup_datetime")
    return {
        "pickup_date": pickup_date,
        "pickup_year": F.year(pickup_date).cast("long"),
        "pickup_month": F.month(pickup_date).cast("long"),
        "pickup_dayofweek": F.dayofweek(pickup_date).cast("long"),
        "pickup_dayname": day_name(pickup_date),
        "pickup_hour": F.hour("pickup_datetime").cast("long"),
        "day_type": day_type(pickup_date),
    }


@built_once
def _measure_columns() -> dict[str, Column]:
    return {
        "trip_duration_min": trip_seconds() / 60,
        "tip_rate": F.try_divide("tip_amount", "fare_amount"),
    }
