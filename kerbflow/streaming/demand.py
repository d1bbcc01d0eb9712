"""Streaming hourly and daily demand aggregates. Late trips update their event-time period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType

from kerbflow.analysis.anomalies import add_day_over_day_change
from kerbflow.functions.clock import epoch_hour, epoch_hour_to_timestamp
from kerbflow.operators.counting import count_trips
from kerbflow.operators.enrich import add_place
from kerbflow.operators.selections import filter_located
from kerbflow.schema import DATE, DOUBLE, LONG, TEXT, TIME, struct_of
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming.sinks import MergedTable, upsert

HOURLY_DEMAND = MergedTable(
    "hourly_zone_demand",
    struct_of(
        hour_start=TIME,
        pu_location_id=LONG,
        pickup_zone=TEXT,
        trips=LONG,
        total_sum=DOUBLE,
        month_start=DATE,
    ),
    partition="month_start",
)

DAILY_SWINGS = MergedTable(
    "daily_service_swings",
    struct_of(
        trip_type=TEXT,
        pickup_date=DATE,
        trips=LONG,
        prev_day_trips=LONG,
        pct_change=DOUBLE,
        is_swing=BooleanType(),
    ),
    partition="trip_type",
)


def upsert_hourly_demand(
    trips: DataFrame, zones: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert trip counts and revenue per pickup location and hour from a stream of clean trips."""
    keys = ["hour_start", "pu_location_id"]
    demand = (
        filter_located(trips, "pu_location_id")
        .groupBy(epoch_hour(F.col("pickup_datetime")).alias("hour"), "pu_location_id")
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("total_sum"))
        .withColumn("hour_start", epoch_hour_to_timestamp(F.col("hour")))
        .transform(add_place, zones, "pickup")
        .withColumn("month_start", F.trunc(F.to_date("hour_start"), "month"))
        .select(*HOURLY_DEMAND.schema.names)
    )
    return HOURLY_DEMAND.maintain(
        demand, warehouse, lambda old, new: upsert(old, new, keys)
    )


def upsert_daily_swings(
    trips: DataFrame, warehouse: Warehouse, threshold_pct: float = 25
) -> DataStreamWriter:
    """Upsert daily trips per service and flag day-over-day changes of at least ``threshold_pct``.

    A late trip affects the change for its own date and the next, and can insert a date between two
    existing ones. All changes for an affected service (a year of rows) are therefore recomputed.
    """
    keys = ["trip_type", "pickup_date"]
    is_swing = F.coalesce(F.abs("pct_change") >= threshold_pct, F.lit(False))

    def merge_daily_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        daily_df = upsert(existing_df.select(*keys, "trips"), updates_df, keys)
        return add_day_over_day_change(daily_df, within=["trip_type"]).withColumn(
            "is_swing", is_swing
        )

    return DAILY_SWINGS.maintain(
        count_trips(trips, *keys), warehouse, merge_daily_counts
    )
