"""Forecast a month of hourly pickups per zone from the preceding months."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import (
    at_hour,
    dates_between,
    day_name,
    day_type,
    month_bounds,
)
from kerbflow.functions.numeric import zero_if_null
from kerbflow.operators.counting import count_trips
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.operators.ranking import share_of_total, total_of
from kerbflow.schema import DEFAULT_YEAR
from kerbflow.sources.scratch import materialize

_RECENT_WINDOW = timedelta(weeks=8)
# Pseudo-count that smooths each zone's hourly distribution towards the citywide distribution.
_PRIOR_TRIPS = 200


def forecast_demand(
    trips: DataFrame,
    zones: DataFrame,
    holidays: DataFrame,
    year: int = DEFAULT_YEAR,
    month: int = 12,
    spike_factor: float = 2.0,
) -> DataFrame:
    """Return ``forecast_trips`` and ``actual_trips`` for every lookup zone and hour of a month.

    The forecast is the expected citywide total for the date multiplied by the zone and hour's
    share of daily trips. Both are estimated only from the year's trips before the target month.

    Historical daily totals are capped at ``spike_factor`` times the median daily total; pass
    infinity to disable the cap. ``actual_trips`` is never scaled.
    """
    start, end = month_bounds(year, month)
    zone_ids = zones.select(F.col("LocationID").alias("location_id"))
    pickups = trips.withColumnRenamed("pu_location_id", "location_id")
    hour_keys = ["location_id", "pickup_date", "pickup_hour"]
    hourly_counts = materialize(
        count_trips(
            pickups.join(broadcast_if_small(zone_ids), "location_id"), *hour_keys
        )
    )
    history = _downweight_spikes(
        hourly_counts.filter(F.col("pickup_date") < start), spike_factor
    )
    calendar = _build_calendar(holidays, date(year, 1, 1), end)
    daily_forecast = _forecast_daily_totals(history, calendar, start)
    shares = _compute_zone_hour_shares(history.join(calendar, "pickup_date"), zone_ids)
    return (
        shares.join(daily_forecast, "day_off")
        .join(hourly_counts.filter(F.col("pickup_date") >= start), hour_keys, "left")
        .select(
            "location_id",
            at_hour(F.col("pickup_date"), F.col("pickup_hour")).alias("hour_start"),
            zero_if_null("trips").alias("actual_trips"),
            zero_if_null(F.col("expected") * F.col("share")).alias("forecast_trips"),
        )
    )


def _downweight_spikes(history: DataFrame, spike_factor: float) -> DataFrame:
    """Scale down trip counts on outlier dates, such as those caused by a stuck device clock."""
    trips = F.col("trips")
    daily_cap = spike_factor * F.median(trips).over(Window.partitionBy())
    scale = F.least(daily_cap / trips, F.lit(1.0)).alias("scale")
    daily_scales = materialize(
        count_trips(history, "pickup_date").select("pickup_date", scale)
    )
    with_scale = history.join(broadcast_if_small(daily_scales), "pickup_date")
    return with_scale.withColumn("trips", trips * F.col("scale"))


def _build_calendar(holidays: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row per date with its ``kind`` (day of week or holiday) and ``day_off`` flag."""
    day = F.col("pickup_date")
    is_holiday = F.col("holiday_date").isNotNull()
    return (
        holidays.sparkSession.range(1, numPartitions=1)
        .select(F.explode(dates_between(start, end)).alias("pickup_date"))
        .join(
            holidays.select("holiday_date").distinct(),
            day == F.col("holiday_date"),
            "left",
        )
        .select(
            day,
            F.when(is_holiday, "holiday").otherwise(day_name(day)).alias("kind"),
            (is_holiday | (day_type(day) == "weekend")).alias("day_off"),
        )
    )


def _forecast_daily_totals(
    history: DataFrame, calendar: DataFrame, start: date
) -> DataFrame:
    """Forecast citywide daily trips from ``start`` as the ``kind`` mean scaled to recent demand.

    Dates with no trips are treated as missing data and excluded from the estimates.
    """
    day, trips = F.col("pickup_date"), F.col("trips")
    baseline = F.coalesce(
        F.avg(trips).over(Window.partitionBy("kind")),
        F.avg(trips).over(Window.partitionBy()),
    )
    is_recent = trips.isNotNull() & (day >= start - _RECENT_WINDOW)
    level_factor = total_of(F.when(is_recent, trips)) / total_of(
        F.when(is_recent, F.col("usual"))
    )
    return (
        calendar.join(count_trips(history, "pickup_date"), "pickup_date", "left")
        .withColumn("usual", baseline)
        .withColumn("expected", F.col("usual") * F.coalesce(level_factor, F.lit(1)))
        .filter(day >= start)
        .select(day, "day_off", "expected")
    )


def _compute_zone_hour_shares(history: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """Compute the smoothed ``share`` of trips per zone and hour, for working days and days off."""
    slot_keys = ["day_off", "pickup_hour"]
    grid = zone_ids.withColumn("day_off", F.explode(F.lit([False, True]))).withColumn(
        "pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    zone_trips = total_of("trips", "location_id")
    pseudo_count = _PRIOR_TRIPS * share_of_total("city_trips", "location_id")
    smoothed = (
        zone_trips * (F.col("trips") + pseudo_count) / (zone_trips + _PRIOR_TRIPS)
    )
    return (
        grid.join(
            count_trips(history, "location_id", *slot_keys),
            ["location_id", *slot_keys],
            "left",
        )
        .fillna(0, ["trips"])
        .withColumn("city_trips", total_of("trips", *slot_keys) + 1)
        .withColumn("smoothed", smoothed)
        .select(
            "location_id",
            *slot_keys,
            share_of_total("smoothed", "day_off").alias("share")
        )
    )
