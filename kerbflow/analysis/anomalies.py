"""Detect and explain anomalies in daily demand."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import dates_between, in_period
from kerbflow.functions.numeric import zero_if_null
from kerbflow.operators.counting import count_trips
from kerbflow.operators.ranking import period_change, top_k, top_n_per_group
from kerbflow.operators.selections import filter_located
from kerbflow.schema import DEFAULT_YEAR

# Maps each relation to its offset in days from the holiday, in order of precedence.
HOLIDAY_RELATIONS = {"holiday": 0, "day_after": 1, "day_before": -1}


def add_day_over_day_change(
    daily_counts: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``prev_day_trips`` and ``pct_change`` relative to the previous date with trips."""
    changes = period_change(daily_counts, "pickup_date", "trips", within)
    return changes.withColumnRenamed("previous", "prev_day_trips")


def daily_swings(trips: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` dates by absolute day-over-day percentage change before rounding."""
    changes = add_day_over_day_change(count_trips(trips, "pickup_date"))
    top_changes = top_k(changes, F.abs("pct_change"), ["pickup_date"], k)
    return top_changes.withColumn("pct_change", F.round("pct_change", 1))


def get_largest_change_date(trips: DataFrame) -> date | None:
    """Return the top date from :func:`daily_swings`, or ``None`` if there are no trips."""
    top_row = daily_swings(trips, k=1).first()
    return top_row.pickup_date if top_row else None


def day_drilldown(trips: DataFrame, day: date) -> DataFrame:
    """Count trips by hour and service for the given date."""
    keys = ["pickup_date", "pickup_hour", "trip_type"]
    # The date filter prunes table partitions; the timestamp filter prunes row groups in raw files.
    date_filter = F.col("pickup_date") == day
    timestamp_filter = in_period(F.col("pickup_datetime"), day, day + timedelta(days=1))
    return count_trips(trips.filter(date_filter & timestamp_filter), *keys).orderBy(
        *keys
    )


def holiday_swings(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return daily volume changes, labeled with each date's ``relation`` to a holiday.

    Volume typically drops on holidays and recovers the next day. Large changes with the relation
    ``none`` are not explained by the holiday calendar.
    """
    relations = [
        F.struct(
            F.date_add("holiday_date", offset_days).alias("pickup_date"),
            F.lit(precedence).alias("precedence"),
            F.lit(relation).alias("relation"),
        )
        for precedence, (relation, offset_days) in enumerate(HOLIDAY_RELATIONS.items())
    ]
    holiday_lookup = (
        holidays.select("holiday_name", F.inline(F.array(*relations)))
        .groupBy("pickup_date")
        .agg(F.min(F.struct("precedence", "relation", "holiday_name")).alias("nearest"))
    )
    return (
        add_day_over_day_change(count_trips(trips, "pickup_date"))
        .join(holiday_lookup, "pickup_date", "left")
        .select(
            "pickup_date",
            "trips",
            "pct_change",
            F.coalesce("nearest.relation", F.lit("none")).alias("relation"),
            "nearest.holiday_name",
        )
    )


def zone_day_anomalies(
    trips: DataFrame, year: int = DEFAULT_YEAR, n: int = 3
) -> DataFrame:
    """Return the ``n`` dates per pickup location that deviate most from its day-of-week median.

    Dates without trips are filled with zero, so drops to zero are detected as well as spikes.
    """
    location_col = "pu_location_id"
    calendar = dates_between(date(year, 1, 1), date(year + 1, 1, 1))
    # The map and each window partition hold one entry per date, so their sizes are bounded.
    trips_by_date = F.map_from_entries(F.collect_list(F.struct("pickup_date", "trips")))
    weekday_window = Window.partitionBy(location_col, F.dayofweek("pickup_date"))
    median_trips = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trips)").over(
        weekday_window
    )
    deviations = (
        count_trips(filter_located(trips, location_col), location_col, "pickup_date")
        .groupBy(location_col)
        .agg(trips_by_date.alias("by_date"))
        .withColumn("pickup_date", F.explode(calendar))
        .withColumn("trips", zero_if_null(F.try_element_at("by_date", "pickup_date")))
        .withColumn("usual_trips", median_trips.cast("long"))
        .withColumn("deviation", F.col("trips") - F.col("usual_trips"))
    )
    return top_n_per_group(
        deviations, location_col, F.abs("deviation"), ["pickup_date"], n
    ).select(location_col, "rn", "pickup_date", "trips", "usual_trips", "deviation")
