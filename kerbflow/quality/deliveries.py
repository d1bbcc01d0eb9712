"""Monthly file checks: completeness, out-of-month rows and changes between deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import days_in_month, month_label
from kerbflow.functions.numeric import zero_if_null
from kerbflow.operators.counting import count_trips, count_trips_where
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.schema import DEFAULT_YEAR, FEEDS, UNIFIED_SCHEMA
from kerbflow.sources.scratch import materialize


def late_rows_by_file(unified: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count on-time, late-arriving, early and undated rows per feed and ``file_month``.

    ``dates_touched`` is the number of dates in ``year`` that loading the file can affect.
    """
    day = F.col("pickup_date")
    pickup_month = month_label(day)
    file_month = F.col("file_month")
    pickup_date = F.to_date("pickup_datetime").alias("pickup_date")
    return (
        count_trips(unified, "trip_type", "file_month", pickup_date)
        .groupBy("trip_type", "file_month")
        .agg(
            F.sum("trips").alias("rows_total"),
            count_trips_where(pickup_month == file_month).alias("on_time_rows"),
            count_trips_where(pickup_month < file_month).alias("late_rows"),
            count_trips_where(pickup_month > file_month).alias("early_rows"),
            count_trips_where(day.isNull()).alias("undated_rows"),
            F.count_if(F.year(day) == year).alias("dates_touched"),
        )
    )


def redelivery_changes(original: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Count unchanged, withdrawn and added rows for each file in ``redelivered``.

    Trips have no primary key, so a corrected row counts as one withdrawn and one added. Duplicate
    rows are matched one-to-one by comparing their counts.
    """
    file_keys = ["trip_type", "file_month"]
    redelivered_files = materialize(redelivered.select(*file_keys).distinct())
    superseded = original.join(
        broadcast_if_small(redelivered_files), file_keys, "left_semi"
    )
    combined = superseded.withColumn("is_new", F.lit(False)).unionByName(
        redelivered.withColumn("is_new", F.lit(True))
    )
    before = F.col("rows_before")
    after = F.col("rows_after")
    unchanged = F.col("unchanged_rows")
    return (
        combined.groupBy(*UNIFIED_SCHEMA.names, "file_month")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
        .groupBy(*file_keys)
        .agg(
            F.sum("old").alias("rows_before"),
            F.sum("new").alias("rows_after"),
            F.sum(F.least("old", "new")).alias("unchanged_rows"),
        )
        .withColumns(
            {"withdrawn_rows": before - unchanged, "added_rows": after - unchanged}
        )
    )


def incomplete_months(
    trips: DataFrame, year: int = DEFAULT_YEAR, threshold: float = 0.75
) -> DataFrame:
    """Return every feed and month, flagged ``suspect`` if its volume is zero or unusually low.

    ``rate_ratio`` is the month's trips per calendar day divided by the feed's twelve-month median.
    ``missing_days`` counts dates on which other feeds have trips and this one has none.
    """
    daily = count_trips(trips, "trip_type", "pickup_date").withColumn(
        "pickup_month", F.month("pickup_date").cast("long")
    )
    # Count the month's distinct dates across all feeds; the set holds at most 31 values.
    active_days = F.size(
        F.collect_set("pickup_date").over(Window.partitionBy("pickup_month"))
    )
    month_spine = trips.sparkSession.range(1, 13, numPartitions=1).select(
        F.explode(F.lit([feed.name for feed in FEEDS])).alias("trip_type"),
        F.col("id").alias("pickup_month"),
    )
    monthly = (
        daily.unionByName(month_spine, allowMissingColumns=True)
        .withColumn("open_days", active_days)
        .groupBy("trip_type", "pickup_month")
        .agg(
            zero_if_null(F.sum("trips")).alias("trips"),
            (F.max("open_days") - F.count("pickup_date")).alias("missing_days"),
        )
    )
    daily_rate = F.col("trips") / days_in_month(F.lit(year), F.col("pickup_month"))
    ratio = F.try_divide(
        daily_rate, F.median(daily_rate).over(Window.partitionBy("trip_type"))
    )
    is_low_volume = F.coalesce(F.col("rate_ratio") < threshold, F.lit(False))
    return monthly.withColumn("rate_ratio", ratio).withColumn(
        "suspect", (F.col("trips") == 0) | is_low_volume
    )
