"""Peak trip concurrency, a lower bound on the fleet size each service needs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import MINUTES_PER_DAY, epoch_second
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.sources.scratch import materialize

_MINUTE_KEYS = ["trip_type", "minute"]


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count and its earliest timestamp per service and day.

    A trip is active over the half-open interval [pickup, dropoff), so concurrency is a running sum
    of start and end events. To avoid sorting a full day of events in one task, per-minute totals
    give each minute's initial count and prune most minutes. The rest are scanned independently.
    """
    events = _build_trip_events(trips)
    candidates = materialize(_find_candidate_peak_minutes(events))
    running_delta = F.sum("change").over(
        Window.partitionBy(*_MINUTE_KEYS).orderBy("instant")
    )
    peak_sort_key = F.struct((-F.col("level")).alias("negated"), "instant")
    return (
        events.join(broadcast_if_small(candidates), _MINUTE_KEYS)
        .groupBy(*_MINUTE_KEYS, "opening", "instant")
        .agg(F.sum("change").alias("change"))
        .withColumn("level", F.col("opening") + running_delta)
        .groupBy("trip_type", F.to_date("instant").alias("day"))
        .agg(
            F.max("level").alias("peak_trips"),
            F.min(peak_sort_key)["instant"].alias("peak_at"),
        )
    )


def _build_trip_events(trips: DataFrame) -> DataFrame:
    """Convert trips to timestamped events, with a ``change`` of 1 for a start and -1 for an end.

    Trips that span midnight emit another start event then, so days can be processed independently.
    """
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    num_nights = F.datediff(F.to_date(dropoff), "pickup_date")
    midnight = F.date_add("pickup_date", F.col("night")).cast("timestamp_ntz")
    start = F.when(F.col("night") == 0, pickup).when(midnight < dropoff, midnight)
    end = F.when((F.col("night") == F.col("nights")) & start.isNotNull(), dropoff)
    return (
        trips.filter(dropoff > pickup)
        .withColumn("nights", num_nights)
        .withColumn("night", F.explode(F.sequence(F.lit(0), "nights")))
        .select(
            "trip_type",
            F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias(
                "instant", "change"
            ),
        )
        .filter(F.col("instant").isNotNull())
        .withColumn("minute", F.floor(epoch_second(F.col("instant")) / 60))
    )


def _find_candidate_peak_minutes(events: DataFrame) -> DataFrame:
    """Find minutes whose start events could raise concurrency to the day's end-of-minute max."""
    day_window = Window.partitionBy(
        "trip_type", F.floor(F.col("minute") / MINUTES_PER_DAY)
    )
    return (
        events.groupBy(*_MINUTE_KEYS)
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
        .withColumn("closing", F.sum("net").over(day_window.orderBy("minute")))
        .withColumn("opening", F.col("closing") - F.col("net"))
        .withColumn("reached", F.max("closing").over(day_window))
        .filter(
            (F.col("starts") > 0)
            & (F.col("opening") + F.col("starts") >= F.col("reached"))
        )
        .select(*_MINUTE_KEYS, "opening")
    )
