"""Traffic speed estimates from metered trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.selections import filter_located, filter_metered

# Lower speeds indicate a meter left running; higher speeds indicate an invalid distance.
PLAUSIBLE_MPH = (1, 80)


def speed_by_hour(facts: DataFrame) -> DataFrame:
    """Compute the average speed of metered trips in mph per pickup borough, day type and hour.

    Speed is total distance divided by total duration over ``timed_trips``, the trips with a
    non-null speed within ``PLAUSIBLE_MPH``. It is null for groups with no such trips.
    """
    miles = F.col("trip_distance")
    minutes = F.col("trip_duration_min")
    min_mph, max_mph = PLAUSIBLE_MPH
    is_valid = (60 * miles).between(min_mph * minutes, max_mph * minutes)
    return (
        filter_located(filter_metered(facts), "pickup_borough")
        .groupBy("pickup_borough", "day_type", "pickup_hour")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_valid).alias("timed_trips"),
            (
                60 * F.sum(F.when(is_valid, miles)) / F.sum(F.when(is_valid, minutes))
            ).alias("mph"),
        )
    )
