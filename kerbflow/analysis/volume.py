"""Trip volume reports by service and time. Each accepts trip-level or pre-aggregated data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import day_name, day_type, days_in_month, days_in_year
from kerbflow.operators.counting import count_trips
from kerbflow.operators.ranking import percent_of_total, period_change, total_of

# Every report in this module can be computed from a rollup at this grain.
TIME_GRAIN = (
    "trip_type",
    "pickup_date",
    "pickup_year",
    "pickup_month",
    "pickup_hour",
    "day_type",
)


def volume_by_type(trips: DataFrame) -> DataFrame:
    """Return the trip count and market share of each service, largest first."""
    counts = count_trips(trips, "trip_type")
    return counts.withColumn("pct", percent_of_total("trips")).orderBy(
        F.desc("trips"), "trip_type"
    )


def monthly_volume(trips: DataFrame) -> DataFrame:
    """Count trips by pickup month and service, regardless of source file."""
    return _volume_by(trips, "pickup_month", "trip_type")


def daily_volume(trips: DataFrame) -> DataFrame:
    """Count trips by pickup date. Dates without trips are omitted."""
    return _volume_by(trips, "pickup_date")


def hourly_volume(trips: DataFrame) -> DataFrame:
    """Count trips by hour of day."""
    return _volume_by(trips, "pickup_hour")


def hourly_by_day_type(trips: DataFrame) -> DataFrame:
    """Count trips by hour of day, separately for weekdays and weekends."""
    return _volume_by(trips, "pickup_hour", "day_type")


def day_of_week_volume(trips: DataFrame) -> DataFrame:
    """Count trips by day of week, starting with Sunday."""
    pickup_date = F.col("pickup_date")
    daily_counts = count_trips(trips, "pickup_date").withColumns(
        {
            "pickup_dayofweek": F.dayofweek(pickup_date).cast("long"),
            "dayname": day_name(pickup_date),
        }
    )
    return _volume_by(daily_counts, "pickup_dayofweek", "dayname")


def weekday_vs_weekend(trips: DataFrame) -> DataFrame:
    """Compute average daily trips for weekdays and weekends, excluding dates without trips."""
    return (
        count_trips(trips, "pickup_date")
        .groupBy(day_type(F.col("pickup_date")).alias("day_type"))
        .agg(F.sum("trips").alias("trips"), F.count("*").alias("num_days"))
        .withColumn("avg_trips_per_day", F.round(F.col("trips") / F.col("num_days")))
    )


def seasonality_by_type(trips: DataFrame) -> DataFrame:
    """Compute each service's seasonal index and month-over-month change in trips per calendar day.

    The index is normalized by the service's yearly average, so services of any size are comparable.
    """
    partition_cols = ["trip_type", "pickup_year"]
    year = F.col("pickup_year")
    trips_per_day = F.col("trips_per_day")
    yearly_trips_per_day = total_of("trips", *partition_cols) / days_in_year(year)
    monthly_stats = (
        count_trips(trips, *partition_cols, "pickup_month")
        .withColumn(
            "trips_per_day", F.col("trips") / days_in_month(year, F.col("pickup_month"))
        )
        .withColumn("season_index", trips_per_day / yearly_trips_per_day)
    )
    return (
        period_change(
            monthly_stats, "pickup_month", "trips_per_day", within=partition_cols
        )
        .withColumnRenamed("pct_change", "change_pct")
        .drop("pickup_year", "previous")
    )


def _volume_by(trips: DataFrame, *group_cols: str) -> DataFrame:
    return count_trips(trips, *group_cols).orderBy(*group_cols)
