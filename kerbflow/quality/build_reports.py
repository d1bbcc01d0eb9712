"""Post-build validation reports for the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.analysis.volume import volume_by_type
from kerbflow.functions.labels import count_by_condition, first_matching_label
from kerbflow.functions.numeric import zero_if_null
from kerbflow.operators.conform import union_all
from kerbflow.operators.counting import count_trips_where
from kerbflow.schema import FACT_SCHEMA

# Maps each null-count metric to its source column.
_NULL_COUNTERS = {
    "null_pickup_borough": "pickup_borough",
    "null_dropoff_borough": "dropoff_borough",
    "null_distance": "trip_distance",
    "null_fare": "fare_amount",
    "null_dropoff_ts": "dropoff_datetime",
    "null_tip_rate": "tip_rate",
}


def row_share(trips: DataFrame) -> DataFrame:
    """Return each feed's row count and percentage of the table, largest first."""
    return volume_by_type(trips).toDF("trip_type", "num_rows", "pct_of_total")


def date_coverage(trips: DataFrame) -> DataFrame:
    """Return one row with the pickup date range and the number of distinct pickup months."""
    return trips.agg(
        F.min("pickup_date").alias("min_pickup_date"),
        F.max("pickup_date").alias("max_pickup_date"),
        F.count_distinct("pickup_month").alias("distinct_months"),
    )


def count_nulls(trips: DataFrame) -> DataFrame:
    """Return per-feed ``rows_total`` and null counts for the tracked columns present in ``trips``.

    Both null reports derive from these counts, so they can share one scan.
    """
    tracked = {
        name: column
        for name, column in _NULL_COUNTERS.items()
        if column in trips.columns
    }
    null_checks = {name: F.isnull(column) for name, column in tracked.items()}
    return trips.groupBy("trip_type").agg(
        F.count("*").alias("rows_total"), *count_by_condition(null_checks)
    )


def null_summary(null_counts: DataFrame) -> DataFrame:
    """Return one row with the total row count and the null count of each tracked column."""
    count_columns = ["rows_total", *_NULL_COUNTERS]
    return null_counts.agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in count_columns)
    )


def nulls_by_type(null_counts: DataFrame) -> DataFrame:
    """Return null distance and fare counts per feed. Only for-hire trips should have any."""
    return null_counts.select("trip_type", "null_distance", "null_fare").orderBy(
        "trip_type"
    )


def column_presence(facts: DataFrame) -> DataFrame:
    """Classify each fact column as ``always``, ``sometimes`` or ``never`` populated, per feed.

    This helps users and language models avoid valid queries that return nothing, such as
    selecting the fares of for-hire trips.
    """
    columns = [name for name in FACT_SCHEMA.names if name != "trip_type"]
    non_null_count = F.col("filled_rows")
    presence_rules = {
        "always": non_null_count == F.col("rows_total"),
        "never": non_null_count == 0,
    }
    return (
        facts.groupBy("trip_type")
        .agg(
            F.count("*").alias("rows_total"),
            *(F.count(name).alias(name) for name in columns)
        )
        .unpivot(["trip_type", "rows_total"], columns, "column_name", "filled_rows")
        .select("trip_type", "column_name", "rows_total", non_null_count)
        .withColumn("presence", first_matching_label(presence_rules, "sometimes"))
    )


def compare_facts(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile two versions of the fact table, reporting row counts and a match per feed and date.

    The checksum is a sum of row hashes, so it is independent of row order. It detects missing,
    duplicated or modified trips without shuffling the trip rows.
    """
    group_keys = ["trip_type", "pickup_date"]
    # xxhash64 skips nulls, so include null flags to detect a value moved to an adjacent null column.
    row_hash = F.xxhash64(*FACT_SCHEMA.names, *map(F.isnull, FACT_SCHEMA.names))
    checksums = union_all(
        facts.groupBy(*group_keys).agg(
            F.count("*").alias("trips"),
            F.sum(row_hash.cast("decimal(28, 0)")).alias("checksum"),
            F.lit(is_stored).alias("is_stored"),
        )
        for facts, is_stored in ((expected, False), (stored, True))
    )
    return checksums.groupBy(*group_keys).agg(
        count_trips_where(~F.col("is_stored")).alias("expected_rows"),
        count_trips_where(F.col("is_stored")).alias("stored_rows"),
        ((F.count("*") == 2) & (F.min("checksum") == F.max("checksum"))).alias(
            "agrees"
        ),
    )
