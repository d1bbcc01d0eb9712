"""Sessionize each dispatch base's pickups into reporting runs. Gaps indicate missing data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbflow.functions.text import base_number
from kerbflow.operators.selections import filter_feeds
from kerbflow.schema import FHV, LONG, TEXT, TIME, struct_of
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming.sinks import MergedTable

# Changing the bucket count moves bases between partitions and requires a new table.
_NUM_BUCKETS = 16

BASE_RUNS = MergedTable(
    "base_reporting_runs",
    struct_of(base=TEXT, run_start=TIME, run_end=TIME, trips=LONG, bucket=LONG),
    partition="bucket",
)


def upsert_base_runs(trips: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert one row per run of a base's consecutive pickups that are at most 24 hours apart.

    The stored runs are the only state. A late-arriving trip can extend a run or merge two runs.
    """
    pickups = filter_feeds(trips, FHV).select("dispatching_base_num", "pickup_datetime")
    return BASE_RUNS.maintain(
        pickups, warehouse, merge=_merge_intervals, summary=_aggregate_daily_intervals
    )


def _aggregate_daily_intervals(pickups: DataFrame) -> DataFrame:
    """Pre-aggregate pickups into daily intervals, keeping even the busiest base's data small.

    This is safe because a base's pickups on the same date always belong to the same run.
    """
    return (
        pickups.groupBy("dispatching_base_num", F.to_date("pickup_datetime"))
        .agg(
            F.min("pickup_datetime").alias("run_start"),
            F.max("pickup_datetime").alias("run_end"),
            F.count("*").alias("trips"),
        )
        .withColumn("base", base_number("dispatching_base_num"))
        .filter(F.col("base").isNotNull())
        .withColumn("bucket", F.pmod(F.xxhash64("base"), _NUM_BUCKETS))
        .select(*BASE_RUNS.schema.names)
    )


def _merge_intervals(runs: DataFrame, spans: DataFrame) -> DataFrame:
    base_window = Window.partitionBy("bucket", "base").orderBy("run_start")
    prev_max_end = F.max("run_end").over(
        base_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_run = F.col("run_start") > prev_max_end + F.expr("INTERVAL 24 HOURS")
    return (
        runs.unionByName(spans)
        .withColumn("after_gap", starts_new_run)
        .withColumn("run", F.count_if("after_gap").over(base_window))
        .groupBy("bucket", "base", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("trips").alias("trips"),
        )
        .drop("run")
    )
