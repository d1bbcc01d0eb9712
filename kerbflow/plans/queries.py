"""Entry points for running the load plans on a data directory.

``target`` is the output warehouse directory. If omitted, the plan runs in a new scratch warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.dataset import open_trips
from kerbflow.plans import compaction, monthly_load, repair, zone_refresh
from kerbflow.plans.fact_table import (
    daily_totals,
    get_or_create_zones,
    rebuild_facts,
    ensure_fact_table,
)
from kerbflow.sources.scratch import materialize
from kerbflow.sources.stored_facts import read_facts
from kerbflow.sources.warehouse import Warehouse
from kerbflow.sources.zone_csv import load_zone_lines


def build_trips_analytics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean and enrich all trips, and store them as the date-partitioned fact table."""
    data = open_trips(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    rebuild_facts(data.unified(), data.zones, warehouse, data.year)
    return read_facts(warehouse)


def incremental_monthly_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load any new monthly files, and return totals per source file and pickup date."""
    data = open_trips(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    zones = get_or_create_zones(data.zones, warehouse)
    monthly_load.load_new_files(
        data.delivered(), zones, warehouse, data.year, data.merged
    )
    return (
        monthly_load.read_loaded_facts(warehouse)
        .groupBy("trip_type", "file_month", "pickup_date")
        .agg(
            F.count("*").alias("trips"),
            F.count("pickup_borough").alias("located_trips"),
            F.sum("total_amount").alias("total_sum"),
        )
    )


def replace_redelivered_months(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replace republished yellow files in the table, and compare daily counts before and after.

    Original files missing from the warehouse are loaded first.
    """
    data = open_trips(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    keys = ["trip_type", "pickup_date"]
    zones = get_or_create_zones(data.zones, warehouse)
    monthly_load.load_new_files(
        data.delivered(), zones, warehouse, data.year, data.merged
    )
    existing_facts = monthly_load.read_loaded_facts(warehouse)
    before = materialize(
        existing_facts.groupBy(*keys).agg(F.count("*").alias("trips_before"))
    )

    monthly_load.replace_files(data.redelivered(), zones, warehouse, data.year)
    after = (
        monthly_load.read_loaded_facts(warehouse)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("trips_after"),
            F.sum("total_amount").alias("total_after"),
        )
    )
    return before.join(after, keys, "full").fillna(0, ["trips_before", "trips_after"])


def refresh_zone_names(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the updated zone lookup to the fact table, and report which locations changed.

    Runs a full build first if the warehouse has no fact table.
    """
    data = open_trips(spark, data_dir)
    warehouse = ensure_fact_table(data, target)
    new_zones = load_zone_lines(data.table("zone_csv_lines"), warehouse)
    refreshed = zone_refresh.refresh_zones(
        get_or_create_zones(data.zones, warehouse), new_zones, warehouse
    )
    return zone_refresh.place_changes(refreshed, data.zones)


def repair_stored_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild only the date partitions of the fact table that do not match the feeds.

    Runs a full build first if the warehouse has no fact table, which leaves nothing to repair.
    """
    data = open_trips(spark, data_dir)
    warehouse = ensure_fact_table(data, target)
    zones = get_or_create_zones(data.zones, warehouse)
    return repair.repair_facts(
        monthly_load.read_loaded_deliveries(data, warehouse),
        zones,
        warehouse,
        data.year,
    )


def compact_stored_facts(
    spark: SparkSession, data_dir: str, target: str | None = None, close: bool = False
) -> DataFrame:
    """Compact the fact table's small files, and return before and after stats per date.

    With ``close``, a table maintained by the monthly load or the streaming job is compacted too,
    but accepts no further loads. Runs a full build first if the warehouse has no fact table.
    """
    return compaction.compact_facts(
        ensure_fact_table(open_trips(spark, data_dir), target), close=close
    )


def rebuild_with_redeliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a new fact table in which republished yellow files replace their originals."""
    data = open_trips(spark, data_dir)
    warehouse = Warehouse.at(spark, target)
    files = monthly_load.list_source_files(data.redelivered())
    rebuild_facts(
        monthly_load.read_with_redeliveries(data, files),
        data.zones,
        warehouse,
        data.year,
    )
    monthly_load.record_loaded_files(files, warehouse, republished=True)
    return daily_totals(read_facts(warehouse))
