"""Apply zone lookup updates to the stored lookup and the fact table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.counting import count_trips, explode_trip_endpoints
from kerbflow.operators.enrich import add_places, place_columns
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.operators.selections import filter_located
from kerbflow.plans.fact_table import FACT_LAYOUT, require_origin, store_zones
from kerbflow.plans.monthly_load import BY_FILE_LAYOUT, read_loaded_facts
from kerbflow.schema import FACT_TABLE, ZONE_SCHEMA
from kerbflow.session import setting
from kerbflow.sources.stored_facts import Origin, read_facts
from kerbflow.sources.warehouse import Warehouse

_PLACE_FIELDS = ("borough", "zone", "service_zone")
# Rewrite tasks also sort their rows, so they need smaller input partitions than scan-only tasks.
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def upsert_zones(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (``line_no`` plus the lookup columns) into ``zones`` by ``LocationID``.

    For each updated id, the row with the highest ``line_no`` overwrites all three names, even with
    nulls. Other ids are unchanged.
    """
    latest = (
        updates.groupBy("LocationID")
        .agg(F.max_by(F.struct(*ZONE_SCHEMA.names), "line_no").alias("latest"))
        .select("latest.*")
    )
    return zones.join(updates, "LocationID", "left_anti").unionByName(latest)


def refresh_zones(
    zones: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the merged lookup, update the fact table's location names, and return the fact table.

    Only dates with stale names are rewritten. Their rows are already co-located, so the rewrite
    needs no shuffle. Stale dates are found by comparing the stored names with the lookup, so a
    rerun rewrites nothing. Partitions are staged before being swapped in, so an interrupted run
    loses no data: readers reject the table until the next run completes the swap.
    """
    with setting(warehouse.spark, _MAX_PARTITION_BYTES_KEY, "32m"):
        _apply_zone_updates(zones, updates, warehouse)
    return read_facts(warehouse)


def _apply_zone_updates(
    zones: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> None:
    origin = require_origin(warehouse, Origin.FULL_BUILD, Origin.MONTHLY_LOAD)
    is_monthly_load = origin is Origin.MONTHLY_LOAD
    layout = BY_FILE_LAYOUT if is_monthly_load else FACT_LAYOUT
    warehouse.finish_rewrite(FACT_TABLE, layout)
    facts = read_loaded_facts(warehouse) if is_monthly_load else read_facts(warehouse)
    merged_zones = store_zones(upsert_zones(zones, updates), warehouse)
    stale_endpoints = _compare(_endpoints_with_names(facts), merged_zones).filter(
        "changed"
    )
    stale_dates = stale_endpoints.agg(F.collect_set("pickup_date")).first()[0]
    if stale_dates:
        refreshed = add_places(
            facts.filter(F.col("pickup_date").isin(stale_dates)), merged_zones
        )
        warehouse.rewrite_partitions(
            FACT_TABLE, refreshed.select(*facts.columns), layout
        )


def place_changes(facts: DataFrame, previous_zones: DataFrame) -> DataFrame:
    """Count trips per side and location, flagging names that differ from ``previous_zones``."""
    locations = count_trips(
        _endpoints_with_names(facts), "side", "location_id", *_PLACE_FIELDS
    )
    return _compare(locations, previous_zones).select(*locations.columns, "changed")


def _endpoints_with_names(facts: DataFrame) -> DataFrame:
    name_columns = dict(
        zip(_PLACE_FIELDS, zip(place_columns("pickup"), place_columns("dropoff")))
    )
    return filter_located(explode_trip_endpoints(facts, **name_columns), "location_id")


def _compare(locations: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``changed`` flag for locations whose names differ from their entry in ``zones``."""
    lookup = zones.select(*ZONE_SCHEMA.names).toDF(
        "location_id", *(f"listed_{n}" for n in _PLACE_FIELDS)
    )
    differs: Column = reduce(
        or_, (~F.col(n).eqNullSafe(F.col(f"listed_{n}")) for n in _PLACE_FIELDS)
    )
    return locations.join(broadcast_if_small(lookup), "location_id", "left").withColumn(
        "changed", differs
    )
