"""Build and store the fact table, so reports avoid repeating the raw scan and the joins.

Three jobs can populate it: a full build, the monthly load and the streaming job. Readers need not
know which one did, but each uses its own file layout and refuses to append to another job's table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.dataset import TripData
from kerbflow.operators.cleaning import clean
from kerbflow.operators.enrich import enrich
from kerbflow.operators.joins import estimated_bytes
from kerbflow.schema import DEFAULT_YEAR, FACT_TABLE, ZONE_SCHEMA, ZONE_TABLE
from kerbflow.sources.stored_facts import Origin, get_origin, read_zones
from kerbflow.sources.warehouse import Layout, Warehouse, bounded_tasks

FACT_LAYOUT = Layout(
    ["pickup_date"], cluster_by=["trip_type", "pu_location_id"], gathered=True
)

_MIN_TASK_BYTES = 8 * 2**20


class TableConflictError(RuntimeError):
    """Raised when a job tries to modify a fact table that another job maintains."""


def build_facts_by_date(
    unified: DataFrame, zones: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build fact rows from a batch or stream of unified trips, repartitioned by date for writing.

    This is the build's only shuffle. It runs before enrichment, which doubles the row size.
    """
    cleaned = clean(unified, year).withColumn(
        "pickup_date", F.to_date("pickup_datetime")
    )
    return enrich(FACT_LAYOUT.gather(cleaned), zones)


def rebuild_facts(
    unified: DataFrame, zones: DataFrame, warehouse: Warehouse, year: int = DEFAULT_YEAR
) -> None:
    """Replace the entire fact table and its zone lookup, leaving no stale partitions.

    Readers see the previous table until the new one is complete, even if the build is interrupted.
    """
    # Limit task size so that even a small input keeps all cores busy throughout.
    bytes_per_core = (
        estimated_bytes(unified) // warehouse.spark.sparkContext.defaultParallelism
    )
    with bounded_tasks(warehouse.spark, max(bytes_per_core // 2, _MIN_TASK_BYTES)):
        warehouse.publish(
            FACT_TABLE, build_facts_by_date(unified, zones, year), FACT_LAYOUT
        )
    store_zones(zones, warehouse)


def daily_totals(facts: DataFrame) -> DataFrame:
    """Return the trip count and total amount per service and date."""
    return facts.groupBy("trip_type", "pickup_date").agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("total_sum")
    )


def store_zones(zones: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the warehouse's zone lookup and return the stored table."""
    warehouse.publish(ZONE_TABLE, zones.to(ZONE_SCHEMA))
    return read_zones(warehouse)


def get_or_create_zones(zones: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the stored zone lookup, creating it from ``zones`` if it is missing or incomplete."""
    if warehouse.is_complete(ZONE_TABLE):
        return read_zones(warehouse)
    return store_zones(zones, warehouse)


def ensure_fact_table(data: TripData, root: str | None) -> Warehouse:
    """Return the warehouse at ``root``, running a full build if it has no complete fact table.

    A table maintained by the monthly load or the streaming job is left unchanged.
    """
    warehouse = Warehouse.at(data.spark, root)
    if get_origin(warehouse) in (None, Origin.FULL_BUILD) and not warehouse.is_complete(
        FACT_TABLE
    ):
        rebuild_facts(data.unified(), data.zones, warehouse, data.year)
    return warehouse


def require_origin(warehouse: Warehouse, *allowed: Origin) -> Origin | None:
    """Like :func:`get_origin`, but raise if the table belongs to a job not in ``allowed``."""
    origin = get_origin(warehouse)
    if origin not in (None, *allowed):
        raise TableConflictError(
            f"{warehouse.path(FACT_TABLE)} belongs to {origin.value}"
        )
    return origin
