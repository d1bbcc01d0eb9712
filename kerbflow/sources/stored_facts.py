"""Readers for the stored fact table, regardless of which job wrote it."""

from enum import Enum

from pyspark.sql import DataFrame

from kerbflow.schema import FACT_SCHEMA, FACT_TABLE, ZONE_SCHEMA, ZONE_TABLE
from kerbflow.sources.warehouse import Warehouse

FILE_PARTITION = "source_file"


class Origin(Enum):
    """The job that wrote a fact table."""

    FULL_BUILD = "a full build"
    MONTHLY_LOAD = "the monthly load"
    STREAM = "the stream"


class IncompleteTableError(RuntimeError):
    """The fact table is only partially written, so queries on it would undercount."""


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Read the fact table's 40 columns in schema order, failing if it is partially written."""
    if _is_partially_written(warehouse) or warehouse.is_being_rewritten(FACT_TABLE):
        raise IncompleteTableError(
            f"the last change to {warehouse.path(FACT_TABLE)} did not finish; "
            "wait for it or run it again"
        )
    return warehouse.read(FACT_TABLE, FACT_SCHEMA)


def read_zones(warehouse: Warehouse) -> DataFrame:
    """Read the stored zone lookup that supplied the fact table's location names."""
    return warehouse.read(ZONE_TABLE, ZONE_SCHEMA)


def get_origin(warehouse: Warehouse) -> Origin | None:
    """Return the job that wrote the fact table, or ``None`` if the table is missing or empty."""
    if warehouse.has(f"{FACT_TABLE}/_spark_metadata"):
        return Origin.STREAM
    if warehouse.has_partitions(FACT_TABLE, FILE_PARTITION):
        return Origin.MONTHLY_LOAD
    return (
        Origin.FULL_BUILD
        if warehouse.has_partitions(FACT_TABLE, "pickup_date")
        else None
    )


def _is_partially_written(warehouse: Warehouse) -> bool:
    match get_origin(warehouse):
        case Origin.STREAM:
            # Readers use the file sink's metadata log, which lists only committed batches.
            return False
        case Origin.MONTHLY_LOAD:
            return not warehouse.partitions_are_complete(FACT_TABLE, FILE_PARTITION)
        case _:
            return warehouse.has(FACT_TABLE) and not warehouse.is_complete(FACT_TABLE)
