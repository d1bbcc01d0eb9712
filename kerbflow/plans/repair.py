"""Repair individual date partitions of a fully built fact table without rebuilding the year."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import on_dates
from kerbflow.operators.enrich import build_facts
from kerbflow.plans.fact_table import FACT_LAYOUT, build_facts_by_date, require_origin
from kerbflow.quality.build_reports import compare_facts
from kerbflow.schema import DEFAULT_YEAR, FACT_TABLE
from kerbflow.sources.scratch import materialize
from kerbflow.sources.stored_facts import Origin, read_facts
from kerbflow.sources.warehouse import Warehouse


class UnknownDatesError(ValueError):
    """Raised when the stored table has dates for which the feeds have no trips."""


def repair_facts(
    unified: DataFrame, zones: DataFrame, warehouse: Warehouse, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Rebuild dates that differ from the feeds; return their per-feed counts before and after.

    Checksums detect missing, duplicate and modified trips without a shuffle. Only trips on the
    affected dates are then shuffled and written. Rerun an interrupted repair to complete it.

    A stored date missing from the feeds suggests the wrong source or year. Rather than delete it,
    the repair changes nothing and raises :class:`UnknownDatesError`.
    """
    require_origin(warehouse, Origin.FULL_BUILD)
    warehouse.finish_rewrite(FACT_TABLE, FACT_LAYOUT)
    comparison = materialize(
        compare_facts(build_facts(unified, zones, year), read_facts(warehouse))
    )
    dates = _find_mismatched_dates(comparison)
    if dates:
        affected_trips = unified.filter(on_dates(F.col("pickup_datetime"), dates))
        warehouse.replace_partitions(
            FACT_TABLE, build_facts_by_date(affected_trips, zones, year), FACT_LAYOUT
        )

    keys = ["trip_type", "pickup_date"]
    is_rebuilt = F.col("pickup_date").isin(dates)
    before = comparison.filter(is_rebuilt).select(
        *keys, F.col("stored_rows").alias("trips_before")
    )
    repaired = read_facts(warehouse).filter(is_rebuilt)
    after = repaired.groupBy(*keys).agg(F.count("*").alias("trips_after"))
    return before.join(after, keys, "full").fillna(0, ["trips_before", "trips_after"])


def _find_mismatched_dates(comparison: DataFrame) -> list[date]:
    """Return the dates with a mismatch in any feed. Collects at most one row per date."""
    mismatches = (
        comparison.groupBy("pickup_date")
        .agg(
            F.every("agrees").alias("agrees"),
            F.sum("expected_rows").alias("expected_rows"),
        )
        .filter(~F.col("agrees"))
        .collect()
    )
    if unknown_dates := [
        row.pickup_date for row in mismatches if not row.expected_rows
    ]:
        raise UnknownDatesError(
            f"the feeds have no trips on {len(unknown_dates)} of the stored dates, such as "
            f"{min(unknown_dates)}; check the source and the year, or build the table again"
        )
    return [row.pickup_date for row in mismatches]
