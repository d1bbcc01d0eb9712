"""Entry points for running the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.dataset import open_trips
from kerbflow.operators.enrich import build_facts
from kerbflow.plans.fact_table import get_or_create_zones, ensure_fact_table
from kerbflow.plans.monthly_load import read_loaded_deliveries
from kerbflow.quality import (
    audits,
    build_reports,
    deliveries,
    duplicates,
    locations,
    meters,
    rejections,
)
from kerbflow.schema import FHV, METERED, YELLOW
from kerbflow.sources.stored_facts import read_facts
from kerbflow.sources.warehouse import Warehouse


def audit_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with missing locations or invalid timestamps, per feed."""
    data = open_trips(spark, data_dir)
    return audits.audit_bad_rows(
        audits.count_defects(data.unified(), data.year), data.year
    )


def audit_metered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw metered rows with invalid distances, amounts or passenger counts."""
    return audits.audit_metered(
        audits.count_defects(open_trips(spark, data_dir).unified(METERED))
    )


def audit_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count for-hire rows missing a dropoff time or location."""
    return audits.audit_fhv(
        audits.count_defects(open_trips(spark, data_dir).unified([FHV]))
    )


def audit_one_month(spark: SparkSession, data_dir: str, month: int = 1) -> DataFrame:
    """Audit the raw rows for a single pickup month."""
    data = open_trips(spark, data_dir)
    return audits.audit_month(data.unified(), data.year, month)


def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write rejected rows to the quarantine table, flagged with the rules they violate."""
    data = open_trips(spark, data_dir)
    return rejections.quarantine(data.unified(), Warehouse.at(spark, target), data.year)


def cleaning_loss_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per feed and cleaning rule."""
    data = open_trips(spark, data_dir)
    return rejections.count_rejections_by_rule(data.unified(), data.year)


def report_row_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's fact row count and share of the total."""
    return build_reports.row_share(open_trips(spark, data_dir).by_hour())


def report_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range and number of months covered by the fact rows."""
    return build_reports.date_coverage(open_trips(spark, data_dir).by_hour())


def report_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the tracked fact columns."""
    return build_reports.null_summary(
        build_reports.count_nulls(open_trips(spark, data_dir).facts())
    )


def report_nulls_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null distances and fares per feed."""
    null_counts = build_reports.count_nulls(open_trips(spark, data_dir).cleaned())
    return build_reports.nulls_by_type(null_counts)


def column_presence_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fact columns each feed always, sometimes or never populates."""
    return build_reports.column_presence(open_trips(spark, data_dir).facts())


def verify_stored_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile each date in the stored fact table against a fresh build.

    The expected rows use the warehouse's own zone lookup, which may be a newer version, and the
    delivery of each monthly file that the ledger records as loaded.
    """
    data = open_trips(spark, data_dir)
    warehouse = ensure_fact_table(data, target)
    zones = get_or_create_zones(data.zones, warehouse)
    expected = build_facts(read_loaded_deliveries(data, warehouse), zones, data.year)
    return build_reports.compare_facts(expected, read_facts(warehouse))


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each monthly file that belong to another month."""
    data = open_trips(spark, data_dir)
    return deliveries.late_rows_by_file(data.delivered(), data.year)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, withdrawn and added rows for each redelivered yellow file."""
    data = open_trips(spark, data_dir)
    return deliveries.redelivery_changes(data.delivered([YELLOW]), data.redelivered())


def incomplete_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months whose low volume suggests a truncated file."""
    data = open_trips(spark, data_dir)
    return deliveries.incomplete_months(data.by_hour(), data.year)


def repeated_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows per feed."""
    return duplicates.repeated_trips(open_trips(spark, data_dir).delivered())


def match_voided_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match voids to the charges they cancel."""
    return duplicates.voided_trips(open_trips(spark, data_dir).unified(METERED))


def net_takings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, both gross and net of voided charges."""
    data = open_trips(spark, data_dir)
    return duplicates.net_takings(data.unified(METERED), data.year)


def unknown_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip location ids that are missing from the zone lookup."""
    data = open_trips(spark, data_dir)
    return locations.unknown_location_ids(data.trips(), data.zones)


def fhv_base_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location coverage per dispatch base."""
    return locations.base_coverage(open_trips(spark, data_dir).cleaned([FHV]))


def distance_glitch_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distance outliers that remain after cleaning."""
    return meters.find_distance_outliers(open_trips(spark, data_dir).cleaned(METERED))


def total_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each vendor's itemized charges sum to the billed total."""
    return meters.total_amount_discrepancies(
        open_trips(spark, data_dir).cleaned(METERED)
    )
