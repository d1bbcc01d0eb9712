"""End-to-end pipeline for one year, from published files to the fact table and its reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.numeric import zero_if_null
from kerbflow.operators.conform import conform, register_unified_view, union_all
from kerbflow.plans.fact_table import rebuild_facts
from kerbflow.plans.reports import refresh_reports, write_reports
from kerbflow.quality import audits
from kerbflow.schema import DEFAULT_YEAR, ZONE_FILE
from kerbflow.sources.monthly_files import register_feeds
from kerbflow.sources.scratch import materialize
from kerbflow.sources.warehouse import Warehouse
from kerbflow.sources.zone_csv import register_zone_file

DEFAULT_NAMESPACE = "trips"


def run_year(
    spark: SparkSession,
    source: str,
    target: str,
    year: int = DEFAULT_YEAR,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Register, audit, build and report on one year; return raw and retained row counts per feed.

    ``source`` contains the monthly files and the zone CSV. All files are read regardless of name,
    because a trip belongs to the year of its pickup. Tables are written under ``target`` and
    registered in the catalog under ``namespace``. Every step overwrites its output, so an
    interrupted run can be recovered by rerunning it.
    """
    feeds = register_feeds(spark, namespace, source, year=None)
    zones = register_zone_file(spark, namespace, f"{source}/{ZONE_FILE}")
    unified = register_unified_view(
        union_all(conform(raw, feed) for feed, raw in feeds.items())
    )
    warehouse = Warehouse(spark, target, namespace)

    defects = materialize(audits.count_defects(unified, year))
    write_reports(warehouse, audit_reports(defects, year))

    rebuild_facts(unified, zones, warehouse, year)
    return _reconcile_row_counts(defects, refresh_reports(warehouse))


def audit_reports(defects: DataFrame, year: int) -> dict[str, DataFrame]:
    return {
        "audit_bad_rows": audits.audit_bad_rows(defects, year),
        "audit_metered": audits.audit_metered(defects),
        "audit_fhv": audits.audit_fhv(defects),
    }


def _reconcile_row_counts(defects: DataFrame, time_rollup: DataFrame) -> DataFrame:
    fact_stats = time_rollup.groupBy("trip_type").agg(
        F.sum("trips").alias("kept_rows"),
        F.min("pickup_date").alias("first_date"),
        F.max("pickup_date").alias("last_date"),
        F.count_distinct("pickup_date").alias("days"),
    )
    return defects.join(fact_stats, "trip_type", "left").select(
        "trip_type",
        F.col("rows_total").alias("raw_rows"),
        zero_if_null("kept_rows").alias("kept_rows"),
        (F.col("rows_total") - zero_if_null("kept_rows")).alias("dropped_rows"),
        "first_date",
        "last_date",
        zero_if_null("days").alias("days"),
    )
