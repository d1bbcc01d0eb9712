"""Queries that read and inspect the sources in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.dataset import TripData, open_trips
from kerbflow.operators.conform import union_all
from kerbflow.schema import FEEDS, UNIFIED_SCHEMA, YELLOW
from kerbflow.sources import inspection
from kerbflow.sources.monthly_files import read_feed_table
from kerbflow.sources.warehouse import Warehouse
from kerbflow.sources.zone_csv import load_zone_lines


def describe_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's columns and types as published, failing on a missing required column."""
    sources = _sources(open_trips(spark, data_dir))
    published_sources = {name: df.drop("file_month") for name, df in sources.items()}
    return inspection.describe(spark, published_sources)


def preview_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five raw rows from each source."""
    return inspection.preview(_sources(open_trips(spark, data_dir)))


def load_zone_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the zone lookup from CSV lines, reporting and skipping malformed lines."""
    lines = open_trips(spark, data_dir).table("zone_csv_lines")
    return load_zone_lines(lines, Warehouse.at(spark, target))


def read_drifting_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both yellow feed deliveries, whose column types differ, into the unified schema."""
    data = open_trips(spark, data_dir)
    deliveries = {"first": YELLOW.table, "second": "yellow_redelivered"}
    return union_all(
        read_feed_table(spark, YELLOW, data.path(table), keep=["file_month"]).select(
            F.lit(delivery).alias("delivery"), "file_month", *UNIFIED_SCHEMA.names
        )
        for delivery, table in deliveries.items()
    )


def _sources(data: TripData) -> dict[str, DataFrame]:
    return {**{feed.name: data.raw(feed) for feed in FEEDS}, "zones": data.zones}
