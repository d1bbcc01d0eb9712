"""Datasets that expose a folder of trip data at each pipeline stage.

The built-in queries support three folder layouts, which :func:`open_trips` detects automatically.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators.cleaning import clean
from kerbflow.operators.conform import conform, union_all
from kerbflow.operators.enrich import (
    add_calendar,
    add_measures,
    add_places,
    build_facts,
)
from kerbflow.operators.rollups import hourly_counts, route_counts
from kerbflow.operators.selections import filter_feeds
from kerbflow.schema import DEFAULT_YEAR, FACT_TABLE, FEEDS, YELLOW, ZONE_FILE, Feed
from kerbflow.session import run_concurrently
from kerbflow.sources import filesystem, monthly_files
from kerbflow.sources.stored_facts import read_facts, read_zones
from kerbflow.sources.warehouse import Warehouse
from kerbflow.sources.zone_csv import read_zone_file

YEAR_CONF_KEY = "spark.kerbflow.year"


@dataclass(frozen=True)
class TripData:
    """Lazy access to input tables, each a file or a folder at ``<folder>/<table>.parquet``.

    A feed's table combines all its monthly files, with ``file_month`` taken from the source file
    name. Methods accept the feeds to read, so a job opens only the tables it needs.
    """

    spark: SparkSession
    folder: str
    year: int = DEFAULT_YEAR

    # Whether the monthly files are merged into one table and cannot be read individually.
    merged: ClassVar[bool] = True

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def zones(self) -> DataFrame:
        return self.table("taxi_zones")

    @cached_property
    def holidays(self) -> DataFrame:
        return self.table("holiday_calendar")

    def reply_log(self) -> DataFrame:
        """Read the question service's log of questions and model replies."""
        return self.table("model_replies")

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw records."""
        return self.table(feed.table)

    def unified(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Return all trips in the 25-column unified schema, before cleaning."""
        return self._conformed(feeds, keep=[])

    def delivered(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Return the unified trips with the ``file_month`` of their source file."""
        return self._conformed(feeds, keep=["file_month"])

    def redelivered(self) -> DataFrame:
        """Return trips from republished yellow files, in the same schema as :meth:`delivered`."""
        return conform(self.table("yellow_redelivered"), YELLOW, keep=["file_month"])

    def cleaned(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Return the unified trips that pass the cleaning rules."""
        return clean(self.unified(feeds), self.year)

    def trips(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Return fact rows without place names, for jobs that do not need the zone lookup."""
        return add_measures(add_calendar(self.cleaned(feeds)))

    def facts(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Return fact rows with all 40 columns."""
        return build_facts(self.unified(feeds), self.zones, self.year)

    def by_hour(self) -> DataFrame:
        """Count fact rows by service and hour, including calendar columns."""
        return hourly_counts(self.cleaned())

    def by_route(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Count fact rows by service and pickup/dropoff location ID."""
        return route_counts(self.cleaned(feeds))

    def by_named_route(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Return :meth:`by_route` enriched with pickup and dropoff place names."""
        return add_places(self.by_route(feeds), self.zones)

    def _conformed(self, feeds: Sequence[Feed], keep: Sequence[str]) -> DataFrame:
        raw_dfs = run_concurrently(self.spark, self.raw, feeds)
        return union_all(
            conform(raw_df, feed, keep) for raw_df, feed in zip(raw_dfs, feeds)
        )


class RawTripDataset(TripData):
    """Dataset backed by raw files: one subfolder of monthly files per feed, plus the zone CSV."""

    merged = False

    @cached_property
    def zones(self) -> DataFrame:
        return read_zone_file(self.spark, f"{self.folder}/{ZONE_FILE}")

    def raw(self, feed: Feed) -> DataFrame:
        return self.spark.read.parquet(monthly_files.file_pattern(self.folder, feed))

    def unified(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        return monthly_files.read_feeds(self.spark, self.folder, feeds)

    def delivered(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        return monthly_files.read_months(self.spark, self.folder, feeds)


class WarehouseTripDataset(TripData):
    """Dataset backed by a warehouse fact table, read without further cleaning or enrichment."""

    @cached_property
    def zones(self) -> DataFrame:
        return read_zones(Warehouse(self.spark, self.folder))

    def raw(self, feed: Feed) -> DataFrame:
        raise FileNotFoundError(
            f"the warehouse at {self.folder} holds no uncleaned trips"
        )

    def facts(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        facts_df = read_facts(Warehouse(self.spark, self.folder))
        return facts_df if set(feeds) == set(FEEDS) else filter_feeds(facts_df, *feeds)

    # Calendar columns and place names are already stored, so reports group by only what they need.
    cleaned = trips = by_hour = by_named_route = facts


def open_trips(spark: SparkSession, folder: str, year: int | None = None) -> TripData:
    """Open ``folder`` as a dataset of input tables, raw monthly files or a warehouse.

    If ``year`` is omitted, fall back to the session's ``spark.kerbflow.year``, then the default.
    """
    year = year or int(spark.conf.get(YEAR_CONF_KEY, None) or DEFAULT_YEAR)
    if not filesystem.glob_exists(spark, f"{folder}/*_trips.parquet"):
        if filesystem.exists(spark, f"{folder}/{ZONE_FILE}"):
            return RawTripDataset(spark, folder, year)
        if Warehouse(spark, folder).has(FACT_TABLE):
            return WarehouseTripDataset(spark, folder, year)
    return TripData(spark, folder, year)
