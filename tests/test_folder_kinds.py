"""Queries return the same results from input tables, published files and a warehouse."""

import pytest

from kerbflow.plans.queries import build_trips_analytics
from kerbflow.registry import all_queries
from kerbflow.schema import FEEDS
from tests import awkward_data
from tests.builders import publish, write_source_files, write_tables


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Write the same trips in each directory layout and return the paths, keyed by layout."""
    root = tmp_path_factory.mktemp("kinds")
    tables = awkward_data.tables()
    published_dir = write_source_files(root / "published", tables["taxi_zones"])
    for feed in FEEDS:
        rows = tables[feed.table]
        rows_by_month = {"2025-06": rows[::2], "2025-07": rows[1::2]}
        for month, month_rows in rows_by_month.items():
            publish(published_dir, feed, month, month_rows)
        tables[feed.table] = [
            {**row, "file_month": month}
            for month, month_rows in rows_by_month.items()
            for row in month_rows
        ]
    build_trips_analytics(spark, published_dir, str(root / "warehouse"))
    return {
        "tables": write_tables(root / "tables", **tables),
        "published": published_dir,
        "warehouse": str(root / "warehouse"),
    }


def test_raw_trip_query_raises_on_warehouse_input(spark, folders):
    with pytest.raises(FileNotFoundError, match="holds no uncleaned trips"):
        all_queries()["audit_bad_rows"](spark, folders["warehouse"])
