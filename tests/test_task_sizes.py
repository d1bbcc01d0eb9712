"""Tests that partition sizes for sorted writes stay bounded regardless of table size."""

from contextlib import ExitStack
from unittest import mock

from kerbflow import TripData, Warehouse
from kerbflow.plans import fact_table
from kerbflow.sources.warehouse import Layout
from tests.builders import make_trip, write_tables

PARTITION_SIZE_KEYS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)


def are_partition_sizes_bounded(spark):
    return all(
        0 < int(spark.conf.get(key, None) or 0) <= 32 * 2**20
        for key in PARTITION_SIZE_KEYS
    )


def test_large_fact_rebuild_bounds_partition_sizes(spark, tmp_path, warehouse):
    data = TripData(spark, write_tables(tmp_path / "data", green_trips=[make_trip()]))
    size_checks = []

    with (
        mock.patch.object(fact_table, "estimated_bytes", return_value=2**40),
        mock.patch.object(fact_table, "store_zones"),
        mock.patch.object(
            Warehouse,
            "publish",
            lambda *_: size_checks.append(are_partition_sizes_bounded(spark)),
        ),
    ):
        fact_table.rebuild_facts(data.unified(), data.zones, warehouse)

    assert size_checks == [True]


def test_partition_sizes_stay_bounded_until_last_concurrent_writer_exits(spark):
    layout, df = Layout(["id"]), spark.range(1)

    with ExitStack() as first_writer_stack:
        first_writer_stack.enter_context(layout.writer(df))
        with layout.writer(df):
            first_writer_stack.close()
            assert are_partition_sizes_bounded(spark)

    assert [spark.conf.get(key, None) for key in PARTITION_SIZE_KEYS] == [None, None]
