"""Tests for repairing the stored fact table by date partition."""

from datetime import datetime
from pathlib import Path

import pytest

from kerbflow.plans import queries
from kerbflow.plans.fact_table import TableConflictError
from kerbflow.plans.repair import UnknownDatesError
from kerbflow.schema import FACT_TABLE
from kerbflow.sources.stored_facts import read_facts
from tests.builders import make_trip, write_tables
from tests.comparing import assert_same_table, collect_rows, run_sql


def make_june_trip(day, **overrides):
    return make_trip(datetime(2025, 6, day, 23, 59, 59), **overrides)


def list_data_files(warehouse, day="*"):
    return set(Path(warehouse.path(FACT_TABLE)).glob(f"pickup_date={day}/*.parquet"))


def test_repair_rebuilds_only_corrupt_partitions_and_is_idempotent(
    spark, tmp_path, warehouse
):
    duplicated = make_june_trip(1)
    intact = make_june_trip(2)
    modified = make_june_trip(3)
    missing = make_june_trip(4)
    corrupt_dir = write_tables(
        tmp_path / "damaged",
        green_trips=[duplicated, duplicated, intact, {**modified, "extra": 1.0}],
        yellow_trips=[make_june_trip(1)],
        fhv_trips=[make_june_trip(3)],
    )
    queries.build_trips_analytics(spark, corrupt_dir, warehouse.root)
    intact_files = list_data_files(warehouse, "2025-06-02")
    input_dir = write_tables(
        tmp_path / "data",
        green_trips=[duplicated, intact, modified, missing],
        yellow_trips=[make_june_trip(1)],
    )

    repaired = collect_rows(
        queries.repair_stored_facts(spark, input_dir, warehouse.root)
    )

    assert sorted(
        (day.day, trip_type, *counts) for trip_type, day, *counts in repaired
    ) == [
        (1, "green", 2, 1),
        (1, "yellow", 1, 1),
        (3, "fhv", 1, 0),
        (3, "green", 1, 1),
        (4, "green", 0, 1),
    ]
    assert_same_table(
        read_facts(warehouse), run_sql(input_dir, "FROM build_trips_analytics")
    )
    files = list_data_files(warehouse)
    assert intact_files and intact_files < files
    assert queries.repair_stored_facts(spark, input_dir, warehouse.root).isEmpty()
    assert list_data_files(warehouse) == files


def test_repair_aborts_without_changes_when_source_lacks_stored_date(
    spark, tmp_path, warehouse
):
    complete_dir = write_tables(
        tmp_path / "whole", green_trips=[make_june_trip(1), make_june_trip(2)]
    )
    queries.build_trips_analytics(spark, complete_dir, warehouse.root)
    files = list_data_files(warehouse)
    incomplete_dir = write_tables(
        tmp_path / "other", green_trips=[make_june_trip(1)] * 2
    )

    with pytest.raises(UnknownDatesError, match="2025-06-02"):
        queries.repair_stored_facts(spark, incomplete_dir, warehouse.root)
    assert list_data_files(warehouse) == files


def test_repair_rejects_incrementally_loaded_table(spark, tmp_path, warehouse):
    input_dir = write_tables(tmp_path / "data", green_trips=[make_june_trip(1)])
    queries.incremental_monthly_load(spark, input_dir, warehouse.root)
    with pytest.raises(TableConflictError):
        queries.repair_stored_facts(spark, input_dir, warehouse.root)
