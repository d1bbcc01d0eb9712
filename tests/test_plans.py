"""Tests for building and maintaining the stored fact table, including crash recovery."""

import shutil
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbflow import TripData, Warehouse
from kerbflow.plans import compaction, monthly_load, queries, zone_refresh
from kerbflow.plans.fact_table import FACT_LAYOUT, TableConflictError, rebuild_facts
from kerbflow.plans.year import run_year
from kerbflow.quality.queries import verify_stored_facts
from kerbflow.schema import FACT_TABLE, YELLOW, ZONE_SCHEMA, ZONE_TABLE
from kerbflow.session import setting
from kerbflow.sources import filesystem
from kerbflow.sources.stored_facts import IncompleteTableError, read_facts
from kerbflow.sources.warehouse import Layout
from kerbflow.sources.zone_csv import parse_zone_lines
from tests.builders import (
    add_file,
    publish,
    write_source_files,
    make_route_trip,
    make_trip,
    write_tables,
)
from tests.comparing import assert_same_table, collect_rows, run_sql
from tests.stopping import SimulatedCrash, stop_after

MARCH = datetime(2025, 3, 10, 9)
APRIL = datetime(2025, 4, 20, 9)


def list_data_files(warehouse, pattern="*"):
    return set(Path(warehouse.path(FACT_TABLE)).glob(f"**/{pattern}/*.parquet"))


def test_facts_are_partitioned_by_date_and_sorted_by_type_and_location(
    spark, small_dir, warehouse
):
    queries.build_trips_analytics(spark, small_dir, warehouse.root)
    files = list_data_files(warehouse, "pickup_date=2025-*")
    assert len(files) > 300
    for file in files:
        keys = collect_rows(pq.ParquetFile(file).read(["trip_type", "pu_location_id"]))
        assert keys == sorted(
            keys, key=lambda key: (key[0], key[1] is not None, key[1])
        )


def test_rebuild_removes_stale_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path, warehouse
):
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        for start in (MARCH, APRIL):
            input_dir = write_tables(
                tmp_path / str(start.month), fhv_trips=[make_trip(start)]
            )
            facts = queries.build_trips_analytics(spark, input_dir, warehouse.root)
    assert collect_rows(facts.select("pickup_date")) == [(APRIL.date(),)]


def test_incremental_load_adds_late_rows_without_rewriting_files(
    spark, tmp_path, warehouse
):
    input_dir = write_tables(tmp_path / "data", yellow_trips=[make_trip(MARCH)] * 2)
    queries.incremental_monthly_load(spark, input_dir, warehouse.root)
    initial_files = list_data_files(warehouse)

    add_file(
        input_dir,
        "yellow_trips",
        [make_trip(APRIL), make_trip(MARCH, file_month="2025-04")],
    )
    add_file(input_dir, "fhv_trips", [make_trip(MARCH, pu_location_id=None)])
    summary = queries.incremental_monthly_load(spark, input_dir, warehouse.root)

    assert sorted(collect_rows(summary)) == [
        ("fhv", "2025-03", MARCH.date(), 1, 0, None),
        ("yellow", "2025-03", MARCH.date(), 2, 2, 26.0),
        ("yellow", "2025-04", MARCH.date(), 1, 1, 13.0),
        ("yellow", "2025-04", APRIL.date(), 1, 1, 13.0),
    ]
    all_files = list_data_files(warehouse)
    assert initial_files < all_files
    queries.incremental_monthly_load(spark, input_dir, warehouse.root)
    assert list_data_files(warehouse) == all_files


@pytest.mark.parametrize(
    "last_write",
    [("replace", 1), ("append", 1), ("replace", 4)],
    ids=["first rows", "march ledger", "last rows"],
)
def test_incremental_load_resumes_after_crash(spark, tmp_path, warehouse, last_write):
    trips = [
        make_trip(MARCH),
        make_trip(MARCH),
        make_trip(APRIL),
        make_trip(MARCH, file_month="2025-04"),
    ]
    input_dir = write_tables(tmp_path / "data", yellow_trips=trips, green_trips=trips)
    with stop_after(Warehouse, *last_write), pytest.raises(SimulatedCrash):
        queries.incremental_monthly_load(spark, input_dir, warehouse.root)

    resumed = queries.incremental_monthly_load(spark, input_dir, warehouse.root)

    assert_same_table(resumed, run_sql(input_dir, "FROM incremental_monthly_load"))
    assert_same_table(
        read_facts(warehouse), run_sql(input_dir, "FROM build_trips_analytics")
    )
    assert len(monthly_load.list_loaded_files(warehouse)) == 4


def test_incremental_load_reloads_source_file_after_partial_write(
    spark, tmp_path, warehouse
):
    trips = [make_trip(MARCH), make_trip(APRIL, file_month="2025-03")]
    input_dir = write_tables(tmp_path / "data", yellow_trips=trips)
    queries.incremental_monthly_load(spark, input_dir, warehouse.root)
    # Simulate a killed write: remove the success marker and leave uncommitted task output.
    partition = Path(warehouse.path(FACT_TABLE)) / "source_file=yellow_2025-03"
    (partition / "_SUCCESS").unlink()
    date_dir = f"pickup_date={MARCH.date()}"
    shutil.copytree(
        partition / date_dir,
        partition / "_temporary/0/task_1_m_0/pickup_date=2025-03-11",
    )
    with pytest.raises(IncompleteTableError):
        read_facts(warehouse)

    queries.incremental_monthly_load(spark, input_dir, warehouse.root)

    assert_same_table(
        read_facts(warehouse), run_sql(input_dir, "FROM build_trips_analytics")
    )


def test_redelivery_replaces_only_its_own_rows_and_is_idempotent(
    spark, tmp_path, warehouse
):
    corrected_pickup = datetime(2025, 3, 11, 9)
    input_dir = write_tables(
        tmp_path / "data",
        yellow_trips=[
            make_trip(MARCH),
            make_trip(APRIL),
            make_trip(APRIL, file_month="2025-03"),
        ],
        green_trips=[make_trip(corrected_pickup)],
        yellow_redelivered=[make_trip(corrected_pickup, total_amount=20.0)] * 2,
    )
    queries.incremental_monthly_load(spark, input_dir, warehouse.root)
    unaffected_files = list_data_files(warehouse) - list_data_files(
        warehouse, "*yellow_2025-03/*"
    )

    result = queries.replace_redelivered_months(spark, input_dir, warehouse.root)

    assert sorted(collect_rows(result)) == [
        ("green", corrected_pickup.date(), 1, 1, 13.0),
        ("yellow", MARCH.date(), 1, 0, None),
        ("yellow", corrected_pickup.date(), 0, 2, 40.0),
        ("yellow", APRIL.date(), 2, 1, 13.0),
    ]
    assert unaffected_files <= list_data_files(warehouse)
    assert not list_data_files(warehouse, f"pickup_date={MARCH.date()}")
    after_first_run = read_facts(warehouse).toArrow()
    queries.replace_redelivered_months(spark, input_dir, warehouse.root)
    assert_same_table(read_facts(warehouse), after_first_run)


@pytest.mark.parametrize(
    "fill", [queries.build_trips_analytics, queries.incremental_monthly_load]
)
def test_zone_refresh_rewrites_only_stale_partitions_and_is_idempotent(
    spark, tmp_path, warehouse, fill
):
    input_dir = write_tables(
        tmp_path / "data",
        yellow_trips=[
            make_route_trip(1, 2, start=MARCH),
            make_route_trip(1, 3, start=APRIL),
            make_route_trip(1, 2, start=APRIL),
        ],
        zone_csv_lines=[
            (1, "header"),
            (2, "3,South,Old Park,"),
            (3, "3,South,New Park,"),
        ],
    )
    data = TripData(spark, input_dir)
    zone_updates = parse_zone_lines(data.table("zone_csv_lines")).zones
    fill(spark, input_dir, warehouse.root)
    march_files = list_data_files(warehouse, f"pickup_date={MARCH.date()}")

    facts = zone_refresh.refresh_zones(data.zones, zone_updates, warehouse)

    assert sorted(collect_rows(facts.select("pickup_date", "dropoff_zone"))) == [
        (date(2025, 3, 10), "Market"),
        (date(2025, 4, 20), "Market"),
        (date(2025, 4, 20), "New Park"),
    ]
    files = list_data_files(warehouse)
    assert march_files < files
    stored_zones = warehouse.read(ZONE_TABLE, ZONE_SCHEMA)
    zone_refresh.refresh_zones(stored_zones, zone_updates, warehouse)
    assert list_data_files(warehouse) == files
    assert warehouse.read(ZONE_TABLE, ZONE_SCHEMA).count() == 3


def simulate_interrupted_partition_swap(warehouse, day):
    """Patch the rewrite to crash after deleting an old partition, before writing the new one."""

    def crash(*_):
        for partition in Path(warehouse.path(FACT_TABLE)).glob(f"**/pickup_date={day}"):
            shutil.rmtree(partition)
        raise SimulatedCrash

    return mock.patch.object(Warehouse, "replace_partitions", crash)


@pytest.mark.parametrize(
    "fill", [queries.build_trips_analytics, queries.incremental_monthly_load]
)
def test_zone_refresh_recovers_all_trips_after_interrupted_swap(
    spark, tmp_path, warehouse, fill
):
    input_dir = write_tables(
        tmp_path / "data",
        yellow_trips=[
            make_route_trip(1, 3, start=MARCH),
            make_route_trip(1, 3, start=APRIL),
            make_route_trip(1, 2, start=APRIL),
        ],
        zone_csv_lines=[(1, "header"), (2, "3,South,New Park,")],
    )
    fill(spark, input_dir, warehouse.root)
    with simulate_interrupted_partition_swap(warehouse, APRIL.date()), pytest.raises(
        SimulatedCrash
    ):
        queries.refresh_zone_names(spark, input_dir, warehouse.root)
    with pytest.raises(IncompleteTableError):
        read_facts(warehouse)

    queries.refresh_zone_names(spark, input_dir, warehouse.root)

    zones = sorted(
        zone for (zone,) in collect_rows(read_facts(warehouse).select("dropoff_zone"))
    )
    assert zones == ["Market", "New Park", "New Park"]


def test_yearly_run_includes_in_year_trips_from_adjacent_year_files(
    spark, tmp_path, warehouse
):
    year_start = datetime(2025, 1, 1)
    year_end = datetime(2025, 12, 31, 23, 50)
    source = write_source_files(tmp_path / "source")
    publish(
        source,
        YELLOW,
        "2024-12",
        [make_trip(year_start), make_trip(datetime(2024, 12, 31))],
    )
    publish(
        source,
        YELLOW,
        "2026-01",
        [make_trip(year_end)],
        typed_like="yellow_redelivered",
    )

    summary = run_year(spark, source, warehouse.root, namespace="turn_of_year")

    assert ("yellow", 4, 3, 1, year_start.date(), year_end.date(), 3) in collect_rows(
        summary
    )


def test_old_table_stays_readable_when_rebuild_fails(spark, tmp_path):
    spark.sql("CREATE NAMESPACE rebuilt")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "rebuilt")
    old = TripData(
        spark, write_tables(tmp_path / "old", green_trips=[make_trip(MARCH)])
    )
    new = TripData(
        spark, write_tables(tmp_path / "new", green_trips=[make_trip(APRIL)] * 2)
    )

    def read_pickup_dates():
        catalog_rows = collect_rows(
            spark.newSession().table(f"rebuilt.{FACT_TABLE}").select("pickup_date")
        )
        return [
            day
            for (day,) in catalog_rows
            + collect_rows(read_facts(warehouse).select("pickup_date"))
        ]

    rebuild_facts(old.unified(), old.zones, warehouse)
    in_flight_read = read_facts(warehouse)
    failing_trips = new.unified().withColumn(
        "extra", F.raise_error("unreadable").cast("double")
    )
    with pytest.raises(Exception, match="unreadable"):
        rebuild_facts(failing_trips, new.zones, warehouse)
    assert read_pickup_dates() == [MARCH.date()] * 2
    with mock.patch.object(
        filesystem, "mark", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        rebuild_facts(new.unified().union(old.unified()), new.zones, warehouse)
    assert read_pickup_dates() == [MARCH.date()] * 2

    rebuild_facts(new.unified(), new.zones, warehouse)

    assert read_pickup_dates() == [APRIL.date()] * 4
    assert in_flight_read.count() == 1
    rebuild_facts(old.unified(), old.zones, warehouse)
    assert read_pickup_dates() == [MARCH.date()] * 2


def test_incremental_load_scan_count_is_independent_of_month_count(spark, tmp_path):
    def count_reads_per_row(month_count):
        trips = [
            make_trip(datetime(2025, month, 5)) for month in range(1, month_count + 1)
        ]
        data = TripData(
            spark, write_tables(tmp_path / str(month_count), green_trips=trips)
        )
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        df = data.delivered()
        target = Warehouse(spark, str(tmp_path / f"warehouse-{month_count}"))
        monthly_load.load_new_files(
            df.mapInArrow(count_rows, df.schema), data.zones, target
        )
        assert read_facts(target).count() == month_count
        return rows_read.value / month_count

    assert count_reads_per_row(2) == count_reads_per_row(5) == 2


def test_verification_compares_against_loaded_delivery(spark, tmp_path, warehouse):
    input_dir = write_tables(
        tmp_path / "data",
        yellow_trips=[make_trip(MARCH), make_trip(APRIL)],
        yellow_redelivered=[make_trip(MARCH, total_amount=20.0)] * 2,
    )

    def find_mismatches():
        report = verify_stored_facts(spark, input_dir, warehouse.root)
        return collect_rows(
            report.filter("NOT agrees").select("pickup_date", "expected_rows")
        )

    queries.incremental_monthly_load(spark, input_dir, warehouse.root)
    assert find_mismatches() == []
    queries.replace_redelivered_months(spark, input_dir, warehouse.root)
    assert find_mismatches() == []
    for file in list_data_files(warehouse, f"pickup_date={MARCH.date()}"):
        file.unlink()
    assert find_mismatches() == [(MARCH.date(), 2)]
    for rebuild in (queries.rebuild_with_redeliveries, queries.build_trips_analytics):
        rebuild(spark, input_dir, warehouse.root)
        assert find_mismatches() == []
        assert queries.repair_stored_facts(spark, input_dir, warehouse.root).isEmpty()


def test_compaction_merges_only_fragmented_partitions_and_recovers_from_crash(
    spark, tmp_path, warehouse
):
    march_trips = [
        make_route_trip(location_id, 1, start=MARCH) for location_id in (3, 1, 2)
    ]
    input_dir = write_tables(
        tmp_path / "data",
        yellow_trips=[*march_trips, make_trip(APRIL)],
        fhv_trips=march_trips,
    )
    facts = queries.build_trips_analytics(spark, input_dir, warehouse.root)
    for _ in range(2):
        warehouse.append(FACT_TABLE, facts.filter("pickup_month = 3"), FACT_LAYOUT)
    expected = read_facts(warehouse).toArrow()
    april_files = list_data_files(warehouse, "*=2025-04-20")
    with simulate_interrupted_partition_swap(warehouse, MARCH.date()), pytest.raises(
        SimulatedCrash
    ):
        compaction.compact_facts(warehouse)

    assert sorted(
        collect_rows(compaction.compact_facts(warehouse).drop("files_before"))
    ) == [
        (MARCH.date(), 18, 18, 117.0, 1),
        (APRIL.date(), 1, 1, 13.0, 1),
    ]

    assert_same_table(read_facts(warehouse), expected)
    [compacted_file] = list_data_files(warehouse) - april_files
    keys = collect_rows(
        pq.ParquetFile(compacted_file).read(["trip_type", "pu_location_id"])
    )
    assert keys == sorted(keys)


def test_compaction_derives_file_count_from_target_size(spark, tmp_path, warehouse):
    input_dir = write_tables(tmp_path / "data", yellow_trips=[make_trip(MARCH)] * 20)
    facts = queries.build_trips_analytics(spark, input_dir, warehouse.root)
    for _ in range(3):
        warehouse.append(FACT_TABLE, facts, FACT_LAYOUT)
    half_total_bytes = (
        sum(file.stat().st_size for file in list_data_files(warehouse)) // 2 + 1
    )

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        [row] = compaction.compact_facts(
            warehouse, target_bytes=half_total_bytes
        ).collect()

    assert (row.trips, row.files_before, row.files_after) == (80, 4, 2)


def test_compaction_avoids_shuffle_and_uses_separate_tasks_per_date(
    spark, tmp_path, warehouse, capsys
):
    input_dir = write_tables(
        tmp_path / "data", yellow_trips=[make_trip(MARCH), make_trip(APRIL)]
    )
    facts = queries.build_trips_analytics(spark, input_dir, warehouse.root)
    warehouse.append(FACT_TABLE, facts, FACT_LAYOUT)
    original_writer = Layout.writer

    def writer_spy(layout, df):
        df.explain()
        return original_writer(layout, df)

    with mock.patch.object(Layout, "writer", writer_spy):
        summary = compaction.compact_facts(warehouse)

    plans = capsys.readouterr().out
    assert "FileScan" in plans and "Exchange" not in plans
    assert (
        collect_rows(summary.select("trips", "files_before", "files_after"))
        == [(2, 2, 1)] * 2
    )
    assert len({file.name.split("-")[1] for file in list_data_files(warehouse)}) == 2


@pytest.mark.parametrize("fill", [queries.incremental_monthly_load])
def test_compaction_requires_closing_incrementally_loaded_table(
    spark, tmp_path, warehouse, fill
):
    input_dir = write_tables(tmp_path / "data", yellow_trips=[make_trip(MARCH)])
    fill(spark, input_dir, warehouse.root)
    add_file(input_dir, "green_trips", [make_trip(MARCH)])
    fill(spark, input_dir, warehouse.root)
    with pytest.raises(TableConflictError):
        queries.compact_stored_facts(spark, input_dir, warehouse.root)

    summary = queries.compact_stored_facts(spark, input_dir, warehouse.root, close=True)

    assert collect_rows(summary) == [(MARCH.date(), 2, 2, 26.0, 2, 1)]
    with pytest.raises(TableConflictError):
        fill(spark, input_dir, warehouse.root)
