"""Tests for source file ingestion, inspection and scratch storage."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from kerbflow import TripData
from kerbflow.operators.conform import MissingColumnError
from kerbflow.schema import GREEN, YELLOW
from kerbflow.sources import inspection, queries
from kerbflow.sources.monthly_files import (
    conversion_report,
    file_inventory,
    read_feeds,
    register_feeds,
)
from kerbflow.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    release,
)
from kerbflow.sources.zone_csv import MALFORMED_LINES_TABLE, read_zone_file
from tests.builders import (
    MONDAY,
    add_file,
    publish,
    write_source_files,
    make_trip,
    write_tables,
)
from tests.comparing import collect_rows


def test_registers_only_target_year_files_without_copying(spark, tmp_path):
    root = write_source_files(tmp_path / "with space")
    publish(root, YELLOW, "2025-07", [make_trip(None), make_trip(None)])
    # This file is not valid Parquet, so reading it would fail the test.
    publish(root, YELLOW, "2024-06", []).write_text("last year")

    register_feeds(spark, "registered", write_source_files(tmp_path / "earlier"))
    feeds = register_feeds(spark, "registered", root)

    assert sorted(collect_rows(file_inventory(feeds))) == [
        ("fhv", "fhv_tripdata_2025-06.parquet", 1, MONDAY, MONDAY),
        ("green", "green_tripdata_2025-06.parquet", 1, MONDAY, MONDAY),
        ("yellow", "yellow_tripdata_2025-06.parquet", 1, MONDAY, MONDAY),
        ("yellow", "yellow_tripdata_2025-07.parquet", 2, None, None),
    ]
    assert spark.table("registered.ext_yellow").count() == 3
    assert len(list((tmp_path / "earlier").glob("*/*.parquet"))) == 3


def test_read_feeds_handles_schema_drift_across_months(spark, tmp_path):
    root = write_source_files(tmp_path)
    drifted_trips = [
        make_trip(passenger_count=2.5, fare_amount="$9"),
        make_trip(fare_amount=" 7.5 "),
    ]
    publish(root, YELLOW, "2025-07", drifted_trips, typed_like="yellow_redelivered")

    yellow_df = read_feeds(spark, root).filter("trip_type = 'yellow'")

    assert set(
        collect_rows(
            yellow_df.select("pickup_datetime", "passenger_count", "fare_amount")
        )
    ) == {
        (MONDAY, 1, 10.0),
        (MONDAY, 3, None),
        (MONDAY, 1, 7.5),
    }


def test_reads_table_directory_with_mixed_schemas(spark, tmp_path):
    data_dir = write_tables(tmp_path / "with space", yellow_trips=[make_trip()])
    add_file(
        data_dir,
        "yellow_trips",
        [make_trip(fare_amount=" 7.5 ")],
        typed_like="yellow_redelivered",
    )
    fares_df = queries.read_drifting_feed(spark, data_dir).select(
        "delivery", "fare_amount"
    )
    assert sorted(collect_rows(fares_df)) == [("first", 7.5), ("first", 10.0)]


def test_register_feeds_handles_schema_drift(spark, tmp_path):
    root = write_source_files(tmp_path / "with space")
    register_feeds(spark, "drifting", root)
    drifted_trips = [
        make_trip(passenger_count=None, fare_amount="$9"),
        make_trip(fare_amount=" 7.5 "),
    ]
    publish(root, YELLOW, "2025-05", drifted_trips, typed_like="yellow_redelivered")
    publish(root, YELLOW, "2025-07", [make_trip(None)])

    for _ in range(2):
        feeds = register_feeds(spark, "drifting", root)

    assert file_inventory(feeds).count() == 5
    yellow_df = spark.newSession().table("drifting.ext_yellow")
    assert yellow_df.schema.simpleString() == YELLOW.schema.simpleString()
    assert sorted(collect_rows(conversion_report(yellow_df, YELLOW))) == [
        ("yellow_tripdata_2025-05.parquet", 2, MONDAY, MONDAY, 0, 1, 1, 2, 1, 7.5),
        ("yellow_tripdata_2025-06.parquet", 1, MONDAY, MONDAY, 0, 0, 0, 1, 1, 10.0),
        ("yellow_tripdata_2025-07.parquet", 1, None, None, 1, 0, 0, 1, 0, 0.0),
    ]


def test_release_deletes_only_target_scratch_table_files(spark):
    released_df = materialize(spark.range(3))
    retained_df = materialize(spark.range(2))
    files = [Path(urlparse(file).path) for file in released_df.inputFiles()]
    release(released_df)
    assert files and not any(file.exists() for file in files)
    assert retained_df.count() == 2
    with pytest.raises(KeyError):
        release(retained_df.limit(1))


def test_missing_column_error_identifies_monthly_file(spark, tmp_path):
    root = write_source_files(tmp_path)
    file = publish(root, GREEN, "2025-09", [make_trip()])
    pq.write_table(pq.read_table(file).drop_columns("mta_tax"), file)
    with pytest.raises(
        MissingColumnError, match="green_tripdata_2025-09.*lacks column mta_tax"
    ):
        read_feeds(spark, root)


def test_register_feeds_raises_for_year_without_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="yellow_tripdata_2019"):
        register_feeds(spark, "no_files", write_source_files(tmp_path), year=2019)


def test_read_zone_file_preserves_quotes_commas_and_whitespace(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        'id,b,z,s\n1,"A, B","The ""Spit""",\n2, Île ,"two\nlines",x\n', "utf-8"
    )
    assert collect_rows(read_zone_file(spark, str(path))) == [
        (1, "A, B", 'The "Spit"', None),
        (2, " Île ", "two\nlines", "x"),
    ]


def test_read_zone_file_reports_missing_column(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text("LocationID,Zone,service_zone\n1,Harbour,Core\n", "utf-8")
    with pytest.raises(MissingColumnError, match="zones.* lacks column Borough$"):
        read_zone_file(spark, str(path))


def test_malformed_zone_lines_are_quarantined_and_logged(
    spark, tmp_path, warehouse, caplog
):
    lines = [
        (3, "header"),
        (4, "1,a,b,c"),
        (5, ""),
        (6, "x,a,b,c"),
        (7, "2,a,b"),
        (8, "2,a,b,c,d"),
    ]
    data_dir = write_tables(tmp_path / "data", zone_csv_lines=lines)

    zones_df = queries.load_zone_csv(spark, data_dir, warehouse.root)

    assert collect_rows(zones_df) == [(4, 1, "a", "b", "c")]
    assert (
        sorted(collect_rows(spark.read.parquet(warehouse.path(MALFORMED_LINES_TABLE))))
        == lines[2:]
    )
    assert "[5, 6, 7, 8]" in caplog.text


def test_describe_raises_on_missing_lookup_column(spark, small_dir):
    zones_df = TripData(spark, small_dir).zones.drop("Borough")
    with pytest.raises(MissingColumnError, match="zones lacks column Borough"):
        inspection.describe(spark, {"zones": zones_df})


def test_preview_returns_up_to_five_full_rows_per_source(spark, tmp_path):
    dst_gap_trip = make_trip(datetime(2025, 3, 9, 2, 30, 0, 250), seconds=None)
    data_dir = write_tables(
        tmp_path, yellow_trips=[make_trip()] * 9, fhv_trips=[dst_gap_trip]
    )

    rows = collect_rows(queries.preview_sources(spark, data_dir))

    assert (
        sorted(source for source, _ in rows) == ["fhv"] + ["yellow"] * 5 + ["zones"] * 3
    )
    assert json.loads(dict(rows)["fhv"]) == {
        "dispatching_base_num": "B1",
        "pickup_datetime": "2025-03-09T02:30:00.000250",
        "dropOff_datetime": None,
        "PUlocationID": 1,
        "DOlocationID": 2,
        "SR_Flag": None,
        "Affiliated_base_number": None,
        "file_month": "2025-03",
    }


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3))
    assert sorted(collect_rows(materialized_df)) == [(0,), (1,), (2,)]
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(checkpoint_dir).path in file for file in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")
