"""Tests for data quality checks, using hand-computed expected results."""

from datetime import datetime

from kerbflow.plans.queries import build_trips_analytics, refresh_zone_names
from kerbflow.quality import queries
from tests.builders import make_trip, write_tables
from tests.comparing import collect_rows


def make_june_trip(day, **overrides):
    return make_trip(datetime(2025, 6, day), **overrides)


def test_verification_flags_missing_duplicate_and_modified_trips_by_date(
    spark, tmp_path, warehouse
):
    stored_trips = [
        make_june_trip(1),
        make_june_trip(1, extra=2.0),
        make_june_trip(2),
        make_june_trip(2),
        make_june_trip(3, extra=1.0),
        make_june_trip(4),
    ]
    source_trips = [
        make_june_trip(1, extra=2.0),
        make_june_trip(1),
        make_june_trip(2),
        make_june_trip(3, mta_tax=1.0),
        make_june_trip(5),
    ]
    build_trips_analytics(
        spark, write_tables(tmp_path / "a", green_trips=stored_trips), warehouse.root
    )

    input_dir = write_tables(tmp_path / "b", green_trips=source_trips)
    result = collect_rows(queries.verify_stored_facts(spark, input_dir, warehouse.root))

    assert sorted((row[1].day, *row[2:]) for row in result) == [
        (1, 2, 2, True),
        (2, 1, 2, False),
        (3, 1, 1, False),
        (4, 0, 1, False),
        (5, 1, 0, False),
    ]


def test_verification_passes_after_zone_name_refresh(spark, tmp_path, warehouse):
    zone_lines = [(1, "header"), (2, "1,North,New Harbour,Core")]
    input_dir = write_tables(
        tmp_path / "data", green_trips=[make_june_trip(1)], zone_csv_lines=zone_lines
    )
    refresh_zone_names(spark, input_dir, warehouse.root)
    assert queries.verify_stored_facts(spark, input_dir, warehouse.root).first().agrees


def test_redelivery_diff_matches_duplicates_one_to_one(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        yellow_trips=[make_june_trip(1)] * 3
        + [make_june_trip(2), make_june_trip(3, file_month="2025-07")],
        yellow_redelivered=[make_june_trip(1)] * 2
        + [make_june_trip(2, fare_amount=11.0)],
    )
    assert collect_rows(queries.redelivery_changes(spark, input_dir)) == [
        ("yellow", "2025-06", 4, 3, 2, 2, 1)
    ]


def test_void_reverses_at_most_one_valid_charge(spark, tmp_path):
    void = {"fare_amount": -10.0, "total_amount": -13.0}
    trips = [
        *(make_june_trip(1), make_june_trip(1), make_june_trip(1, **void)),
        *(make_june_trip(2), make_june_trip(2, **void), make_june_trip(2, **void)),
        *(make_june_trip(3, trip_distance=0.0), make_june_trip(3, **void)),
    ]
    net_revenue = queries.net_takings_by_month(
        spark, write_tables(tmp_path, yellow_trips=trips)
    )
    assert collect_rows(net_revenue) == [("yellow", 6, 3, 2, 39.0, 13.0)]
