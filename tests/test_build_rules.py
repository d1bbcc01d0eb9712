"""Test schema conformance, cleaning and enrichment against hand-computed results."""

from datetime import date, datetime, timezone
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from kerbflow import TripData
from kerbflow.functions.casts import coerce
from kerbflow.operators.conform import MissingColumnError, conform
from kerbflow.operators.queries import unify_trips
from kerbflow.quality import queries as quality
from kerbflow.schema import (
    DOUBLE,
    FACT_SCHEMA,
    FHV,
    LONG,
    TEXT,
    TIME,
    UNIFIED_SCHEMA,
    YELLOW,
)
from tests.builders import make_trip, write_tables
from tests.comparing import collect_rows

# Each case is (trip, rules violated as a metered trip, rules violated as a for-hire trip).
BOUNDARY_CASES = [
    (make_trip(), "", ""),
    (make_trip(datetime(2025, 1, 1)), "", ""),
    (make_trip(datetime(2025, 12, 31, 23, 59, 59)), "", ""),
    (make_trip(datetime(2024, 12, 31, 23, 59, 59)), "pickup", "pickup"),
    (make_trip(datetime(2026, 1, 1)), "pickup", "pickup"),
    (make_trip(None), "pickup", "pickup"),
    (make_trip(pickup_datetime=None), "pickup duration", "pickup duration"),
    (make_trip(pu_location_id=None), "location", ""),
    (make_trip(do_location_id=None), "location", ""),
    (make_trip(pu_location_id=999), "", ""),
    (make_trip(seconds=None), "", ""),
    (make_trip(seconds=-1), "duration", "duration"),
    (make_trip(seconds=0.9), "duration", "duration"),
    (make_trip(seconds=1), "", ""),
    (make_trip(seconds=86_400.9), "", ""),
    (make_trip(seconds=86_401), "duration", "duration"),
    (make_trip(trip_distance=0.0), "amounts", ""),
    (make_trip(trip_distance=nan), "amounts", ""),
    (make_trip(trip_distance=90_000.0), "", ""),
    (make_trip(fare_amount=-0.01), "amounts", ""),
    (make_trip(fare_amount=0.0), "", ""),
    (make_trip(fare_amount=None), "amounts", ""),
    (make_trip(total_amount=0.0), "amounts", ""),
    (make_trip(passenger_count=0), "", ""),
]


def test_boundary_trips_are_kept_or_quarantined_with_expected_violations(
    spark, tmp_path
):
    rows = [
        {**row, "vendor_id": n, "sr_flag": n}
        for n, (row, _, _) in enumerate(BOUNDARY_CASES)
    ]
    input_dir = write_tables(
        tmp_path, yellow_trips=rows, green_trips=rows, fhv_trips=rows
    )
    case_key = ["trip_type", F.coalesce("vendor_id", "sr_flag")]
    rules = ["pickup", "location", "duration", "amounts"]
    violations = F.concat_ws(
        " ", *(F.when(F.col(f"bad_{rule}"), rule) for rule in rules)
    )

    valid_df = TripData(spark, input_dir).facts().select(*case_key, F.lit(""))
    rejected_df = quality.quarantine_rejected_trips(spark, input_dir).select(
        *case_key, violations
    )

    assert sorted(collect_rows(valid_df) + collect_rows(rejected_df)) == sorted(
        (feed, n, fhv_violations if feed == "fhv" else metered_violations)
        for n, (_, metered_violations, fhv_violations) in enumerate(BOUNDARY_CASES)
        for feed in ("yellow", "green", "fhv")
    )


def test_derived_columns_ignore_dst_transition(spark, tmp_path):
    dst_gap_trip = make_trip(
        datetime(2025, 3, 9, 2, 30), seconds=2400, do_location_id=999
    )
    facts_df = TripData(
        spark, write_tables(tmp_path, yellow_trips=[dst_gap_trip] * 2)
    ).facts()
    zone_values = ("North", "Harbour", "Core", None, None, None)
    calendar_values = (date(2025, 3, 9), 2025, 3, 1, "Sunday", 2, "weekend")

    assert facts_df.columns == FACT_SCHEMA.names
    assert [row[25:] for row in collect_rows(facts_df)] == [
        (*zone_values, *calendar_values, 40.0, 0.2)
    ] * 2


def test_audit_duration_check_is_less_strict_than_cleaning(spark, tmp_path):
    trips = [make_trip(seconds=seconds) for seconds in (-1, 0, 86_401, 86_459, 86_460)]
    audit_df = quality.audit_bad_rows(spark, write_tables(tmp_path, green_trips=trips))
    assert collect_rows(audit_df) == [("green", 5, 0, 0, 0, 1, 1)]


def test_builds_facts_for_non_default_year(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, fhv_trips=[make_trip(datetime(2024, 2, 29)), make_trip()]
    )
    dates_df = TripData(spark, input_dir, year=2024).facts().select("pickup_date")
    assert collect_rows(dates_df) == [(date(2024, 2, 29),)]


def test_missing_column_error_includes_column_name(spark, small_dir):
    raw_df = TripData(spark, small_dir).raw(FHV).drop("SR_Flag")
    with pytest.raises(MissingColumnError, match="fhv lacks column SR_Flag"):
        conform(raw_df, FHV)


def test_column_matching_is_case_insensitive(spark, small_dir):
    raw_df = TripData(spark, small_dir).raw(YELLOW)
    conformed_df = conform(raw_df.toDF(*map(str.upper, raw_df.columns)), YELLOW)
    assert conformed_df.columns == UNIFIED_SCHEMA.names
    assert conformed_df.exceptAll(conform(raw_df, YELLOW)).isEmpty()


def test_unify_trips_replaces_existing_view(spark, small_dir, tmp_path):
    unify_trips(spark, small_dir)
    unify_trips(spark, write_tables(tmp_path, green_trips=[make_trip()]))
    assert collect_rows(spark.sql("SELECT trip_type FROM unified_trips")) == [
        ("green",)
    ]


@pytest.mark.parametrize(
    ("source", "target", "cases"),
    [
        (
            "double",
            LONG,
            [(2.5, 3), (-0.5, -1), (2.4, 2), (nan, None), (inf, None), (1e20, None)],
        ),
        ("double", LONG, [(2.0**62, 2**62), (-(2.0**63), -(2**63)), (2.0**63, None)]),
        ("float", LONG, [(1.5, 2), (nan, None), (2.0**40, 2**40)]),
        ("int", DOUBLE, [(7, 7.0), (None, None)]),
        (
            "string",
            LONG,
            [(" 12 ", 12), ("2.5", 3), (str(2**63 - 1), 2**63 - 1), ("9" * 30, None)],
        ),
        (
            "string",
            DOUBLE,
            [("-.5", -0.5), ("", None), ("NaN", None), ("1f", None), ("1,5", None)],
        ),
        (
            "string",
            TIME,
            [("2025-03-09 02:30:00", datetime(2025, 3, 9, 2, 30)), ("2025", None)],
        ),
        (
            "string",
            TIME,
            [("2025-02-30 10:00:00", None), ("2025-01-01 23:59:60", None)],
        ),
        ("date", TIME, [(date(2025, 3, 9), datetime(2025, 3, 9))]),
        (
            "timestamp",
            TIME,
            [(datetime(2025, 3, 9, tzinfo=timezone.utc), datetime(2025, 3, 9))],
        ),
        ("boolean", TIME, [(True, None)]),
        ("array<int>", LONG, [([1], None)]),
        ("long", TEXT, [(5, "5")]),
    ],
)
def test_coerce_casts_value_or_returns_null(spark, source, target, cases):
    input_df = spark.createDataFrame(
        [(value,) for value, _ in cases], f"value {source}"
    )
    coerced_df = input_df.selectExpr(
        coerce("value", input_df.schema[0].dataType, target)
    )
    assert coerced_df.schema[0].dataType == target
    assert collect_rows(coerced_df) == [(expected,) for _, expected in cases]
