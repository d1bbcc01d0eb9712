"""Small query tests with expected results computed by hand, independently of the reference SQL."""

from datetime import date, datetime
from math import inf, nan

import pytest

from kerbflow.registry import all_queries
from tests.builders import MONDAY, make_route_trip, make_trip, write_tables
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, **tables: all_queries()[query_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_trip_on(month, day, **overrides):
    return make_trip(datetime(2025, month, day, 12), **overrides)


def assert_result_rows(result_df, *expected_rows):
    assert_same_rows(collect_rows(result_df), expected_rows)


def test_holiday_label_takes_precedence_over_adjacent_day_labels(answer):
    trips = (
        [make_trip_on(1, 1)] * 4
        + [make_trip_on(7, 3)] * 2
        + [make_trip_on(7, 4)]
        + [make_trip_on(7, 5)] * 3
        + [make_trip_on(7, 9)] * 3
    )
    holidays = [
        (date(2024, 12, 31), "Eve"),
        (date(2025, 7, 4), "Regatta"),
        (date(2025, 7, 4), "Fair"),
        (date(2025, 7, 6), "Parade"),
    ]
    assert_result_rows(
        answer("holiday_swings", fhv_trips=trips, holiday_calendar=holidays),
        (date(2025, 1, 1), 4, None, "day_after", "Eve"),
        (date(2025, 7, 3), 2, -50.0, "day_before", "Fair"),
        (date(2025, 7, 4), 1, -50.0, "holiday", "Fair"),
        (date(2025, 7, 5), 3, 200.0, "day_after", "Fair"),
        (date(2025, 7, 9), 3, 0.0, "none", None),
    )


def test_cube_distinguishes_null_borough_from_subtotal(answer):
    cube_df = answer(
        "trip_summary_cube",
        yellow_trips=[make_trip_on(6, 2), make_trip_on(6, 7)],
        fhv_trips=[make_route_trip(None, 1)],
    )
    assert_result_rows(
        cube_df.filter("rolled_up IN (0, 13, 14, 15)"),
        (0, "yellow", 6, "weekday", "North", 1, 1, 13.0, 1),
        (0, "yellow", 6, "weekend", "North", 1, 1, 13.0, 1),
        (0, "fhv", 6, "weekday", None, 1, 0, None, 1),
        (13, None, None, "weekday", None, 2, 1, 13.0, 1),
        (13, None, None, "weekend", None, 1, 1, 13.0, 1),
        (14, None, None, None, "North", 2, 2, 26.0, 2),
        (14, None, None, None, None, 1, 0, None, 1),
        (15, None, None, None, None, 3, 2, 26.0, 2),
    )


def test_duplicate_audit_matches_nans_and_signed_zeros_across_files(answer):
    trips = [
        *[make_trip(extra=nan)] * 3,
        make_trip(extra=0.0),
        make_trip(extra=-0.0, file_month="2025-07"),
        make_trip(store_and_fwd_flag="N"),
        make_trip(store_and_fwd_flag="n"),
    ]
    assert_result_rows(
        answer("repeated_trip_audit", green_trips=trips), ("green", 7, 4, 3, 2, 1, 3)
    )


def test_void_cancels_at_most_one_charge(answer):
    void_trip = make_trip(
        fare_amount=-10.0, total_amount=-13.0, payment_type=4, file_month="2025-07"
    )
    unmatched_void = make_trip(fare_amount=-5.0, total_amount=-13.0)
    negative_fare_trip = make_trip(fare_amount=-10.0)
    void_groups_df = answer(
        "match_voided_trips",
        yellow_trips=[
            make_trip(),
            void_trip,
            void_trip,
            unmatched_void,
            negative_fare_trip,
        ],
    )
    assert_result_rows(
        void_groups_df.select(*void_groups_df.columns[-6:]),
        (10.0, 13.0, 2, 1, 1, 1),
        (5.0, 13.0, 1, 0, 0, 1),
    )


def test_total_amount_discrepancies_are_summed_in_cents(answer):
    trips = [
        make_trip(),
        make_trip(extra=1.0),
        make_trip(extra=1.25),
        make_trip(extra=nan),
        make_trip(vendor_id=None),
    ]
    assert_result_rows(
        answer("total_amount_check", yellow_trips=trips),
        ("yellow", 1, 3, 1, 1, 75, 125),
        ("yellow", None, 1, 1, 0, 100, 100),
    )


def test_fare_distance_regression_fits_three_points(answer):
    points = [(1.0, 4.0), (2.0, 8.0), (3.0, 9.0), (31.0, 1.0)]
    trips = [make_trip(trip_distance=miles, fare_amount=fare) for miles, fare in points]
    assert_result_rows(
        answer("fare_distance_fit", yellow_trips=trips, green_trips=[make_trip()] * 2),
        ("yellow", 3, 2.0, 2.5, 12.5 / 14),
        ("green", 2, None, None, None),
    )


def test_last_distance_bin_contains_only_thirty_mile_trips(answer):
    points = [(0.5, 0.0), (0.99, 0.25), (1.0, 7.0), (30.0, 90.0), (30.01, 500.0)]
    trips = [make_trip(trip_distance=miles, fare_amount=fare) for miles, fare in points]
    bins_df = answer("fare_by_distance", yellow_trips=trips[:1], green_trips=trips[1:])
    assert collect_rows(bins_df) == [(0, 2, 0.13), (1, 1, 7.0), (30, 1, 90.0)]


def test_seasonality_uses_calendar_days_and_skips_empty_months(answer):
    assert_result_rows(
        answer(
            "seasonality_by_type",
            green_trips=[make_trip_on(2, 1)] * 14 + [make_trip_on(4, 1)] * 30,
        ),
        ("green", 2, 14, 0.5, 0.5 * 365 / 44, None),
        ("green", 4, 30, 1.0, 365 / 44, 100.0),
    )


def test_congestion_fees_before_january_5_are_counted_as_early(answer):
    fees = [(4, 0.75), (5, 1.5), (6, nan), (6, -0.75)]
    trips = [make_trip_on(1, day, cbd_congestion_fee=fee) for day, fee in fees]
    assert_result_rows(
        answer(
            "congestion_fee_by_month",
            yellow_trips=[*trips, make_trip_on(1, 6, pu_location_id=99)],
        ),
        (1, "yellow", "North", 4, 2, 0.5, 2.25, 1),
    )


def test_unknown_payment_codes_map_to_other_and_missing_tips_to_zero(answer):
    payments = [(1, 2.0), (1, nan), (0, None), (None, 1.0), (4, 0.0)]
    trips = [make_trip(payment_type=code, tip_amount=tip) for code, tip in payments]
    assert_result_rows(
        answer("payment_tip_mix", green_trips=trips),
        ("green", "card", 2, 0.4, 1, 2.0, 26.0),
        ("green", "other", 2, 0.4, 1, 1.0, 26.0),
        ("green", "dispute", 1, 0.2, 0, 0.0, 13.0),
    )


def test_base_numbers_are_grouped_ignoring_case_and_padding(answer):
    base_routes = [("B1", 1, 99), (" b1 ", None, 2), ("", None, None), (None, 1, None)]
    trips = [
        make_route_trip(pickup_id, dropoff_id, dispatching_base_num=base)
        for base, pickup_id, dropoff_id in base_routes
    ]
    assert_result_rows(
        answer("fhv_base_coverage", fhv_trips=trips),
        ("B1", 2, 1, 2, 1, 0.5, 1 / 3),
        (None, 2, 1, 0, 0, 0.0, 2 / 3),
    )


def test_location_id_with_null_names_is_not_reported_as_unknown(answer):
    trips = [
        make_route_trip(9, 9),
        make_route_trip(9, 1, start=datetime(2025, 8, 1)),
        make_route_trip(None, 1),
    ]
    assert_result_rows(
        answer(
            "unknown_location_ids", fhv_trips=trips, taxi_zones=[(1, None, None, None)]
        ),
        ("fhv", "pickup", 9, 2, MONDAY.date(), date(2025, 8, 1)),
        ("fhv", "dropoff", 9, 1, MONDAY.date(), MONDAY.date()),
    )


def test_services_with_equal_route_fares_match_after_route_mix_adjustment(answer):
    short_trip = make_route_trip(1, 2)
    long_trip = make_route_trip(1, 3, fare_amount=40.0)
    comparison_df = answer(
        "like_for_like_services",
        yellow_trips=[
            short_trip,
            long_trip,
            long_trip,
            long_trip,
            make_route_trip(1, 2, fare_amount=inf),
        ],
        green_trips=[
            short_trip,
            short_trip,
            long_trip,
            make_route_trip(2, 2, fare_amount=4.0),
        ],
    )
    assert_result_rows(
        comparison_df.filter("measure = 'fare_amount'"),
        ("fare_amount", 32.5, 16.0, 2, 3, 20.0, 20.0),
    )
