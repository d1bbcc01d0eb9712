"""Test reports against hand-computed results, and approximations against their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from math import ceil, inf

import pytest
from pyspark.sql import functions as F

from kerbflow import TripData
from kerbflow.analysis import queries, sampling, summaries
from kerbflow.operators.quantiles import MEDIAN, exact_quantiles
from kerbflow.session import setting
from tests.builders import MONDAY, make_route_trip, make_trip, write_tables
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows

DATA_DIR_FIXTURES = ["small_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(params=DATA_DIR_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_sorted_measures(data_dir):
    rows = fetch_sql_rows(
        data_dir,
        """SELECT trip_type, name, list(value ORDER BY value)
        FROM (UNPIVOT (FROM metered_trips) ON trip_distance, trip_duration_min, fare_amount)
        GROUP BY ALL""",
    )
    return {(feed, measure): values for feed, measure, values in rows}


def assert_near_percentile(value, percentile, sorted_values):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert upper_rank > lower_rank
    assert 100 * lower_rank <= (percentile + 1) * len(sorted_values)
    assert 100 * (len(sorted_values) - upper_rank) <= (101 - percentile) * len(
        sorted_values
    )


def test_tip_percentage_is_mean_of_per_trip_rates(spark, tmp_path):
    tipped_trips = [
        make_trip(tip_amount=tip, fare_amount=fare)
        for tip, fare in [(1, 10), (10, 20), (1, 0)]
    ]
    input_dir = write_tables(
        tmp_path, yellow_trips=[*tipped_trips, make_trip(payment_type=2, tip_amount=0)]
    )
    assert collect_rows(queries.tip_profile(spark, input_dir)) == [
        ("yellow", 4.0, 30.0, 3, 3)
    ]


def test_speed_is_total_distance_over_total_time_excluding_outliers(spark, tmp_path):
    valid_trips = [
        make_trip(seconds=600, trip_distance=5.0),
        make_trip(seconds=3000, trip_distance=7.0),
    ]
    excluded_trips = [
        make_trip(seconds=None),
        make_trip(seconds=80_000),
        make_trip(trip_distance=900.0),
    ]
    speeds_df = queries.speed_by_hour(
        spark, write_tables(tmp_path, yellow_trips=valid_trips + excluded_trips)
    )
    assert collect_rows(speeds_df) == [("North", "weekday", 10, 5, 2, 12.0)]


def test_daily_changes_compare_with_previous_date_with_trips(spark, tmp_path):
    days = (
        [datetime(2025, 6, 1)] * 10
        + [datetime(2025, 6, 2)] * 15
        + [datetime(2025, 6, 5, 7)] * 3
    )
    input_dir = write_tables(tmp_path, fhv_trips=[make_trip(day) for day in days])
    assert collect_rows(queries.daily_swings(spark, input_dir)) == [
        (date(2025, 6, 5), 3, 15, -80.0),
        (date(2025, 6, 2), 15, 10, 50.0),
        (date(2025, 6, 1), 10, None, None),
    ]
    assert collect_rows(queries.day_drilldown(spark, input_dir)) == [
        (date(2025, 6, 5), 7, "fhv", 3)
    ]
    drilldown_df = queries.day_drilldown(spark, input_dir, date(2025, 6, 2))
    assert collect_rows(drilldown_df) == [(date(2025, 6, 2), 0, "fhv", 15)]


def test_imbalance_rounds_half_up_and_sorts_zones_without_pickups_last(spark, tmp_path):
    trips = (
        [make_route_trip(1, None)] * 200
        + [make_route_trip(None, 1)] * 201
        + [make_route_trip(99, 2)]
    )
    assert collect_rows(
        queries.zone_imbalance(spark, write_tables(tmp_path, fhv_trips=trips))
    ) == [
        ("Harbour", "North", 200, 201, 1.01),
        ("Market", "South", 0, 1, None),
    ]


def test_top_routes_are_ranked_per_trip_type(spark, tmp_path):
    zones = [(n, "North", f"Zone {n:02}", None) for n in range(13)]
    high_volume = [make_route_trip(0, n) for n in range(1, 13)] * 5
    low_volume = [make_route_trip(2, 1), make_route_trip(1, 2)]
    input_dir = write_tables(
        tmp_path, taxi_zones=zones, yellow_trips=high_volume, green_trips=low_volume
    )
    assert collect_rows(queries.top_routes_per_type(spark, input_dir)) == [
        ("green", "Zone 01", "Zone 02", 1, 1),
        ("green", "Zone 02", "Zone 01", 1, 2),
        *(("yellow", "Zone 00", f"Zone {n:02}", 5, n) for n in range(1, 11)),
    ]


def test_peak_concurrency_matches_brute_force(spark, tmp_path):
    rng = random.Random(3)
    window_start = datetime(2025, 12, 29)
    intervals = [
        (
            window_start + timedelta(seconds=20 * rng.randrange(3 * 4320)),
            rng.choice(durations),
        )
        for durations in ([20, 40, 3600], [86_400])
        for _ in range(60)
    ] + [(MONDAY, 14 * 3600), (datetime(2025, 7, 1, 23, 59, 59, 900_000), 86_400.5)]
    intervals = [
        (start, start + timedelta(seconds=seconds)) for start, seconds in intervals
    ]
    midnights = [datetime(2025, 1, 1) + timedelta(days=day) for day in range(367)]
    peaks = {}
    for instant in sorted({start for start, _ in intervals} | set(midnights)):
        active_count = sum(start <= instant < end for start, end in intervals)
        if active_count > peaks.get(instant.date(), (0,))[0]:
            peaks[instant.date()] = (active_count, instant)
    trips = [make_trip(start, dropoff_datetime=end) for start, end in intervals]

    result_df = queries.peak_concurrent_trips(
        spark, write_tables(tmp_path, fhv_trips=trips)
    )

    assert_same_rows(
        collect_rows(result_df), [("fhv", day, *peak) for day, peak in peaks.items()]
    )


@pytest.mark.parametrize(
    "method",
    [
        {"few_values": True},
        {"few_values": False},
        {"few_values": False, "max_buckets": 40},
    ],
    ids=["one pass", "two passes", "many passes"],
)
def test_exact_quantiles_handle_groups_spanning_partitions(spark, method):
    rng = random.Random(5)
    groups = {
        "hot": [rng.random() for _ in range(3000)] + [0.25] * 700,
        "four": [4.0, 3.0, 2.0, 1.0],
        "tens": [float(n) for n in range(70)],
        "endless": [-inf, inf, inf],
        "crowded": [7 + rng.random() * 1e-9 for _ in range(500)] + [7.01],
        "around zero": [rng.uniform(-1, 1) * 1e-300 for _ in range(99)]
        + [0.0, -0.0, 5e-324],
        "negative": [-rng.uniform(1e307, 1.7e308) for _ in range(300)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"median": MEDIAN, "p90": Fraction(9, 10)}
    df = spark.createDataFrame(rows, "key string, value double")

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = collect_rows(
            exact_quantiles(df, ["key"], "value", quantiles, **method)
        )

    assert sorted(actual) == sorted(
        (
            key,
            len(values),
            *(sorted(values)[ceil(p * len(values)) - 1] for p in quantiles.values()),
        )
        for key, values in groups.items()
    )


def test_trip_profile_has_exact_means_and_approximate_medians(spark, data_dir):
    profile_df = queries.trip_profile(spark, data_dir)
    median_columns = {
        "median_distance_mi": "trip_distance",
        "median_duration_min": "trip_duration_min",
        "median_fare": "fare_amount",
    }
    means_sql = """SELECT trip_type, count(),
        round(mean(trip_distance) FILTER (trip_distance <= 100), 2),
        round(mean(trip_distance), 2), round(mean(seconds) / 60, 1), round(mean(fare_amount), 2),
        round(mean(total_amount), 2) FROM metered_trips GROUP BY ALL"""
    assert_same_rows(
        collect_rows(profile_df.drop(*median_columns)),
        fetch_sql_rows(data_dir, means_sql),
    )
    values = fetch_sorted_measures(data_dir)
    for row in profile_df.collect():
        for column, measure in median_columns.items():
            assert_near_percentile(row[column], 50, values[row.trip_type, measure])


def test_approx_quantiles_are_within_one_percentile(spark, data_dir):
    values = fetch_sorted_measures(data_dir)
    curves = defaultdict(list)
    rows = collect_rows(queries.approx_quantile_table(spark, data_dir))
    for feed, measure, percentile, count, value in sorted(rows):
        assert count == len(values[feed, measure])
        assert_near_percentile(value, percentile, values[feed, measure])
        curves[feed, measure].append(value)
    assert curves.keys() == values.keys()
    for key, curve in curves.items():
        assert len(curve) == 101 and curve == sorted(curve)
        assert (curve[0], curve[-1]) == (values[key][0], values[key][-1])


def test_all_null_measure_has_no_percentiles(spark, tmp_path):
    input_dir = write_tables(tmp_path, green_trips=[make_trip(seconds=None)])
    quantiles_df = queries.approx_quantile_table(spark, input_dir)
    assert Counter(collect_rows(quantiles_df.select("measure", "value"))) == {
        ("trip_distance", 2.0): 101,
        ("fare_amount", 10.0): 101,
    }


@pytest.mark.parametrize("data_dir", ["sample_dir", *DATA_DIR_FIXTURES], indirect=True)
def test_route_estimates_use_stored_sketches_and_are_within_tolerance(
    spark, data_dir, warehouse
):
    exact_sql = """SELECT trip_type, coalesce(pickup_month, 0), count(),
        count(DISTINCT (pu_location_id, do_location_id)) FROM fact_trips
        WHERE pu_location_id NOTNULL AND do_location_id NOTNULL
        GROUP BY trip_type, ROLLUP (pickup_month) ORDER BY ALL"""
    estimates_df = queries.approx_distinct_routes(spark, data_dir, warehouse.root)

    assert all(
        summaries.ROUTE_SKETCH_TABLE in file for file in estimates_df.inputFiles()
    )
    for actual, expected in zip(
        sorted(collect_rows(estimates_df)),
        fetch_sql_rows(data_dir, exact_sql),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_stratified_sample_is_subset_with_expected_sizes_and_weights(spark, data_dir):
    columns = ", ".join([*sampling.TRIP_STRATA, *sampling.SAMPLE_COLUMNS])
    trips = fetch_sql_rows(data_dir, f"SELECT {columns} FROM fact_trips")
    stratum_sizes = Counter(row[:2] for row in trips)

    sample = collect_rows(queries.stratified_trip_sample(spark, data_dir))

    assert Counter(row[:7] for row in sample) <= Counter(trips)
    assert Counter((*row[:2], *row[7:]) for row in sample) == {
        (*stratum, size, size / min(size, 100)): min(size, 100)
        for stratum, size in stratum_sizes.items()
    }


def test_sample_depends_on_seed_not_row_order(spark, sample_dir):
    trips_df = TripData(spark, sample_dir).trips()
    sample = collect_rows(sampling.trip_sample(trips_df))
    assert Counter(
        collect_rows(sampling.trip_sample(trips_df.repartition(7)))
    ) == Counter(sample)
    assert Counter(collect_rows(sampling.trip_sample(trips_df, seed=1))) != Counter(
        sample
    )

    medians_sql = "SELECT trip_type, pickup_month, median(pickup_datetime) FROM fact_trips GROUP BY ALL"
    medians = {row[:2]: row[2] for row in fetch_sql_rows(sample_dir, medians_sql)}
    assert 0.47 < sum(row[2] < medians[row[:2]] for row in sample) / len(sample) < 0.53


def test_duplicate_rows_are_sampled_individually(spark):
    # Each of the 300 strata has ten duplicate rows with value 0 and one row per value from 1 to 10.
    df = spark.range(6000).select(
        F.floor(F.col("id") / 20).alias("stratum"),
        F.greatest(F.col("id") % 20 - 9, F.lit(0)).alias("value"),
    )
    sample = collect_rows(sampling.stratified_sample(df, ["stratum"], size=4, seed=42))

    value_counts = Counter(value for _, value, _, _ in sample)
    duplicates_per_stratum = Counter(
        stratum for stratum, value, _, _ in sample if value == 0
    )
    assert 540 < value_counts.pop(0) < 660
    assert len(value_counts) == 10 and all(
        35 < count < 85 for count in value_counts.values()
    )
    assert set(duplicates_per_stratum.values()) == {1, 2, 3, 4}


def test_null_pickup_locations_bias_only_reported_ratio(spark, tmp_path):
    trips = [
        make_route_trip(1, 2),
        make_route_trip(2, 1),
        *[make_route_trip(None, 2)] * 4,
    ]
    result_df = queries.zone_imbalance_by_reporting(
        spark, write_tables(tmp_path, fhv_trips=trips)
    )
    assert sorted(collect_rows(result_df)) == [
        (1, "Harbour", 1, 1, 1, 1, 1.0, 1.0),
        (2, "Market", 1, 5, 1, 1, 5.0, 1.0),
        (3, "Park", 0, 0, 0, 0, None, None),
    ]


def test_sample_is_independent_of_bucket_count(spark):
    df = spark.range(3_000).selectExpr(
        "id % 2 AS stratum", "nullif(id % 700, 1) AS value"
    )
    coarse, fine = (
        Counter(
            collect_rows(
                sampling.stratified_sample(df, ["stratum"], 50, 42, bucket_bits=bits)
            )
        )
        for bits in (2, 18)
    )
    assert coarse == fine and coarse.total() == 100
