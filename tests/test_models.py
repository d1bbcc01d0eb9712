"""Tests for model accuracy on held-out trips and for target leakage."""

from collections import Counter
from datetime import datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow import TripData
from kerbflow.models import (
    demand,
    duration,
    features,
    pickup_borough,
    queries,
    rhythms,
    tipping,
)
from tests.builders import make_route_trip, make_trip, write_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql, fetch_sql_rows

AUTUMN = datetime(2025, 11, 5, 8)
SCORING_FILTER = "pickup_datetime >= '2025-10-01'"


@pytest.fixture(params=["small_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


def replace_columns_where(df, condition, **replacements):
    """Replace the given columns with SQL expressions in rows that match ``condition``."""
    return df.withColumns(
        {
            name: F.expr(f"if({condition}, {value}, {name})")
            for name, value in replacements.items()
        }
    )


def test_duration_model_outperforms_median_baseline(spark, data_dir):
    training_sql = (
        f"FROM metered_trips WHERE trip_distance <= 100 AND NOT {SCORING_FILTER}"
    )
    [(baseline,)] = fetch_sql_rows(
        data_dir, f"SELECT median(trip_duration_min) {training_sql}"
    )
    scored = to_pandas(queries.trip_duration_model(spark, data_dir))
    actual = scored.trip_duration_min
    assert (scored.predicted_min - actual).abs().median() <= 0.45 * (
        baseline - actual
    ).abs().median()


def test_duration_model_scores_all_eligible_trips_without_target_leakage(
    spark, awkward_dir
):
    trips = TripData(spark, awkward_dir).trips()
    scored = duration.predict_durations(trips)
    expected_sql = f"""SELECT {", ".join(scored.columns[:-1])} FROM metered_trips
        WHERE trip_distance <= 100 AND seconds NOTNULL AND {SCORING_FILTER}"""
    assert_same_rows(
        [row[:-1] for row in collect_rows(scored)],
        fetch_sql_rows(awkward_dir, expected_sql),
    )
    assert all(0 < row[-1] <= 1441 for row in collect_rows(scored))

    perturbed = replace_columns_where(
        trips, "pickup_month >= 10", trip_duration_min="999", fare_amount="1"
    )
    rescored = duration.predict_durations(perturbed)
    assert_same_rows(
        *(collect_rows(df.drop("trip_duration_min")) for df in (rescored, scored))
    )


def test_tip_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    scored = to_pandas(queries.card_tip_model(spark, data_dir))
    positives = scored.tipped.sum()
    negatives = (~scored.tipped).sum()
    rank_sum = scored.tip_probability.rank()[scored.tipped].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.72
    assert abs(scored.tip_probability.mean() - scored.tipped.mean()) <= 0.03


def test_tip_model_scores_all_eligible_trips_without_target_leakage(spark, awkward_dir):
    facts = TripData(spark, awkward_dir).facts()
    scored = tipping.predict_tips(facts)
    expected_sql = f"""SELECT {", ".join(scored.columns[:-2])}, tip_amount > 0 FROM metered_trips
        WHERE payment_type = 1 AND NOT isnan(tip_amount) AND {SCORING_FILTER}"""
    assert_same_rows(
        [row[:-1] for row in collect_rows(scored)],
        fetch_sql_rows(awkward_dir, expected_sql),
    )
    assert all(0 <= row[-1] <= 1 for row in collect_rows(scored))

    perturbed = replace_columns_where(
        facts, "pickup_month >= 10", tip_amount="0 * tip_amount", total_amount="1"
    )
    rescored = tipping.predict_tips(perturbed)
    assert_same_rows(*(collect_rows(df.drop("tipped")) for df in (rescored, scored)))


def test_models_predict_constant_training_label(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        green_trips=[make_trip(), make_trip(), make_route_trip(77, 78, start=AUTUMN)],
    )
    assert queries.card_tip_model(spark, input_dir).first().tip_probability > 0.5
    assert queries.trip_duration_model(
        spark, input_dir
    ).first().predicted_min == pytest.approx(15)


@pytest.mark.parametrize(
    "model",
    [
        queries.trip_duration_model,
        queries.card_tip_model,
        queries.fhv_pickup_borough_model,
    ],
)
def test_predictions_are_null_without_training_data(spark, tmp_path, model):
    input_dir = write_tables(
        tmp_path,
        yellow_trips=[make_trip(AUTUMN)] * 2,
        fhv_trips=[make_trip(AUTUMN)] * 2,
    )
    assert [row[-1] for row in collect_rows(model(spark, input_dir))] == [None, None]


def test_borough_model_outperforms_majority_class_baseline(spark, sample_dir):
    held_out = to_pandas(queries.fhv_pickup_borough_model(spark, sample_dir)).dropna(
        subset="pickup_borough"
    )
    baseline_accuracy = held_out.pickup_borough.value_counts(normalize=True).max()
    assert (
        held_out.predicted_borough == held_out.pickup_borough
    ).mean() >= baseline_accuracy + 0.3


def test_borough_model_scores_unlabelled_and_held_out_trips_without_leakage(
    spark, awkward_dir
):
    facts = TripData(spark, awkward_dir).facts()
    scored = pickup_borough.predict_pickup_boroughs(facts)
    expected_sql = f"""SELECT {", ".join(scored.columns[:-1])} FROM fact_trips
        WHERE trip_type = 'fhv' AND (pickup_borough ISNULL OR day(pickup_date) % 5 = 0)"""
    assert_same_rows(
        [row[:-1] for row in collect_rows(scored)],
        fetch_sql_rows(awkward_dir, expected_sql),
    )
    assert {row[-1] for row in collect_rows(scored)} <= {
        "North",
        "South",
        "south",
        "East",
        "West",
    }

    perturbed = replace_columns_where(
        facts, "day(pickup_date) % 5 = 0", pickup_borough="'Far'", pu_location_id="0"
    )
    padded = replace_columns_where(
        perturbed, "pickup_hour > 9", dispatching_base_num="' ' || dispatching_base_num"
    )
    rescored = pickup_borough.predict_pickup_boroughs(padded)
    unchanged_columns = [
        "pickup_datetime",
        "dropoff_datetime",
        "do_location_id",
        "predicted_borough",
    ]
    assert_same_rows(
        *(collect_rows(df.select(*unchanged_columns)) for df in (rescored, scored))
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    hourly_sql = (
        "SELECT pu_location_id, hour_start, trips FROM stream_hourly_zone_demand"
    )
    counts = {
        (zone, hour): trips
        for zone, hour, trips in fetch_sql_rows(data_dir, hourly_sql)
    }
    rows = collect_rows(queries.zone_demand_forecast(spark, data_dir))
    [(zone_count,)] = fetch_sql_rows(data_dir, "SELECT count() FROM taxi_zones")
    assert len(rows) == len({row[:2] for row in rows}) == zone_count * 744
    assert all(row[2] == counts.get(row[:2], 0) for row in rows)

    actual, forecast = np.array([row[2:] for row in rows]).T
    last_week_keys = [
        (zone, datetime(2025, 11, 24 + ts.weekday(), ts.hour)) for zone, ts, *_ in rows
    ]
    baseline = np.array([counts.get(key, 0) for key in last_week_keys])
    assert forecast.min() >= 0
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.15)
    assert ((forecast - actual) ** 2).sum() <= 0.7 * ((baseline - actual) ** 2).sum()


def test_forecast_has_no_leakage_from_target_month(spark, awkward_dir):
    data = TripData(spark, awkward_dir)
    with_month, without_month, without_history = (
        demand.forecast_demand(
            data.trips().where(month_filter), data.zones, data.holidays
        )
        for month_filter in ("true", "pickup_month < 12", "pickup_month = 12")
    )
    assert_same_rows(
        *(collect_rows(df.drop("actual_trips")) for df in (with_month, without_month))
    )
    assert {row[-1] for row in collect_rows(without_history)} == {0.0}


def test_forecast_is_robust_to_single_outlier_date(spark, tmp_path):
    regular_trips = [
        make_route_trip(1, 2, start=datetime(2025, 11, day, 8)) for day in range(1, 31)
    ] * 10
    input_dir = write_tables(
        tmp_path, fhv_trips=regular_trips + [make_route_trip(2, 1, start=AUTUMN)] * 3000
    )
    forecast = to_pandas(queries.zone_demand_forecast(spark, input_dir))
    by_zone = forecast.groupby("location_id").forecast_trips.sum()
    assert by_zone[1] == pytest.approx(310, rel=0.1) and by_zone[2] < 31


def compute_demand_profiles(data_dir):
    slots_sql = "SELECT pu_location_id, day_type || pickup_hour AS slot FROM fact_trips"
    trips = run_sql(data_dir, f"{slots_sql} WHERE pu_location_id NOTNULL").to_pandas()
    slot_counts = trips.groupby(["pu_location_id", "slot"]).size().unstack(fill_value=0)
    eligible = slot_counts[slot_counts.sum(axis=1) >= 20]
    return eligible.sum(axis=1), eligible.div(eligible.sum(axis=1), axis=0).to_numpy()


def compute_inertia(profiles, labels):
    clusters = (profiles[labels == label] for label in set(labels))
    return sum(((members - members.mean(axis=0)) ** 2).sum() for members in clusters)


@pytest.mark.parametrize(
    "data_dir", ["small_dir", "sample_dir", "awkward_dir"], indirect=True
)
def test_demand_profiles_are_assigned_to_nearest_centroid(spark, data_dir):
    trip_counts, profiles = compute_demand_profiles(data_dir)
    result = to_pandas(queries.zone_rhythm_clusters(spark, data_dir)).sort_values(
        "pu_location_id"
    )
    labels = result.cluster.to_numpy()
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    assert dict(zip(result.pu_location_id, result.trips)) == trip_counts.to_dict()
    assert len(centroids) == 4
    assert (result.groupby("cluster").pu_location_id.transform("min") == labels).all()
    assert result.sq_distance.to_numpy() == pytest.approx(
        sq_distances.min(axis=1), abs=1e-9
    )


def test_clustering_is_near_optimal_and_deterministic(spark, tmp_path):
    rng = np.random.default_rng(11)
    trips = [
        make_route_trip(zone, None, start=datetime(2025, 6, 2, hour))
        for zone in range(8)
        for hour in rng.choice(5, size=30, p=rng.dirichlet(np.ones(5)))
    ]
    input_dir = write_tables(tmp_path, fhv_trips=trips)
    _, profiles = compute_demand_profiles(input_dir)
    min_inertia = min(
        compute_inertia(profiles, np.array([0, *rest]))
        for rest in product(range(4), repeat=7)
    )

    result = collect_rows(queries.zone_rhythm_clusters(spark, input_dir))

    assert sum(row[-1] for row in result) <= 1.1 * min_inertia
    shuffled = rhythms.build_hourly_profiles(
        TripData(spark, input_dir).trips()
    ).repartition(5)
    assert_same_rows(collect_rows(rhythms.cluster_profiles(shuffled)), result)


def test_cluster_count_does_not_exceed_distinct_profiles(spark, tmp_path, empty_dir):
    trips = (
        [make_route_trip(1, 2)] * 20
        + [make_route_trip(2, 2)] * 60
        + [make_route_trip(3, 2, start=AUTUMN)] * 20
    )
    input_dir = write_tables(tmp_path, fhv_trips=trips + [make_route_trip(4, 2)] * 19)
    assert Counter(
        collect_rows(queries.zone_rhythm_clusters(spark, input_dir))
    ) == Counter([(1, 20, 1, 0.0), (2, 60, 1, 0.0), (3, 20, 3, 0.0)])
    assert queries.zone_rhythm_clusters(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("module", "query"),
    [(duration, queries.trip_duration_model), (tipping, queries.card_tip_model)],
)
def test_training_runs_until_convergence(spark, small_dir, monkeypatch, module, query):
    models = []

    def fit_spy(*args):
        models.append(features.converged(*args))
        return models[-1]

    monkeypatch.setattr(module, "converged", fit_spy)
    query(spark, small_dir)

    [model] = models
    initial_loss, *_, previous_loss, final_loss = model.summary.objectiveHistory
    assert model.summary.totalIterations < model.getMaxIter()
    assert previous_loss - final_loss <= features.SOLVER_TOLERANCE * initial_loss
