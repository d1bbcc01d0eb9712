"""Tests comparing the network analyses with dense, brute-force reference implementations."""

from collections import Counter

import numpy as np
import pytest

from kerbflow.network import queries
from tests.builders import make_route_trip, write_tables
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write a 20-zone path graph with two shortcuts: one as fast as the path and one slower."""
    legs = [make_route_trip(n, n + 1, seconds=60) for n in range(19)]
    shortcuts = [make_route_trip(2, 5, seconds=180), make_route_trip(6, 9, seconds=181)]
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        taxi_zones=[(n, "North", f"Zone {n}", None) for n in range(21)],
        fhv_trips=(legs + shortcuts) * 3 + [make_route_trip(0, 19, seconds=1)] * 2,
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "chain_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def build_adjacency_matrix(data_dir, weight_column, condition="true"):
    """Return the zone lookup rows and a weighted adjacency matrix, both ordered by zone ID."""
    zones = fetch_sql_rows(data_dir, "SELECT * FROM taxi_zones ORDER BY LocationID")
    zone_index = {zone[0]: position for position, zone in enumerate(zones)}
    matrix = np.zeros((len(zones), len(zones)))
    edges_sql = (
        f"SELECT from_id, to_id, {weight_column} FROM zone_links WHERE {condition}"
    )
    for origin, destination, weight in fetch_sql_rows(data_dir, edges_sql):
        matrix[zone_index[origin], zone_index[destination]] = weight
    return zones, matrix


def test_pagerank_matches_stationary_distribution(spark, data_dir):
    zones, trips = build_adjacency_matrix(data_dir, "trips")
    trips[trips.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * trips / trips.sum(axis=1, keepdims=True) + 0.15 / max(
        len(zones), 1
    )
    stationary = np.linalg.matrix_power(transition_matrix, 512).diagonal()

    expected = [
        (zone[0], zone[2], float(score)) for zone, score in zip(zones, stationary)
    ]
    assert_same_rows(collect_rows(queries.zone_flow_rank(spark, data_dir)), expected)


def test_travel_times_match_floyd_warshall(spark, data_dir):
    zones, direct_seconds = build_adjacency_matrix(
        data_dir, "median_seconds", "timed_trips >= 3 AND from_id <> to_id"
    )
    # Encode cost as seconds * 1000 + hops, so one number orders by duration and then hop count.
    cost = np.where(direct_seconds > 0, direct_seconds * 1000 + 1, np.inf)
    for k in range(len(zones)):
        cost = np.minimum(cost, cost[:, [k]] + cost[[k], :])

    expected = [
        (
            zones[i][0],
            zones[j][0],
            *divmod(int(cost[i, j]), 1000),
            int(direct_seconds[i, j]) or None,
        )
        for i, j in zip(*np.nonzero(np.isfinite(cost)))
        if i != j
    ]
    assert_same_rows(collect_rows(queries.zone_travel_times(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir", "chain_dir"], indirect=True
)
def test_community_modularity_is_locally_optimal_and_meets_borough_baseline(
    spark, data_dir
):
    zones, trips = build_adjacency_matrix(data_dir, "trips", "from_id <> to_id")
    has_edges = (trips + trips.T).sum(axis=1) > 0
    zones = [zone for zone, keep in zip(zones, has_edges) if keep]
    weights = (trips + trips.T)[has_edges][:, has_edges]
    degrees = weights.sum(axis=1)
    modularity_matrix = (
        weights / degrees.sum() - np.outer(degrees, degrees) / degrees.sum() ** 2
    )

    def one_hot_encode(labels):
        return np.array(
            [[label == group for group in set(labels)] for label in labels], float
        )

    result = sorted(collect_rows(queries.zone_communities(spark, data_dir)))
    assert [row[:2] for row in result] == [
        (zone[0], n) for zone, n in zip(zones, degrees)
    ]
    assert all(
        label == min(z for z, _, c in result if c == label) for _, _, label in result
    )

    communities = one_hot_encode([row[2] for row in result])
    boroughs = one_hot_encode([z[1] for z in zones])
    community_matrix = communities.T @ modularity_matrix @ communities
    affinity = (modularity_matrix - np.diag(modularity_matrix.diagonal())) @ communities
    assert (
        community_matrix.trace()
        >= (boroughs.T @ modularity_matrix @ boroughs).trace() - 1e-12
    )
    assert 2 * (community_matrix - np.diag(community_matrix.diagonal())).max() <= 0.001
    assert (
        2 * (affinity.max(axis=1) - (affinity * communities).sum(axis=1)).max() <= 0.001
    )


def test_detects_planted_communities_across_boroughs(spark, tmp_path):
    zones = [(n, ["North", "South"][n % 2], f"Zone {n}", None) for n in range(15)]
    intra_community = [
        make_route_trip(a, b) for a in range(15) for b in range(15) if a // 5 == b // 5
    ] * 3
    inter_community = [make_route_trip(0, 5), make_route_trip(9, 14)]
    input_dir = write_tables(
        tmp_path, taxi_zones=zones, fhv_trips=intra_community + inter_community
    )
    result = queries.zone_communities(spark, input_dir).select(
        "location_id", "community"
    )
    assert Counter(collect_rows(result)) == Counter((n, n // 5 * 5) for n in range(15))


def test_self_loops_form_no_communities(spark, tmp_path):
    result = queries.zone_communities(
        spark, write_tables(tmp_path, fhv_trips=[make_route_trip(1, 1)])
    )
    assert result.columns == ["location_id", "trips", "community"] and result.isEmpty()
