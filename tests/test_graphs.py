"""Test zone graph algorithms against reference implementations, with and without broadcast joins."""

import heapq
import random

import numpy as np
import pytest

from cabcarbon.graphs.communities import detect_communities
from cabcarbon.graphs.distances import (
    PAIR,
    build_distance_edges,
    compute_shortest_distances,
)
from cabcarbon.graphs.flow_rank import compute_flow_rank
from cabcarbon.operators import joins
from cabcarbon.plans.zone_graph import zone_communities
from tests.builders import clean_frame, make_frame, trip
from tests.comparing import collect_rows, expected_stage_rows


def make_trips_on_routes(spark, routes):
    return clean_frame(spark, [trip(route=route) for route in routes])


@pytest.mark.parametrize(("limit", "tolerance"), [(1000, 1e-14), (0, 1e-3)])
def test_flow_rank_matches_stationary_distribution(
    spark, monkeypatch, limit, tolerance
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    routes = [(0, 1)] * 3 + [(0, 2), (1, 1), (1, 0), (2, 3), (4, 0)]
    trip_counts = np.zeros((5, 5))
    np.add.at(trip_counts, tuple(zip(*routes)), 1)
    transition_matrix = np.array(
        [row / row.sum() if row.any() else [0.2] * 5 for row in trip_counts]
    )
    expected_ranks = np.linalg.matrix_power(0.85 * transition_matrix + 0.15 / 5, 500)[0]

    extra_trips = [trip(route=(None, 9)), trip(route=(7, 7), cab_color="green")]
    ranks_df = compute_flow_rank(
        make_trips_on_routes(spark, routes).union(clean_frame(spark, extra_trips)),
        tolerance,
    )
    green_row, *yellow_rows = collect_rows(ranks_df)
    assert green_row == ("green", 7, 1, 1, 1.0)
    assert [row[1:4] for row in yellow_rows] == list(
        zip(range(5), trip_counts.sum(1), trip_counts.sum(0))
    )
    np.testing.assert_allclose(
        [row[4] for row in yellow_rows], expected_ranks, atol=10 * tolerance, rtol=0
    )


def test_edges_use_median_distance_and_require_min_trips_between_known_zones(spark):
    miles_by_route = {(1, 2): [1, 2, 4, 90], (2, 1): [1, 2]}
    miles_by_route |= {route: [1] * 3 for route in [(1, 1), (1, 3), (9, 1)]}
    trips = [
        trip(miles=value, route=route)
        for route, values in miles_by_route.items()
        for value in values
    ]
    zones = [(1, "core"), (2, "outer"), (3, None)]
    zones = make_frame(
        spark, zones, {"location_id": "bigint", "service_zone": "string"}
    )
    assert collect_rows(build_distance_edges(clean_frame(spark, trips), zones)) == [
        (1, 2, 3.0)
    ]


@pytest.mark.parametrize("limit", [1000, 0])
def test_shortest_distances_match_dijkstra(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    rng = random.Random(5)
    edges = {
        tuple(rng.sample(range(12), 2)): rng.randrange(1, 40) / 4 for _ in range(24)
    }
    expected = []
    for start in range(12):
        distances, queue = {}, [(0, start)]
        while queue:
            miles, zone = heapq.heappop(queue)
            if distances.setdefault(zone, miles) == miles:
                for (origin, target), weight in edges.items():
                    if origin == zone and target not in distances:
                        heapq.heappush(queue, (miles + weight, target))
        del distances[start]
        expected += [
            (start, end, distances[end], edges.get((start, end)))
            for end in sorted(distances)
        ]

    schema = dict.fromkeys(PAIR, "bigint") | {"direct_miles": "double"}
    edges_df = make_frame(
        spark, [(*pair, miles) for pair, miles in edges.items()], schema
    )
    assert collect_rows(compute_shortest_distances(edges_df)) == expected


@pytest.mark.parametrize("limit", [1000, 0])
def test_detects_planted_communities(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    communities = [(1, 4, 7, 9), (2, 5, 8), (3, 6), (20, 21)]
    internal_edges = [
        (a, b) for community in communities for a in community for b in community
    ]
    trips_df = make_trips_on_routes(
        spark, internal_edges * 5 + [(1, 2), (5, 3), (None, 1)]
    )
    actual = collect_rows(detect_communities(trips_df), "location_id", "community_id")
    assert actual == sorted(
        (zone, community[0]) for community in communities for zone in community
    )


def test_community_detection_does_not_oscillate_on_star_graphs(spark):
    star_edges = [(hub, hub + spoke) for hub in (10, 20) for spoke in range(1, 6)]
    actual = collect_rows(
        detect_communities(make_trips_on_routes(spark, star_edges)),
        "location_id",
        "community_id",
    )
    assert actual == [(hub + spoke, hub) for hub in (10, 20) for spoke in range(6)]


def test_community_tie_breaking_is_independent_of_row_order(spark):
    ring_edges = [(zone, (zone + 1) % 12) for zone in range(12)]
    shuffled_df = make_trips_on_routes(spark, ring_edges[::-1]).repartition(5)
    assert collect_rows(
        detect_communities(make_trips_on_routes(spark, ring_edges))
    ) == collect_rows(detect_communities(shuffled_df))


def test_communities_are_connected_and_as_modular_as_boroughs(spark, small_dir):
    zones = zone_communities(spark, small_dir).toPandas().set_index("location_id")
    edges = expected_stage_rows("in_period", small_dir)[
        ["pu_location_id", "do_location_id"]
    ].dropna()
    edges = edges[edges.pu_location_id != edges.do_location_id].astype(int)

    def compute_modularity(labels):
        is_internal = edges.pu_location_id.map(labels) == edges.do_location_id.map(
            labels
        )
        degree_fractions = zones.trip_ends.groupby(labels).sum() / (2 * len(edges))
        return is_internal.mean() - (degree_fractions**2).sum()

    assert zones.trip_ends.to_dict() == edges.stack().value_counts().to_dict()
    assert (
        compute_modularity(zones.community_id)
        >= compute_modularity(zones.borough.fillna("")) - 0.02
    )
    for community_id, members in zones.groupby("community_id"):
        internal_edges = edges[edges.isin(set(members.index)).all(axis=1)]
        visited = {community_id}
        for _ in members.index:
            visited |= set(
                internal_edges[internal_edges.isin(visited).any(axis=1)].stack()
            )
        assert visited == set(members.index) and community_id == min(visited)
