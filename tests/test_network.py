"""Tests for the graph jobs, using local reference implementations and synthetic networks with known results."""

import heapq
from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random
from statistics import median_low

import numpy as np
import pytest

from tapmart.network.flows import origin_destination_balancing, stop_flow_rank
from tapmart.network.identity import station_crosswalk, station_master_matching
from tapmart.network.routing import fastest_times_from_hub, fewest_buses_from_hub
from tapmart.network.zones import stop_travel_zones
from tapmart.operators.communities import detect_communities
from tapmart.operators.graph import shortest_paths, connected_components
from tests.support import at, distinct_rows, make_df, ride_seconds, collect_rows, trip


def count_rides(data_dir):
    rides = distinct_rows(data_dir, "transID", "tapInStops", "tapOutStops")
    return Counter(
        (origin, dest)
        for _, origin, dest in rides
        if origin != dest and "-1" not in (origin, dest)
    )


def dijkstra(costs, start):
    shortest = {}
    queue = [(0, 0, start)]
    adjacency = defaultdict(list)
    for (source, target), cost in costs.items():
        adjacency[source].append((target, cost))
    while queue:
        path_cost, hops, node = heapq.heappop(queue)
        if node not in shortest:
            shortest[node] = path_cost, hops
            for target, cost in adjacency[node]:
                heapq.heappush(queue, (path_cost + cost, hops + 1, target))
    return shortest


def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    ride_counts = count_rides(data_dir)
    stop_index = {
        stop: index
        for index, stop in enumerate(
            sorted({stop for pair in ride_counts for stop in pair})
        )
    }
    flows = np.zeros((len(stop_index), len(stop_index)))
    for (origin, dest), count in ride_counts.items():
        flows[stop_index[origin], stop_index[dest]] = count
    transitions = np.where(flows.any(axis=1, keepdims=True), flows, 1.0)
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(stop_index)) - 0.85 * transitions.T,
        np.full(len(stop_index), 0.15 / len(stop_index)),
    )

    rows = collect_rows(stop_flow_rank(spark, data_dir))
    assert [row[:3] for row in rows] == list(
        zip(stop_index, flows.sum(axis=1), flows.sum(axis=0), strict=True)
    )
    assert [row[3] for row in rows] == pytest.approx(expected, rel=0.001)
    assert sum(row[3] for row in rows) == pytest.approx(1)


def test_balancing_matches_ten_passes_of_iterative_proportional_fitting(
    spark, data_dir
):
    observed = count_rides(data_dir)
    taps = [
        distinct_rows(data_dir, "transID", column)
        for column in ("tapInStops", "tapOutStops")
    ]
    targets = [Counter(stop for _, stop in axis_taps) for axis_taps in taps]
    od_matrix = dict(observed)
    for axis in (1, 0) * 10:
        totals = Counter()
        for pair, value in od_matrix.items():
            totals[pair[axis]] += value
        od_matrix = {
            pair: value * targets[axis][pair[axis]] / totals[pair[axis]]
            for pair, value in od_matrix.items()
        }

    rows = collect_rows(origin_destination_balancing(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == observed
    assert {row[:2]: row[3] for row in rows} == pytest.approx(od_matrix, rel=1e-9)


def test_fewest_buses_match_dijkstra_over_corridor_stop_pairs(spark, data_dir):
    stops_by_corridor = defaultdict(set)
    for corridor, stop in distinct_rows(
        data_dir, "corridor_id", "stop_id", table="route_stops"
    ):
        stops_by_corridor[corridor].add(stop)
    stops = sorted(set().union(*stops_by_corridor.values()))
    boardings = Counter(
        stop for _, stop in distinct_rows(data_dir, "transID", "tapInStops")
    )
    costs = {
        pair: 1
        for corridor_stops in stops_by_corridor.values()
        for pair in permutations(corridor_stops, 2)
    }
    shortest = dijkstra(costs, max(stops, key=boardings.__getitem__))
    expected = [
        (stop, boardings[stop], shortest[stop][0] if stop in shortest else None)
        for stop in stops
    ]
    assert collect_rows(fewest_buses_from_hub(spark, data_dir)) == expected


def test_fastest_times_match_dijkstra(spark, data_dir):
    durations = {
        pair: seconds
        for pair, seconds in ride_seconds(data_dir).items()
        if pair[0] != pair[1]
    }
    departures = Counter(
        origin for (origin, _), seconds in durations.items() for _ in seconds
    )
    stops = sorted({stop for pair in durations for stop in pair})
    costs = {
        pair: int(median_low(seconds)) + 300 for pair, seconds in durations.items()
    }
    shortest = dijkstra(costs, max(stops, key=departures.__getitem__))
    expected = {
        stop: (max(cost - 300, 0), hops) for stop, (cost, hops) in shortest.items()
    }
    rows = collect_rows(fastest_times_from_hub(spark, data_dir))
    assert rows == [(stop, *expected.get(stop, (None, None))) for stop in stops]


def test_shortest_paths_handles_long_paths_and_breaks_ties_by_fewest_hops(spark):
    chain = [(node, node + 1, 1) for node in range(15)]
    edges_df = make_df(
        spark, "source int, target int, cost int", [*chain, (0, 2, 2), (0, 15, 16)]
    )
    paths = collect_rows(shortest_paths(edges_df, make_df(spark, "node int", [[0]])))
    assert paths == [
        (0, 0, 0),
        (1, 1, 1),
        *[(node, node, node - 1) for node in range(2, 16)],
    ]


def test_connected_components_handles_long_chains(spark):
    chain = Random(2).sample(range(60), 60)
    edges_df = make_df(
        spark,
        "source int, target int",
        [*pairwise(chain), (70, 70), (81, 80), (80, 81)],
    )
    assert collect_rows(connected_components(edges_df)) == [
        *[(node, 0) for node in range(60)],
        (70, 70),
        (80, 80),
        (81, 80),
    ]


def test_travel_zones_recover_known_communities_regardless_of_corridor(spark, sources):
    districts = [[f"{district}{number}" for number in range(5)] for district in "ABC"]
    pairs = [pair for stops in districts for pair in permutations(stops, 2)] * 2 + [
        ("A0", "B0"),
        ("B0", "C0"),
    ]
    rides = [
        trip(
            f"T{number}",
            tap_in_id=origin,
            tap_out_id=dest,
            corridor_id=None if "C" in origin else origin[0] + dest[1],
        )
        for number, (origin, dest) in enumerate(pairs)
    ]
    edge_cases = [
        trip("U1", tap_in_id="A1", tap_out_id="-1"),
        trip("U2", tap_in_id="Z", tap_out_id="Z"),
        trip(None),
        rides[0],
    ]
    zones = stop_travel_zones(spark, sources(trips_raw=rides + edge_cases)).collect()
    assert {row.station_id: row.zone_id for row in zones} == {
        stop: stops[0] for stops in districts for stop in stops
    }
    assert min(row.zone_containment for row in zones) == pytest.approx(80 / 82)


def test_detect_communities_converges_to_local_modularity_maximum(spark):
    rng = np.random.default_rng(3)
    weights = np.zeros((24, 24))
    edges = [
        (source, (source + step) % 24, int(rng.integers(1, 9)))
        for source in range(24)
        for step in (1, 2, 7)
    ]
    for source, target, weight in edges:
        weights[source, target] = weights[target, source] = weight
    modularity_matrix = (
        weights - np.outer(weights.sum(axis=0), weights.sum(axis=0)) / weights.sum()
    )

    def compute_modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    seeds_df = make_df(
        spark, "node int, community int", [(node, node % 5) for node in range(24)]
    )
    communities_df = detect_communities(
        make_df(spark, "source int, target int, weight int", edges), seeds_df
    )
    labels = np.array([label for _, label in collect_rows(communities_df)])
    candidate_labels = [
        np.where(np.arange(24) == source, labels[target], labels)
        for source, target in np.argwhere(weights)
    ]
    assert (
        max(map(compute_modularity, candidate_labels))
        <= compute_modularity(labels) + 1e-9
    )
    assert compute_modularity(labels) > compute_modularity(np.arange(24) % 5)


def test_matching_merges_recoded_and_misspelled_stops_but_not_distinct_stops_with_same_name(
    spark, sources
):
    def make_tap(stop, name, latitude, time="08:00"):
        position = {"tap_in_latitude": latitude, "tap_in_longitude": latitude and 78.0}
        return {
            "card_id": 1,
            "tap_in_id": stop,
            "tap_in_name": name,
            "tap_in_timestamp": at(time),
            **position,
        }

    registered_stops = [
        ("S1", "Mill Gate", 12.0),
        ("S1", "Mill Gate", 12.0),
        ("S2", "Mill Gate", 12.1),
        ("S3", "Quay", None),
    ]
    register = [
        {"stop_id": stop, "stop_name": name, "stop_lat": lat, "stop_lon": 78.0}
        for stop, name, lat in registered_stops
    ]
    taps = [
        make_tap("S1", "Mill Gate", 12.0),
        make_tap("N1", "MILL  GATÉ", 12.0005, "09:00"),
        make_tap("-1", "Mil Gate", 12.1004),
        make_tap(None, "quay", 0.0),
        make_tap(None, "Mill Gate", None),
        make_tap("X1", "Depot", 13.0),
        make_tap("X2", "Depot", 13.0004),
    ]
    data_dir = sources(trips_raw=taps, stop_register=[*register, {}])
    master_df = station_master_matching(spark, data_dir)
    assert collect_rows(station_crosswalk(spark, data_dir)) == collect_rows(
        spark.table("station_crosswalk")
    )
    assert collect_rows(
        master_df, "stop_id", "is_listed", "n_ids", "latest_id", "taps"
    ) == [
        ("S1", True, 2, "N1", 2),
        ("S2", True, 1, None, 1),
        ("S3", True, 1, None, 1),
        ("X1", False, 2, "X2", 2),
    ]
    assert collect_rows(
        spark.table("station_crosswalk"),
        "seen_id",
        "seen_name",
        "stop_id",
        "matched_by",
    ) == [
        (None, "Mill Gate", None, None),
        (None, "quay", "S3", "name"),
        ("-1", "Mil Gate", "S2", "position"),
        ("N1", "MILL  GATÉ", "S1", "recoded_id"),
        ("S1", "Mill Gate", "S1", "id"),
        ("X1", "Depot", "X1", "id"),
        ("X2", "Depot", "X1", "recoded_id"),
    ]
