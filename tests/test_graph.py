"""Tests for the graph algorithms on networks with known results."""

import math
import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from flightlens.graph.communities import airport_communities
from flightlens.graph.components import carrier_network_components
from flightlens.graph.pagerank import airport_pagerank
from flightlens.graph.routings import earliest_arrivals, fewest_legs
from flightlens.queries import network
from tests.builders import MONDAY, SUNDAY, airport, airports, at, flight, flights
from tests.compare import assert_same_rows, rows


def test_pagerank_matches_exact_solution_with_dangling_nodes_and_disconnected_components(
    spark,
):
    rng = random.Random(1)
    sink_edges = [(n, 20) for n in range(20)]
    disconnected_edges = [(21, 22), (22, 21), (23, 21)]
    edges = (
        [rng.sample(range(20), 2) for _ in range(60)] + sink_edges + disconnected_edges
    )
    ignored_flights = [flight("00-00"), flight("00-XXX"), flight("00-23", cancelled=1)]
    flights_df = flights(
        spark, *(flight(f"{a:02}-{b:02}") for a, b in edges), *ignored_flights
    )

    weights = np.zeros((24, 24))
    np.add.at(weights, tuple(zip(*edges)), 1)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(24) - 0.85 * transition_matrix, np.full(24, 0.15 / 24)
    )

    actual = rows(
        airport_pagerank(flights_df, airports(spark, *(f"{n:02}" for n in range(25)))),
        "airport",
        "score",
    )
    assert np.abs(np.array([score for _, score in actual]) - expected).sum() < 1e-9


def test_long_chain_is_one_component_and_components_are_per_carrier(spark):
    codes = [f"{number:03}" for number in range(150)]
    shuffled = random.Random(2).sample(codes, len(codes))
    chain = [
        flight(f"{a}-{b}" if a < "075" else f"{b}-{a}") for a, b in pairwise(shuffled)
    ]
    other_carrier_flights = [
        flight(route, carrier="BB") for route in ("001-002", "002-001", "004-003")
    ]

    components_df = carrier_network_components(
        flights(spark, *chain, *other_carrier_flights), airports(spark, *codes)
    )

    assert rows(components_df.drop("airport").distinct()) == [
        ("AA", "000", 150, 149),
        ("BB", "001", 2, 2),
        ("BB", "003", 2, 1),
    ]


def test_fewest_legs_prioritizes_leg_count_over_distance(spark):
    rng = random.Random(3)
    longitudes = [rng.uniform(1, 170) for _ in range(24)]
    legs = (
        [(n, n + 1) for n in range(23)]
        + [(n, n + 2) for n in rng.sample(range(22), 9)]
        + [(9, 2)]
    )

    def haversine_km(a, b):
        return (
            2
            * 6371
            * math.asin(
                0.5 * math.sin(math.radians(abs(longitudes[a] - longitudes[b])) / 2)
            )
        )

    shortest_paths = {(a, b): (1, haversine_km(a, b)) for a, b in legs}
    for _ in longitudes:
        for (origin, via), (leg_count, distance) in list(shortest_paths.items()):
            for dest in (b for a, b in legs if a == via and b != origin):
                shortest_paths[origin, dest] = min(
                    shortest_paths.get((origin, dest), (math.inf,)),
                    (leg_count + 1, distance + haversine_km(via, dest)),
                )

    airports_df = airports(
        spark,
        *(airport(str(n), 60.0, longitude) for n, longitude in enumerate(longitudes)),
    )
    routings_df = fewest_legs(
        flights(spark, *(flight(f"{a}-{b}") for a, b in legs)), airports_df
    )
    assert_same_rows(
        rows(routings_df),
        [(str(a), str(b), *routing) for (a, b), routing in shortest_paths.items()],
    )


def test_earliest_arrivals_use_actual_flight_times(spark):
    def leg(route, dep_time, arr_time, **overrides):
        return flight(
            route, dep_timestamp=at(dep_time), arr_timestamp=at(arr_time), **overrides
        )

    flights_df = flights(
        spark,
        leg("HUB-A", "06:00", "07:00", arr_delay=15),
        leg("HUB-B", "06:00", "20:00"),
        leg("A-B", "07:50", "09:00", dep_delay=10),
        leg("A-TIGHT", "07:59", "09:00"),
        leg("B-NIGHT", "10:00", "01:00"),
        leg("B-GONE", "10:00", "11:00", cancelled=1),
        leg("B-NEXT", "10:00", "11:00", flight_date=MONDAY),
    )
    expected = [("A", at("07:15")), ("B", at("09:00")), ("NIGHT", at("01:00", MONDAY))]
    assert rows(earliest_arrivals(flights_df, hub="HUB")) == [
        (SUNDAY, "HUB", *arrival) for arrival in expected
    ]


def test_detects_planted_communities(spark):
    groups = {
        letter: [f"{letter}{number}" for number in range(size)]
        for letter, size in zip("ABCD", (8, 6, 5, 2))
    }
    intra_community = [
        flight(f"{a}-{b}")
        for members in groups.values()
        for a, b in combinations(members, 2)
    ] * 3
    inter_community = [
        flight("A0-B0"),
        flight("B0-C0"),
        flight("C0-A0"),
        flight("A1-XXX"),
        flight(dest=None),
    ]
    codes = [code for members in groups.values() for code in members]

    communities_df = airport_communities(
        flights(spark, *intra_community, *inter_community), airports(spark, *codes)
    )

    expected = [(code, f"{code[0]}0", len(groups[code[0]])) for code in codes]
    assert (
        rows(communities_df, "airport", "community", "community_airports") == expected
    )
    assert communities_df.where("airport = 'C0'").first().internal_pct == pytest.approx(
        100 * 12 / 14
    )


def test_communities_are_empty_without_routes(spark):
    assert airport_communities(
        flights(spark, flight("A-A")), airports(spark, "A")
    ).isEmpty()


def test_sample_network_communities_have_high_modularity(spark, data_dir):
    result_pdf = network.airport_communities(spark, data_dir).toPandas()
    share = result_pdf.flights / result_pdf.flights.sum()
    modularity = (share * result_pdf.internal_pct / 100).sum() - (
        share.groupby(result_pdf.community).sum() ** 2
    ).sum()
    assert result_pdf.airport.is_unique
    assert modularity > 0.55
