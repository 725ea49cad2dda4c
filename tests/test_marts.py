"""Tests for the marts and their reports, using a small dataset with hand-computed expected values."""

from datetime import timedelta

import pytest

from flightlens.operators import airlines as airline_views
from flightlens.operators import quality, regions, reports, routes
from flightlens.operators.marts import CARRIER_DAYS, CONGESTION, MARTS, ROUTES
from flightlens.operators.staging import stage_flights
from flightlens.schemas import REGION_AIRPORTS
from tests.builders import (
    MONDAY,
    SUNDAY,
    airlines,
    airport,
    airports,
    flight,
    flights,
    make_df,
)
from tests.compare import rows

EIGHT_FLIGHTS = [
    flight(dep_delay=15, arr_delay=15),
    flight(dep_time="0845", dep_delay=16, arr_delay=16, causes=(4, 1, 4, 0, 7)),
    flight(dep_time=None, cancelled=1),
    flight(dep_time="0859", dep_delay=5, diverted=1),
    *(
        flight(
            route,
            flight_date=MONDAY,
            carrier=carrier,
            dep_time=hhmm,
            dep_delay=dep_mins,
            arr_delay=arr_mins,
            **rest,
        )
        for route, carrier, hhmm, dep_mins, arr_mins, rest in [
            ("SIN-SYD", "AA", "2330", 90, 100, {"causes": (30, 10, 25, 0, 35)}),
            ("XXX-CDG", "ZZ", "0005", None, None, {"cancelled": 1}),
            ("SIN-SYD", "DL", None, -4, None, {}),
            ("SIN-SYD", "DL", "2359", -2, -10, {"causes": (9, 0, 0, 0, 0)}),
        ]
    ),
]


@pytest.fixture(scope="module")
def eight(spark):
    return flights(spark, *EIGHT_FLIGHTS)


@pytest.fixture(scope="module")
def names(spark):
    return airlines(spark, AA="Alpha", DL="Dew")


@pytest.fixture(scope="module")
def route_mart(spark, eight):
    return ROUTES.build(
        eight,
        airports(
            spark, "JFK", "LHR", "CDG", airport("SIN", 0.0), airport("SYD", city="Törß")
        ),
    )


@pytest.fixture(scope="module")
def region_airports(spark):
    pairs = [
        ("EU", "LHR"),
        ("EU", "CDG"),
        ("APAC", "SIN"),
        ("APAC", "SYD"),
        ("POLAR", "ICE"),
    ]
    return make_df(
        spark, REGION_AIRPORTS, [dict(zip(REGION_AIRPORTS, row)) for row in pairs]
    )


def test_carrier_days(eight, names):
    assert rows(CARRIER_DAYS.build(eight, names)) == [
        (SUNDAY, "AA", 4, 1, 1, 1, 1, 9.0, 7.75, *(4, 1, 4, 0, 7) * 2, "Alpha"),
        (MONDAY, "AA", 1, 0, 0, 1, 1, 90.0, 100.0, *(30, 10, 25, 0, 35) * 2, "Alpha"),
        (MONDAY, "DL", 2, 0, 0, 0, 0, -3.0, -10.0, *[0] * 5, *[None] * 5, "Dew"),
        (MONDAY, "ZZ", 1, 1, 0, 0, 0, None, None, *[0] * 5, *[None] * 5, "ZZ"),
    ]


def test_routes(route_mart):
    assert rows(route_mart, "origin_airport", "origin_city", *ROUTES.columns[12:]) == [
        ("JFK", "JFK Town", 4, 1, 1, 9.0, 7.75, 33.33, 25.0),
        ("SIN", "SIN Town", 3, 0, 0, 28.0, 45.0, 33.33, 0.0),
        ("XXX", None, 1, 1, 0, None, None, None, 100.0),
    ]


def test_congestion(eight):
    assert rows(CONGESTION.build(eight)) == [
        (0, "Monday", 1, 1, 0, -4.0, 0.0),
        (8, "Sunday", 0, 3, 1, 12.0, 33.33),
        (23, "Monday", 1, 2, 1, 44.0, 50.0),
    ]


def test_malformed_departure_times_yield_null_hour(spark):
    dep_times = ["830", "5", "", "TBD", " 830", "8 30", "-130", "+130", "8:30", "٠٨30"]
    congestion_df = CONGESTION.build(
        flights(spark, *(flight(dep_time=dep_time) for dep_time in dep_times))
    )
    assert rows(congestion_df, "dep_hour", "total_scheduled_flights") == [
        (None, 8),
        (5, 1),
        (83, 1),
    ]


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_incremental_aggregation_matches_full_build(spark, mart):
    nulls = [{}, flight(carrier=None, arr_delay=30, causes=[None] * 5)]
    base_df = flights(spark, *EIGHT_FLIGHTS[::2], *nulls)
    new_df = flights(spark, *EIGHT_FLIGHTS[1::2], *nulls)
    assert rows(mart.fold(mart.totals(base_df), new_df)) == rows(
        mart.totals(base_df.union(new_df))
    )


def test_summary_and_carrier_metrics_average_daily_means(eight, names):
    carrier_days_df = CARRIER_DAYS.build(eight, names)
    carriers_df = reports.carrier_delays(carrier_days_df)

    assert rows(reports.network_summary(carrier_days_df)) == [
        (8, 25.0, 25.0, 32.0, 32.58)
    ]
    assert rows(reports.network_summary(carrier_days_df.limit(0))) == [(0, 0, 0, 0, 0)]
    assert rows(carriers_df) == [
        ("Alpha", 5, 53.88, 34, 11, 29, 0, 42, 29.3, 9.5, 25.0, 0.0, 36.2),
        ("Dew", 2, -10.0, *[0] * 10),
        ("ZZ", 1, 0.0, *[0] * 10),
    ]
    assert (1, "Alpha", 5, 53.88, "NAS (Air Traffic)", 25.0) in rows(
        reports.top_carriers(carriers_df, 1)
    )


def test_exact_halves_round_away_from_zero(spark, names):
    delays = [[-1, 0, 0], [-2, 0, 0], [-403] + [0] * 199]
    records = [
        flight(flight_date=SUNDAY + timedelta(n), arr_delay=d, dep_delay=-d)
        for n in range(3)
        for d in delays[n]
    ]
    summary_df = reports.network_summary(
        CARRIER_DAYS.build(flights(spark, *records), names)
    )
    assert rows(summary_df, "avg_dep_delay", "avg_arr_delay") == [(1.01, -1.01)]


def test_flight_level_views_weight_by_flight_and_include_all_causes(eight, names):
    ranking_df = airline_views.airline_delay_ranking(eight, names)
    assert rows(ranking_df) == [
        (1, "Alpha", 5, 26.2),
        (2, "Dew", 2, -10.0),
        (3, "ZZ", 1, None),
    ]
    assert ("Dew", "carrier_delay_mins", 9, 100.0) in rows(
        airline_views.airline_cause_mix(eight, names)
    )


def test_hourly_profile_includes_all_hours(eight):
    profile = rows(reports.hourly_profile(CONGESTION.build(eight)))
    assert len(profile) == 24
    assert profile[7:9] == [(7, "07:00", 0, 0.0), (8, "08:00", 3, 33.3)]


def test_top_routes_fill_nulls_with_defaults(route_mart):
    row = routes.top_routes(route_mart).filter("rank = 3").first()
    assert (row.route, row.origin_airport_name, row.origin_city) == (
        "XXX ➔ CDG",
        "XXX",
        None,
    )
    assert (row.origin_latitude, row.on_time_arrival_pct, row.avg_arr_delay) == (
        0.0,
        100.0,
        0.0,
    )


def test_route_map_excludes_null_and_zero_coordinates(route_mart):
    assert rows(routes.network_airports(route_mart), "iata_code") == [
        ("CDG",),
        ("JFK",),
        ("LHR",),
        ("SYD",),
    ]
    assert rows(routes.route_edges(route_mart), "origin_airport", "weight") == [
        ("JFK", 2.0)
    ]


def test_route_edge_weights_and_statuses(spark):
    data = [(100, 74.99), (90_000, 75.0), (200_000, 84.99), (200_001, 85.0)]
    schema = {"total_flights": "bigint", "on_time_arrival_pct": "double"}
    mart_df = make_df(spark, schema, [dict(zip(schema, row)) for row in data])
    mart_df = mart_df.selectExpr(
        "*", *(f"1.0D AS {name}" for name in ROUTES.columns if name not in schema)
    )
    edges = rows(routes.route_edges(mart_df), "total_flights", "weight", "status")
    assert [edge[1:] for edge in edges] == [
        (2, "poor"),
        (5, "warning"),
        (8, "warning"),
        (8, "good"),
    ]


def test_region_kpis_count_each_route_once_per_region(route_mart, region_airports):
    assert rows(regions.region_kpis(route_mart, region_airports)) == [
        ("ALL", 8, 20.8, 19.1, 7.0),
        ("APAC", 3, 45.0, 41.4, 8.0),
        ("EU", 5, 6.2, 5.7, 6.4),
        ("POLAR", 0, 0, 0, 0),
    ]


def test_route_search_is_literal_and_case_insensitive(route_mart, region_airports):
    searches = [
        ("ALL", "TÖRSS"),
        ("ALL", "tör"),
        ("ALL", "tor"),
        ("ALL", "%"),
        ("EU", "xx"),
        ("APAC", ""),
        ("NO", ""),
    ]
    matches = rows(
        regions.search_routes(route_mart, region_airports, searches),
        "search_text",
        "origin_airport",
    )
    assert matches == [("", "SIN"), ("TÖRSS", "SIN"), ("tör", "SIN"), ("xx", "XXX")]


def test_not_null_checks_flag_nulls_but_not_empty_strings(spark):
    staged_df = stage_flights(
        flights(
            spark,
            flight(carrier=None, dest=None),
            flight(carrier="", cancelled=2),
            flight(),
        )
    )
    columns = ("carrier_code", "origin_airport", "dest_airport")

    report_df = quality.quality_report({"staged": staged_df}, {"staged": columns})

    assert rows(report_df, "column_name", "failures", "should_error") == [
        ("carrier_code", 1, True),
        ("dest_airport", 1, True),
        ("origin_airport", 0, False),
    ]
    assert rows(quality.not_null_failures(staged_df, columns), "column_name") == [
        ("carrier_code",),
        ("dest_airport",),
    ]
