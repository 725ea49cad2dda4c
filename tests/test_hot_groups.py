"""Skew handling in the operators gives the same results as a naive evaluation."""

import random
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest

from flightlens.operators.confirmations import confirm_departures
from flightlens.operators.connections import hub_connection_risk
from flightlens.operators.propagation import delay_propagation
from flightlens.operators.traffic import airport_peak_hour, congestion_delay_curve
from flightlens.queries.analysis_sql import DELAY_PROPAGATION_SQL
from flightlens.queries.inputs import history
from flightlens.schemas import FLIGHT_KEY, FLIGHTS
from tests.builders import MONDAY, SUNDAY, at, flight, flights, make_df, write_archive
from tests.compare import assert_matches_sql, rows


def test_delay_propagation_traces_chain_to_first_leg(spark):
    legs = [
        ("A-B", 0, 0),
        ("B-C", 5, 40),
        ("C-D", 30, 16),
        ("D-E", 20, 15),
        ("E-F", 50, 50),
        ("X-Y", 50, 50),
    ]
    flight_rows = [
        flight(
            route,
            dep_timestamp=at("06:00", hours=i),
            dep_delay=dep_delay,
            arr_delay=arr_delay,
        )
        for i, (route, dep_delay, arr_delay) in enumerate(legs)
    ]
    chains_df = delay_propagation(
        flights(
            spark, *flight_rows, flight_rows[2] | {"dep_delay": 35, "arr_delay": None}
        )
    )
    assert rows(chains_df) == [(SUNDAY, "AA", "100", 2, "B", 40, "E", 3, 55)]


def test_delay_propagation_matches_sql_for_skewed_flight_number(spark, tmp_path):
    rng = random.Random(1)
    legs = [
        flight(
            f"{rng.choice('AB')}-{rng.choice('AB')}",
            flight_num=rng.choice(["000"] * 30 + ["100"]),
            dep_timestamp=at(
                "08:00", minutes=int(rng.expovariate(1 / 60)), seconds=rng.randrange(4)
            ),
            dep_delay=rng.choice([None, 0, 20, 30, 40]),
            arr_delay=rng.choice([None, 0, 20, 30, 40]),
        )
        for _ in range(1200)
    ]
    archive = write_archive(tmp_path, flight_history=legs)
    assert_matches_sql(
        delay_propagation(history(spark, archive), crowded_above=100),
        DELAY_PROPAGATION_SQL,
        archive,
    )


def test_time_windows_cross_noon_and_midnight(spark):
    times = [
        at("11:45"),
        at("12:15"),
        at("23:30"),
        at("23:30"),
        at("00:29:59", MONDAY),
        at("00:30", MONDAY),
    ]
    departures_df = flights(spark, *(flight(dep_timestamp=time) for time in times))

    assert rows(airport_peak_hour(departures_df)) == [
        ("JFK", SUNDAY, 4, at("23:30"), 3, 0),
        ("JFK", MONDAY, 2, at("00:29:59", MONDAY), 2, 0),
    ]
    assert rows(
        congestion_delay_curve(departures_df), "load_band", "flights", "avg_load"
    ) == [(2, 6, 2.0)]


@pytest.mark.parametrize("shortest, longest, transfer", [(45, 180, 30), (10, 900, 60)])
def test_connection_counts_match_brute_force(spark, shortest, longest, transfer):
    rng = random.Random(2)
    flight_rows = []
    for _ in range(400):
        dep_timestamp = at(
            "00:00", minutes=5 * rng.randrange(500), microseconds=rng.choice([0, 0, 1])
        )
        delays = {
            name: 5 * rng.choice([-3, 0, 0, 3, 4, 9, 30, 200])
            for name in ("dep_delay", "arr_delay")
        }
        route = "-".join(rng.sample(["HUB", "AAA", "BBB"], 2))
        leg = flight(
            route,
            dep_timestamp=dep_timestamp,
            arr_timestamp=dep_timestamp + timedelta(hours=1),
            **delays,
        )
        flight_rows += [leg] * rng.choice([1, 2])

    connections, missed = Counter(), Counter()
    for inbound, outbound in product(flight_rows, flight_rows):
        layover = (outbound["dep_timestamp"] - inbound["arr_timestamp"]) / timedelta(
            minutes=1
        )
        if inbound["dest"] == outbound["origin"] and shortest <= layover <= longest:
            connections[inbound["dest"]] += 1
            missed[inbound["dest"]] += (
                layover + outbound["dep_delay"] - inbound["arr_delay"] < transfer
            )

    result_df = hub_connection_risk(
        flights(spark, *flight_rows), shortest, longest, transfer
    )
    expected = sorted((hub, connections[hub], missed[hub]) for hub in connections)
    assert rows(result_df, "hub", "connections", "missed_connections") == expected


@pytest.mark.parametrize("crowded_above", [20, 10_000])
def test_departures_match_earliest_landing_with_repeated_reports(spark, crowded_above):
    rng = random.Random(3)

    def random_time():
        return at(
            "08:00",
            days=rng.choice([0, 0, 0, 1]),
            minutes=rng.randrange(40),
            seconds=rng.randrange(0, 60, 10),
        )

    flight_nums = ["000"] * 60 + ["100", "200", None]
    departures = [
        flight(event_id=n, event_time=random_time(), flight_num=rng.choice(flight_nums))
        for n in range(300)
    ]
    landings = [
        flight(
            record_id=n, confirmed_at=random_time(), flight_num=rng.choice(flight_nums)
        )
        for n in range(120)
    ]

    def find_earliest_landing(departure):
        matches = [
            (landing["confirmed_at"], landing["record_id"])
            for landing in landings
            if departure["flight_num"]
            and landing["flight_num"] == departure["flight_num"]
            if timedelta(0)
            <= landing["confirmed_at"] - departure["event_time"]
            <= timedelta(days=1)
        ]
        return min(matches, default=(None, None))

    key_schema = {name: FLIGHTS[name] for name in FLIGHT_KEY}
    departures_df = make_df(
        spark,
        key_schema | {"event_id": "bigint", "event_time": "timestamp_ntz"},
        departures * 2,
    )
    report_schema = {
        "confirmed_at": "timestamp_ntz",
        "record_id": "bigint",
        "feed_arr_delay": "int",
    }
    landings_df = make_df(spark, key_schema | report_schema, landings)
    actual = rows(
        confirm_departures(departures_df, landings_df, crowded_above),
        "event_id",
        "confirmed_at",
        "record_id",
    )
    assert actual == [
        (departure["event_id"], *find_earliest_landing(departure))
        for departure in departures
    ]
