"""Test queries on small flight datasets against hand-calculated expected results."""

import math
from datetime import date, timedelta

import pytest

from flightlens.queries import analysis, dashboard, quality, streams
from tests.builders import (
    MONDAY,
    SUNDAY,
    airport,
    at,
    make_event,
    flight,
    make_log_line,
    record,
    make_feed_row,
    write_archive,
)
from tests.compare import assert_same_rows, rows

LOOKUPS = {
    "airlines": [
        {"carrier_code": code, "airline_name": name}
        for code, name in (("AA", "Alpha"), ("A2", "Alpha"), ("NN", None))
    ],
    "airports": [
        airport("JFK", 10.0, 20.0, country="US", state="NY"),
        airport("LGA", 0.0, 20.0, country="US", state="NY"),
        airport("LHR", 19.0, 20.0, country="UK"),
    ],
    "region_airports": [
        {"region_code": region, "iata_code": code}
        for region, code in (
            ("NA", "JFK"),
            ("NA", "LGA"),
            ("EU", "LHR"),
            ("APAC", "DXB"),
            ("EU", "DXB"),
        )
    ],
}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, *history, **tables):
        return query(
            spark, write_archive(tmp_path, flight_history=history, **LOOKUPS, **tables)
        )

    return run_query


def day(offset):
    return SUNDAY + timedelta(offset)


def test_routes_in_region_lists_route_once_per_region(answer):
    flights = [
        *[flight()] * 3,
        flight(arr_delay=16),
        flight("JFK-LGA", cancelled=1, arr_delay=None),
    ]
    assert rows(
        answer(
            dashboard.routes_in_region,
            *flights,
            flight(origin=None, dest="XXX", arr_delay=None),
        )
    ) == [
        ("ALL", None, "XXX", None, "XXX", 1, 0.0, 0.0, "poor"),
        ("ALL", "JFK", "LGA", "JFK Field", "LGA Field", 1, 100.0, 0.0, "good"),
        ("ALL", "JFK", "LHR", "JFK Field", "LHR Field", 4, 75.0, 4.0, "warning"),
        ("EU", "JFK", "LHR", "JFK Field", "LHR Field", 4, 75.0, 4.0, "warning"),
        ("NA", "JFK", "LGA", "JFK Field", "LGA Field", 1, 100.0, 0.0, "good"),
        ("NA", "JFK", "LHR", "JFK Field", "LHR Field", 4, 75.0, 4.0, "warning"),
    ]


def test_hub_drilldown_breaks_rank_ties_by_airline_name_with_nulls_last(answer):
    alpha_flights = [flight(causes=(30, 0, 0, 0, 0), arr_delay=30)]
    alpha_flights.append(flight(causes=(None, 10, 0, 0, 0), carrier="A2", arr_delay=10))
    other_flights = [
        flight(carrier=code, arr_delay=delay)
        for code, delay in ((None, 20), ("NN", 20), ("AB", None))
    ]
    assert rows(
        answer(
            dashboard.hub_drilldown, *alpha_flights, *other_flights, flight(origin=None)
        )
    ) == [
        ("JFK", None, 1, 20.0, 3, *[None] * 5),
        ("JFK", "AB", 1, None, 4, *[None] * 5),
        ("JFK", "Alpha", 2, 20.0, 1, 75.0, 25.0, 0.0, 0.0, 0.0),
        ("JFK", "NN", 1, 20.0, 2, *[None] * 5),
    ]


def test_flight_star_joins_do_not_drop_or_duplicate_flights(answer):
    df = answer(
        dashboard.flight_star,
        *[flight(cancelled=1)] * 2,
        flight("jfk-LHR", carrier="NN", cancelled=2),
        {},
    )
    assert rows(
        df, "airline_name", "origin_city", "airport_city", "latitude", "is_cancelled"
    ) == [
        (None, None, None, None, False),
        *[("Alpha", None, "JFK Town", 10.0, True)] * 2,
        ("NN", None, None, None, False),
    ]


def test_corridor_map_does_not_fill_nulls_with_defaults(answer):
    mostly_diverted = [flight(arr_delay=15), *[flight(diverted=1)] * 31]
    assert rows(
        answer(
            dashboard.corridor_map,
            *mostly_diverted,
            flight("LGA-LGA", cancelled=1),
            flight("XXX-JFK"),
        )
    ) == [
        ("JFK", "LHR", 10.0, 20.0, 3.13),
        ("LGA", "LGA", 0.0, 20.0, None),
        ("XXX", "JFK", None, None, 100.0),
    ]


def test_congestion_grid_sorts_from_sunday_with_nulls_last(answer):
    sunday = [
        flight(dep_time="TBD"),
        flight(dep_time="830"),
        *(flight(dep_delay=delay) for delay in (15, 16, None)),
    ]
    others = [
        flight(flight_date=MONDAY, dep_time=None, dep_delay=None),
        flight(flight_date=None),
        flight(cancelled=1),
    ]
    assert rows(answer(dashboard.congestion_grid, *sunday, *others)) == [
        (1, 8, "Sunday", 33.33, 15.5),
        (2, 83, "Sunday", 0.0, 0.0),
        (3, None, "Sunday", 0.0, 0.0),
        (4, 0, "Monday", 0.0, 0.0),
        (5, 8, None, 0.0, 0.0),
    ]


def test_region_kpis_exclude_routes_outside_top_25(answer):
    top_route_flights = [
        flight(f"JFK-X{i}", arr_delay=delay) for i in range(25) for delay in (0, 20)
    ]
    assert rows(
        answer(
            dashboard.top_route_region_kpis, *top_route_flights, flight(arr_delay=900)
        )
    ) == [
        ("ALL", 50, 10.0, 9.2, 6.0),
        ("APAC", 0, 0.0, 0.0, 0.0),
        ("EU", 0, 0.0, 0.0, 0.0),
        ("NA", 50, 10.0, 9.2, 6.0),
    ]


def test_region_flow_matrix_counts_flight_in_each_matching_region_pair(answer):
    flights = [
        flight(),
        flight("JFK-DXB", arr_delay=30),
        flight(origin=None, dest="XXX", cancelled=1, arr_delay=None),
    ]
    assert rows(answer(dashboard.region_flow_matrix, *flights)) == [
        ("NA", "APAC", 1, 1, 0, 0.0, 30.0),
        ("NA", "EU", 2, 2, 0, 50.0, 15.0),
        ("OTHER", "OTHER", 1, 1, 1, None, None),
    ]


def test_live_dashboard_snapshot_includes_history_and_duplicate_events(answer):
    event = make_event(1, at("09:00", MONDAY), dep_delay=30, arr_delay=40)
    snapshot_df = answer(
        streams.live_dashboard_snapshot,
        flight(),
        flight(cancelled=1),
        live_flights=[event, event],
    )
    assert dict(
        rows(snapshot_df.filter("document = 'summary'"), "field", "number_value")
    ) == {
        "total_flights": 4,
        "cancellation_rate": 25,
        "delay_rate": 50,
        "avg_dep_delay": 15,
        "avg_arr_delay": 20,
    }
    assert rows(
        snapshot_df.filter("field = 'day_of_week'"), "position", "text_value"
    ) == [(1, "Sunday"), (2, "Monday")]


def test_rolling_punctuality_uses_calendar_days_and_weights_by_flight_count(answer):
    flights = [
        *[flight()] * 3,
        flight(flight_date=day(6), arr_delay=20),
        flight(flight_date=day(7), arr_delay=None),
    ]
    assert rows(
        answer(
            analysis.carrier_rolling_punctuality,
            *flights,
            flight(flight_date=day(14), cancelled=1),
        )
    ) == [
        ("AA", day(0), 3, 3, 100.0, 0.0),
        ("AA", day(6), 1, 4, 75.0, 5.0),
        ("AA", day(7), 1, 2, 0.0, 20.0),
        ("AA", day(14), 1, 1, None, 0.0),
    ]


def test_monthly_trend_is_null_when_previous_month_is_missing(answer):
    delays = {date(2023, 12, 31): 16, date(2024, 1, 1): 15, date(2024, 3, 9): 0}
    delays |= {date(2024, 4, 9): 0, date(2024, 5, 9): None}
    trend_df = answer(
        analysis.route_monthly_trend,
        *(flight(flight_date=dt, arr_delay=delays[dt]) for dt in delays),
    )
    assert [row[2:] for row in rows(trend_df)] == [
        (date(2023, 12, 1), 1, 0.0, None, None, None),
        (date(2024, 1, 1), 1, 100.0, 1, 0.0, "better"),
        (date(2024, 3, 1), 1, 100.0, None, None, None),
        (date(2024, 4, 1), 1, 100.0, 1, 100.0, "same"),
        (date(2024, 5, 1), 1, 0.0, 1, 100.0, "worse"),
    ]


def test_disruption_episode_ends_at_day_without_flights(answer):
    half_disrupted = [
        flight(cancelled=1, weather_delay=None),
        flight(dep_delay=16, weather_delay=7),
    ]
    half_disrupted += [flight(dep_delay=15)] * 2
    flights = [
        row | {"flight_date": day(offset)}
        for offset in (0, 1, 3)
        for row in half_disrupted
    ]
    below_min_flights = [flight(flight_date=day(4), cancelled=1)] * 2
    assert rows(
        answer(analysis.airport_disruption_episodes, *flights, *below_min_flights)
    ) == [
        ("JFK", day(0), day(1), 2, 8, 4, 2, 14),
        ("JFK", day(3), day(3), 1, 4, 2, 1, 7),
    ]


def test_worst_routes_break_ties_by_code_and_report_share_of_total_delay(answer):
    flights = [flight(f"JFK-{dest}", arr_delay=25) for dest in "aDCBAZZZ"] + [
        flight("JFK-A", arr_delay=15)
    ]
    assert rows(answer(analysis.worst_routes_per_carrier, *flights)) == [
        ("AA", 1, "JFK", "Z", 3, 75, 37.5),
        *(
            ("AA", rank, "JFK", dest, 1, 25, 12.5)
            for rank, dest in enumerate("ABCD", 2)
        ),
    ]


def test_peer_benchmark_compares_only_flights_with_peers(answer):
    carrier_flights = [
        flight(arr_delay=16),
        *[flight()] * 3,
        flight("LHR-JFK", arr_delay=90),
    ]
    peer_flights = [
        flight(carrier="BB"),
        flight(carrier="BB"),
        flight(carrier="BB", arr_delay=50, diverted=1),
    ]
    assert rows(
        answer(analysis.carrier_peer_benchmark, *carrier_flights, *peer_flights)
    ) == [
        ("AA", 5, 4, 1, 0.0, None),
        ("BB", 2, 2, 0, 0.5, 0.0),
    ]


def test_geographic_rollup_level_distinguishes_null_keys_from_subtotals(answer):
    flights = [
        flight(dep_delay=20),
        flight("LGA-JFK", cancelled=1),
        flight(origin=None, carrier=None, dep_delay=None),
    ]
    assert rows(answer(analysis.geographic_delay_totals, *flights)) == [
        ("airport", None, None, None, 1, 0, 0, 0, None),
        ("airport", "US", "NY", "JFK", 1, 0, 1, 1, 20.0),
        ("airport", "US", "NY", "LGA", 1, 1, 0, 1, 0.0),
        ("country", None, None, None, 1, 0, 0, 0, None),
        ("country", "US", None, None, 2, 1, 1, 1, 10.0),
        ("state", None, None, None, 1, 0, 0, 0, None),
        ("state", "US", "NY", None, 2, 1, 1, 1, 10.0),
        ("total", None, None, None, 3, 1, 1, 1, 10.0),
    ]


def test_nine_degrees_of_latitude_fall_in_1000_km_distance_band(answer):
    flights = [
        flight(dep_delay=30, arr_delay=20),
        flight(),
        flight("JFK-JFK"),
        flight("LGA-JFK"),
        flight(dep_delay=None),
    ]
    assert_same_rows(
        rows(answer(analysis.distance_band_punctuality, *flights)),
        [
            (None, 1, None, 100.0, 0.0),
            (0, 1, 0.0, 100.0, 0.0),
            (1000, 2, 6371 * math.pi / 20, 50.0, 5.0),
        ],
    )


def test_block_times_shift_overnight_arrival_to_next_day(answer):
    overnight = flight(
        dep_timestamp=at("23:30"), arr_timestamp=at("00:30"), dep_delay=10, arr_delay=4
    )
    block_times_df = answer(
        analysis.route_block_times,
        overnight,
        flight(arr_delay=None),
        flight(diverted=1),
    )
    assert rows(block_times_df) == [("JFK", "LHR", 2, 1, 60, 120, 90.0, 54.0)]


def test_duplicate_audit_distinguishes_exact_duplicates_from_conflicts(answer):
    duplicates = [flight(arr_delay=None), flight(dest=None)] * 2
    versions = [(1, "a"), (1, "a "), (5, "a")]
    conflicts = [
        flight(flight_num="2", arr_delay=delay, dest_city=city)
        for delay, city in versions
    ]
    audit_df = answer(
        quality.duplicate_flight_audit,
        *duplicates,
        *conflicts,
        conflicts[0],
        flight(flight_num="3"),
    )
    assert rows(audit_df) == [
        (SUNDAY, "AA", "100", "JFK", "LHR", 2, 1, "copy", None, None),
        (SUNDAY, "AA", "2", "JFK", "LHR", 4, 3, "conflict", 1, 5),
    ]


def test_unknown_code_audit_suggests_only_codes_in_lookup_table(answer):
    flights = [flight(" jfk-LHR"), flight(" jfk-", flight_date=MONDAY)]
    flights.append(flight(carrier="JFK", dest=None, flight_date=None))
    assert rows(answer(quality.unknown_code_audit, *flights)) == [
        ("carrier", "JFK", 1, None, None, None),
        ("dest", "", 1, MONDAY, MONDAY, None),
        ("origin", " jfk", 2, SUNDAY, MONDAY, "JFK"),
    ]


def test_cause_split_audit_counts_offsetting_causes_as_unbalanced_not_unexplained(
    answer,
):
    late = [
        flight(causes=causes, arr_delay=20)
        for causes in ((None, 0, 0, 0, 0), (5, 15, 0, 0, 0), (5, -5, 0, 0, 0))
    ]
    cause_without_delay = flight(carrier=None, arr_delay=None, nas_delay=1)
    assert rows(answer(quality.cause_split_audit, *late, cause_without_delay)) == [
        (None, 0, 0, 0, 0, 0, 0, 1),
        ("AA", 3, 1, 1, 1, 60, 20, 0),
    ]


def test_feed_default_audit_counts_each_default_separately(answer):
    payloads = [
        record(number=" "),
        record(delay="n/a", airline={"iata": "", "name": "Alpha"}),
        "{}",
        "null",
    ]
    records = [
        make_feed_row(i, at("23:59"), payload) for i, payload in enumerate(payloads)
    ]
    audit_df = answer(quality.feed_default_audit, feed_records=records)
    assert rows(audit_df) == [(SUNDAY, 4, 1, 1, 1, 1, 1, 1, 1, 3, 3, 2)]


def test_feed_log_reconciliation_compares_latest_records(answer):
    payloads = [
        record(number="1", delay=9),
        *(record(number=flight_num) for flight_num in "1234"),
    ]
    lines = [
        make_log_line(flight_num="1", arr_delay=""),
        make_log_line(flight_num="2", cancelled=1, arr_delay=5),
    ]
    lines += [
        make_log_line(flight_num="3"),
        make_log_line(flight_num="3", arr_delay=5),
        make_log_line(flight_num="5"),
    ]
    reconciled_df = answer(
        quality.feed_log_reconciliation,
        feed_records=[
            make_feed_row(i, at("12:00"), payload) for i, payload in enumerate(payloads)
        ],
        flight_log=[
            {"file_id": 1, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 2)
        ],
    )
    expected_outcomes = [
        "match",
        "status_differs",
        "delay_differs",
        "feed_only",
        "log_only",
    ]
    assert rows(reconciled_df, "flight_num", "outcome") == list(
        zip("12345", expected_outcomes)
    )
