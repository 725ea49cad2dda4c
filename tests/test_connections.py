"""Tests for the shuffle volume of connection counting and for consistent counts regardless of partitioning."""

import random
from datetime import timedelta

import pytest

from flightlens.operators.connections import hub_connection_risk
from flightlens.queries.analysis_sql import HUB_CONNECTION_RISK_SQL
from flightlens.queries.inputs import history
from flightlens.session import session_settings
from tests.builders import at, flight, flights, write_archive
from tests.compare import assert_matches_sql, rows


def make_leg(route, leaves, **overrides):
    return (
        flight(route, dep_timestamp=leaves, arr_timestamp=leaves + timedelta(hours=1))
        | overrides
    )


def get_shuffle_row_counts(df):
    """Execute the DataFrame and return the number of rows written by each shuffle, upstream first."""

    def collect_counts(node):
        child_counts = [
            count
            for n in range(node.children().size())
            for count in collect_counts(node.children().apply(n))
        ]
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        return child_counts + node_counts

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan())


def test_shuffles_each_flight_once_in_full_and_about_once_per_endpoint(spark):
    legs = [
        make_leg("HUB-AAA" if n % 2 else "AAA-HUB", at("00:00", minutes=7 * n))
        for n in range(1000)
    ]
    aggregated_count, repartitioned_count, _ = get_shuffle_row_counts(
        hub_connection_risk(flights(spark, *legs))
    )
    assert aggregated_count == len(legs)
    assert repartitioned_count < 2.2 * len(legs)


def test_identical_departures_from_skewed_hub_are_shuffled_as_one_row(spark):
    legs = [make_leg(f"HUB-A{n}", at("08:50")) for n in range(500)]
    *_, repartitioned_count, _ = get_shuffle_row_counts(
        hub_connection_risk(flights(spark, *legs), flights_per_task=1000)
    )
    assert repartitioned_count == len(legs) + 2


@pytest.mark.parametrize("unknown", ["carrier", "dep_timestamp"])
def test_skew_detection_ignores_flights_with_null_carrier_or_timestamps(spark, unknown):
    legs = [make_leg("HUB-AAA", at("08:00", days=n)) for n in range(10)]
    invalid_legs = [legs[0] | {unknown: None, "arr_timestamp": None}] * 500
    shuffle_counts = get_shuffle_row_counts(
        hub_connection_risk(flights(spark, *legs, *invalid_legs), flights_per_task=1000)
    )
    assert shuffle_counts[:-1] == [len(legs), 2 * len(legs)]


@pytest.mark.parametrize(
    "flights_per_task",
    [200_000, 2000, 400, 20],
    ids=["none crowded", "one busy", "one crowded", "all crowded"],
)
def test_edge_case_flights_match_reference_sql_at_any_skew_threshold(
    spark, tmp_path, flights_per_task
):
    rng = random.Random(4)
    legs = [{}]
    for _ in range(600):
        # The dates span the Unix epoch, where time bucket indices change sign.
        departure = at(
            "00:00",
            "1969-12-30",
            minutes=15 * rng.randrange(384),
            microseconds=rng.choice([-1, 0, 0, 1]),
        )
        route = "-".join(rng.sample(["HUB", rng.choice(["hub", "", *"ABCDEFGH"])], 2))
        leg = make_leg(
            route,
            departure,
            **{name: 15 * rng.randrange(-2, 14) for name in ("dep_delay", "arr_delay")},
        )
        edge_cases = [
            {name: None}
            for name in (
                "carrier",
                "origin",
                "dest",
                "dep_timestamp",
                "arr_delay",
                "cancelled",
            )
        ]
        edge_cases += [
            {"diverted": 1},
            {"arr_timestamp": departure - timedelta(hours=20)},
        ]
        legs += [leg | rng.choice([{}] * 24 + edge_cases)] * rng.choice([1, 1, 1, 2])
    archive = write_archive(tmp_path, flight_history=legs)

    result_df = hub_connection_risk(
        history(spark, archive), flights_per_task=flights_per_task
    )

    assert_matches_sql(result_df, HUB_CONNECTION_RISK_SQL, archive)


def test_empty_input_returns_no_connections(spark):
    assert rows(hub_connection_risk(flights(spark))) == []
