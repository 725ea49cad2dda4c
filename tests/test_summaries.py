"""Test percentiles, sketches and samples against exact results."""

import math
import random
from collections import Counter
from datetime import date

import pytest

from flightlens.operators import sampling
from flightlens.operators.sketches import (
    distinct_services,
    heavy_delay_routes,
    service_sketches,
)
from flightlens.queries import estimates
from flightlens.schemas import FLIGHTS
from tests.builders import flight, flights, write_archive
from tests.compare import rows


def test_route_quantiles_match_nearest_rank_percentiles(spark, tmp_path):
    rng = random.Random(1)
    delays = {
        f"A-{size}": sorted(rng.randrange(-30, 300) for _ in range(size))
        for size in (1, 2, 100, 1001)
    }
    included = [
        flight(route, arr_delay=delay) for route in delays for delay in delays[route]
    ]
    excluded = [
        flight("A-1", arr_delay=None),
        flight("A-1", cancelled=1),
        flight("A-1", diverted=1),
        flight(dest=None),
    ]

    result_df = estimates.approx_route_delay_quantiles(
        spark, write_archive(tmp_path, flight_history=included + excluded)
    )

    assert rows(result_df) == sorted(
        (
            *route.split("-"),
            len(values),
            *(values[math.ceil(p * len(values) / 100) - 1] for p in (50, 90, 99)),
        )
        for route, values in delays.items()
    )


def test_service_spanning_multiple_months_is_counted_once_overall(spark, tmp_path):
    january = [flight(flight_num=str(number)) for number in range(20_000)]
    february = [
        flight(flight_num=str(number), flight_date=date(2024, 2, 1))
        for number in range(15_000, 25_000)
    ]
    small_group = [
        flight("B-X", carrier="A", flight_num="11"),
        flight("B-X", carrier="A1", flight_num="1"),
    ]
    archive = write_archive(
        tmp_path,
        flight_history=[
            *january,
            *february,
            *small_group * 2,
            flight("B-X", carrier=None),
        ],
    )

    assert rows(estimates.approx_distinct_services(spark, archive)) == [
        ("B", "2024-01", 4, 2),
        ("B", "ALL", 4, 2),
        ("JFK", "2024-01", 20_000, pytest.approx(20_000, rel=0.03)),
        ("JFK", "2024-02", 10_000, pytest.approx(10_000, rel=0.03)),
        ("JFK", "ALL", 30_000, pytest.approx(25_000, rel=0.03)),
    ]


def test_service_estimates_ignore_duplicates_and_row_order(spark):
    def estimate_services(df):
        return rows(distinct_services(service_sketches(df)), "period", "services")

    flights_df = flights(spark, flight()).selectExpr(
        "* EXCEPT (flight_num)", "explode(sequence(1, 30000)) AS flight_num"
    )
    assert estimate_services(flights_df) == estimate_services(
        flights_df.union(flights_df).repartition(7)
    )


def test_heavy_delay_routes_share_threshold_is_inclusive(spark):
    delayed = [
        flight(route, arr_delay=16) for route in ["A-B"] * 997 + ["C-D"] * 2 + ["E-F"]
    ]
    excluded = [flight("E-F", arr_delay=15), flight(dest=None, arr_delay=99)]

    assert rows(heavy_delay_routes(flights(spark, *delayed, *excluded))) == [
        ("A", "B", 997, 1000),
        ("C", "D", 2, 1000),
    ]
    assert heavy_delay_routes(flights(spark, *excluded)).isEmpty()


def test_samples_exact_quota_of_input_rows_per_stratum(spark, tmp_path):
    sizes = {"AA": (10_101, 102), "BB": (150, 100), "": (3, 3), None: (101, 100)}
    history = [
        flight(carrier=code, dep_delay=n // 2)
        for code, (size, _) in sizes.items()
        for n in range(size)
    ]

    sample_df = estimates.stratified_flight_sample(
        spark, write_archive(tmp_path, flight_history=history)
    )

    stratum_counts = Counter(rows(sample_df, "carrier", "stratum_rows", "weight"))
    assert stratum_counts == {
        (code, size, size / quota): quota for code, (size, quota) in sizes.items()
    }
    assert Counter(rows(sample_df, *FLIGHTS)) <= Counter(
        tuple(map(row.get, FLIGHTS)) for row in history
    )


def test_sample_depends_on_seed_but_not_row_order_or_margin(spark):
    numbers_df = spark.range(3000).selectExpr("id % 2 AS stratum", "id div 6 AS value")
    baseline = rows(sampling.stratified_sample(numbers_df, "stratum", seed=1))

    assert (
        rows(
            sampling.stratified_sample(
                numbers_df.repartition(5), "stratum", seed=1, margin=0.7
            )
        )
        == baseline
    )
    assert rows(sampling.stratified_sample(numbers_df, "stratum", seed=2)) != baseline


def test_heavily_duplicated_rows_are_sampled_proportionally(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 700)
    numbers_df = spark.range(30_000).selectExpr(
        "0 AS stratum", "if(id % 3 = 0, -1, id) AS value"
    )

    sample_df = sampling.stratified_sample(numbers_df, "stratum", seed=1, percent=10)

    assert sample_df.count() == 3000
    assert sample_df.filter("value = -1").count() == pytest.approx(1000, abs=90)
