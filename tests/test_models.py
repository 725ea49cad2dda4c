"""Tests that the models learn synthetic patterns, avoid target leakage and outperform their baselines."""

import json
import random
from datetime import date, timedelta

import numpy as np
import pytest

from flightlens.functions.causes import FIXED_SHARES
from flightlens.models import late_arrivals
from flightlens.models.additive import AdditiveModel
from flightlens.models.anomalies import delay_anomalies
from flightlens.plans import training
from flightlens.queries import estimates, streams
from flightlens.schemas import DELAY_CAUSES
from tests.builders import MONDAY, SUNDAY, airports, at, flight, flights, make_df
from tests.compare import rows, run_sql

UNSEEN_FEATURE_VALUES = {
    "carrier": None,
    "flight_num": "new",
    "origin": "",
    "dest": None,
    "dep_time": "TBD",
    "dep_timestamp": None,
}


def area_under_roc(scored_pdf):
    labelled_pdf = scored_pdf.dropna(subset="is_late")
    is_late = labelled_pdf.is_late.astype(bool)
    return (
        labelled_pdf.late_probability.rank()[is_late].mean() - (is_late.sum() + 1) / 2
    ) / (~is_late).sum()


def test_late_arrival_classifier_uses_only_schedule_features(spark, tmp_path):
    train_rows = [flight(carrier="BAD", arr_delay=30), flight(carrier="GOOD")] * 200
    test_rows = [
        flight(carrier=code, dep_delay=delay, arr_delay=delay)
        for code in ("BAD", "GOOD")
        for delay in (0, 90)
    ]
    test_rows = [
        row | {"flight_date": MONDAY}
        for row in [*test_rows, flight(**UNSEEN_FEATURE_VALUES), flight(cancelled=1)]
    ]

    scored_df = training.train_flight_model(
        flights(spark, *train_rows, *test_rows), "late_arrivals", MONDAY, str(tmp_path)
    )

    p_unseen, p_bad_1, p_bad_2, p_good_1, p_good_2 = [
        p for _, p in rows(scored_df, "carrier", "late_probability")
    ]
    assert p_bad_1 == p_bad_2 > 0.8 and p_good_1 == p_good_2 < 0.2
    assert p_unseen == pytest.approx(0.5)
    assert json.loads((tmp_path / "quality.json").read_text())["flights"] == 5


def test_model_scores_with_empty_training_set(spark, tmp_path):
    scored_df = training.train_flight_model(
        flights(spark, flight(dep_delay=7)), "arrival_delays", SUNDAY, str(tmp_path)
    )
    assert rows(scored_df, "predicted_arr_delay") == [(7.0,)]


def test_auc_gives_ties_half_credit(spark):
    data = [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)]
    scored_df = make_df(
        spark, {"p": "double", "y": "int"}, [{"p": p, "y": y} for p, y in data]
    )
    metrics_df = late_arrivals.evaluate(
        scored_df.selectExpr("p AS late_probability", "y = 1 AS is_late")
    )
    assert rows(metrics_df) == [(4, 0.875, pytest.approx(0.425), 0.5)]


def test_regression_learns_in_flight_delay_change_per_route(spark, tmp_path):
    train_rows = [
        flight("A-B", dep_delay=20, arr_delay=10),
        flight("C-D", arr_delay=120),
    ] * 1000
    test_rows = [
        flight(route, flight_date=MONDAY, dep_delay=100, arr_delay=-5)
        for route in ("A-B", "C-D", "E-F")
    ]

    scored_df = training.train_flight_model(
        flights(spark, *train_rows, *test_rows), "arrival_delays", MONDAY, str(tmp_path)
    )

    assert dict(rows(scored_df, "origin", "predicted_arr_delay")) == pytest.approx(
        {"A": 90, "C": 220, "E": 155}, abs=0.5
    )


def test_extreme_delays_yield_finite_prediction(spark, tmp_path):
    flights_df = flights(
        spark,
        flight(dep_delay=-(2**31), arr_delay=2**31 - 1),
        flight(flight_date=MONDAY),
    )
    scored_df = training.train_flight_model(
        flights_df, "arrival_delays", MONDAY, str(tmp_path)
    )
    assert np.isfinite(scored_df.first().predicted_arr_delay)


def test_cause_shares_are_learned_from_observed_causes_only(spark, tmp_path):
    train_rows = [
        flight("FOG-X", (0, 40, 0, 0, 0), arr_delay=40),
        flight("SUN-X", (20, 0, 0, 0, 20), arr_delay=40),
    ] * 200
    unobserved_causes = [(0, 0, 0, 99, 0), (0, 0, 0, 50, -10), (None, 0, 0, 40, 0)]
    test_rows = [flight("FOG-X", causes, arr_delay=40) for causes in unobserved_causes]
    excluded_rows = [flight(arr_delay=15), flight(arr_delay=40, flight_date=None)]
    flights_df = flights(spark, *train_rows, *test_rows, *excluded_rows)

    scored_df = training.train_flight_model(
        flights_df, "cause_shares", MONDAY, str(tmp_path)
    )

    shares = scored_df.toPandas().filter(like="_share")
    assert len(shares) == 3 and len(shares.drop_duplicates()) == 1
    assert shares.weather_share[0] > 0.7 and shares.security_share[0] < 0.01


def test_rare_cause_concentrated_in_one_large_group_is_not_overestimated(
    spark, tmp_path
):
    typical_row = flight(causes=(40, 0, 0, 0, 0), arr_delay=40)
    security_delay_row = flight(
        causes=(20, 0, 0, 20, 0), arr_delay=40, dep_timestamp=at("05:00")
    )
    train_rows = [
        typical_row | {"flight_num": str(number)} for number in range(30_000)
    ] + [security_delay_row] * 600
    test_row = security_delay_row | {"flight_date": MONDAY}

    scored_df = training.train_flight_model(
        flights(spark, *train_rows, test_row), "cause_shares", MONDAY, str(tmp_path)
    )

    assert scored_df.first().security_share == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize("copies", [1, 1000])
def test_baseline_is_flight_weighted_mean_at_any_scale(spark, tmp_path, copies):
    flight_rows = [flight(flight_num=str(number)) for number in range(1000)] + [
        flight(arr_delay=30)
    ] * 1000
    flights_df = flights(spark, *flight_rows).selectExpr(
        "*", f"explode(sequence(1, {copies}))"
    )

    late_arrivals.train(late_arrivals.split(flights_df, MONDAY)[0], str(tmp_path))

    assert AdditiveModel.load(spark, str(tmp_path)).baselines == {
        "late_probability": pytest.approx(0, abs=1e-9)
    }


def test_classifier_auc_and_calibration_on_holdout_set(spark, data_dir):
    scored_pdf = estimates.late_arrival_classifier(spark, data_dir).toPandas()
    assert scored_pdf.late_probability.between(0, 1).all()
    assert area_under_roc(scored_pdf) > 0.64
    assert scored_pdf.late_probability.mean() == pytest.approx(
        scored_pdf.is_late.mean(), abs=0.02
    )


def test_live_events_are_scored_exactly_once(spark, data_dir):
    scored_pdf = streams.stream_delay_scoring(spark, data_dir).toPandas()
    expected = run_sql(
        "SELECT DISTINCT event_id FROM live_flights ORDER BY event_id", data_dir
    )
    assert sorted(scored_pdf.event_id) == expected["event_id"].to_pylist()
    assert scored_pdf.late_probability.between(0, 1).all()
    assert area_under_roc(scored_pdf) > 0.62


def test_regression_outperforms_departure_delay_baseline(spark, data_dir):
    scored_pdf = estimates.arrival_delay_regression(spark, data_dir).toPandas()
    mae = (
        scored_pdf[["predicted_arr_delay", "dep_delay"]]
        .sub(scored_pdf.arr_delay, axis=0)
        .abs()
        .mean(skipna=False)
    )
    assert mae.predicted_arr_delay < 0.9 * mae.dep_delay


def test_learned_shares_outperform_fixed_shares(spark, data_dir):
    scored_pdf = estimates.learned_cause_split(spark, data_dir).toPandas()
    shares = scored_pdf.filter(like="_share").to_numpy()
    assert (shares >= 0).all() and np.allclose(shares.sum(axis=1), 1)

    true_shares = (
        scored_pdf[list(DELAY_CAUSES)]
        .div(scored_pdf.arr_delay, axis=0)
        .to_numpy()[scored_pdf.observed]
    )
    fixed_shares = np.array(list(FIXED_SHARES.values())) / 100
    assert ((shares[scored_pdf.observed] - true_shares) ** 2).sum() < 0.95 * (
        (fixed_shares - true_shares) ** 2
    ).sum()


def test_airports_with_same_hourly_profile_share_cluster(spark, tmp_path):
    hours = {
        "DAWN": [6] * 50,
        "ALSO": [6] * 80,
        "BOTH": [20, 6] * 30,
        "TINY": [12] * 49,
        "UNLISTED": [12] * 60,
    }
    flight_rows = [
        flight(f"{code}-X", dep_timestamp=at("00:30", hours=hour))
        for code in hours
        for hour in hours[code]
    ]
    airports_df = airports(spark, "DAWN", "ALSO", "BOTH", "TINY")

    also_row, both_row, dawn_row = rows(
        training.cluster_airports(
            flights(spark, *flight_rows), airports_df, str(tmp_path)
        )
    )

    assert (also_row[1:3], both_row[1:3], dawn_row[1:3]) == ((80, 6), (60, 6), (50, 6))
    assert also_row[3] == dawn_row[3] != both_row[3]
    assert rows(spark.read.parquet(f"{tmp_path}/centres"), "airports") == [(1,), (2,)]


def test_single_profile_yields_single_cluster(spark, tmp_path):
    clusters_df = training.cluster_airports(
        flights(spark, *[flight()] * 50), airports(spark, "JFK"), str(tmp_path)
    )
    assert rows(clusters_df) == [("JFK", 50, 8, 0, 0.0)]


def test_airports_are_assigned_to_nearest_centroid(spark, data_dir):
    clusters = (
        estimates.airport_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("airport")
    )
    counts = run_sql(
        "SELECT origin, hour(dep_timestamp) AS hour, count(*) AS n FROM flight_history"
        " WHERE cancelled IS DISTINCT FROM 1 AND dep_timestamp IS NOT NULL GROUP BY ALL",
        data_dir,
    ).to_pandas()
    profiles = (
        counts.pivot_table("n", "origin", "hour", fill_value=0)
        .loc[clusters.index]
        .div(clusters.departures, axis=0)
    )

    centroids = profiles.groupby(clusters.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(distances.min(axis=1), clusters.distance)
    assert (clusters.distance**2).sum() < 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_forecast_learns_weekly_seasonality_without_leakage(spark, tmp_path):
    cutoff = SUNDAY + timedelta(weeks=4)
    train_rows = [
        flight(flight_date=SUNDAY + timedelta(weeks=week)) for week in range(4)
    ] * 3
    test_rows = [flight(flight_date=cutoff)] * 50 + [
        flight("LHR-JFK", flight_date=cutoff)
    ]
    flights_df = flights(
        spark, *train_rows, *test_rows, flight(cancelled=1), flight("XXX-JFK")
    )

    forecast_df = training.forecast_traffic(
        flights_df, airports(spark, "JFK", "LHR"), cutoff, str(tmp_path), days=8
    )

    assert [row[2:] for row in rows(forecast_df)] == [
        (50, 3, 3.0),
        *[(0, 0, 0.0)] * 6,
        (0, 3, 3.0),
    ]
    assert json.loads((tmp_path / "quality.json").read_text())["baseline_error"] == 50


def test_forecast_adapts_to_sixfold_level_shift(spark, tmp_path):
    rng = random.Random(0)
    shift_date = SUNDAY + timedelta(weeks=8)
    cutoff = SUNDAY + timedelta(weeks=13)
    days = [SUNDAY + timedelta(offset) for offset in range(15 * 7)]
    flight_rows = [
        flight(flight_date=day)
        for day in days
        for _ in range((120 if day >= shift_date else 20) + rng.randint(-5, 5))
    ]

    training.forecast_traffic(
        flights(spark, *flight_rows), airports(spark, "JFK"), cutoff, str(tmp_path)
    )

    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["model_error"] <= 1.1 * metrics["baseline_error"]


def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(spark, data_dir):
    forecast_pdf = estimates.airport_traffic_forecast(spark, data_dir).toPandas()
    errors = (
        forecast_pdf.filter(like="_departures")
        .sub(forecast_pdf.actual_departures, axis=0)
        .abs()
        .sum(skipna=False)
    )
    assert (forecast_pdf.groupby("airport").size() == 14).all() and (
        forecast_pdf.predicted_departures >= 0
    ).all()
    assert errors.predicted_departures <= 1.05 * errors.baseline_departures


def test_anomaly_detection_flags_storm_day_but_not_recurring_delays(spark):
    rng = random.Random(1)
    storm_date = date(2024, 2, 6)
    flight_rows = [
        flight(origin=None, carrier=None),
        flight("NEW-X", carrier=None, dep_delay=90, dep_timestamp=None),
    ]
    for day in (SUNDAY + timedelta(offset) for offset in range(70)):
        for hour in (7, 19):
            delay_probability = (
                0.8 if day == storm_date or (hour == 19 and day.weekday() == 4) else 0.1
            )
            dep_timestamp = at("00:00", day, hours=hour)
            delays = [30 * (rng.random() < delay_probability) for _ in range(20)]
            flight_rows += [
                flight(flight_date=day, dep_timestamp=dep_timestamp, dep_delay=delay)
                for delay in delays
            ]

    scored_df = delay_anomalies(flights(spark, *flight_rows))

    assert scored_df.count() == 2 * 70 + 1
    anomalies = rows(
        scored_df.where("is_anomaly"), "entity_type", "entity", "flight_date"
    )
    assert anomalies == [("airport", "JFK", storm_date), ("carrier", "AA", storm_date)]


def test_anomaly_rate_is_low_on_sample_data(spark, data_dir):
    scored_pdf = estimates.delay_anomaly_detection(spark, data_dir).toPandas()
    assert np.isfinite(scored_pdf.score).all()
    assert scored_pdf.expected_delayed.sum() == pytest.approx(
        scored_pdf.delayed_flights.sum(), rel=0.03
    )
    assert 0 < scored_pdf.is_anomaly.mean() < 0.01
