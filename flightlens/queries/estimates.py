"""Sketch, sampling and model queries over flight history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.causes import cause_column_name
from flightlens.functions.nulls import all_not_null
from flightlens.models.anomalies import delay_anomalies
from flightlens.operators import sketches
from flightlens.operators.sampling import stratified_sample
from flightlens.plans import training
from flightlens.queries.inputs import history, read_history_and_tables
from flightlens.schemas import DELAY_CAUSES, FLIGHT_KEY
from flightlens.storage.scratch import create_scratch_folder

# The flight models and the traffic forecast are trained on dates before these cutoffs and evaluated on the rest.
HOLDOUT_START_DATE = date(2024, 3, 1)
FORECAST_START_DATE = date(2024, 3, 18)


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 arrival delay per route."""
    flights = history(spark, data_dir).filter(all_not_null("origin", "dest"))
    return sketches.delay_percentiles(flights, ["origin", "dest"], (50, 90, 99)).drop(
        "max_delay"
    )


def approx_distinct_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airport's distinct service count per month and overall, from stored monthly sketches."""
    sketches_df = training.store_service_sketches(
        history(spark, data_dir), create_scratch_folder(spark, "services")
    )
    return sketches.distinct_services(sketches_df)


def approx_heavy_delay_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that each account for at least 0.2% of all late arrivals."""
    return sketches.heavy_delay_routes(history(spark, data_dir))


def stratified_flight_sample(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Return a weighted 1% sample stratified by carrier, with a minimum of 100 flights per carrier."""
    return stratified_sample(history(spark, data_dir), "carrier", seed)


def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout flight's probability of arriving late, using only schedule features."""
    return _train_and_score_holdout(spark, data_dir, "late_arrivals").select(
        *FLIGHT_KEY, "dep_time", "is_late", "late_probability"
    )


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout flight's arrival delay, using features known at gate departure."""
    predictions_df = _train_and_score_holdout(spark, data_dir, "arrival_delays")
    return predictions_df.select(
        *FLIGHT_KEY, "dep_delay", "arr_delay", "predicted_arr_delay"
    )


def learned_cause_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each delay cause's share for the late arrivals outside the training set."""
    share_cols = [cause_column_name(cause, "share") for cause in DELAY_CAUSES]
    return _train_and_score_holdout(spark, data_dir, "cause_shares").select(
        *FLIGHT_KEY, "arr_delay", *DELAY_CAUSES, "observed", *share_cols
    )


def airport_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign airports to four clusters by daily departure profile."""
    return training.cluster_airports(
        *read_history_and_tables(spark, data_dir, "airports"),
        create_scratch_folder(spark, "clusters")
    )


def airport_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 14-day departure forecast per airport, alongside the actual counts."""
    flights, airports = read_history_and_tables(spark, data_dir, "airports")
    return training.forecast_traffic(
        flights, airports, FORECAST_START_DATE, create_scratch_folder(spark, "forecast")
    )


def delay_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airport's and carrier's daily delays against its baseline and flag anomalies."""
    return delay_anomalies(history(spark, data_dir))


def _train_and_score_holdout(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    return training.train_flight_model(
        history(spark, data_dir),
        model_name,
        HOLDOUT_START_DATE,
        create_scratch_folder(spark, "model"),
    )
