"""Queries that build the staging view and the three marts directly from flight history."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators.marts import CARRIER_DAYS, CONGESTION, ROUTES
from flightlens.operators.staging import stage_flights
from flightlens.queries.inputs import history, read_history_and_tables


def stg_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights with staging column names and boolean flags."""
    return stage_flights(history(spark, data_dir))


def fct_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight counts, average delays and delay minutes per cause by date and carrier."""
    return CARRIER_DAYS.build(*read_history_and_tables(spark, data_dir, "airlines"))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight counts, average delays, on-time and cancellation rates, and airport details per route."""
    return ROUTES.build(*read_history_and_tables(spark, data_dir, "airports"))


def congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight counts and departure delays by hour and day of week."""
    return CONGESTION.build(history(spark, data_dir))
