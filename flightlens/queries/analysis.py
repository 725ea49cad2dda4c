"""Analytical queries over flight history."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import (
    carriers,
    connections,
    geography,
    propagation,
    sketches,
    traffic,
    trends,
)
from flightlens.queries.inputs import history, read_history_and_tables


def carrier_rolling_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's on-time rate and mean arrival delay over a trailing 7-day window."""
    return trends.carrier_rolling_punctuality(history(spark, data_dir))


def route_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's flight count and on-time rate month over month."""
    return trends.route_monthly_trend(history(spark, data_dir))


def airport_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days on which at least half of an airport's departures were late or cancelled."""
    return trends.airport_disruption_episodes(history(spark, data_dir))


def worst_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's top five routes by total late-arrival minutes."""
    return carriers.worst_routes_per_carrier(history(spark, data_dir))


def carrier_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's late arrivals with those of other carriers on the same routes."""
    return carriers.carrier_peer_benchmark(history(spark, data_dir))


def carrier_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p90, p95 and p99 arrival delay per carrier."""
    return sketches.delay_percentiles(
        history(spark, data_dir), ["carrier"], (50, 90, 95, 99)
    )


def geographic_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up departures and delays by airport, state and country, with a grand total."""
    return geography.geographic_delay_totals(
        *read_history_and_tables(spark, data_dir, "airports")
    )


def distance_band_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time rate and mean delay recovered in flight per distance band."""
    return geography.distance_band_punctuality(
        *read_history_and_tables(spark, data_dir, "airports")
    )


def route_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled and actual block (gate-to-gate) times per route."""
    return geography.route_block_times(history(spark, data_dir))


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute departure window per airport and day."""
    return traffic.airport_peak_hour(history(spark, data_dir))


def congestion_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's departure delays, bucketed by the departure count in a window around each flight."""
    return traffic.congestion_delay_curve(history(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace chains of propagated delay back to their first leg, per flight number and date."""
    return propagation.delay_propagation(history(spark, data_dir))


def hub_connection_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections, and those missed due to delays, per airport and carrier."""
    return connections.hub_connection_risk(history(spark, data_dir))
