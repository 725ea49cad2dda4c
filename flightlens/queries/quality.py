"""Data quality checks and audits for the archived data."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import audits, feed_records, quality
from flightlens.operators.corrections import (
    FEED_ORDER,
    LIVE_ORDER,
    LOG_ORDER,
    deduplicate_across_sources,
    reconcile_feed_with_log,
)
from flightlens.operators.live_events import events_to_flights
from flightlens.operators.marts import MARTS
from flightlens.operators.staging import STAGING_VIEW, stage_flights
from flightlens.plans.checks import check_warehouse
from flightlens.queries import inputs
from flightlens.schemas import DIMENSIONS
from flightlens.session import run_concurrently
from flightlens.sources.archive import read_table
from flightlens.storage.scratch import materialize


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from history, run the ten not-null checks on it, and store the report."""
    warehouse = inputs.create_warehouse_from_archive(
        spark, data_dir, "flight_history", *DIMENSIONS, marts=MARTS
    )
    return check_warehouse(spark, warehouse.path)


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged flights that fail a not-null check, with the columns needed to trace each row."""
    staged_df = stage_flights(inputs.history(spark, data_dir)).select(
        "flight_date",
        "carrier_code",
        "flight_number",
        "origin_airport",
        "dest_airport",
        "scheduled_dep_time",
        "dep_delay_mins",
        "arr_delay_mins",
    )
    return quality.not_null_failures(staged_df, quality.NOT_NULL_CHECKS[STAGING_VIEW])


def duplicate_flight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight keys in history and classify them as exact copies or conflicting records."""
    return audits.duplicate_flights(inputs.history(spark, data_dir))


def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carrier and airport codes missing from the dimension tables, with suggested corrections."""
    return audits.unknown_codes(
        *inputs.read_history_and_tables(spark, data_dir, "airlines", "airports")
    )


def cause_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's late arrivals by whether the delay causes are missing, sum to the delay, or differ from it."""
    return audits.cause_splits(inputs.history(spark, data_dir))


def feed_default_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed feed records and defaulted fields per fetch date."""
    return feed_records.feed_default_audit(
        inputs.read_raw_table(spark, data_dir, "feed_records")
    )


def feed_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest feed and log records for each flight in either source."""
    feed_df = feed_records.flatten_feed(
        inputs.read_raw_table(spark, data_dir, "feed_records"), *FEED_ORDER
    )
    return reconcile_feed_with_log(
        feed_df, inputs.read_log_flights(spark, data_dir, *LOG_ORDER)
    )


def unified_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flights across sources to avoid double counting, keeping the highest-priority record.

    Flight keys never use defaulted identifiers. Records with an incomplete key are appended with ``has_key`` false.
    """
    records = inputs.read_raw_table(spark, data_dir, "feed_records")
    feed_df = feed_records.flatten_feed(
        records, *FEED_ORDER, defaults=feed_records.NO_IDENTIFIER_DEFAULTS
    )
    feed_df, log_df = run_concurrently(
        spark,
        materialize,
        [feed_df, inputs.read_log_flights(spark, data_dir, *LOG_ORDER)],
    )
    live_df = events_to_flights(
        read_table(spark, data_dir, "live_flights"), *LIVE_ORDER
    )
    # Logs correct history, and both have actual delay causes. The feed ranks last as it may predate the flight's arrival.
    return deduplicate_across_sources(
        [
            ("log", log_df, LOG_ORDER),
            ("history", inputs.history(spark, data_dir), ()),
            ("live", live_df, LIVE_ORDER),
            ("feed", feed_df, FEED_ORDER),
        ]
    )
