"""Queries that run the streaming jobs by replaying archived events and feed records in micro-batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightlens.models import late_arrivals
from flightlens.operators.marts import CARRIER_DAYS, CONGESTION, MARTS, ROUTES, Mart
from flightlens.plans.build import FACT_TABLE, read_mart
from flightlens.plans.dashboard import live_summary, read_dashboard
from flightlens.queries.inputs import (
    create_empty_warehouse,
    history,
    create_warehouse_from_archive,
)
from flightlens.sources.replay import replay_stream
from flightlens.storage.scratch import create_scratch_folder
from flightlens.storage.warehouse import Snapshot
from flightlens.streaming import monitors
from flightlens.streaming.events import (
    EVENTS_TABLE,
    EventBatchHandler,
    start_event_stream,
)
from flightlens.streaming.feed_status import read_status, start_status_stream
from flightlens.streaming.landings import read_matches, start_landing_match
from flightlens.streaming.live_marts import start_live_refresh
from flightlens.streaming.scoring import SCORES_TABLE, make_late_arrival_scorer

# First date of the live events; the scoring model is trained only on earlier flights.
LIVE_START_DATE = date(2024, 3, 30)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live events into an empty fact table and return its rows."""
    warehouse = create_empty_warehouse(spark)
    start_live_refresh(
        _replay_live_events(spark, data_dir), warehouse, marts=(), interval_seconds=None
    ).awaitTermination()
    return warehouse.table(FACT_TABLE)


def stream_fct_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrier-day mart after appending the live event stream to flight history."""
    return read_mart(_run_live_refresh(spark, data_dir, CARRIER_DAYS), CARRIER_DAYS)


def stream_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route mart after appending the live event stream to flight history."""
    return read_mart(_run_live_refresh(spark, data_dir, ROUTES), ROUTES)


def stream_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the congestion mart after appending the live event stream to flight history."""
    return read_mart(_run_live_refresh(spark, data_dir, CONGESTION), CONGESTION)


def live_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table and all marts from the live events and return the final summary metrics."""
    return live_summary(_run_live_refresh(spark, data_dir, *MARTS))


def live_dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the dashboard after each micro-batch and return all fields of its final documents."""
    dashboard_path = create_scratch_folder(spark, "dashboard")
    _run_live_refresh(spark, data_dir, *MARTS, dashboard_path=dashboard_path)
    return read_dashboard(spark, dashboard_path)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live events, deduplicated to remove redeliveries."""
    return _run_stream_consumers(spark, data_dir).table(EVENTS_TABLE)


def stream_airport_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures, delays and alerts per airport over one-hour windows sliding every 15 minutes."""
    return monitors.read_delay_windows(
        _run_stream_consumers(spark, data_dir, monitors.update_delay_windows)
    )


def stream_delay_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each airport's delayed departures into bursts."""
    return _run_stream_consumers(spark, data_dir, monitors.update_delay_bursts).table(
        monitors.DELAY_BURSTS_TABLE
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly stream health metrics: volume, redeliveries, missing identifiers and lag."""
    return _run_stream_consumers(spark, data_dir, monitors.update_stream_health).table(
        monitors.STREAM_HEALTH_TABLE
    )


def stream_delay_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each live event's late-arrival probability with a model trained on flights that predate the stream."""
    model_path = create_scratch_folder(spark, "model")
    train_df, _ = late_arrivals.split(history(spark, data_dir), LIVE_START_DATE)
    late_arrivals.train(train_df, model_path)
    return (
        _run_stream_consumers(
            spark, data_dir, make_late_arrival_scorer(spark, model_path)
        )
        .table(SCORES_TABLE)
        .drop("flight_date")
    )


def stream_feed_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed feed records and return the latest status of each flight."""
    warehouse = create_empty_warehouse(spark)
    records = replay_stream(spark, data_dir, "feed_records")
    start_status_stream(records, warehouse, interval_seconds=None).awaitTermination()
    return read_status(warehouse.snapshot())


def stream_feed_live_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live departure to the feed record that confirms its landing, if any."""
    warehouse = create_empty_warehouse(spark)
    records = replay_stream(spark, data_dir, "feed_records")
    start_landing_match(
        _replay_live_events(spark, data_dir), records, warehouse, interval_seconds=None
    ).awaitTermination()
    return read_matches(warehouse.snapshot())


def _replay_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_stream(spark, data_dir, "live_flights")


def _run_live_refresh(
    spark: SparkSession, data_dir: str, *marts: Mart, dashboard_path: str | None = None
) -> Snapshot:
    lookup_tables = [name for mart in marts for name in mart.lookups]
    warehouse = create_warehouse_from_archive(
        spark, data_dir, "flight_history", *lookup_tables
    )
    start_live_refresh(
        _replay_live_events(spark, data_dir),
        warehouse,
        marts,
        interval_seconds=None,
        dashboard_path=dashboard_path,
    ).awaitTermination()
    return warehouse.snapshot()


def _run_stream_consumers(
    spark: SparkSession, data_dir: str, *handlers: EventBatchHandler
) -> Snapshot:
    warehouse = create_empty_warehouse(spark)
    start_event_stream(
        _replay_live_events(spark, data_dir), warehouse, handlers, interval_seconds=None
    ).awaitTermination()
    return warehouse.snapshot()
