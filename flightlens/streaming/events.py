"""Deduplicate and store live events, then pass new events to the handlers that update downstream tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from flightlens.session import run_concurrently
from flightlens.storage.warehouse import Transaction, Warehouse
from flightlens.streaming.batches import (
    DEFAULT_INTERVAL_SECONDS,
    append_batch,
    start_stream,
)

EVENTS_TABLE = "live_events"


@dataclass(frozen=True)
class EventBatch:
    """A micro-batch's raw rows (``delivered``) and its deduplicated, previously unseen events (``new``)."""

    delivered: DataFrame
    new: DataFrame


EventBatchHandler = Callable[[Transaction, EventBatch], None]


def start_event_stream(
    events: DataFrame,
    warehouse: Warehouse,
    handlers: Sequence[EventBatchHandler] = (),
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Append deduplicated events to ``live_events`` and run the handlers on every micro-batch.

    Duplicates are detected however late they arrive. The handlers share one deduplication pass, and their
    writes are committed in the same transaction as the events.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_events = _append_new_events(txn, batch)
        run_concurrently(
            txn.spark,
            lambda handler: handler(txn, EventBatch(batch, new_events)),
            handlers,
        )

    return start_stream(
        events, warehouse, EVENTS_TABLE, process_batch, interval_seconds
    )


def _append_new_events(txn: Transaction, batch: DataFrame) -> DataFrame:
    received_date = col("received_at").cast("date")
    days, min_id, max_id = batch.agg(
        collect_set(received_date), F.min("event_id"), F.max("event_id")
    ).first()
    events = batch.distinct()
    if txn.has(EVENTS_TABLE):
        # Duplicates keep the original received_at, so only the batch's date partitions and ID range need scanning.
        existing_events = txn.table_days(EVENTS_TABLE, days).filter(
            col("event_id").between(min_id, max_id)
        )
        # Semi-join on the batch's IDs first to avoid shuffling existing events when the batch is small.
        seen_events = existing_events.join(
            batch.select("event_id").distinct(), "event_id", "semi"
        )
        events = events.join(seen_events, "event_id", "anti")
    return append_batch(txn, EVENTS_TABLE, events, "received_at")
