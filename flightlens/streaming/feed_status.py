"""Maintain the latest status of each flight from the stream of feed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from flightlens.functions.nulls import all_not_null
from flightlens.operators.feed_records import IDENTIFIERS, with_flight_fields
from flightlens.schemas import FEED_RECORDS, FLIGHT_KEY
from flightlens.storage.warehouse import Snapshot, Transaction, Warehouse
from flightlens.streaming.batches import (
    DEFAULT_INTERVAL_SECONDS,
    append_batch,
    cached,
    start_stream,
)

STATUS_UPDATES_TABLE = "flight_status_updates"
SKIPPED_RECORDS_TABLE = "skipped_feed_records"

_LATEST_RECORD_COLUMNS = ("record_id", "flight_status", "dep_delay", "arr_delay")


def start_status_stream(
    records: DataFrame,
    warehouse: Warehouse,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Upsert each flight's latest record, never overwriting it with an older one. Query it with ``read_status``.

    Each batch appends one row per flight without reading the table. Rows are merged on read and during
    periodic compaction. Records that are malformed or have an incomplete flight key are written to
    ``skipped_feed_records``.
    """
    has_key = all_not_null(*FLIGHT_KEY) & ~array_contains(array(*IDENTIFIERS), "")
    parsed_records = with_flight_fields(records).withColumn(
        "record_json", when(~has_key, col("record_json"))
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        with cached(batch):
            append_batch(
                txn,
                SKIPPED_RECORDS_TABLE,
                batch.filter(~has_key).select(*FEED_RECORDS),
                "fetched_at",
            )
            status_updates = batch.filter(has_key).select(
                *FLIGHT_KEY,
                *_LATEST_RECORD_COLUMNS,
                col("fetched_at").alias("first_seen_at"),
                col("fetched_at").alias("last_seen_at"),
                lit(1).alias("sightings"),
            )
            append_batch(
                txn,
                STATUS_UPDATES_TABLE,
                _get_latest_status(status_updates),
                "flight_date",
                _get_latest_status,
            )

    return start_stream(
        parsed_records, warehouse, STATUS_UPDATES_TABLE, process_batch, interval_seconds
    )


def read_status(snapshot: Snapshot) -> DataFrame:
    """Return the latest record for each flight, with its first and last seen timestamps and record count."""
    return _get_latest_status(snapshot.table(STATUS_UPDATES_TABLE))


def _get_latest_status(sightings: DataFrame) -> DataFrame:
    flights = sightings.groupBy(*FLIGHT_KEY).agg(
        max_by(
            struct(*_LATEST_RECORD_COLUMNS), struct("last_seen_at", "record_id")
        ).alias("latest"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("sightings").alias("sightings"),
    )
    return flights.select(
        *FLIGHT_KEY, "latest.*", "first_seen_at", "last_seen_at", "sightings"
    )
