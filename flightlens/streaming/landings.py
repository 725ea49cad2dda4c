"""Match live departures to the feed records that confirm their landing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct, when
from pyspark.sql.streaming import StreamingQuery

from flightlens.functions.days import collect_distinct_dates
from flightlens.functions.nulls import all_not_null
from flightlens.operators.confirmations import LANDING_COLUMNS, confirm_departures
from flightlens.operators.feed_records import IDENTIFIERS, with_flight_fields
from flightlens.schemas import FLIGHT_KEY
from flightlens.storage.scratch import materialize
from flightlens.storage.sizes import broadcast_if_small
from flightlens.storage.warehouse import Snapshot, Transaction, Warehouse
from flightlens.streaming.batches import (
    DEFAULT_INTERVAL_SECONDS,
    append_batch,
    start_stream,
)

LANDINGS_TABLE = "reported_landings"
MATCHES_TABLE = "departure_match_updates"

_KEY_COLUMNS = list(FLIGHT_KEY)
_DEPARTURE_COLUMNS = ("event_id", "event_time", "live_arr_delay")


def start_landing_match(
    events: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
    interval_seconds: float | None = DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Store every departure, adding its landing confirmation once available. Query it with ``read_matches``.

    Either side may arrive first, with no limit on the delay. A stream-stream join would withhold
    unconfirmed departures until the watermark passed. Instead, each batch rematches only the
    flights it contains and writes only the matches that changed.
    """
    combined_stream = _departures(events).unionByName(
        _filter_landings(records), allowMissingColumns=True
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch = materialize(batch)
        days = collect_distinct_dates(batch, "flight_date")
        batch_keys = broadcast_if_small(batch.select(*_KEY_COLUMNS).distinct())

        def read_affected_rows(table: str) -> DataFrame:
            return txn.table_days(table, days).join(batch_keys, _KEY_COLUMNS, "semi")

        append_batch(
            txn,
            LANDINGS_TABLE,
            batch.filter(all_not_null("record_id")).select(
                *_KEY_COLUMNS, *LANDING_COLUMNS
            ),
            "flight_date",
        )
        columns = [*_KEY_COLUMNS, *_DEPARTURE_COLUMNS, *LANDING_COLUMNS]
        existing_matches = (
            materialize(read_affected_rows(MATCHES_TABLE)).select(columns)
            if txn.has(MATCHES_TABLE)
            else batch.select(columns).limit(0)
        )
        departures = (
            batch.filter(all_not_null("event_id"))
            .select(columns)
            .union(existing_matches)
            .drop(*LANDING_COLUMNS)
        )
        matches = confirm_departures(
            departures, materialize(read_affected_rows(LANDINGS_TABLE))
        ).select(columns)
        append_batch(
            txn,
            MATCHES_TABLE,
            matches.subtract(existing_matches),
            "flight_date",
            _deduplicate_matches,
        )

    return start_stream(
        combined_stream, warehouse, MATCHES_TABLE, process_batch, interval_seconds
    )


def read_matches(snapshot: Snapshot) -> DataFrame:
    """Return each departure with its landing confirmation. The last three columns are null until it is confirmed."""
    return _deduplicate_matches(snapshot.table(MATCHES_TABLE)).select(
        *_DEPARTURE_COLUMNS, "record_id", "confirmed_at", "feed_arr_delay"
    )


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Keep one row per departure. Only an earlier landing supersedes a match, so the earliest one is current."""
    earliest_landing = F.min(
        when(all_not_null("record_id"), struct(*LANDING_COLUMNS))
    ).alias("landing")
    return (
        matches.groupBy(*_KEY_COLUMNS, *_DEPARTURE_COLUMNS)
        .agg(earliest_landing)
        .select(*_KEY_COLUMNS, *_DEPARTURE_COLUMNS, "landing.*")
    )


def _departures(events: DataFrame) -> DataFrame:
    events_with_date = events.withColumn("flight_date", col("event_time").cast("date"))
    return events_with_date.withColumnRenamed("arr_delay", "live_arr_delay").select(
        *_KEY_COLUMNS, *_DEPARTURE_COLUMNS
    )


def _filter_landings(records: DataFrame) -> DataFrame:
    """Keep landings reported on the flight date or the next day. Other records cannot confirm a departure."""
    landed_records = with_flight_fields(records).filter(
        col("flight_status") == "landed"
    )
    landings = landed_records.withColumnsRenamed(
        {"fetched_at": "confirmed_at", "arr_delay": "feed_arr_delay"}
    )
    in_match_window = datediff(col("confirmed_at").cast("date"), "flight_date").isin(
        0, 1
    )
    return landings.filter(all_not_null(*IDENTIFIERS) & in_match_window).select(
        *_KEY_COLUMNS, *LANDING_COLUMNS
    )
