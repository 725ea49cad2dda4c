"""Status feed jobs: ingest pages, parse records into typed columns, and load the fact table."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from flightlens.operators.feed_pages import (
    extract_accepted_records,
    audit_fetches,
    validate_pages,
)
from flightlens.operators.feed_records import flatten_feed, with_raw_fields
from flightlens.operators.repairs import repair_flights
from flightlens.plans.build import FACT_DATE_COLUMN, FACT_TABLE
from flightlens.schemas import FLIGHTS
from flightlens.session import run_concurrently
from flightlens.sources.archive import read_with_schema, read_for_parsing
from flightlens.sources.feed import parse_records, read_feed_files, write_array_files
from flightlens.storage import files
from flightlens.storage.parquet import write_parquet
from flightlens.storage.scratch import materialize, scratch_scope
from flightlens.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Subdirectories of the landing path.
LANDED = "records"
REJECTED = "rejected_fetches"

# Subdirectories of the delivery path.
ARRAYS = "arrays"
UNDELIVERABLE = "undeliverable"

# Warehouse tables.
DELIVERED_FLIGHTS = "delivered_flights"
UNREADABLE_RECORDS = "unreadable_feed_records"


def ingest_feed_pages(
    spark: SparkSession, pages_path: str, landing_path: str
) -> DataFrame:
    """Write the records of accepted fetches and an audit of rejected fetches, and return the landed records.

    Both are written as JSON Lines under ``landing_path``, overwriting any previous run. Landed records
    preserve all keys, including unknown ones, and the distinction between missing and null keys.
    """
    pages = read_for_parsing(spark, pages_path, "feed_pages")
    for name in (LANDED, REJECTED):
        files.require_outside(spark, pages_path, replaced=f"{landing_path}/{name}")
    validated = validate_pages(pages)
    outputs = {
        LANDED: extract_accepted_records(pages, validated),
        REJECTED: audit_fetches(validated).filter("NOT accepted"),
    }
    run_concurrently(
        spark,
        lambda name: outputs[name].write.json(f"{landing_path}/{name}", "overwrite"),
        outputs,
    )
    return read_feed_files(spark, f"{landing_path}/{LANDED}", layout="landed")


def scan_feed_records(records: DataFrame, output_path: str) -> DataFrame:
    """Write feed records to a new directory as flat, typed Parquet rows and return them.

    Malformed records are quarantined in the ``is_valid=false`` partition under ``output_path``, with their
    raw text in ``unreadable_text``. Columns other than ``record_json`` pass through.
    """
    unreadable_text = when(~col("is_valid"), col("record_json"))
    parsed = (
        with_raw_fields(records)
        .withColumn("unreadable_text", unreadable_text)
        .drop("record_json")
    )
    return write_parquet(parsed, output_path, partition_by="is_valid").drop(
        "unreadable_text"
    )


def load_feed(
    spark: SparkSession,
    feed_path: str,
    warehouse_path: str,
    layout: str,
    history_path: str | None = None,
) -> int:
    """Replace the fact table with the repaired union of the flattened feed and history, and return its row count.

    ``layout`` is the file layout, as in ``read_feed_files``. Records that are not JSON objects
    are quarantined in ``unreadable_feed_records``. Rows are not deduplicated.
    """
    records = read_feed_files(spark, feed_path, layout)
    history = (
        read_with_schema(spark, history_path, "flight_history")
        if history_path
        else None
    )
    with Warehouse(spark, warehouse_path).update() as txn, scratch_scope():

        def write_and_count(
            name: str, df: DataFrame, date_column: str | None = None
        ) -> int:
            observation = Observation()
            txn.replace(name, df, date_column, observation)
            return observation.get["rows"]

        flights, invalid_records = _flatten_and_materialize(records)
        if history is not None:
            flights = flights.unionByName(history)
        tables = [
            (FACT_TABLE, repair_flights(flights), FACT_DATE_COLUMN),
            (UNREADABLE_RECORDS, _filter_by_parse_status(invalid_records, False)),
        ]
        flight_count, quarantined_count = run_concurrently(
            spark, lambda table: write_and_count(*table), tables
        )
    logger.info(
        "The fact table now holds %d flights; %d unreadable records were kept aside",
        flight_count,
        quarantined_count,
    )
    return flight_count


def deliver_feed_arrays(records: DataFrame, delivery_path: str) -> str:
    """Export archived records as one JSON array file per fetch, and return the output directory.

    Records that are not JSON objects would corrupt their file, so they go to a sibling Parquet directory.
    """
    _filter_by_parse_status(records, False).write.parquet(
        f"{delivery_path}/{UNDELIVERABLE}"
    )
    write_array_files(
        _filter_by_parse_status(records, True), f"{delivery_path}/{ARRAYS}"
    )
    return f"{delivery_path}/{ARRAYS}"


def load_feed_arrays(
    spark: SparkSession, arrays_path: str, warehouse_path: str
) -> DataFrame:
    """Overwrite ``delivered_flights`` from JSON array files, keeping fetch time and position, and return the table.

    No repairs are applied. If any file is not a complete JSON array, the job fails and the table is left unchanged.
    """
    flights = flatten_feed(
        read_feed_files(spark, arrays_path, "array"), "fetched_at", "position"
    )
    with Warehouse(spark, warehouse_path).update() as txn:
        return txn.replace(DELIVERED_FLIGHTS, flights)


def _flatten_and_materialize(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten the feed into scratch storage in a single pass, and return the flights and the invalid records."""
    is_valid = col("is_valid")
    invalid_record_columns = [
        when(~is_valid, col(name)).alias(name) for name in records.columns
    ]
    flattened = materialize(
        flatten_feed(records, is_valid, *invalid_record_columns, with_unreadable=True)
    )
    return flattened.filter(is_valid).select(*FLIGHTS), flattened.filter(
        ~is_valid
    ).select(*records.columns)


def _filter_by_parse_status(records: DataFrame, parseable: bool) -> DataFrame:
    return (
        parse_records(records, leg_keys=("iata",))
        .filter(isnotnull("record") == parseable)
        .drop("record")
    )
