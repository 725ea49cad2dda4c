"""Ingestion queries for the flight logs, JSON feed and dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flightlens.operators import feed_pages, feed_records
from flightlens.plans.dimensions import load_dimensions
from flightlens.plans.feed import (
    deliver_feed_arrays,
    ingest_feed_pages,
    load_feed_arrays,
    scan_feed_records,
)
from flightlens.plans.logs import process_flight_logs, quarantine_log_lines
from flightlens.queries.inputs import create_empty_warehouse, read_raw_table
from flightlens.sources.archive import table_path
from flightlens.sources.feed import read_feed_files
from flightlens.sources.replay import (
    replay_archived_feed_files,
    replay_dimension_files,
    replay_log_files,
)
from flightlens.storage.scratch import create_scratch_folder


def flight_log_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job on the flight log CSV files and return the processed flights."""
    return process_flight_logs(
        spark,
        replay_log_files(spark, data_dir),
        create_scratch_folder(spark, "processed"),
    )


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log lines and return the quarantined ones with their first failure reason."""
    return quarantine_log_lines(
        read_raw_table(spark, data_dir, "flight_log"),
        f"{create_scratch_folder(spark, 'log')}/lines",
    )


def json_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all feed records into flat, typed columns, flagging and quarantining malformed records."""
    records = read_feed_files(
        spark, replay_archived_feed_files(spark, data_dir), "archived"
    ).drop("fetched_at")
    return scan_feed_records(records, f"{create_scratch_folder(spark, 'feed')}/records")


def flatten_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid feed record into a fact row."""
    return feed_records.flatten_feed(
        read_raw_table(spark, data_dir, "feed_records"), "record_id"
    )


def feed_array_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON array file per fetch, load the files, and return each flight with its array position."""
    array_files = deliver_feed_arrays(
        read_raw_table(spark, data_dir, "feed_records"),
        create_scratch_folder(spark, "delivery"),
    )
    return load_feed_arrays(spark, array_files, create_empty_warehouse(spark).path)


def feed_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed fetch's acceptance status, stop page, stop reason, and page and record counts."""
    return feed_pages.audit_fetches(
        feed_pages.validate_pages(read_raw_table(spark, data_dir, "feed_pages"))
    )


def feed_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the records of accepted fetches and return their lineage columns and flight identifiers."""
    ingested_df = ingest_feed_pages(
        spark,
        table_path(data_dir, "feed_pages"),
        create_scratch_folder(spark, "landing"),
    )
    return feed_records.with_raw_fields(ingested_df, leg_keys=("iata",)).select(
        "fetch_id",
        "page_no",
        "position",
        "flight_date",
        "flight_status",
        *feed_records.IDENTIFIERS.values(),
    )


def dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airline and airport dimensions from CSV and return the union of the stored tables."""
    paths = replay_dimension_files(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    load_dimensions(spark, paths["airlines"], paths["airports"], warehouse.path)

    def read_dimension(dimension: str) -> DataFrame:
        df = warehouse.table(dimension)
        return df.toDF("code", "name", *df.columns[2:]).select(
            lit(dimension).alias("dimension"), "*"
        )

    return read_dimension("airports").unionByName(
        read_dimension("airlines"), allowMissingColumns=True
    )
