"""Readers for the archive, a directory that stores each input as a Parquet table named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from flightlens import schemas
from flightlens.storage import files
from flightlens.storage.parquet import read_parquet

ARCHIVE_TABLES = {
    "flight_history": schemas.FLIGHTS,
    "flight_log": schemas.LOG_LINES,
    "feed_records": schemas.FEED_RECORDS,
    "feed_pages": schemas.FEED_PAGES,
    "live_flights": schemas.LIVE_EVENTS,
    "airlines": schemas.AIRLINES,
    "airports": schemas.AIRPORTS,
    "region_airports": schemas.REGION_AIRPORTS,
}

_BYTES_PER_TASK = 32 * 2**20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an archive table."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files at any path with the declared schema of an archive table."""
    files.require_exists(spark, path, f"{table_name} table")
    return read_parquet(spark, ARCHIVE_TABLES[table_name], path)


def read_for_parsing(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a table of log lines, feed records or pages with enough partitions to parse on every core.

    Raw text compresses more than tenfold, so a few files can put minutes of work on just a few tasks.
    Only small tables with fewer files than cores are repartitioned; large tables are not shuffled.
    """
    df = read_with_schema(spark, path, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < parallelism
        and files.get_path_size(spark, path) < parallelism * _BYTES_PER_TASK
    ):
        return df.repartition(parallelism)
    return df


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the archive."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)
