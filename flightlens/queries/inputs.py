"""Input readers and warehouse setup helpers shared by the queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators.log_cleaning import clean_flight_log
from flightlens.operators.marts import Mart
from flightlens.plans.build import FACT_DATE_COLUMN, FACT_TABLE, rebuild_marts
from flightlens.schemas import FLIGHTS
from flightlens.sources.archive import (
    ARCHIVE_TABLES,
    read_for_parsing,
    read_table,
    table_path,
)
from flightlens.sources.flight_log import split_log_lines
from flightlens.storage.scratch import create_scratch_folder
from flightlens.storage.warehouse import Warehouse


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived flight facts without cleaning them."""
    return read_table(spark, data_dir, "flight_history")


def read_history_and_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Return the flight history followed by the given archive tables."""
    return [read_table(spark, data_dir, name) for name in ("flight_history", *tables)]


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw archive table: log lines, feed records or feed pages."""
    return read_for_parsing(spark, table_path(data_dir, name), name)


def read_log_flights(
    spark: SparkSession, data_dir: str, *passthrough_columns: str
) -> DataFrame:
    """Parse the archived log lines into cleaned fact rows, with ``passthrough_columns`` first."""
    return clean_flight_log(
        split_log_lines(read_raw_table(spark, data_dir, "flight_log"))
    ).select(*passthrough_columns, *FLIGHTS)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch folder."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def create_warehouse_from_archive(
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    marts: Iterable[Mart] = (),
    copy_history: bool = False
) -> Warehouse:
    """Seed a scratch warehouse from archive tables, using flight history as the fact table, and build ``marts``.

    Tables are read in place. If ``copy_history`` is set, history is copied into the warehouse, partitioned by date.
    """
    warehouse = create_empty_warehouse(spark)
    with warehouse.update() as update:
        for name in tables:
            if name != "flight_history":
                update.adopt(name, table_path(data_dir, name), ARCHIVE_TABLES[name])
            elif copy_history:
                update.replace(FACT_TABLE, history(spark, data_dir), FACT_DATE_COLUMN)
            else:
                update.adopt(
                    FACT_TABLE, table_path(data_dir, name), FLIGHTS, FACT_DATE_COLUMN
                )
        if marts:
            rebuild_marts(update, marts)
    return warehouse
