"""CSV flight log jobs: clean logs, quarantine invalid lines, and load an external system."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from flightlens.functions.numbers import zero_if_null
from flightlens.functions.punctuality import is_cancelled
from flightlens.operators.log_cleaning import clean_flight_log, line_validation_error
from flightlens.schemas import FLIGHTS, LOG_LINES
from flightlens.sources.flight_log import read_log_files, split_log_lines
from flightlens.storage import files
from flightlens.storage.external import ExternalTable
from flightlens.storage.parquet import write_parquet
from flightlens.storage.scratch import materialize

logger = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when a loaded table's row counts do not match the staged data."""


def process_flight_logs(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    roll_overnight: bool = False,
    by_day: bool = False,
) -> DataFrame:
    """Clean the CSV logs at ``input_path``, overwrite ``output_path`` with the result as Parquet, and read it back.

    No shuffle is needed unless ``by_day`` is set, which partitions by flight date to enable partition pruning.
    """
    files.require_outside(spark, input_path, replaced=output_path)
    flights = clean_flight_log(read_log_files(spark, input_path), roll_overnight)
    if by_day:
        return write_parquet(
            flights.hint("rebalance", "flight_date"),
            output_path,
            "overwrite",
            "flight_date",
        )
    return write_parquet(flights, output_path, "overwrite")


def quarantine_log_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Validate archived log lines, write them to the new directory ``output_path``, and return the invalid ones.

    Invalid lines go to ``verdict=quarantined`` with their first validation error, the rest to ``verdict=accepted``.
    A single write produces both partitions, so every data line ends up in exactly one.
    """
    validated = split_log_lines(lines).select(
        *LOG_LINES, line_validation_error().alias("reason")
    )
    validated = validated.withColumn(
        "verdict", when(isnull("reason"), "accepted").otherwise("quarantined")
    )
    written = write_parquet(validated, output_path, partition_by="verdict")
    return written.filter(col("verdict") == "quarantined").select(
        "file_id", "line_no", "reason", "line"
    )


def load_external_table(
    flights: DataFrame, staging_path: str, target: ExternalTable
) -> DataFrame:
    """Stage flights as Parquet, overwrite the target table with them, and reconcile daily row counts.

    Raises :class:`ReconciliationError` if any day's counts differ. Retries do a full reload and create no duplicates.
    """
    staged = write_parquet(flights.select(*FLIGHTS), staging_path, "overwrite")
    target.replace(staged)

    loaded = target.read(flights.sparkSession).select(
        "flight_date", "cancelled", "arr_delay", "dep_timestamp"
    )
    combined = loaded.withColumn("loaded", lit(True)).unionByName(
        staged.select("flight_date", lit(False).alias("loaded")),
        allowMissingColumns=True,
    )
    daily_totals = materialize(
        combined.groupBy("flight_date").agg(
            count_if(~col("loaded")).alias("staged_rows"),
            count_if("loaded").alias("loaded_rows"),
            count_if(is_cancelled()).alias("cancelled_flights"),
            zero_if_null(F.sum("arr_delay")).alias("arr_delay_mins"),
            F.min("dep_timestamp").alias("first_departure"),
            F.max("dep_timestamp").alias("last_departure"),
        )
    )
    if mismatch := daily_totals.filter("staged_rows != loaded_rows").first():
        raise ReconciliationError(f"{target} differs from the staged rows: {mismatch}")
    logger.info("Loaded %s from %s", target, staging_path)
    return daily_totals
