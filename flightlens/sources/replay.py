"""Replay archived inputs in their original delivery format, for reruns and backfills.

Only the format changes: no rows are synthesized, added or modified.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from flightlens.schemas import DIMENSIONS, LOG_FIELDS
from flightlens.session import run_concurrently
from flightlens.sources.archive import (
    read_with_schema,
    read_for_parsing,
    read_table,
    table_path,
)
from flightlens.sources.csv_tables import write_csv_table
from flightlens.sources.flight_log import is_data_line
from flightlens.sources.streams import read_stream
from flightlens.storage.scratch import create_scratch_folder

# Use special characters that cannot occur within a line, so the CSV writer never quotes or escapes anything.
_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "sep": "\n",
    "quote": "\r",
    "comment": "\r",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MIN_ROWS_PER_FILE = 10_000


def replay_log_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived log lines as CSV files with headers, one per task, and return the output directory."""
    output_dir = create_scratch_folder(spark, "logs")
    lines_df = read_for_parsing(
        spark, table_path(data_dir, "flight_log"), "flight_log"
    ).filter(is_data_line())
    # The lines are already CSV, so write them verbatim as a single column whose name is the header row.
    lines_df.select(col("line").alias(",".join(LOG_FIELDS))).write.options(
        **_VERBATIM_CSV_OPTIONS
    ).csv(output_dir, "append")
    return output_dir


def replay_feed_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived feed records one per line, and return the output directory."""
    output_dir = create_scratch_folder(spark, "feed")
    # Tabs can safely replace line breaks: in JSON, both are whitespace between values and invalid inside strings.
    single_line_json = replace(
        replace("record_json", lit("\r"), lit("\t")), lit("\n"), lit("\t")
    )
    read_table(spark, data_dir, "feed_records").select(single_line_json).write.mode(
        "append"
    ).text(output_dir)
    return output_dir


def replay_archived_feed_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived feed records as JSON Lines, preserving IDs and raw text, and return the output directory."""
    output_dir = create_scratch_folder(spark, "feed")
    read_table(spark, data_dir, "feed_records").write.json(output_dir, "append")
    return output_dir


def replay_dimension_files(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Write the archived airlines and airports as CSV, and return their paths by table name."""
    output_dir = create_scratch_folder(spark, "dimensions")
    paths = {name: f"{output_dir}/{name}" for name in DIMENSIONS}
    run_concurrently(
        spark,
        lambda name: write_csv_table(read_table(spark, data_dir, name), paths[name]),
        paths,
    )
    return paths


def replay_stream(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Stream an archive table in approximately ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first rewritten with one file per core
    for each batch, or fewer if the files would be too small.
    """
    source_dir = table_path(data_dir, table_name)
    df = read_table(spark, data_dir, table_name)
    if len(df.inputFiles()) < num_batches:
        rows_per_batch = math.ceil(df.count() / num_batches)
        files_per_batch = max(
            1,
            min(
                spark.sparkContext.defaultParallelism,
                rows_per_batch // _MIN_ROWS_PER_FILE,
            ),
        )
        source_dir = create_scratch_folder(spark, table_name)
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(source_dir, mode="append")
        df = read_with_schema(spark, source_dir, table_name)
    return read_stream(
        spark, source_dir, table_name, max(1, round(len(df.inputFiles()) / num_batches))
    )
