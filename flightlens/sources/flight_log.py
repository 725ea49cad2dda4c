"""Read CSV flight logs from source files or archived lines. All fields are read as strings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dense_rank,
    from_csv,
    inline,
    monotonically_increasing_id,
)

from flightlens.schemas import LOG_FIELDS, to_ddl
from flightlens.sources.csv_tables import DOUBLED_QUOTES
from flightlens.storage import files
from flightlens.storage.scratch import materialize

_RAW_LOG_SCHEMA = to_ddl(dict.fromkeys(LOG_FIELDS, "string"))

# Set maxColumns very high, because a line that exceeds it fails the job in any parse mode.
_CSV_OPTIONS = {**DOUBLED_QUOTES, "mode": "PERMISSIVE", "maxColumns": "1000000"}


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the 18 log fields from CSV files with a header row.

    Blank lines are skipped, empty and missing fields are null, and extra fields are ignored.
    Records never span multiple lines, so Spark can split large files across tasks.
    """
    files.require_exists(spark, path, "flight logs")
    return (
        spark.read.schema(_RAW_LOG_SCHEMA)
        .options(header=True, **_CSV_OPTIONS)
        .csv(path)
    )


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines with ``file_id`` and ``line_no``, as in the archive. Files are numbered in path order.

    Large files are still split across tasks: lines are numbered within each block, then offset by the
    line count of the preceding blocks.
    """
    files.require_exists(spark, path, "flight logs")
    block_keys = ["file_path", "file_block_start"]
    text_df = spark.read.schema("line string").text(path)
    position = monotonically_increasing_id().alias("position")
    lines_df = materialize(
        text_df.select(*(f"_metadata.{name}" for name in block_keys), position, "line")
    )

    line_count = count("*")
    preceding_lines = (
        F.sum(line_count).over(
            Window.partitionBy("file_path").orderBy("file_block_start")
        )
        - line_count
    )
    blocks_df = lines_df.groupBy(*block_keys).agg(
        dense_rank().over(Window.orderBy("file_path")).cast("bigint").alias("file_id"),
        (preceding_lines + 1 - F.min("position")).alias("offset"),
    )
    return lines_df.join(blocks_df, block_keys).select(
        "file_id", (col("position") + col("offset")).alias("line_no"), "line"
    )


def is_data_line() -> Column:
    """Return a predicate matching archived lines that are neither headers nor blank."""
    return (col("line_no") != 1) & col("line").rlike(r"[^\x00-\x20]")


def split_log_lines(lines_df: DataFrame) -> DataFrame:
    """Parse archived data lines, adding the 18 log fields and a ``well_shaped`` flag for lines with exactly 18."""
    options = {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "misshapen"}
    fields = from_csv("line", f"{_RAW_LOG_SCHEMA}, misshapen string", options)
    # The generator blocks predicate pushdown, so each line is parsed once regardless of downstream filters.
    parsed_df = lines_df.filter(is_data_line()).select("*", inline(array(fields)))
    return parsed_df.withColumn("well_shaped", col("misshapen").isNull()).drop(
        "misshapen"
    )
