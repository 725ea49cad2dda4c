"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.schemas import to_ddl
from flightlens.sources.archive import ARCHIVE_TABLES
from flightlens.storage import files

FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream files from a directory using the schema of the archive table ``table_name``.

    Any backlog is processed in micro-batches of at most ``files_per_batch`` files.
    """
    files.require_exists(spark, source_dir, f"stream of {table_name}")
    reader = spark.readStream.format(file_format).schema(
        to_ddl(ARCHIVE_TABLES[table_name])
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).load(source_dir)
