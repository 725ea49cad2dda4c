"""Read and write plain Parquet directories with an explicit schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flightlens.schemas import to_ddl


def read_parquet(
    spark: SparkSession, columns: Mapping[str, str], *paths: str
) -> DataFrame:
    """Read Parquet files in the declared column order, which Spark does not preserve for partitioned data."""
    df = spark.read.schema(to_ddl(columns)).parquet(*paths)
    return df if df.columns == list(columns) else df.select(*columns)


def write_parquet(
    rows: DataFrame, path: str, mode: str = "error", partition_by: str | None = None
) -> DataFrame:
    """Write the rows as Parquet and return a DataFrame that reads from ``path``."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, mode, partition_by
    )
    return read_parquet(rows.sparkSession, dict(rows.dtypes), path)
