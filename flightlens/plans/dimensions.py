"""Load the airline and airport lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from flightlens.plans.build import get_fresh_marts, refresh_mart_lookups
from flightlens.schemas import DIMENSIONS
from flightlens.session import run_concurrently
from flightlens.sources.csv_tables import read_dimension_file
from flightlens.storage.warehouse import Warehouse


class InvalidKeyError(ValueError):
    """Raised when a lookup table has a null or duplicate key. Duplicates would cause join fan-out."""


def load_dimensions(
    spark: SparkSession, airlines_path: str, airports_path: str, warehouse_path: str
) -> None:
    """Replace both lookup tables from CSV with headers and refresh the marts. Commits only if both are valid."""
    paths = {"airlines": airlines_path, "airports": airports_path}
    with Warehouse(spark, warehouse_path).update() as txn:
        fresh_marts = get_fresh_marts(txn)

        def load_dimension(name: str) -> None:
            dimension_df = txn.replace(
                name, read_dimension_file(spark, paths[name], DIMENSIONS[name])
            )
            _require_unique_key(dimension_df, paths[name])

        run_concurrently(spark, load_dimension, paths)
        refresh_mart_lookups(txn, fresh_marts)


def _require_unique_key(df: DataFrame, path: str) -> None:
    key = df.columns[0]
    if (
        violation := df.groupBy(key)
        .count()
        .filter(isnull(key) | (col("count") > 1))
        .first()
    ):
        raise InvalidKeyError(
            f"{path} has {violation['count']} row(s) whose {key} is {violation[key]!r}"
        )
