"""Region-to-airport mappings."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.schemas import REGION_AIRPORTS, to_ddl
from flightlens.sources.csv_tables import read_dimension_file

# Dashboard regions and their airports, used when no regions file is provided.
DEFAULT_REGIONS = {
    "NA": ("ATL", "ORD", "DFW", "DEN", "LAX", "JFK", "SFO", "SEA", "LAS", "MCO"),
    "EU": ("LHR", "CDG", "FRA"),
    "APAC": ("DXB", "SIN", "HND", "SYD"),
}


def read_regions(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Return ``region_code,iata_code`` pairs from a CSV file, or the defaults if no path is given."""
    if path:
        return read_dimension_file(spark, path, REGION_AIRPORTS)
    default_rows = [
        (region, code) for region, codes in DEFAULT_REGIONS.items() for code in codes
    ]
    return spark.createDataFrame(default_rows, to_ddl(REGION_AIRPORTS))
