"""Lookup table joins. All are left joins on unique keys, so no rows are dropped or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set

ROUTE_ENDS = ("origin", "dest")
AIRPORT_DETAILS = ("airport_name", "city", "state", "latitude", "longitude")


def with_airline_name(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline_name`` for ``carrier_code``, falling back to the code if the lookup has no name."""
    airline_name = coalesce("airline_name", "carrier_code").alias("airline_name")
    return df.join(airlines, "carrier_code", "left").select(*df.columns, airline_name)


def with_route_airports(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Add details for ``origin_airport`` and ``dest_airport``, such as ``dest_city``; null for unmatched codes."""
    for prefix in ROUTE_ENDS:
        columns = [f"{prefix}_{detail}" for detail in ("airport", *AIRPORT_DETAILS)]
        routes = routes.join(
            airports.select("iata_code", *AIRPORT_DETAILS).toDF(*columns),
            columns[0],
            "left",
        )
    return routes


def with_route_regions(routes: DataFrame, region_airports: DataFrame) -> DataFrame:
    """Add the ``origin_regions`` and ``dest_regions`` arrays; null if the airport is not mapped to a region."""
    regions = region_airports.groupBy("iata_code").agg(collect_set("region_code"))
    for prefix in ROUTE_ENDS:
        routes = routes.join(
            regions.toDF(f"{prefix}_airport", f"{prefix}_regions"),
            f"{prefix}_airport",
            "left",
        )
    return routes
