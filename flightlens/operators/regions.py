"""Regional route reports. A route belongs to its origin and destination regions, so regions overlap."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    greatest,
    lit,
    try_divide,
    upper,
)

from flightlens.functions.numbers import zero_if_null, round_mean
from flightlens.functions.punctuality import mean_delay, on_time_percent
from flightlens.operators.lookups import ROUTE_ENDS, with_route_regions
from flightlens.operators.marts import sum_by_keys
from flightlens.operators.routes import (
    route_display,
    route_status,
    with_default_measures,
)

ALL_REGIONS = "ALL"
NO_REGION = "OTHER"

# Dashboard heuristics: departure delay as a fraction of arrival delay, and cancellations as a
# fraction of the flights that are not on time.
DEP_DELAY_PER_ARR_DELAY = 0.92
CANCELLED_PER_NOT_ON_TIME = 0.12


def routes_by_region(routes: DataFrame, region_airports: DataFrame) -> DataFrame:
    """Explode each route into one row per distinct origin or destination ``region``, plus one for ``ALL``."""
    endpoint_regions = [coalesce(f"{end}_regions", array()) for end in ROUTE_ENDS]
    regions = array_distinct(concat(array(lit(ALL_REGIONS)), *endpoint_regions))
    return with_route_regions(routes, region_airports).select(
        explode(regions).alias("region"), *routes.columns
    )


def routes_in_region(routes: DataFrame, region_airports: DataFrame) -> DataFrame:
    """Return the routes in each region with their on-time status."""
    return routes_by_region(route_display(routes), region_airports).select(
        "region",
        "origin_airport",
        "dest_airport",
        "origin_airport_name",
        "dest_airport_name",
        "total_flights",
        "on_time_arrival_pct",
        "avg_arr_delay",
        route_status().alias("status"),
    )


def matches_search(text: Column) -> Column:
    """Match ``text`` as a literal, case-insensitive substring of airport codes or cities. Empty text matches all."""
    search_columns = [col(f"{end}_airport") for end in ROUTE_ENDS] + [
        upper(f"{end}_city") for end in ROUTE_ENDS
    ]
    return greatest(
        text == "", *(column.contains(upper(text)) for column in search_columns)
    )


def search_routes(
    routes: DataFrame, region_airports: DataFrame, searches: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return the routes matching each ``(region, text)`` search in a single pass over the route mart."""
    texts_by_region: dict[str, list[str]] = {}
    for region, text in dict.fromkeys(searches):
        texts_by_region.setdefault(region, []).append(text)
    search_map = create_map(
        *(lit(part) for entry in texts_by_region.items() for part in entry)
    )
    search_text = explode(search_map.cast("map<string, array<string>>")[col("region")])
    return (
        routes_by_region(routes, region_airports)
        .withColumn("search_text", search_text)
        .filter(matches_search(col("search_text")))
        .select(
            "region",
            "search_text",
            "origin_airport",
            "dest_airport",
            "origin_city",
            "dest_city",
            "total_flights",
        )
    )


def region_kpis(routes: DataFrame, region_airports: DataFrame) -> DataFrame:
    """Compute flight-weighted KPIs per region, with zeros for regions that have no routes.

    The ``_proxy`` columns are heuristic estimates derived from arrival metrics, not measured values.
    """
    all_regions_row = routes.sparkSession.range(0, 1, 1, 1).select(lit(ALL_REGIONS))
    regions = region_airports.select(col("region_code").alias("region")).union(
        all_regions_row
    )
    measures = ["total_flights", "avg_arr_delay", "on_time_arrival_pct"]
    route_metrics = with_default_measures(routes).select(
        "origin_airport", "dest_airport", *measures
    )

    def weighted_mean(measure: str) -> Column:
        return try_divide(
            F.sum(col(measure) * col("total_flights")), F.sum("total_flights")
        )

    avg_arr_delay = weighted_mean("avg_arr_delay")
    not_on_time_pct = 100 - weighted_mean("on_time_arrival_pct")
    regional_routes = routes_by_region(route_metrics, region_airports).unionByName(
        regions, allowMissingColumns=True
    )
    return regional_routes.groupBy("region").agg(
        zero_if_null(F.sum("total_flights")).alias("total_flights"),
        zero_if_null(round_mean(avg_arr_delay, 1)).alias("avg_arr_delay"),
        zero_if_null(round_mean(avg_arr_delay * DEP_DELAY_PER_ARR_DELAY, 1)).alias(
            "dep_delay_proxy"
        ),
        zero_if_null(round_mean(not_on_time_pct * CANCELLED_PER_NOT_ON_TIME, 2)).alias(
            "cancellation_rate_proxy"
        ),
    )


def region_flow_matrix(
    route_totals: DataFrame, region_airports: DataFrame
) -> DataFrame:
    """Aggregate traffic and on-time metrics by origin and destination region, using ``OTHER`` for unmapped airports."""
    flows = with_route_regions(route_totals, region_airports).withColumn(
        "routes", lit(1)
    )
    for end in ROUTE_ENDS:
        region = explode(coalesce(f"{end}_regions", array(lit(NO_REGION))))
        flows = flows.withColumn(f"{end}_region", region).drop(
            f"{end}_regions", f"{end}_airport"
        )
    return sum_by_keys(flows, "origin_region", "dest_region").select(
        "origin_region",
        "dest_region",
        col("total_flights").alias("flights"),
        "routes",
        "cancelled_flights",
        on_time_percent().alias("on_time_pct"),
        mean_delay("arr_delay").alias("avg_arr_delay"),
    )
