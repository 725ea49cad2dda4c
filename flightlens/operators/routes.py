"""Views of the route mart for tables and maps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from flightlens.functions.geo import has_coordinates
from flightlens.functions.nulls import null_if_empty
from flightlens.operators.lookups import ROUTE_ENDS
from flightlens.operators.reports import with_row_number

ROUTE_ARROW = " ➔ "

_ROUTE = ("origin_airport", "dest_airport")
_DISPLAY_FIELDS = ("airport", "airport_name", "city", "latitude", "longitude")
_COORDINATES = tuple(
    f"{end}_{axis}" for end in ROUTE_ENDS for axis in ("latitude", "longitude")
)


def with_default_measures(
    routes: DataFrame, on_time_pct: float = 100.0, arr_delay: float = 0.0
) -> DataFrame:
    """Fill null route metrics with defaults. Call this before building a view to override its defaults."""
    return routes.fillna(
        {"on_time_arrival_pct": on_time_pct, "avg_arr_delay": arr_delay}
    )


def route_display(routes: DataFrame) -> DataFrame:
    """Format routes for display: add a label, use airport codes for missing names, and fill numeric nulls."""
    airport_names = {
        f"{end}_airport_name": coalesce(f"{end}_airport_name", f"{end}_airport")
        for end in ROUTE_ENDS
    }
    filled_routes = (
        with_default_measures(routes)
        .fillna(0.0, subset=list(_COORDINATES))
        .withColumns(airport_names)
    )
    return filled_routes.select(
        concat("origin_airport", lit(ROUTE_ARROW), "dest_airport").alias("route"),
        *(f"{end}_{detail}" for end in ROUTE_ENDS for detail in _DISPLAY_FIELDS),
        "total_flights",
        "on_time_arrival_pct",
        "avg_arr_delay",
    )


def route_status(poor_threshold: float = 75, warning_threshold: float = 85) -> Column:
    """Classify a displayed route's on-time percentage as ``poor``, ``warning`` or ``good``."""
    on_time_pct = col("on_time_arrival_pct")
    return (
        when(on_time_pct < poor_threshold, "poor")
        .when(on_time_pct < warning_threshold, "warning")
        .otherwise("good")
    )


def traffic_sort_order() -> list[Column]:
    """Return sort expressions for descending flight count, breaking ties by airport code."""
    return [desc("total_flights"), *map(asc_nulls_last, _ROUTE)]


def top_routes(routes: DataFrame, limit: int = 25) -> DataFrame:
    """Return the busiest routes, ranked and formatted for display."""
    return with_row_number(
        route_display(routes).orderBy(*traffic_sort_order()).limit(limit),
        "rank",
        *traffic_sort_order(),
    )


def route_edges(
    routes: DataFrame,
    flights_per_weight: int = 18000,
    min_weight: float = 2,
    max_weight: float = 8,
) -> DataFrame:
    """Return routes with coordinates at both ends, adding a traffic-scaled line weight and on-time status."""
    weight = greatest(lit(min_weight), col("total_flights") / flights_per_weight)
    geocoded_routes = with_default_measures(routes).filter(
        has_coordinates("origin_") & has_coordinates("dest_")
    )
    return geocoded_routes.select(
        *_ROUTE,
        *_COORDINATES,
        "total_flights",
        least(weight, lit(max_weight)).alias("weight"),
        "on_time_arrival_pct",
        route_status().alias("status"),
    )


def network_airports(routes: DataFrame) -> DataFrame:
    """Return distinct origin and destination airports that have coordinates, even if the other endpoint has none."""
    endpoints = [
        struct(*(col(f"{end}_{name}").alias(name) for name in _DISPLAY_FIELDS))
        for end in ROUTE_ENDS
    ]
    airports = (
        routes.select(inline(array(*endpoints))).filter(has_coordinates()).distinct()
    )
    named_airports = airports.withColumn(
        "airport_name", coalesce(null_if_empty(col("airport_name")), "airport")
    )
    return named_airports.withColumnRenamed("airport", "iata_code")


def corridor_map(routes: DataFrame) -> DataFrame:
    """Return every route with its origin coordinates and on-time percentage, preserving nulls."""
    return routes.select(
        *_ROUTE, "origin_latitude", "origin_longitude", "on_time_arrival_pct"
    )
