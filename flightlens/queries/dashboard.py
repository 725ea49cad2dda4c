"""Queries for the dashboard and the reporting workbook."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import airlines, regions, reports, routes
from flightlens.operators.marts import (
    carrier_day_totals,
    finish_carrier_days,
    finish_routes,
    route_totals,
)
from flightlens.queries.inputs import history, read_history_and_tables
from flightlens.queries.marts import congestion, fct_delays, route_performance
from flightlens.sources.archive import read_table

# Saved searches for the route table, as (region, search text) pairs.
SAVED_SEARCHES = (
    ("ALL", "mar"),
    ("EU", "tör"),
    ("NA", "zx"),
    ("APAC", ""),
    ("ALL", "a%"),
)


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide flight count, cancellation rate, delay rate and mean delays."""
    return reports.network_summary(
        finish_carrier_days(carrier_day_totals(history(spark, data_dir)))
    )


def carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's flight count, mean daily arrival delay, and delay minutes and share per cause."""
    return reports.carrier_delays(fct_delays(spark, data_dir))


def top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven busiest airlines with their delay cause breakdown."""
    return reports.top_carriers(carrier_delays(spark, data_dir))


def congestion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour-by-weekday delay grid in display order."""
    return reports.congestion_grid(congestion(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and departure delay rate for each of the 24 hours."""
    return reports.hourly_profile(congestion(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 busiest routes with labels, coordinates and on-time performance."""
    return routes.top_routes(route_performance(spark, data_dir))


def route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route map edges with line weight and on-time status."""
    return routes.route_edges(route_performance(spark, data_dir))


def network_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports plotted on the route map."""
    return routes.network_airports(route_performance(spark, data_dir))


def corridor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every route with its origin coordinates and on-time percentage."""
    return routes.corridor_map(route_performance(spark, data_dir))


def routes_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that start or end in each region, with their on-time status."""
    return regions.routes_in_region(
        route_performance(spark, data_dir), _read_region_airports(spark, data_dir)
    )


def search_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that match each saved search by airport code or city."""
    routes_df = route_performance(spark, data_dir)
    return regions.search_routes(
        routes_df, _read_region_airports(spark, data_dir), SAVED_SEARCHES
    )


def region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight-weighted delay KPIs for the network and each region, over all routes."""
    routes_df = finish_routes(route_totals(history(spark, data_dir)))
    return regions.region_kpis(routes_df, _read_region_airports(spark, data_dir))


def top_route_region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region KPIs over only the 25 busiest routes, as shown by the dashboard's region selector."""
    return regions.region_kpis(
        top_routes(spark, data_dir), _read_region_airports(spark, data_dir)
    )


def region_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and on-time performance within and between regions."""
    return regions.region_flow_matrix(
        route_totals(history(spark, data_dir)), _read_region_airports(spark, data_dir)
    )


def flight_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights denormalized with the airline and origin airport dimensions."""
    return airlines.flight_star(
        *read_history_and_tables(spark, data_dir, "airlines", "airports")
    )


def airline_cause_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay minutes per airline and cause, with each cause's percentage of the airline total."""
    return airlines.airline_cause_mix(
        *read_history_and_tables(spark, data_dir, "airlines")
    )


def airline_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by mean arrival delay per flight, highest first."""
    return airlines.airline_delay_ranking(
        *read_history_and_tables(spark, data_dir, "airlines")
    )


def hub_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline ranking and delay cause breakdown per origin airport."""
    return airlines.hub_drilldown(*read_history_and_tables(spark, data_dir, "airlines"))


def _read_region_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_airports")
