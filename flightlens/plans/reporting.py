"""Registry of the warehouse reports used by the dashboard and the workbook."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from flightlens.operators import airlines, regions, reports, routes
from flightlens.operators.marts import CARRIER_DAYS, CONGESTION, ROUTES
from flightlens.plans.build import FACT_TABLE, read_mart
from flightlens.plans.dashboard import live_summary
from flightlens.storage.warehouse import Snapshot


@dataclass(frozen=True)
class ReportContext:
    """A warehouse snapshot and the user-selected report filters.

    Route reports take the network's ``top`` busiest routes (all if unset), then filter them by ``region``
    and ``search``. Flight-level reports are filtered to departures from ``hub``, if set.
    """

    snapshot: Snapshot
    region_airports: DataFrame
    region: str = regions.ALL_REGIONS
    search: str = ""
    top: int | None = None
    hub: str | None = None

    def carriers(self) -> DataFrame:
        """Return flights, mean delay and causes per airline, unfiltered as the carrier-day mart has no airports."""
        return reports.carrier_delays(read_mart(self.snapshot, CARRIER_DAYS))

    def congestion(self) -> DataFrame:
        """Return the congestion mart. Report filters do not apply."""
        return read_mart(self.snapshot, CONGESTION)

    def route_rows(self) -> DataFrame:
        """Return the route mart filtered by ``top``, ``region`` and ``search``."""
        mart_df = read_mart(self.snapshot, ROUTES)
        top_routes_df = (
            mart_df
            if self.top is None
            else mart_df.orderBy(*routes.traffic_sort_order()).limit(self.top)
        )
        region_df = regions.routes_by_region(
            top_routes_df, self.region_airports
        ).filter(col("region") == self.region)
        return region_df.filter(regions.matches_search(lit(self.search))).drop("region")

    def flights_with(self, *lookup_tables: str) -> list[DataFrame]:
        """Return the flights filtered by ``hub``, followed by the requested lookup tables."""
        flights = self.snapshot.table(FACT_TABLE)
        filtered_df = (
            flights if self.hub is None else flights.filter(col("origin") == self.hub)
        )
        return [filtered_df, *map(self.snapshot.table, lookup_tables)]


def _route_table(context: ReportContext) -> DataFrame:
    routes_df = routes.route_display(context.route_rows()).withColumn(
        "status", routes.route_status()
    )
    return routes_df.orderBy(*routes.traffic_sort_order())


def _route_kpis(context: ReportContext) -> DataFrame:
    kpis_df = regions.region_kpis(context.route_rows(), context.region_airports)
    return kpis_df.filter(col("region") == context.region)


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    "summary": lambda context: live_summary(context.snapshot),
    "carriers": lambda context: context.carriers().orderBy(desc("flights"), "carrier"),
    "top-carriers": lambda context: reports.top_carriers(context.carriers()),
    "congestion-grid": lambda context: reports.congestion_grid(context.congestion()),
    "hourly-profile": lambda context: reports.hourly_profile(
        context.congestion()
    ).orderBy("dep_hour"),
    "routes": _route_table,
    "route-kpis": _route_kpis,
    "map-lines": lambda context: routes.route_edges(context.route_rows()),
    "map-points": lambda context: routes.network_airports(context.route_rows()),
    "corridors": lambda context: routes.corridor_map(context.route_rows()),
    "flights": lambda context: airlines.flight_star(
        *context.flights_with("airlines", "airports")
    ),
    "cause-mix": lambda context: airlines.airline_cause_mix(
        *context.flights_with("airlines")
    ),
    "airline-ranking": lambda context: airlines.airline_delay_ranking(
        *context.flights_with("airlines")
    ),
}
