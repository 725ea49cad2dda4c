"""Connected components of each carrier's route network.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which converge in few iterations even on a long chain of airports.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, explode, least

from flightlens.graph.network import airport_traffic, flown_routes, symmetrize_edges
from flightlens.storage.scratch import materialize


def carrier_network_components(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Label each carrier's airports with their component's id (its smallest airport code), size and flight count."""
    routes = materialize(
        flown_routes(flights, airports, "carrier").select(
            "carrier", "origin", "dest", "flights"
        )
    )
    edges = routes.select(
        "carrier", col("origin").alias("airport"), col("dest").alias("neighbour")
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            break

    served_airports = airport_traffic(routes, "carrier").join(
        edges, ["carrier", "airport"], "left"
    )
    component_window = Window.partitionBy("carrier", "component")
    return served_airports.withColumn(
        "component", coalesce("neighbour", "airport")
    ).select(
        "carrier",
        "airport",
        "component",
        count("*").over(component_window).alias("component_airports"),
        F.sum("departures").over(component_window).alias("component_flights"),
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum code among each airport and its neighbours."""
    min_neighbour = F.min("neighbour").over(Window.partitionBy("carrier", "airport"))
    return edges.withColumn("least", least("airport", min_neighbour))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(
        symmetrize_edges(edges, "airport", "neighbour")
    ).filter("neighbour > airport")
    return larger_neighbours.select(
        "carrier", col("neighbour").alias("airport"), col("least").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node in its neighbourhood."""
    endpoints = explode(array("airport", "neighbour")).alias("airport")
    updated_edges = _with_min_neighbour(edges).select(
        "carrier", endpoints, col("least").alias("neighbour")
    )
    return updated_edges.filter("airport != neighbour").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    by_airport = symmetrize_edges(edges, "airport", "neighbour").groupBy(
        "carrier", "airport"
    )
    is_unconverged = bool_or(col("neighbour") < col("airport")) & (count("*") > 1)
    return by_airport.agg(is_unconverged.alias("tangled")).filter("tangled").isEmpty()
