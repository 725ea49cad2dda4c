"""Airport-to-airport path searches over the route network and over actual flight times."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, min_by

from flightlens.functions.clock import add_minutes, scheduled_arrival
from flightlens.functions.geo import EARTH_RADIUS_KM, has_coordinates, route_distance_km
from flightlens.functions.nulls import all_not_null
from flightlens.functions.punctuality import is_completed
from flightlens.graph.network import flown_routes
from flightlens.storage.scratch import materialize
from flightlens.storage.sizes import broadcast_if_small


def fewest_legs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the minimum leg count for each connected airport pair, and the shortest distance with that count.

    Runs a breadth-first search from all airports at once, extending only the frontier in each iteration.
    When the frontier is small, it is joined to all known routings instead of single legs. This doubles
    the search depth per iteration, so long chains of small airports converge quickly.
    """
    routes = flown_routes(flights, airports.filter(has_coordinates()))
    direct = routes.select(
        "origin", "dest", lit(1).alias("legs"), route_distance_km().alias("distance_km")
    )
    visited = frontier = direct = materialize(direct)
    direct_count = direct.count()
    depth = 1

    while frontier_count := frontier.count():
        onward, depth = (
            (visited, 2 * depth)
            if frontier_count <= direct_count
            else (direct, depth + 1)
        )
        new_routings = materialize(
            _extend_routings(frontier, onward).join(visited, ["origin", "dest"], "anti")
        )
        visited = visited.unionByName(new_routings)
        frontier = new_routings.filter(col("legs") == depth)
    return visited


def _extend_routings(routings: DataFrame, onward: DataFrame) -> DataFrame:
    """Join routings to onward routings and keep the best per airport pair, by leg count and then distance."""
    extended = routings.withColumnRenamed("dest", "via").join(
        onward.toDF("via", "dest", "more", "km"), "via"
    )
    legs = col("legs") + col("more")
    distance = col("distance_km") + col("km")
    # Every leg is shorter than Earth's circumference, so distance only breaks ties between equal leg counts.
    sort_key = legs + distance / (legs * 2 * math.pi * EARTH_RADIUS_KM)
    pairs = extended.filter("origin != dest").groupBy("origin", "dest")
    return pairs.agg(
        F.min(legs).alias("legs"), min_by(distance, sort_key).alias("distance_km")
    )


def earliest_arrivals(
    flights: DataFrame, hub: str | None = None, transfer_mins: int = 45
) -> DataFrame:
    """Return the earliest arrival from ``hub`` at each airport per flight date, accounting for delays.

    An itinerary uses completed flights from a single flight date with at least ``transfer_mins`` between
    them. The hub defaults to the busiest origin. All dates are searched at once. Each iteration expands only
    the airports whose arrival time just improved, using only legs that could still improve an arrival.
    """
    actual_legs = _get_actual_legs(flights)
    if hub is None:
        busiest = (
            actual_legs.groupBy("origin")
            .count()
            .orderBy(desc("count"), "origin")
            .first()
        )
        hub = busiest.origin if busiest else ""

    legs = actual_legs.filter(col("dest") != hub).select(
        "flight_date", "origin", "dest", "leaves", "lands"
    )
    arrivals = frontier = materialize(
        _get_earliest_landings(legs.filter(col("origin") == hub))
    )
    legs = _drop_dominated_legs(
        _prune_legs(legs.filter(col("origin") != hub), frontier)
    )
    while not frontier.isEmpty():
        legs = materialize(legs)
        ready_time = add_minutes(col("lands"), transfer_mins).alias("ready")
        transfers = frontier.select(
            "flight_date", col("dest").alias("origin"), ready_time
        )
        connections = legs.join(
            broadcast_if_small(transfers), ["flight_date", "origin"]
        ).filter("leaves >= ready")
        frontier = materialize(_get_earliest_landings(connections))
        arrivals = arrivals.union(frontier)
        legs = _prune_legs(legs, frontier)
    earliest = _get_earliest_landings(arrivals).withColumnsRenamed(
        {"dest": "airport", "lands": "earliest_arrival"}
    )
    return earliest.select(
        "flight_date", lit(hub).alias("hub"), "airport", "earliest_arrival"
    )


def _get_actual_legs(flights: DataFrame) -> DataFrame:
    """Return completed flights with their actual departure and arrival times."""
    is_valid = all_not_null(
        "flight_date",
        "origin",
        "dest",
        "dep_timestamp",
        "arr_timestamp",
        "dep_delay",
        "arr_delay",
    )
    actual_times = {
        "leaves": add_minutes(col("dep_timestamp"), col("dep_delay")),
        "lands": add_minutes(scheduled_arrival(), col("arr_delay")),
    }
    return (
        flights.filter(is_valid & is_completed())
        .withColumns(actual_times)
        .filter("lands > leaves")
    )


def _drop_dominated_legs(legs: DataFrame) -> DataFrame:
    """Keep legs that arrive before every other leg departing at the same time or later on that date and route."""
    route_keys = ["flight_date", "origin", "dest"]
    later_legs = (
        Window.partitionBy(*route_keys)
        .orderBy(desc("leaves"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fastest = legs.groupBy(*route_keys, "leaves").agg(F.min("lands").alias("lands"))
    flagged = fastest.withColumn(
        "beaten", F.min("lands").over(later_legs) <= col("lands")
    )
    return flagged.filter("beaten IS NOT TRUE").drop("beaten")


def _prune_legs(legs: DataFrame, frontier: DataFrame) -> DataFrame:
    """Drop legs that depart before the date's earliest frontier arrival or cannot improve their destination's."""
    cutoffs = frontier.groupBy("flight_date").agg(F.min("lands").alias("open_from"))
    candidates = legs.join(broadcast_if_small(cutoffs), "flight_date").filter(
        "leaves >= open_from"
    )
    best_arrivals = broadcast_if_small(frontier.withColumnRenamed("lands", "best"))
    joined = candidates.join(best_arrivals, ["flight_date", "dest"], "left")
    return joined.filter("best IS NULL OR lands < best").select(legs.columns)


def _get_earliest_landings(legs: DataFrame) -> DataFrame:
    return legs.groupBy("flight_date", "dest").agg(F.min("lands").alias("lands"))
