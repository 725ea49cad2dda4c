"""Carrier comparisons. Window functions run over route-level aggregates, never over individual flights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    try_divide,
    when,
)

from flightlens.functions.nulls import all_not_null
from flightlens.functions.numbers import zero_if_null, percent
from flightlens.functions.punctuality import is_completed, is_late

_CARRIER_ROUTE = ("carrier", "origin", "dest")


def worst_routes_per_carrier(flights: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each carrier's top routes by late minutes, with each route's share of the carrier's total."""
    routes = (
        flights.filter(all_not_null(*_CARRIER_ROUTE) & is_late("arr_delay"))
        .groupBy(*_CARRIER_ROUTE)
        .agg(count("*").alias("late_flights"), F.sum("arr_delay").alias("late_mins"))
    )
    carrier_window = Window.partitionBy("carrier")
    ranked = routes.select(
        "carrier",
        row_number()
        .over(carrier_window.orderBy(desc("late_mins"), "origin", "dest"))
        .alias("rank"),
        "origin",
        "dest",
        "late_flights",
        "late_mins",
        percent(col("late_mins"), F.sum("late_mins").over(carrier_window)).alias(
            "share_pct"
        ),
    )
    return ranked.filter(col("rank") <= top_n)


def carrier_peer_benchmark(flights: DataFrame) -> DataFrame:
    """Compare each carrier's late arrivals with the number expected at its peers' late rates on the same routes.

    A ``late_ratio`` below 1 means the carrier outperforms its peers. Single-carrier routes are not compared.
    """
    carrier_routes = (
        flights.filter(all_not_null(*_CARRIER_ROUTE, "arr_delay") & is_completed())
        .groupBy(*_CARRIER_ROUTE)
        .agg(count("*").alias("flown"), count_if(is_late("arr_delay")).alias("late"))
    )
    # Compute peer totals as the route total minus the carrier's own to avoid a self-join.
    route_window = Window.partitionBy("origin", "dest")
    peer_totals = {
        name: F.sum(name).over(route_window) - col(name) for name in ("flown", "late")
    }
    with_peer_rate = carrier_routes.withColumn(
        "peer_rate", try_divide(peer_totals["late"], peer_totals["flown"])
    )
    has_peers = all_not_null("peer_rate")
    carrier_totals = with_peer_rate.groupBy("carrier").agg(
        F.sum("flown").alias("flights"),
        zero_if_null(F.sum(when(has_peers, col("flown")))).alias("compared_flights"),
        zero_if_null(F.sum(when(has_peers, col("late")))).alias("late_flights"),
        zero_if_null(F.sum(col("flown") * col("peer_rate"))).alias("expected_late"),
    )
    return carrier_totals.withColumn(
        "late_ratio", try_divide("late_flights", "expected_late")
    )
