"""Route network construction shared by the graph algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, struct, when

from flightlens.functions.nulls import all_not_null
from flightlens.functions.punctuality import is_cancelled
from flightlens.operators.lookups import ROUTE_ENDS


def flown_routes(
    flights: DataFrame, airports: DataFrame, *group_cols: str
) -> DataFrame:
    """Return directed routes between distinct airports found in ``airports``, with their coordinates.

    ``flights`` counts non-cancelled flights. With ``group_cols``, a separate network is built for each non-null
    key. This is the only scan of the flights; the size of the result is bounded by the number of airport pairs.
    """
    flown = flights.filter(
        ~is_cancelled()
        & (col("origin") != col("dest"))
        & all_not_null(*group_cols, *ROUTE_ENDS)
    )
    routes = flown.groupBy(*group_cols, *ROUTE_ENDS).agg(count("*").alias("flights"))
    coordinates = airports.select("iata_code", "latitude", "longitude")
    for endpoint in ROUTE_ENDS:
        routes = routes.join(
            coordinates.toDF(endpoint, f"{endpoint}_latitude", f"{endpoint}_longitude"),
            endpoint,
        )
    return routes


def airport_traffic(routes: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``departures`` and ``arrivals`` for each ``airport`` that appears as an origin or destination."""
    endpoints = routes.unpivot(
        [*group_cols, "flights"], list(ROUTE_ENDS), "end", "airport"
    )
    return endpoints.groupBy(*group_cols, "airport").agg(
        F.sum(when(col("end") == "origin", col("flights")).otherwise(0)).alias(
            "departures"
        ),
        F.sum(when(col("end") == "dest", col("flights")).otherwise(0)).alias(
            "arrivals"
        ),
    )


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions."""
    reversed_edge = struct(col(dst_col).alias(src_col), col(src_col).alias(dst_col))
    other_cols = [
        column for column in edges.columns if column not in (src_col, dst_col)
    ]
    return edges.select(
        *other_cols, inline(array(struct(src_col, dst_col), reversed_edge))
    )
