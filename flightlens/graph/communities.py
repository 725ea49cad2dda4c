"""Community detection on the airport route network.

Follows the Louvain method (Blondel et al., 2008). Each node moves to the neighbouring community with the largest
modularity gain. Communities are then collapsed into the nodes of a smaller graph, and this repeats until none merge.
Candidate moves are evaluated for all nodes in parallel using joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    first,
    max_by,
    struct,
    when,
)

from flightlens.functions.numbers import zero_if_null, percent
from flightlens.graph.network import flown_routes, symmetrize_edges
from flightlens.storage.scratch import materialize


def airport_communities(
    flights: DataFrame,
    airports: DataFrame,
    resolution: float = 1.0,
    iterations_per_level: int = 4,
) -> DataFrame:
    """Assign each airport to a ``community``, labelled by its busiest member.

    ``flights`` counts the airport's departures and arrivals, and ``internal_pct`` is the percentage of them
    that stay within the community. A higher ``resolution`` produces more and smaller communities.
    """
    routes = (
        flown_routes(flights, airports)
        .select("origin", "dest", "flights")
        .toDF("node", "neighbour", "flights")
    )
    network = materialize(
        _sum_edge_weights(symmetrize_edges(routes, "node", "neighbour"))
    )
    total_weight = network.agg(F.sum("flights")).first()[0]
    membership = network.select("node", col("node").alias("community")).distinct()

    edges = network
    while (
        total_weight
        and (
            assignments := _assign_communities(
                edges, resolution / total_weight, iterations_per_level
            )
        )
        is not None
    ):
        reassigned = membership.join(
            assignments.toDF("community", "merged"), "community"
        )
        membership = reassigned.select("node", col("merged").alias("community"))
        community_edges = _with_communities(edges, assignments).select(
            "community", "neighbour_community", "flights"
        )
        edges = materialize(
            _sum_edge_weights(community_edges.toDF("node", "neighbour", "flights"))
        )
    return _summarize_communities(network, materialize(membership))


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "neighbour").agg(F.sum("flights").alias("flights"))


def _with_communities(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    return edges.join(assignments, "node").join(
        assignments.toDF("neighbour", "neighbour_community"), "neighbour"
    )


def _assign_communities(
    edges: DataFrame, scaled_resolution: float, max_iterations: int
) -> DataFrame | None:
    """Run the Louvain local moving phase and return each node's community, or None if no nodes merged."""
    nodes = edges.groupBy("node").agg(
        col("node").alias("community"), F.sum("flights").alias("traffic")
    )
    for iteration in range(max_iterations):
        # Allow moves in only one direction per iteration, so two nodes cannot just swap communities.
        nodes = materialize(
            _move_nodes(
                _find_best_communities(edges, nodes, scaled_resolution),
                to_busier=iteration % 3 != 2,
            )
        )
        if nodes.filter("restless").isEmpty():
            break
    has_merged = nodes.agg(count_distinct("community") < count("*")).first()[0]
    return nodes.select("node", "community") if has_merged else None


def _find_best_communities(
    edges: DataFrame, nodes: DataFrame, scaled_resolution: float
) -> DataFrame:
    """Return each node's current community (``own``) and the one with the largest modularity gain (``best``)."""
    community_traffic = F.sum("traffic").over(Window.partitionBy("community"))
    membership = nodes.select(
        "node",
        col("community").alias("candidate"),
        community_traffic.alias("candidate_traffic"),
    )
    neighbour_edges = edges.filter("node != neighbour").join(
        membership.withColumnRenamed("node", "neighbour"), "neighbour"
    )
    candidates = (
        neighbour_edges.unionByName(membership, allowMissingColumns=True)
        .groupBy(*membership.columns)
        .agg(zero_if_null(F.sum("flights")).alias("flights"))
    )

    is_current = col("candidate") == col("community")
    traffic_excluding_node = col("candidate_traffic") - when(
        is_current, col("traffic")
    ).otherwise(0)
    modularity_gain = (
        col("flights") - scaled_resolution * col("traffic") * traffic_excluding_node
    )
    candidate = struct("candidate_traffic", "candidate")
    best = max_by(candidate, struct(modularity_gain, is_current, "candidate")).alias(
        "best"
    )
    return (
        candidates.join(nodes, "node")
        .groupBy("node", "traffic")
        .agg(F.max(when(is_current, candidate)).alias("own"), best)
    )


def _move_nodes(proposed_moves: DataFrame, to_busier: bool) -> DataFrame:
    """Move nodes to their best community: towards higher traffic only if ``to_busier``, otherwise towards lower."""
    current = col("own")
    best = col("best")
    chosen = when((best > current) == to_busier, best).otherwise(current)
    return proposed_moves.select(
        "node",
        chosen["candidate"].alias("community"),
        "traffic",
        (best != current).alias("restless"),
    )


def _summarize_communities(network: DataFrame, membership: DataFrame) -> DataFrame:
    internal_flights = when(
        col("community") == col("neighbour_community"), col("flights")
    ).otherwise(0)
    airports = (
        _with_communities(network, membership)
        .groupBy("node", "community")
        .agg(
            F.sum("flights").alias("flights"), F.sum(internal_flights).alias("internal")
        )
    )
    community_window = Window.partitionBy("community")
    return airports.select(
        col("node").alias("airport"),
        first("node")
        .over(community_window.orderBy(desc("flights"), "node"))
        .alias("community"),
        count("*").over(community_window).alias("community_airports"),
        "flights",
        percent(col("internal"), col("flights")).alias("internal_pct"),
    )
