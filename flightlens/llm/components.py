"""Connected components for skewed document graphs, where one node may account for a large share of the edges.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Each step is an aggregation and a salted join, so no task holds a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from flightlens.llm.joins import skew_join_groups
from flightlens.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Convert ``(high, low)`` edges, where ``high > low``, to edges from each node to its component's minimum node."""
    edges = materialize(edges)
    while True:
        nodes = _get_node_parents(edges)
        if nodes.filter("parent < node AND group_size > 1").isEmpty():
            return edges
        large_star = skew_join_groups(
            edges, nodes.withColumnRenamed("node", "low"), "low"
        )
        large_star = materialize(large_star.select("high", col("parent").alias("low")))
        with_parents = skew_join_groups(
            large_star,
            _get_node_parents(large_star).withColumnRenamed("node", "high"),
            "high",
        )
        new_high = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
        edges = materialize(
            with_parents.select(
                new_high.alias("high"), col("parent").alias("low")
            ).distinct()
        )


def _get_node_parents(edges: DataFrame) -> DataFrame:
    """Return each node with its degree and its ``parent``, the minimum of the node and its neighbours."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return materialize(
        endpoints.groupBy("node").agg(
            F.min("low").alias("parent"), count("*").alias("group_size")
        )
    )
