"""Graph queries over the route network built from flight history."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.graph import communities, components, pagerank, routings
from flightlens.queries.inputs import history, read_history_and_tables


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank, with edges weighted by flight count."""
    return pagerank.airport_pagerank(
        *read_history_and_tables(spark, data_dir, "airports")
    )


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's network."""
    return components.carrier_network_components(
        *read_history_and_tables(spark, data_dir, "airports")
    )


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected airports."""
    return communities.airport_communities(
        *read_history_and_tables(spark, data_dir, "airports")
    )


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum leg count for each connected airport pair and the shortest distance with that many legs."""
    return routings.fewest_legs(*read_history_and_tables(spark, data_dir, "airports"))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival from the busiest hub per airport and date, using actual flight times."""
    return routings.earliest_arrivals(history(spark, data_dir))
