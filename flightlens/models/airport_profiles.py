"""K-means clustering of airports by their hourly departure distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    lit,
    max_by,
    sqrt,
    struct,
    when,
    zip_with,
)

from flightlens.functions.nulls import all_not_null
from flightlens.functions.punctuality import is_cancelled
from flightlens.session import run_concurrently

_HOURS = range(24)


def departure_profiles(
    flights: DataFrame, airports: DataFrame, min_departures: int = 50
) -> DataFrame:
    """Return total departures, ``peak_hour`` and hourly fractions for listed airports that meet ``min_departures``."""
    operated = flights.filter(~is_cancelled() & all_not_null("origin", "dep_timestamp"))
    hourly_counts = operated.groupBy(
        col("origin").alias("airport"), F.hour("dep_timestamp").alias("hour")
    ).count()
    matched_counts = hourly_counts.join(
        airports, col("airport") == col("iata_code"), "semi"
    )
    departures = F.sum("count")
    fractions = [
        F.sum(when(col("hour") == hour, col("count")).otherwise(0)) / departures
        for hour in _HOURS
    ]
    profiles = matched_counts.groupBy("airport").agg(
        departures.alias("departures"),
        max_by("hour", struct("count", -col("hour"))).alias("peak_hour"),
        array(*fractions).alias("profile"),
    )
    return profiles.filter(col("departures") >= min_departures)


def assign_clusters(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Add a ``cluster`` column. The number of clusters is capped at the number of distinct profiles.

    K-means can converge to a poor local optimum, so it runs with several seeds. The model with the fewest
    empty clusters, then the lowest training cost, is selected.
    """
    k = min(num_clusters, profiles.select("profile").distinct().count())
    if k < 2:
        return profiles.withColumn("cluster", lit(0))
    featurized = profiles.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=k, predictionCol="cluster", maxIter=300, tol=0, seed=seed).fit(
            featurized
        )

    models = run_concurrently(profiles.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(featurized).drop("features")


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's airport count and ``centre``, the unweighted mean of its profiles."""
    centre = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    return clustered.groupBy("cluster").agg(
        count("*").alias("airports"), centre.alias("centre")
    )


def with_distance(clustered: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each airport with the Euclidean ``distance`` from its profile to its cluster centre."""
    squared_diffs = zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centres, "cluster").select(
        "airport", "departures", "peak_hour", "cluster", distance.alias("distance")
    )
