"""Cluster days by the hourly distribution of their ticks."""

import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    count,
    expr,
    from_json,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tickledger.errors import ConvergenceError
from tickledger.functions.clock import utc_date, utc_hour
from tickledger.operators.cleaning import deduplicate_ticks
from tickledger.schemas import DAY_KEY
from tickledger.sources.releases import VersionedOutput
from tickledger.sources.tables import write_parquet
from tickledger.workspace import cached, materialize

_KMEANS_RESTARTS = 5
_MAX_ITERATIONS = 200


def build_hourly_profiles(ticks: DataFrame) -> DataFrame:
    """Return each day's deduplicated in-day tick count (`ticks`) and the fraction in each UTC hour (`profile`)."""
    in_day_ticks = deduplicate_ticks(
        ticks.filter(utc_date("timestamp_utc") == col("date"))
    )
    hourly_fractions_sql = ", ".join(
        f"count_if(hour = {hour}) / count(*)" for hour in range(24)
    )
    return (
        in_day_ticks.withColumn("hour", utc_hour("timestamp_utc"))
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("ticks"), expr(f"array({hourly_fractions_sql}) AS profile")
        )
    )


def cluster_days(
    profiles: DataFrame, output: VersionedOutput, num_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Assign each day a k-means `cluster` and `distance` to its centroid, and publish the centroids and cluster sizes.

    No cluster is empty. There are fewer than `num_clusters` only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    # With no more distinct profiles than clusters, use each as its own centroid; MLlib fails on such input.
    centroids = sorted(
        row.profile
        for row in profiles.select("profile").distinct().take(num_clusters + 1)
    )
    if len(centroids) > num_clusters:
        centroids = _refine_centroids(
            profiles, _fit_initial_centroids(profiles, num_clusters, seed), num_clusters
        )
    assignments = _assign_clusters(profiles, centroids)
    with output.publish() as folder:
        cluster_sizes = assignments.groupBy("cluster").agg(count("*").alias("days"))
        write_parquet(
            cluster_sizes.withColumn(
                "centre", _centroids_to_column(centroids)[col("cluster")]
            ),
            folder,
        )
    return assignments.drop("profile")


def _fit_initial_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Return the lowest-cost centroids from concurrent k-means restarts. A single run often misses rare profiles."""
    with cached(
        profiles.select(array_to_vector(col("profile")).alias("features"))
    ) as vectors:

        @inheritable_thread_target(profiles.sparkSession)
        def fit_kmeans(restart: int) -> KMeansModel:
            return KMeans(
                k=num_clusters, seed=seed + restart, maxIter=_MAX_ITERATIONS, tol=1e-9
            ).fit(vectors)

        with ThreadPoolExecutor(_KMEANS_RESTARTS) as pool:
            best_model = min(
                pool.map(fit_kmeans, range(_KMEANS_RESTARTS)),
                key=lambda model: model.summary.trainingCost,
            )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _refine_centroids(
    profiles: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd iterations until every centroid is the mean of its cluster, which usually takes a single pass.

    MLlib may leave a cluster empty; it is then reseeded with the profile furthest from its assigned centroid.
    """
    mean_profile = expr(
        "array({}) AS centre".format(
            ", ".join(f"avg(profile[{hour}])" for hour in range(24))
        )
    )
    for _ in range(_MAX_ITERATIONS):
        groups = _assign_clusters(profiles, centroids).groupBy("cluster")
        cluster_stats = sorted(
            groups.agg(
                mean_profile, F.max(struct("distance", "profile")).alias("furthest")
            ).collect()
        )
        new_centroids = [row.centre for row in cluster_stats]
        furthest = max(row.furthest for row in cluster_stats)
        if len(new_centroids) < num_clusters and furthest.distance > 1e-12:
            new_centroids.append(furthest.profile)
        elif len(new_centroids) == len(centroids) and np.allclose(
            new_centroids, centroids, rtol=0, atol=1e-12
        ):
            return centroids
        centroids = new_centroids
    raise ConvergenceError(
        f"The clusters were still moving after {_MAX_ITERATIONS} further passes"
    )


def _assign_clusters(profiles: DataFrame, centroids: list[list[float]]) -> DataFrame:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(
            "profile", centroid, lambda x, mean: (x - mean) * (x - mean)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    min_sq_distance = array_min("squares")
    return (
        profiles.withColumn(
            "squares", transform(_centroids_to_column(centroids), squared_distance)
        )
        .withColumns(
            {
                "cluster": array_position("squares", min_sq_distance).cast("int") - 1,
                "distance": sqrt(min_sq_distance),
            }
        )
        .drop("squares")
    )


def _centroids_to_column(centroids: list[list[float]]) -> Column:
    return from_json(lit(json.dumps(centroids)), "array<array<double>>")
