"""Cluster cities by their mean-normalized daily AQI profile."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeflow.functions.times import utc_hour
from hazeflow.operators.readings import filter_in_aqi_range
from hazeflow.sources.workspace import materialize_to_parquet

_HOURS = 24
_MAX_ITERATIONS = 100
# Convergence tolerance for centroid movement; typical distances are a thousand times greater.
_TOLERANCE = 1e-3

_log = logging.getLogger(__name__)


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Build each city's ``profile``: its 24 means by UTC hour, divided by their mean (``level``).

    Cities with a missing hour or a level of zero are dropped.
    """
    hourly = (
        filter_in_aqi_range(readings)
        .groupBy("city", utc_hour("ts").alias("hour"))
        .agg(F.avg("aqi").alias("mean"))
    )
    means = F.array_sort(F.collect_list(F.struct("hour", "mean")))["mean"]
    profile = F.transform("means", lambda mean: mean / F.col("level"))
    return (
        hourly.groupBy("city")
        .agg(F.avg("mean").alias("level"), means.alias("means"))
        .filter((F.size("means") == _HOURS) & (F.col("level") > 0))
        .select("city", "level", profile.alias("profile"))
    )


def cluster(readings: DataFrame, num_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Return each profiled city's k-means ``cluster`` and its ``distance`` to the centroid."""
    profiles = materialize_to_parquet(build_daily_profiles(readings))
    assignments = _assign_clusters(profiles, num_clusters, seed)
    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in range(_HOURS)))
    centroids = assignments.groupBy("cluster").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with("profile", "centre", lambda x, mean: (x - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "city", "level", "cluster", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    # Spark's k-means fails with fewer than two distinct points.
    if len(profiles.select("profile").distinct().take(2)) < 2:
        _log.warning("fewer than two different profiles; all cities form one cluster")
        return profiles.withColumn("cluster", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        seed=seed,
        predictionCol="cluster",
    )
    return kmeans.fit(features_df).transform(features_df)
