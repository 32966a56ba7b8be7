"""Cluster pumps by operating condition."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.health.summary import get_unique_pumps, compute_sensor_means
from volute.sources.schemas import SENSORS
from volute.sources.scratch import checkpoint

_FEATURE_COLUMNS = [f"avg_{sensor}" for sensor in SENSORS]
_ROUNDING_TOLERANCE = 1e-12


def cluster_pumps_by_condition(
    assets: DataFrame, telemetry: DataFrame, k: int = 5, seed: int = 7
) -> DataFrame:
    """Run k-means on standardised lifetime sensor means and return each pump's cluster and centroid distance.

    Pumps with no readings for one or more sensors are excluded.
    """
    scaled_features = _standardise_features(
        checkpoint(
            compute_sensor_means(telemetry)
            .dropna()
            .join(get_unique_pumps(assets), "pump_id")
        )
    )
    vectors = scaled_features.withColumn(
        "features", array_to_vector(F.array(*_FEATURE_COLUMNS))
    )
    if scaled_features.isEmpty():
        return scaled_features.select(
            "pump_id", F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")
        )
    model = KMeans(
        k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    ).fit(vectors)
    clustered = model.transform(vectors).drop("features")

    # K-means may leave a cluster empty. Reseed it with the pump farthest from its own centroid.
    non_empty_clusters = {
        cluster for cluster, size in enumerate(model.summary.clusterSizes) if size
    }
    for empty_cluster in sorted(set(range(k)) - non_empty_clusters):
        outlier = (
            _with_centroid_distance(clustered)
            .orderBy(F.desc("distance"), "pump_id")
            .first()
        )
        if outlier.distance > _ROUNDING_TOLERANCE:
            matches_outlier = F.array(*_FEATURE_COLUMNS) == F.lit(
                [outlier[feature] for feature in _FEATURE_COLUMNS]
            )
            clustered = clustered.withColumn(
                "cluster_id",
                F.when(matches_outlier, empty_cluster).otherwise(F.col("cluster_id")),
            )
    return _with_centroid_distance(clustered).select(
        "pump_id", "cluster_id", "distance"
    )


def _standardise_features(means: DataFrame) -> DataFrame:
    def compute_stats(feature: str) -> Column:
        return F.struct(
            F.avg(feature),
            F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)),
        )

    feature_stats = dict(
        zip(_FEATURE_COLUMNS, means.agg(*map(compute_stats, _FEATURE_COLUMNS)).first())
    )
    return means.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in feature_stats.items()
        }
    )


def _with_centroid_distance(clustered: DataFrame) -> DataFrame:
    centroids = clustered.groupBy("cluster_id").agg(
        F.struct(
            *(F.avg(feature).alias(feature) for feature in _FEATURE_COLUMNS)
        ).alias("centre")
    )
    squared_distance = sum(
        (F.col(feature) - F.col("centre")[feature]) ** 2 for feature in _FEATURE_COLUMNS
    )
    # Broadcasting is safe because there are at most k centroids.
    return clustered.join(F.broadcast(centroids), "cluster_id").withColumn(
        "distance", F.sqrt(squared_distance)
    )
