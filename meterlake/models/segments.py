"""K-means segmentation of locations by daily load shape, independent of usage magnitude."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.session import run_concurrently
from meterlake.sources.scratch import materialize

_HOURS = 24

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 100


def assign_segments(load_shapes: DataFrame, segment_count: int) -> DataFrame:
    """Cluster locations and return each one's normalized `shape` and assigned `segment`.

    Only locations with a complete, non-zero load shape are included. The result has fewer than
    `segment_count` segments only if there are fewer distinct shapes.
    """
    shapes = materialize(_normalize_load_shapes(load_shapes))
    k = shapes.select("shape").distinct().limit(segment_count).count()
    if k < 2:
        return shapes.withColumn("segment", F.lit(0))
    features_df = shapes.withColumn("features", array_to_vector(F.col("shape")))
    k_means = partial(
        KMeans, k=k, initSteps=k, maxIter=_MAX_ITERATIONS, predictionCol="segment"
    )
    fit_jobs = [partial(k_means(seed=seed).fit, features_df) for seed in _SEEDS]
    best_model = min(
        run_concurrently(shapes.sparkSession, fit_jobs),
        key=lambda m: m.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each segment's `size` and centroid (`centre`), the mean of its members' shapes."""
    centroid = F.array(*(F.avg(F.col("shape")[hour]) for hour in range(_HOURS)))
    return assignments.groupBy("segment").agg(
        F.count("*").alias("size"), centroid.alias("centre")
    )


def compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute each location's squared Euclidean `distance` from its segment's centroid."""
    squared_diffs = F.zip_with(
        "shape", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    broadcast_centroids = F.broadcast(centroids)  # Only one row per segment.
    return assignments.join(broadcast_centroids, "segment").select(
        "service_point_id", "segment", distance.alias("distance")
    )


def _normalize_load_shapes(load_shapes: DataFrame) -> DataFrame:
    hourly_usage = F.sort_array(F.collect_list(F.struct("hour_of_day", "mean_usage")))
    normalized = F.transform("hours", lambda hour: hour.mean_usage / F.col("largest"))
    return (
        load_shapes.groupBy("service_point_id")
        .agg(hourly_usage.alias("hours"), F.max(F.abs("mean_usage")).alias("largest"))
        .filter((F.array_size("hours") == _HOURS) & (F.col("largest") > 0))
        .select("service_point_id", normalized.alias("shape"))
    )
