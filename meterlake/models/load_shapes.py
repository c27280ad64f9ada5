"""Cluster daily load shapes with k-means."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    rint,
    sqrt,
    transform,
    zip_with,
)

from meterlake.analytics.peers import HOURS_PER_DAY, load_shapes
from meterlake.schemas import READINGS
from meterlake.session import run_concurrently
from meterlake.sources.inputs import read_input
from meterlake.sources.lake import Lake
from meterlake.sources.scratch import cached, materialise_and_count

NUM_CLUSTERS = 5
# k-means can converge to a poor local optimum, so keep the best of several initialisations.
SEEDS = (1, 2, 3)
_METERS_PER_TASK = 50_000


def cluster_load_shapes(lake: Lake, readings: DataFrame) -> DataFrame:
    """Assign each meter to a cluster, and save the centroids with their meter counts."""
    shapes, meter_count = materialise_and_count(load_shapes(readings))
    assignments = _assign_clusters(shapes, meter_count)
    centroid = array(*[avg(col("shape")[hour]) for hour in range(HOURS_PER_DAY)])
    centroids = lake.save(
        lake.output_path("models", "load_shapes"),
        assignments.groupBy("cluster_no").agg(
            count("*").alias("meter_count"), centroid.alias("centre")
        ),
    )
    squared_diffs = zip_with("shape", "centre", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Small enough to broadcast: one row per cluster.
    return assignments.join(broadcast(centroids), "cluster_no", "left").select(
        "meter_id", "mean_power", "cluster_no", distance.alias("centre_distance")
    )


def _assign_clusters(shapes: DataFrame, meter_count: int) -> DataFrame:
    quantised_shape = transform("shape", lambda value: rint(value * 1e6))
    num_clusters = len(shapes.select(quantised_shape).distinct().head(NUM_CLUSTERS))
    if num_clusters < 2:
        return shapes.withColumn("cluster_no", lit(0))
    estimator = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=100,
        tol=1e-3,
        predictionCol="cluster_no",
    )

    # Initialisation depends on partitioning and row order, so fix both for reproducibility.
    vectors = shapes.withColumn("features", array_to_vector("shape"))
    partitioned = vectors.repartition(
        math.ceil(meter_count / _METERS_PER_TASK), "meter_id"
    )
    with cached(partitioned.sortWithinPartitions("meter_id")) as training:
        fit_jobs = [
            partial(estimator.fit, training, {estimator.seed: seed}) for seed in SEEDS
        ]
        models = run_concurrently(shapes.sparkSession, *fit_jobs)
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's load shape cluster (of up to five) and distance to its centroid."""
    return cluster_load_shapes(
        Lake.scratch(spark), read_input(spark, data_dir, READINGS)
    )
