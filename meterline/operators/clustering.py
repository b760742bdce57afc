"""Pickup hot spots by k-means over pickup positions.

Spark ML's k-means (k-means|| seeding, then Lloyd iterations, each one
distributed pass) runs until no center moves, so every point ends nearer
its own center than any other and each center is the mean of its points.
The result table is then computed from that assignment with one grouped
aggregate.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.sources.workspace import checkpoint_root

POSITION = ["pickup_latitude", "pickup_longitude"]


def pickup_hotspots(silver: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 1000) -> DataFrame:
    """``k`` pickup clusters: ``cluster_id``, ``center_latitude``, ``center_longitude``, ``trips``.

    Points are positions in degrees, repeats counted. The point table is
    checkpointed to the shared checkpoint folder so the iterations reread
    stored points instead of recomputing Silver, and survive lost executors.
    """
    checkpoint_root(silver.sparkSession)
    points = VectorAssembler(inputCols=POSITION, outputCol="features").transform(
        silver.select(*POSITION)
    ).checkpoint(eager=True)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features",
                   predictionCol="cluster_id").fit(points)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"centers still moved after {max_iter} iterations; allow more with max_iter")
    assigned = model.transform(points)
    return assigned.groupBy("cluster_id").agg(
        F.avg("pickup_latitude").alias("center_latitude"),
        F.avg("pickup_longitude").alias("center_longitude"),
        F.count(F.lit(1)).alias("trips"),
    ).select(F.col("cluster_id").cast("int"), "center_latitude", "center_longitude", "trips")
