"""Deterministic k-means over all points, using Spark's k-means|| initialisation and Lloyd iterations."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.neighbours import distance_sql
from forecourt.operators.parallel import run_concurrently
from forecourt.sources.scratch import materialize

_POINTS_PER_TASK, _MAX_PASSES = 200_000, 1000
# Each initialisation step finds about one outlying cluster, so run a few more steps than there are clusters.
_EXTRA_STEPS = 3


def k_means(points_df: DataFrame, num_clusters: int, restarts: int = 8) -> DataFrame:
    """Cluster points with `id` and `vector`, returning `id`, `cluster` and `distance` to the centroid.

    Clusters are numbered from 1 by their smallest id. There are fewer than `num_clusters` only if there are
    fewer distinct vectors. Each restart runs until no centroid moves, and the lowest-cost model is used.
    """
    first_row = points_df.first()
    if first_row is None:
        return points_df.selectExpr("id", "1 AS cluster", "0D AS distance")
    # Random initialisation depends on partitioning and row order, so derive both from the ids alone.
    partitioned_df = points_df.repartition(
        math.ceil(points_df.count() / _POINTS_PER_TASK), "id"
    ).sortWithinPartitions("id")
    features_df = partitioned_df.withColumn("features", array_to_vector("vector"))
    predictions_df = features_df.withColumn("prediction", F.lit(0))
    num_clusters = points_df.select("vector").distinct().limit(num_clusters).count()
    if num_clusters > 1:
        make_estimator = partial(
            KMeans,
            k=num_clusters,
            initSteps=num_clusters + _EXTRA_STEPS,
            tol=0.0,
            maxIter=_MAX_PASSES,
        )
        models = run_concurrently(
            points_df.sparkSession,
            *[
                partial(make_estimator(seed=seed).fit, features_df)
                for seed in range(restarts)
            ],
        )
        predictions_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    predictions_df = materialize(predictions_df.drop("features"))

    num_dims = len(first_row.vector)
    centroid = F.array(*[F.avg(F.col("vector")[dim]) for dim in range(num_dims)])
    clusters_df = predictions_df.groupBy("prediction").agg(
        F.min("id").alias("first_id"), centroid.alias("centre")
    )
    numbered_df = clusters_df.withColumn(
        "cluster", F.row_number().over(Window.orderBy("first_id"))
    )
    distance_expr = f"{distance_sql('vector', 'centre', num_dims)} AS distance"
    return predictions_df.join(F.broadcast(numbered_df), "prediction").selectExpr(
        "id", "cluster", distance_expr
    )
