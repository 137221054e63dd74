"""Weighted k-means that runs to convergence and leaves no cluster empty.

MLlib's k-means|| produces several initialisations from all points, and the best is then refined.

Points are distinct rows of ``vector``, an array of doubles, with a ``weight``.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.session import run_concurrently
from beatlake.storage.scratch import materialize

NUM_STARTS = 6
ITERATIONS_PER_START = 15

# Unroll the distance expression up to this many dimensions so that Spark can use codegen for it.
UNROLLED_DIMENSIONS = 4


def seed_centres(points: DataFrame, dimensions: int, k: int) -> np.ndarray:
    """Return up to ``k`` initial centres from the lowest-cost of several runs over all points."""
    points = materialize(points.select("vector", "weight"), "points")
    first_rows = points.take(k + 1)
    if len(first_rows) <= k or k == 1:
        return np.array([row.vector for row in first_rows[:k]]).reshape(-1, dimensions)

    def fit_kmeans(seed: int) -> tuple[float, list]:
        estimator = KMeans(
            weightCol="weight", k=k, seed=seed, maxIter=ITERATIONS_PER_START
        )
        model = estimator.fit(points.withColumn("features", array_to_vector("vector")))
        return model.summary.trainingCost, np.array(model.clusterCenters()).tolist()

    return np.array(
        min(run_concurrently(points.sparkSession, fit_kmeans, range(NUM_STARTS)))[1]
    )


def refine_centres(
    points: DataFrame, centres: np.ndarray, k: int, tolerance: float
) -> np.ndarray:
    """Run Lloyd's algorithm until each centre is within ``tolerance`` of its cluster's mean.

    Returns ``k`` centres in ascending order, or one per point if there are fewer points.
    """
    while len(centres):
        centres = np.unique(centres, axis=0)
        assignments = assign_clusters(points, centres)
        cluster_stats = (
            assignments.select(
                "cluster", "weight", F.posexplode("vector").alias("axis", "value")
            )
            .groupBy("cluster", "axis")
            .agg(
                (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")),
                F.count("*"),
            )
            .collect()
        )
        means = np.array([mean for _, _, mean, _ in sorted(cluster_stats)]).reshape(
            -1, centres.shape[1]
        )
        splittable_clusters = {
            cluster for cluster, _, _, num_points in cluster_stats if num_points > 1
        }
        if not splittable_clusters:
            return np.unique(means, axis=0)
        if len(means) < k:
            candidates = assignments.filter(F.col("cluster").isin(splittable_clusters))
            farthest_point = (
                candidates.orderBy(F.desc("distance"), "vector").first().vector
            )
            means = np.vstack([means, farthest_point])
        elif (
            len(means) == len(centres)
            and _max_centre_shift(centres, means) <= tolerance
        ):
            break
        centres = means
    return centres


def assign_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's 1-based ``cluster`` index and ``distance``; ties go to the first."""
    squared_distances = F.array(
        [_squared_distance(centre) for centre in centres.tolist()]
    )
    min_squared_distance = F.array_min("squares")
    return (
        points.withColumn("squares", squared_distances.cast("array<double>"))
        .withColumn(
            "cluster", F.array_position("squares", min_squared_distance).cast("int")
        )
        .withColumn("distance", F.sqrt(min_squared_distance))
        .drop("squares")
    )


def _max_centre_shift(old_centres: np.ndarray, new_centres: np.ndarray) -> float:
    return np.linalg.norm(new_centres - old_centres, axis=1).max()


def _squared_distance(centre: Sequence[float]) -> Column:
    literals = [f"{value!r}D" for value in centre]
    if len(centre) <= UNROLLED_DIMENSIONS:
        diffs = [f"(vector[{axis}] - ({value}))" for axis, value in enumerate(literals)]
        return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))
    squared_diffs = (
        f"zip_with(vector, array({', '.join(literals)}), (a, b) -> (a - b) * (a - b))"
    )
    return F.expr(f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)")
