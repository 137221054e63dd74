"""Cluster areas by their offence type distribution so that similar areas can be compared.

Profiles and centroids are stored as sparse rows joined on type, which supports any number of
types. Only k-means initialization uses dense vectors, built by feature hashing the types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.functions.values import row_count
from beatlake.operators import kmeans
from beatlake.storage.scratch import materialize

# With fewer incidents, an area's type distribution is mostly noise.
MIN_RECORDS = 10
HASHED_DIMENSIONS = 256
# Floating-point tolerance for comparing squared distances.
ROUNDING_TOLERANCE = 1e-13


def cluster_areas(incidents: DataFrame, clusters: int) -> DataFrame:
    """Return each ``area`` with its k-means cluster and its distance to the cluster centroid.

    An area's profile is the share of each lower-cased ``type``. Areas are weighted equally
    regardless of size. Clusters are numbered in order of their minimum ``area`` value.
    """
    counts = materialize(
        incidents.groupBy("area", F.lower("type").alias("type"))
        .agg(row_count())
        .dropna(),
        "area-types",
    )
    totals = counts.groupBy("area").agg(F.sum("records").alias("total"))
    counts = materialize(
        counts.join(totals.filter(F.col("total") >= MIN_RECORDS), "area"), "mix"
    )

    assignments = materialize(_assign_initial_clusters(counts, clusters), "members")
    while True:
        area_distances = materialize(
            _compute_centroid_distances(counts, assignments), "distances"
        )
        sq_dists = F.col("squares")
        assigned_sq_dist = F.element_at("squares", F.col("cluster"))
        has_closer_centroid = (
            assigned_sq_dist > F.array_min(sq_dists) + ROUNDING_TOLERANCE
        )
        num_reassigned, clusters_used, farthest = area_distances.agg(
            F.count_if(has_closer_centroid),
            F.max("cluster"),
            F.max(F.struct(assigned_sq_dist, "area")),
        ).first()
        if num_reassigned:
            new_cluster = F.when(
                has_closer_centroid, F.array_position(sq_dists, F.array_min(sq_dists))
            )
        elif (
            clusters_used
            and clusters_used < clusters
            and farthest[0] > 2 * ROUNDING_TOLERANCE
        ):
            new_cluster = F.when(F.col("area") == farthest.area, clusters_used + 1)
        else:
            distance = F.sqrt(F.greatest(assigned_sq_dist, F.lit(0.0))).alias(
                "distance"
            )
            cluster_no = F.col("cluster").alias("cluster_no")
            return area_distances.select("area", "records", cluster_no, distance)
        assignments = area_distances.select(
            "area", F.coalesce(new_cluster, "cluster").alias("cluster")
        )


def _assign_initial_clusters(counts: DataFrame, clusters: int) -> DataFrame:
    hash_bucket = F.pmod(F.hash("type"), F.lit(HASHED_DIMENSIONS)).alias("axis")
    signed_count = F.when(F.xxhash64("type") < 0, -F.col("records")).otherwise(
        F.col("records")
    )
    hashed_shares = counts.groupBy("area", hash_bucket).agg(
        (F.sum(signed_count) / F.max("total")).alias("share")
    )
    share_by_bucket = F.map_from_entries(
        F.collect_list(F.struct("axis", "share"))
    ).alias("by_axis")
    dense_expr = f"transform(sequence(0, {HASHED_DIMENSIONS - 1}), at -> coalesce(by_axis[at], 0D))"
    vectors = (
        hashed_shares.groupBy("area")
        .agg(share_by_bucket)
        .select("area", F.expr(dense_expr).alias("vector"))
    )
    points = vectors.groupBy("vector").agg(F.count("*").alias("weight"))
    centroids = kmeans.seed_centres(points, HASHED_DIMENSIONS, clusters)
    return kmeans.assign_clusters(vectors, centroids).select("area", "cluster")


def _compute_centroid_distances(counts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Renumber the clusters and compute each area's squared distance to every centroid."""
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("areas"), F.min("area")
    )
    cluster_stats = cluster_stats.orderBy("min(area)").collect()
    cluster_order = F.lit([row.cluster for row in cluster_stats]).cast("array<long>")
    shares = counts.join(assignments, "area").withColumn(
        "share", F.col("records") / F.col("total")
    )

    def to_double_array(columns: list[Column]) -> Column:
        return F.array(columns).cast("array<double>")

    def mean_share(cluster: int, num_areas: int) -> Column:
        return (
            F.sum(F.when(F.col("cluster") == cluster, F.col("share")).otherwise(0))
            / num_areas
        )

    means = to_double_array(
        [mean_share(row.cluster, row.areas) for row in cluster_stats]
    )
    centroids = materialize(shares.groupBy("type").agg(means.alias("means")), "centres")
    centroid_cols = [F.col("means")[i] for i in range(len(cluster_stats))]
    sq_norms = (
        centroids.groupBy()
        .agg(F.count("*"), to_double_array([F.sum(x**2) for x in centroid_cols]))
        .first()[1]
    )
    # Types missing from an area contribute their squared mean, which sq_norm already includes.
    sq_dists = [
        sq_norm + F.sum((F.col("share") - x) ** 2 - x**2)
        for x, sq_norm in zip(centroid_cols, sq_norms)
    ]
    cluster = (
        F.array_position(cluster_order, F.col("cluster").cast("long"))
        .cast("int")
        .alias("cluster")
    )
    by_area = shares.join(centroids, "type").groupBy(
        "area", F.col("total").alias("records"), cluster
    )
    return by_area.agg(to_double_array(sq_dists).alias("squares"))
