"""K-means clustering of incident locations, e.g. for siting stations or patrols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.positions import is_valid_xy
from beatlake.operators import kmeans
from beatlake.operators.frames import create_literal_df
from beatlake.storage.scratch import materialize

# K-means is seeded from all positions, binned on a grid of this many cells per standard deviation.
CELLS_PER_DEVIATION = 24

# A centre has converged once it is within this distance of the mean of its incidents. The
# tolerance is capped at a tenth of the cell size.
CONVERGENCE_TOLERANCE_FEET = 80


def find_centres(
    incidents_df: DataFrame, x_col: str, y_col: str, count: int
) -> DataFrame:
    """Find ``count`` centres, numbered in (x, y) order, with incident counts and mean distances."""
    locations_df = materialize(
        incidents_df.filter(is_valid_xy(x_col, y_col))
        .groupBy(
            F.col(x_col).cast("double").alias("x"),
            F.col(y_col).cast("double").alias("y"),
        )
        .agg(F.count("*").alias("weight")),
        "places",
    )
    weight = F.col("weight")

    def weighted_mean(value):
        return F.sum(value * weight) / F.sum(weight)

    variances = [
        weighted_mean(F.col(axis) ** 2) - weighted_mean(F.col(axis)) ** 2
        for axis in "xy"
    ]
    stddev = locations_df.agg(F.sqrt(F.greatest(*variances, F.lit(1.0)))).first()[0]
    cell_size = stddev / CELLS_PER_DEVIATION
    binned_df = locations_df.groupBy(
        F.floor(F.col("x") / cell_size), F.floor(F.col("y") / cell_size)
    ).agg(
        F.array(weighted_mean(F.col("x")), weighted_mean(F.col("y"))).alias("vector"),
        F.sum(weight).alias("weight"),
    )

    points_df = locations_df.select(F.array("x", "y").alias("vector"), weight)
    initial_centres = kmeans.seed_centres(binned_df, dimensions=2, k=count)
    centres = kmeans.refine_centres(
        points_df,
        initial_centres,
        count,
        tolerance=min(CONVERGENCE_TOLERANCE_FEET, cell_size / 10),
    )

    centre_rows = [
        (cluster_id, *centre)
        for cluster_id, centre in enumerate(centres.tolist(), start=1)
    ]
    cluster_stats_df = (
        kmeans.assign_clusters(points_df, centres)
        .groupBy(F.col("cluster").alias("center_no"))
        .agg(
            F.sum(weight).alias("records"),
            weighted_mean(F.col("distance")).alias("avg_feet"),
        )
    )
    centres_df = create_literal_df(
        incidents_df.sparkSession, centre_rows, "center_no int, x double, y double"
    )
    return centres_df.join(cluster_stats_df, "center_no")
