"""Near-repeat analysis: offences of the same type that are close in space and time."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlake.functions.dates import from_epoch_seconds, to_epoch_seconds
from beatlake.functions.positions import is_valid_xy
from beatlake.geo.neighbours import find_neighbours
from beatlake.geo.reach import POINT_COLUMNS, SearchRange
from beatlake.operators.components import connected_components
from beatlake.storage.scratch import materialize

NEAR_REPEAT_RANGE = SearchRange(feet=500, seconds=168 * 3600)


def select_geocoded_offenses(incidents: DataFrame) -> DataFrame:
    """Select ``type``, ``x``, ``y``, ``t`` and ``beat`` from rows with a type and valid x and y."""
    is_valid = F.col("primary_type").isNotNull() & is_valid_xy(
        "x_coordinate", "y_coordinate"
    )
    return incidents.filter(is_valid).select(
        F.lower("primary_type").alias("type"),
        F.col("x_coordinate").cast("double").alias("x"),
        F.col("y_coordinate").cast("double").alias("y"),
        to_epoch_seconds(F.col("timestamp")).alias("t"),
        "beat",
    )


def near_repeats(
    offenses: DataFrame, search_range: SearchRange = NEAR_REPEAT_RANGE, **search_options
) -> DataFrame:
    """Count, per type and year, the offences with a strictly earlier one within ``search_range``.

    ``search_options`` are forwarded to :func:`~beatlake.geo.neighbours.find_neighbours`.
    """
    points = materialize(_weighted_points(offenses), "points")
    year = F.year(from_epoch_seconds("t")).alias("yr")
    repeat_counts = (
        find_neighbours(points, replace(search_range, min_seconds=1), **search_options)
        .groupBy(*POINT_COLUMNS)
        .agg(F.sum("near_weight").alias("forerunners"))
        .groupBy("type", year)
        .agg(
            F.sum("weight").alias("near_repeats"),
            F.sum(F.col("weight") * F.col("forerunners")).alias("forerunners"),
        )
    )
    return (
        points.groupBy("type", year)
        .agg(F.sum("weight").alias("records"))
        .join(repeat_counts, ["type", "yr"], "left")
        .fillna(0)
        .withColumn("near_repeat_rate", F.col("near_repeats") / F.col("records"))
    )


def series(
    offenses: DataFrame,
    search_range: SearchRange = NEAR_REPEAT_RANGE,
    min_records: int = 3,
    **search_options
) -> DataFrame:
    """Find series: connected components of offences linked within ``search_range``.

    All offences in a cell are connected, so the graph has one node per cell rather than per
    offence. This bounds each node's degree to a few dozen, regardless of its offence count.
    """
    offenses = materialize(offenses, "offenses")
    points = materialize(_weighted_points(offenses), "points")
    edges = (
        find_neighbours(points, search_range, witnesses_only=True, **search_options)
        .filter("x <> near_x OR y <> near_y OR t <> near_t")
        .select(
            search_range.cell_name("x", "y", "t").alias("a"),
            search_range.cell_name("near_x", "near_y", "near_t").alias("b"),
        )
    )
    cell_beat_stats = (
        offenses.withColumn("node", search_range.cell_name("x", "y", "t"))
        .groupBy("type", "node", "beat")
        .agg(
            F.min(F.struct("t", "x", "y")).alias("first"),
            F.max("t").alias("last_t"),
            F.count("*").alias("records"),
        )
    )
    return (
        cell_beat_stats.join(connected_components(edges), "node", "left")
        .groupBy("type", F.coalesce("component", "node"))
        .agg(
            F.min("first").alias("first"),
            F.max("last_t").alias("last_t"),
            F.sum("records").alias("records"),
            F.count_distinct("beat").alias("beats"),
        )
        .filter(F.col("records") >= min_records)
        .select(
            "type",
            from_epoch_seconds("first.t").alias("first_time"),
            F.col("first.x").alias("first_x"),
            F.col("first.y").alias("first_y"),
            from_epoch_seconds("last_t").alias("last_time"),
            "records",
            "beats",
        )
    )


def _weighted_points(offenses: DataFrame) -> DataFrame:
    return offenses.groupBy("type", "x", "y", "t").agg(F.count("*").alias("weight"))
