"""Exact spatiotemporal range join that finds each point's earlier neighbours without a cross join.

Space and time are partitioned into tiles, and each point queries the tiles that overlap its search
range. Small tiles use a plain join. Skewed tiles are salted into slices, and each task handles
whole bounding boxes of points at once using cumulative sums over time.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from beatlake.geo.crowds import search
from beatlake.geo.reach import (
    NEIGHBOUR_COLUMNS,
    NEIGHBOURS_SCHEMA,
    POINT_COLUMNS,
    SearchRange,
)
from beatlake.storage.scratch import materialize

TILE_KEY_COLUMNS = ("type", "tile_x", "tile_y", "tile_t")

# Tile size in cells. At this size a point queries just over two tiles on average.
TILE_CELLS_ACROSS = 8
TILE_CELLS_IN_TIME = 4

SKEWED_TILE_THRESHOLD = 1000
POINTS_PER_SLICE = 200_000
QUERY_POINTS_PER_TASK = 100_000


def find_neighbours(
    points: DataFrame,
    search_range: SearchRange,
    witnesses_only: bool = False,
    crowded_tile_points: int = SKEWED_TILE_THRESHOLD,
    slice_points: int = POINTS_PER_SLICE,
) -> DataFrame:
    """Return one row per point and group of neighbours within ``search_range``.

    Each group lies in a single cell. The ``near_`` columns hold the group's weight and a
    representative point of that cell. Every neighbour of a point is in exactly one of its groups.
    ``points`` is read several times, so it should be materialized. Set ``witnesses_only`` when only
    cell connectivity is needed: a row may then be omitted if another links the same two cells.
    """
    candidates = points.select(
        "*", *(index.alias(name) for name, index in _tile_key(search_range).items())
    )
    queries = points
    for name, tiles in _tiles_in_range(search_range).items():
        queries = queries.withColumn(name, F.explode(tiles))

    tile_sizes = candidates.groupBy(*TILE_KEY_COLUMNS).agg(
        F.count("*").alias("present")
    )
    skewed_tiles = materialize(
        tile_sizes.filter(F.col("present") > crowded_tile_points), "crowded-tiles"
    )
    if skewed_tiles.isEmpty():
        return _join_tiles(queries, candidates, search_range)
    unskewed_sides = [
        side.join(skewed_tiles, list(TILE_KEY_COLUMNS), "left_anti")
        for side in (queries, candidates)
    ]
    skewed_matches = _group_by_slice_pair(
        queries, candidates, skewed_tiles, slice_points
    ).applyInPandas(
        lambda pdf: search(pdf, search_range, witnesses_only), NEIGHBOURS_SCHEMA
    )
    return _join_tiles(*unskewed_sides, search_range).unionByName(skewed_matches)


def _tile_key(
    search_range: SearchRange, feet: float = 0, seconds: int = 0
) -> dict[str, Column]:
    """Return a point's tile key after offsetting x and y by ``feet`` and t by ``seconds``."""
    tile_width = search_range.cell_size[0] * TILE_CELLS_ACROSS
    return {
        "tile_x": F.floor((F.col("x") + feet) / tile_width),
        "tile_y": F.floor((F.col("y") + feet) / tile_width),
        "tile_t": F.floor(
            (F.col("t") + seconds) / (search_range.seconds * TILE_CELLS_IN_TIME)
        ),
    }


def _tiles_in_range(search_range: SearchRange) -> dict[str, Column]:
    padded_radius = search_range.feet * (1 + 1e-9)
    first = _tile_key(search_range, -padded_radius, -search_range.seconds)
    last = _tile_key(search_range, padded_radius)
    return {name: F.sequence(first[name], last[name]) for name in first}


def _join_tiles(
    queries: DataFrame, candidates: DataFrame, search_range: SearchRange
) -> DataFrame:
    neighbours = candidates.withColumnsRenamed(
        dict(zip(POINT_COLUMNS[1:], NEIGHBOUR_COLUMNS))
    )
    dx, dy, dt = (F.col(axis) - F.col(f"near_{axis}") for axis in "xyt")
    return (
        queries.join(neighbours, list(TILE_KEY_COLUMNS))
        .filter(dt.between(search_range.min_seconds, search_range.seconds))
        .filter(dx * dx + dy * dy <= search_range.feet**2)
        .select(*POINT_COLUMNS, *NEIGHBOUR_COLUMNS)
    )


def _group_by_slice_pair(
    queries: DataFrame,
    candidates: DataFrame,
    skewed_tiles: DataFrame,
    slice_points: int,
) -> GroupedData:
    """Salt both sides of each skewed tile and group by (query slice, candidate slice) pair."""
    slice_counts = materialize(
        queries.join(skewed_tiles, list(TILE_KEY_COLUMNS))
        .groupBy(
            *TILE_KEY_COLUMNS,
            F.ceil(F.col("present") / slice_points).alias("present_slices"),
        )
        .agg(F.count("*").alias("asking"))
        .withColumn("asking_slices", F.ceil(F.col("asking") / slice_points)),
        "tile-slices",
    )
    # Set the partition count explicitly: the search costs far more than its input size suggests.
    num_queries = slice_counts.agg(
        F.sum(F.col("asking") * F.col("present_slices"))
    ).first()[0]
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(num_queries / QUERY_POINTS_PER_TASK))

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(slice_counts, list(TILE_KEY_COLUMNS)).select(
            *TILE_KEY_COLUMNS,
            *POINT_COLUMNS[1:],
            F.lit(side == "asking").alias("asks"),
            F.pmod(F.xxhash64("x", "y", "t"), f"{side}_slices").alias(f"{side}_slice"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)).alias(
                f"{other_side}_slice"
            ),
        )

    pair_key = [*TILE_KEY_COLUMNS, "asking_slice", "present_slice"]
    salted = salt_and_replicate(queries, "asking", "present").unionByName(
        salt_and_replicate(candidates, "present", "asking")
    )
    return salted.repartition(num_partitions, *pair_key).groupBy(*pair_key)
