"""Incident counts on a latitude/longitude grid, and hotspot regions of adjacent dense cells."""

from collections.abc import Sequence
from math import lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.functions.positions import grid_index, is_valid_lat_lon
from beatlake.functions.text import lower_trim
from beatlake.functions.values import row_count
from beatlake.operators.components import connected_components
from beatlake.operators.ranking import most_frequent
from beatlake.storage.scratch import materialize

ZOOM_LEVELS = (10, 100, 1000)

# Edges are undirected, so four of the eight neighbour offsets cover every adjacent pair.
FORWARD_NEIGHBOUR_OFFSETS = [[0, 1], [1, -1], [1, 0], [1, 1]]


def aggregate_by_grid(
    incidents: DataFrame, levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Return the incident count and most frequent type per cell at each zoom level.

    ``levels`` are in cells per degree. Incidents are counted once, at the least common multiple
    of the levels, and those counts are rolled up.
    """
    base_resolution = lcm(*levels)
    rollup_indexes = {
        index: F.floor(
            F.col(index).cast("bigint") * F.col("cells_per_degree") / base_resolution
        ).cast("int")
        for index in ("cell_row", "cell_col")
    }
    cell_key = ["city", "cells_per_degree", "cell_row", "cell_col"]
    return (
        _count_by_cell(incidents, base_resolution, lower_trim("type").alias("type"))
        .withColumn("cells_per_degree", F.explode(F.lit(list(levels))))
        .withColumns(rollup_indexes)
        .groupBy(*cell_key, "type")
        .agg(F.sum("records").alias("records"))
        .groupBy(*cell_key)
        .agg(F.sum("records").alias("records"), most_frequent("type").alias("top_type"))
    )


def find_hotspot_regions(
    incidents: DataFrame, cells_per_degree: int = 250, density_factor: float = 1.5
) -> DataFrame:
    """Label each dense cell with its region, a connected component of adjacent dense cells.

    A cell is dense if its count is at least ``density_factor`` times the mean of its city's
    non-empty cells. A region is identified by its minimum (row, column) cell.
    """
    cells = materialize(_count_by_cell(incidents, cells_per_degree), "cells")
    city_totals = cells.groupBy("city").agg(
        F.sum("records").alias("all"), F.count("*").alias("occupied")
    )
    row, column = F.col("cell_row"), F.col("cell_col")
    dense_cells = materialize(
        cells.join(materialize(city_totals, "city-means"), "city")
        .filter(
            F.col("records").cast("double") * F.col("occupied")
            >= density_factor * F.col("all")
        )
        .select(*cells.columns, _cell_id(row, column).alias("node")),
        "dense-cells",
    )

    offset = F.col("step")
    edges = (
        dense_cells.withColumn("step", F.explode(F.lit(FORWARD_NEIGHBOUR_OFFSETS)))
        .select(
            F.col("node").alias("a"),
            _cell_id(row + offset[0], column + offset[1]).alias("b"),
        )
        .join(dense_cells.select(F.col("node").alias("b")), "b")
    )
    labelled_cells = dense_cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    min_cell = F.min(F.struct(row, column))
    regions = labelled_cells.groupBy("component").agg(
        min_cell["cell_row"].alias("region_row"),
        min_cell["cell_col"].alias("region_col"),
        F.count("*").alias("region_cells"),
        F.sum("records").alias("region_records"),
    )
    return labelled_cells.join(regions, "component").drop("component", "node")


def _count_by_cell(
    incidents: DataFrame, cells_per_degree: int, *extra_keys: Column
) -> DataFrame:
    return (
        incidents.filter(is_valid_lat_lon("latitude", "longitude"))
        .groupBy(
            "city",
            grid_index(F.col("latitude"), cells_per_degree).alias("cell_row"),
            grid_index(F.col("longitude"), cells_per_degree).alias("cell_col"),
            *extra_keys,
        )
        .agg(row_count())
    )


def _cell_id(row: Column, column: Column) -> Column:
    return F.concat_ws(",", row, column, "city")
