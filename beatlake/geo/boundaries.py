"""Point-in-polygon join of incidents to police areas, treating longitude and latitude as planar.

Implemented as an equi-join on grid cells. Each boundary is indexed at a resolution suited to its
own size, so it covers at most a few dozen cells regardless of the size of the other boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlake.functions.positions import MAX_LATITUDE, MAX_LONGITUDE, is_valid_lat_lon
from beatlake.functions.values import row_count
from beatlake.storage.scratch import materialize

# Cell sizes in degrees are powers of this factor. Fewer distinct sizes mean fewer lookups per point.
CELL_SIZE_FACTOR = 8.0
MIN_EXTENT = 1e-5


def count_by_containing_area(incidents_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Count incidents by city, recorded ``area`` and the area of that city that contains them.

    Containment uses the even-odd rule and includes points on the boundary. ``found_area`` is the
    minimum ``area`` value if several areas match, and null if none do.
    """
    index_df = materialize(_build_cell_index(_build_rings(areas_df)), "boundary-index")
    cell_sizes = [row.side for row in index_df.select("side").distinct().collect()] or [
        1.0
    ]

    point_keys = ["city", "recorded_area", "x", "y"]
    points_df = (
        incidents_df.filter(is_valid_lat_lon("latitude", "longitude"))
        .groupBy(
            "city",
            F.col("area").alias("recorded_area"),
            F.col("longitude").cast("double").alias("x"),
            F.col("latitude").cast("double").alias("y"),
        )
        .agg(row_count())
    )
    point_cells_df = points_df.withColumn("side", F.explode(F.lit(cell_sizes))).select(
        *point_keys,
        "records",
        _cell_key(_grid_index("x"), _grid_index("y")).alias("looked_up")
    )
    in_bbox = F.col("x").between(F.col("west"), F.col("east")) & F.col("y").between(
        F.col("south"), F.col("north")
    )
    return (
        point_cells_df.join(
            index_df.drop("city"), F.col("looked_up") == F.col("cell"), "left"
        )
        .withColumn(
            "holder",
            F.when(in_bbox & _contains_point(F.col("x"), F.col("y")), F.col("area")),
        )
        .groupBy(*point_keys, "records")
        .agg(F.min("holder").alias("found_area"))
        .groupBy("city", "recorded_area", "found_area")
        .agg(F.sum("records").alias("records"))
    )


def _build_rings(areas_df: DataFrame) -> DataFrame:
    """Convert valid boundaries to ``edges`` and a bounding box clamped to the lat/lon range."""
    ring = F.col("boundary")

    def is_finite(vertex: Column) -> Column:
        infinity = float("inf")
        return (
            (F.abs(vertex.lon) < infinity) & (F.abs(vertex.lat) < infinity)
        ).eqNullSafe(True)

    def build_edge(start: Column, index: Column) -> Column:
        end = F.get(ring, (index + 1) % F.size(ring))
        return F.struct(start.alias("start"), end.alias("end"))

    def clamp(degrees: Column, limit: int) -> Column:
        return F.least(F.greatest(degrees, F.lit(-limit)), F.lit(limit))

    return areas_df.filter((F.size(ring) >= 3) & F.forall(ring, is_finite)).select(
        "city",
        "area",
        F.transform(ring, build_edge).alias("edges"),
        clamp(F.array_min(ring.lon), MAX_LONGITUDE).alias("west"),
        clamp(F.array_max(ring.lon), MAX_LONGITUDE).alias("east"),
        clamp(F.array_min(ring.lat), MAX_LATITUDE).alias("south"),
        clamp(F.array_max(ring.lat), MAX_LATITUDE).alias("north"),
    )


def _build_cell_index(rings_df: DataFrame) -> DataFrame:
    """Build a spatial index with one row per ring and grid cell that its bounding box intersects.

    Rays are cast along the point's latitude, so each cell keeps only edges that intersect its row.
    """

    def intersects_row(edge: Column) -> Column:
        endpoint_rows = [
            edge[endpoint].lat / F.col("side") for endpoint in ("start", "end")
        ]
        return (F.least(*endpoint_rows) <= F.col("row") + 1) & (
            F.greatest(*endpoint_rows) >= F.col("row")
        )

    extent = F.greatest(
        F.col("east") - F.col("west"),
        F.col("north") - F.col("south"),
        F.lit(MIN_EXTENT),
    )
    return (
        rings_df.withColumn(
            "side", F.pow(CELL_SIZE_FACTOR, F.floor(F.log(CELL_SIZE_FACTOR, extent)))
        )
        .withColumn(
            "column", F.explode(F.sequence(_grid_index("west"), _grid_index("east")))
        )
        .withColumn(
            "row", F.explode(F.sequence(_grid_index("south"), _grid_index("north")))
        )
        .withColumn("cell", _cell_key(F.col("column"), F.col("row")))
        .withColumn("edges", F.filter("edges", intersects_row))
        .drop("column", "row")
    )


def _grid_index(coordinate_col: str) -> Column:
    return F.floor(F.col(coordinate_col) / F.col("side"))


def _cell_key(column: Column, row: Column) -> Column:
    return F.struct("city", "side", column.alias("column"), row.alias("row"))


def _contains_point(x: Column, y: Column) -> Column:
    def cross_product(edge: Column) -> Column:
        """Return a positive value if the point is left of the directed edge, zero if collinear."""
        start, end = edge["start"], edge["end"]
        return (end.lon - start.lon) * (y - start.lat) - (end.lat - start.lat) * (
            x - start.lon
        )

    def is_on_edge(edge: Column) -> Column:
        start, end = edge["start"], edge["end"]
        return (
            y.between(F.least(start.lat, end.lat), F.greatest(start.lat, end.lat))
            & x.between(F.least(start.lon, end.lon), F.greatest(start.lon, end.lon))
            & (cross_product(edge) == 0)
        )

    def crosses_eastward_ray(edge: Column) -> Column:
        ends_above = edge["end"].lat > y
        return ((edge["start"].lat > y) != ends_above) & (
            (cross_product(edge) > 0) == ends_above
        )

    return (F.size(F.filter("edges", crosses_eastward_ray)) % 2 == 1) | F.exists(
        "edges", is_on_edge
    )
