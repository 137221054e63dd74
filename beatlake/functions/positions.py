"""Coordinate validation and grid indexing. Sources encode missing coordinates as 0 or empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LATITUDE = 90
MAX_LONGITUDE = 180
MAX_FEET = 10_000_000


def _is_valid_coordinate(coordinate: Column | str, limit: int) -> Column:
    magnitude = F.abs(coordinate)
    # Spark sorts NaN above every number, so the upper bound excludes both NaN and infinity.
    return magnitude.isNotNull() & (magnitude > 0) & (magnitude <= limit)


def is_valid_lat_lon(latitude: Column | str, longitude: Column | str) -> Column:
    """Check that latitude and longitude are non-null, finite, nonzero and in range. Never null."""
    return _is_valid_coordinate(latitude, MAX_LATITUDE) & _is_valid_coordinate(
        longitude, MAX_LONGITUDE
    )


def is_valid_xy(x: Column | str, y: Column | str) -> Column:
    """Check that both planar coordinates are non-null, finite, nonzero and in range. Never null."""
    return _is_valid_coordinate(x, MAX_FEET) & _is_valid_coordinate(y, MAX_FEET)


def grid_index(degrees: Column, cells_per_degree: Column | int) -> Column:
    """Return the grid row or column index for a latitude or longitude."""
    return F.floor(degrees.cast("double") * cells_per_degree).cast("int")
