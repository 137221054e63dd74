"""Search range and output schema for the spatiotemporal neighbour search."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points are distinct rows of ``type``, ``x``, ``y`` (feet) and ``t`` (seconds), with a ``weight``.
POINT_COLUMNS = ("type", "x", "y", "t", "weight")
NEIGHBOUR_COLUMNS = ("near_x", "near_y", "near_t", "near_weight")
NEIGHBOURS_SCHEMA = (
    "type string, x double, y double, t bigint, weight bigint, "
    "near_x double, near_y double, near_t bigint, near_weight bigint"
)


@dataclass(frozen=True)
class SearchRange:
    """Radius and lookback window of a neighbour search.

    A neighbour has the same type, is at most ``feet`` away, and occurred between ``min_seconds``
    and ``seconds`` earlier, inclusive.
    """

    feet: float
    seconds: int
    min_seconds: int = 0

    @property
    def cell_size(self) -> tuple[float, float, int]:
        """Cell size in x, y and t. Any two points in a cell are within ``feet`` and ``seconds``."""
        return 0.7 * self.feet, 0.7 * self.feet, self.seconds

    def cell_name(self, x: str, y: str, t: str) -> Column:
        """Return a string ID for the cell that contains a point."""
        indexes = [
            F.floor(F.col(c) / size) for c, size in zip((x, y, t), self.cell_size)
        ]
        return F.concat_ws(",", *indexes, "type")
