"""Equi-join keys for point-in-box joins where the points are not aligned to a grid.

Keys come from a few nested tile grids. A box is assigned to the finest grid on which it spans only a few tiles, and
a point to one tile on every grid. A point inside a box therefore shares exactly one key with it, and a box of any
size has a bounded number of keys. Join on ``TILE_JOIN_KEYS``, then filter with ``geo.is_inside_box``.

``scale`` (at least 1) multiplies the tile size of every grid. A point and a box must use the same scale to match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tidewright.functions import geo
from tidewright.functions.numbers import to_exact_double

TILE_JOIN_KEYS = ["tile_degrees", "tile_row", "tile_col"]

# Coordinates are clamped to the limit, so any box fits on the coarsest grid.
TILE_DEGREES = (0.125, 2.0, 32.0)
MAX_TILES_ACROSS = 8
COORDINATE_LIMIT = 180.0


def explode_points_to_tiles(
    points: DataFrame, scale: Column | float = 1.0
) -> DataFrame:
    """Explode each point into one row per grid, keyed by the tile containing its ``lat`` and ``lon``."""
    points_per_grid = points.withColumn(
        "tile_degrees", explode(array([lit(size * scale) for size in TILE_DEGREES]))
    )
    return points_per_grid.withColumns(
        {"tile_row": _tile_index("lat"), "tile_col": _tile_index("lon")}
    )


def explode_boxes_to_tiles(boxes: DataFrame, scale: Column | float = 1.0) -> DataFrame:
    """Explode each valid box into one row per overlapping tile on its assigned grid."""
    span = expr("greatest(north - south, east - west)")
    candidate_sizes = [
        when(span <= size * scale * MAX_TILES_ACROSS, size * scale)
        for size in TILE_DEGREES[:-1]
    ]
    return (
        boxes.filter(geo.is_valid_box())
        .withColumn(
            "tile_degrees", coalesce(*candidate_sizes, lit(TILE_DEGREES[-1] * scale))
        )
        .withColumn(
            "tile_row", explode(sequence(_tile_index("south"), _tile_index("north")))
        )
        .withColumn(
            "tile_col", explode(sequence(_tile_index("west"), _tile_index("east")))
        )
    )


def _tile_index(coordinate: str) -> Column:
    clamped = least(
        greatest(to_exact_double(coordinate), lit(-COORDINATE_LIMIT)),
        lit(COORDINATE_LIMIT),
    )
    return floor(clamped / col("tile_degrees")).cast("int")
