"""Branch-and-bound search of the tile index for tiles that may contain a probe's nearest reading.

Each side of a minimum bounding box touches a reading, which gives an upper bound on the distance to the nearest one
(Roussopoulos, Kelley and Vincent, "Nearest Neighbor Queries", 1995). A box beyond the smallest upper bound cannot
contain the nearest reading or a tie, so it is pruned. This leaves only a few candidate tiles per probe, whether the
probe is inside the coverage area or far outside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    first,
    greatest,
    least,
    lit,
    nanvl,
    nth_value,
    struct,
)

from tidewright.operators.grouping import hashed_window
from tidewright.operators.tile_index import TileIndex, TilingConfig

# Tiles are large because searching within a tile is cheap. The fan-out is small because bounds only tighten between
# levels.
TILING = TilingConfig(cells=32, fan_out=4)

# Approximate search uses small tiles to minimize the number of rows shuffled.
FINE_TILING = TilingConfig(cells=8, fan_out=4)


def squared_search_bound(radius: float | None) -> Column:
    """Return the squared search radius, padded slightly so that rounding error never excludes a reading."""
    return lit(float("inf") if radius is None else radius * radius * (1 + 1e-9))


def find_candidate_tiles(
    index: TileIndex,
    probes: DataFrame,
    keys: Sequence[str],
    count: int = 1,
    excess: float = 0.0,
) -> DataFrame:
    """Return one row per probe and tile that may contain one of the ``count`` nearest readings to a point in the probe.

    A probe is a bounding box in a snapshot, identified by ``keys``. Its ``bound`` column is the maximum squared
    distance to search. With ``excess``, tiles that could reduce the distance by at most that fraction are skipped.
    """
    # Bounds are ordered like readings: by distance, then latitude. Without the tie-breaker, a probe so far away that
    # all distances round to the same value would match the entire snapshot.
    lower_bound = struct(col("gap").alias("squared"), col("tile.south").alias("lat"))
    upper_bound = struct(col("reach").alias("squared"), col("tile.north").alias("lat"))
    probe_window = hashed_window(*keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def prune(candidates: DataFrame) -> DataFrame:
        return (
            candidates.withColumns(
                {
                    "gap": _min_squared_distance(),
                    "reach": _squared_distance_upper_bound(),
                }
            )
            .filter("gap <= bound")
            .withColumn(
                "to_beat",
                nth_value(upper_bound, count).over(
                    probe_window.orderBy("reach", "tile.north")
                ),
            )
            .filter(lower_bound <= col("to_beat"))
            .withColumn("bound", least("bound", "to_beat.squared"))
            .drop("to_beat")
        )

    tiles = index.search(probes, prune)
    if not excess:
        return tiles
    defines_bound = col("reach") <= col("bound")
    may_improve_beyond_tolerance = col("gap") * (1 + excess) ** 2 < col("bound")
    return tiles.filter(defines_bound | may_improve_beyond_tolerance)


def prune_dominated_tiles(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop candidate tiles that are farther than the probe's best tile from every point in the probe.

    ``candidates`` is the output of :func:`find_candidate_tiles` with ``count=1``. A single bound per probe is loose by
    the probe's length, which admits many tiles when the probe is far away. This check instead measures both tiles from
    the same point. The difference of their squared distances is concave along each axis, so its minimum is at an
    endpoint of the probe (Emrich et al., "Boosting Spatial Pruning", 2010).
    """

    def axis_margins(low: str, high: str) -> list[Column]:
        def margin_at(side: str, endpoint: str) -> Column:
            tile_distance = expr(
                f"greatest(tile.{low} - {endpoint}, {endpoint} - tile.{high}, 0D)"
            )
            best_side_distance = expr(f"best.{side} - {endpoint}")
            return (
                tile_distance * tile_distance - best_side_distance * best_side_distance
            )

        return [
            least(margin_at(side, low), margin_at(side, high)) for side in (low, high)
        ]

    lat_margins = axis_margins("south", "north")
    lon_margins = axis_margins("west", "east")
    min_margin = greatest(
        greatest(*lat_margins) + least(*lon_margins),
        least(*lat_margins) + greatest(*lon_margins),
    )
    best_tile_window = (
        hashed_window(*keys)
        .orderBy("reach", "tile.north")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    # Ignore margins that could be caused by rounding error or overflow.
    is_not_dominated = nanvl(min_margin, lit(0.0)) <= col("reach") * 1e-9
    return (
        candidates.withColumn("best", first("tile").over(best_tile_window))
        .filter(is_not_dominated)
        .drop("best")
    )


def _min_squared_distance() -> Column:
    """Return the squared distance between the closest points of the probe and the tile."""
    lat_distance = expr("greatest(tile.south - north, south - tile.north, 0D)")
    lon_distance = expr("greatest(tile.west - east, west - tile.east, 0D)")
    return lat_distance * lat_distance + lon_distance * lon_distance


def _squared_distance_upper_bound() -> Column:
    """Return an upper bound on the squared distance from any point in the probe to the tile's nearest reading."""

    def squared_side_distances(low: str, high: str) -> tuple[Column, Column]:
        distances = [
            expr(f"greatest(tile.{side} - {low}, {high} - tile.{side})")
            for side in (low, high)
        ]
        near = least(*distances)
        far = greatest(*distances)
        return near * near, far * far

    near_lat_sq, far_lat_sq = squared_side_distances("south", "north")
    near_lon_sq, far_lon_sq = squared_side_distances("west", "east")
    return least(near_lat_sq + far_lon_sq, far_lat_sq + near_lon_sq)
