"""A hierarchical bounding-box index over each snapshot, used to join requests to only the relevant cells.

A single pass over the archive with map-side aggregation computes the bounding box of each square *tile* of grid cells.
Tiles are grouped into coarser parents until each snapshot has only a few at the top level. A search joins the levels
top-down, pruning boxes at each one, and only the remaining leaf tiles are shuffled with their readings. The tiling
bounds the size of every intermediate array and group, regardless of snapshot size or how often it was loaded.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructType

from tidewright.catalog import Catalog
from tidewright.functions import geo, times
from tidewright.functions.numbers import to_exact_double
from tidewright.kernels.tiles import SUBTOTAL_SCHEMA, deduplicate_readings
from tidewright.operators.filters import filter_finite_positions
from tidewright.operators.grouping import first_by, pack_by_key
from tidewright.operators.salting import SaltedJoinSide
from tidewright.schemas import EDGES, SNAPSHOT
from tidewright.sizing import broadcast_if_small, collect_if_small, fits_broadcast
from tidewright.sources.staging import stage

TILE_POSITION = ["tile_row", "tile_col"]
TILE_KEY = [*SNAPSHOT, *TILE_POSITION]

# Side length of a region in cells. A region is the part of a large snapshot processed by one task.
REGION_CELLS = 512

# A tile with more rows per cell than this is considered heavily duplicated.
MAX_ROWS_PER_CELL = 16

# Tiles with more rows per cell than this are deduplicated before searches receive them. The affected timestamps are
# collected to the driver, up to a limit.
REGION_SIZE_CELLS = 2
MAX_REPEATED_TIMES = 20_000


class TilingConfig(NamedTuple):
    """The side length of a tile in ``cells``, and of its parent in tiles (``fan_out``)."""

    cells: int
    fan_out: int


class _IndexLevel(NamedTuple):
    """An index level: one row per parent with its children in the ``tiles`` array, plus the total child count."""

    parents: DataFrame
    tile_count: int


class TileIndex:
    """A spatial index over ``observations``, which should already be filtered to the required snapshots.

    Building the index scans all observations unless precomputed ``counts`` from :func:`count_tiles` are provided.
    ``counts`` may contain several rows per tile, one for each load that added to it.
    """

    def __init__(
        self,
        observations: DataFrame,
        catalog: Catalog,
        tiling: TilingConfig,
        counts: DataFrame | None = None,
    ) -> None:
        self._rows = _with_tile_position(observations, catalog, tiling)
        if counts is None:
            tiles = stage(_aggregate_tiles(self._rows))
        else:
            tiles = stage(
                counts.groupBy(TILE_KEY).agg(
                    *geo.enclosing_box_aggs(), F.sum("row_count").alias("row_count")
                )
            )
        stats = _compute_tile_stats(tiles)
        self.snapshots = broadcast_if_small(
            tiles.select(SNAPSHOT).distinct(), stats.snapshots
        )
        self.has_crowded_tile = stats.fullest_tile > MAX_ROWS_PER_CELL * tiling.cells**2
        self._most_rows = REGION_SIZE_CELLS * tiling.cells**2
        oversized_tiles = tiles.filter(col("row_count") > self._most_rows)
        self._too_full = (
            oversized_tiles if stats.fullest_tile > self._most_rows else None
        )

        self._levels: list[_IndexLevel] = []
        parent_position = {
            name: floor(col(name) / tiling.fan_out) for name in TILE_POSITION
        }
        while stats.widest_snapshot > 4 * tiling.fan_out**2:
            tiles = stage(
                _group_by_parent(
                    _with_tile_struct(tiles).withColumns(parent_position), TILE_KEY
                )
            )
            self._levels.insert(
                0, _IndexLevel(tiles.select(*TILE_KEY, "tiles"), stats.tiles)
            )
            stats = _compute_tile_stats(tiles)
        roots = _group_by_parent(_with_tile_struct(tiles), SNAPSHOT)
        self._levels.insert(
            0, _IndexLevel(roots.select(*SNAPSHOT, "tiles"), stats.tiles)
        )
        self.has_parents = len(self._levels) > 1

    def search(
        self,
        requests: DataFrame,
        prune: Callable[[DataFrame], DataFrame],
        *,
        to_parents: bool = False,
    ) -> DataFrame:
        """Return one row per request and leaf ``tile`` that ``prune`` keeps at every level.

        Each request references a snapshot. ``prune`` receives one row per request and candidate ``tile``, a struct of
        its edges and ``row_count``, and returns the rows whose tiles should be searched further.
        If the index ``has_parents``, setting ``to_parents`` stops the search one level above the leaves.
        """
        join_keys = SNAPSHOT
        for level in self._levels[:-1] if to_parents else self._levels:
            if fits_broadcast(level.tile_count):
                parents = requests.drop("tile").join(
                    broadcast(level.parents), join_keys
                )
            else:
                parents = SaltedJoinSide.of(requests.drop("tile"), join_keys).join(
                    level.parents
                )
            candidates = parents.withColumn("tile", explode("tiles")).drop(
                "tiles", *TILE_POSITION
            )
            requests = prune(candidates).select("*", "tile.tile_row", "tile.tile_col")
            join_keys = TILE_KEY
        return requests

    def rows(self, requested_tiles: SaltedJoinSide) -> DataFrame:
        """Return a superset of the stored rows in ``requested_tiles``, with their tile position."""
        return requested_tiles.prefilter(self._rows)

    def readings(self, requested_tiles: SaltedJoinSide, *aggs: Column) -> DataFrame:
        """Return :meth:`rows` deduplicated to one row per reading, keeping the lowest ``u``, then ``v``."""
        return first_by(
            self.rows(requested_tiles), [*TILE_KEY, "lat", "lon"], ["u", "v"], *aggs
        )

    def tile_readings(self, requested_tiles: SaltedJoinSide) -> DataFrame:
        """Return one row per tile, with its :meth:`readings` and their ``copies`` as parallel arrays.

        Each row also has the ``SUBTOTAL_SCHEMA`` columns. If any tile is heavily duplicated, rows are deduplicated
        before each tile is shuffled to a single task.
        """
        if self.has_crowded_tile:
            rows = self.readings(requested_tiles, count("*").alias("copies"))
        else:
            rows = self.rows(requested_tiles).withColumn("copies", lit(1).cast("long"))
        tiles = pack_by_key(rows, TILE_KEY, ["lat", "lon", "u", "v", "copies"])
        return tiles.mapInArrow(
            deduplicate_readings,
            StructType([*tiles.schema, *StructType.fromDDL(SUBTOTAL_SCHEMA)]),
        )

    def bounded_rows(self, requested_tiles: SaltedJoinSide) -> DataFrame:
        """Return :meth:`rows`, deduplicated as in :meth:`readings` at heavily duplicated timestamps.

        Callers must resolve any remaining duplicates themselves.
        """
        rows = self.rows(requested_tiles).select(*TILE_KEY, "lat", "lon", "u", "v")
        if self._too_full is None:
            return rows
        deduplicated = first_by(
            rows.filter(self._is_much_repeated), [*TILE_KEY, "lat", "lon"], ["u", "v"]
        )
        return rows.filter(~self._is_much_repeated).unionByName(deduplicated)

    def bounded_size(self, row_count: str) -> Column:
        """Return the maximum number of rows :meth:`bounded_rows` yields for a tile with ``row_count`` stored rows."""
        return least(row_count, lit(self._most_rows))

    @cached_property
    def _is_much_repeated(self) -> Column:
        time_rows = collect_if_small(
            self._too_full.select(unix_micros("obs_time")).distinct(),
            MAX_REPEATED_TIMES,
        )
        return (
            lit(True)
            if time_rows is None
            else times.is_in_timestamps("obs_time", [micros for (micros,) in time_rows])
        )


def zip_cells(*names: str) -> Column:
    """Zip the named arrays from :meth:`TileIndex.tile_readings` into one array of structs."""
    return arrays_zip(*[col(f"{name}_list").alias(name) for name in names])


def count_tiles(
    observations: DataFrame, catalog: Catalog, tiling: TilingConfig
) -> DataFrame:
    """Compute the bounding box and ``row_count`` of each tile in each snapshot."""
    return _aggregate_tiles(_with_tile_position(observations, catalog, tiling))


def tile_position(
    catalog: Catalog,
    tile_size: Column | int,
    lat: str = "lat",
    lon: str = "lon",
    tier: str = "resolution",
) -> dict[str, Column]:
    """Return a position's ``tile_row`` and ``tile_col``, for tiles ``tile_size`` cells wide on the ``tier`` grid."""

    def axis_index(coordinate: str, step: str) -> Column:
        return floor(
            to_exact_double(coordinate) / (catalog.cell_size(step, tier) * tile_size)
        )

    return {
        "tile_row": axis_index(lat, "lat_step"),
        "tile_col": axis_index(lon, "lon_step"),
    }


def region_position(
    catalog: Catalog, lat: str, lon: str, tier: str = "resolution"
) -> dict[str, Column]:
    """Return a position's ``region_row`` and ``region_col``."""
    tile = tile_position(catalog, REGION_CELLS, lat, lon, tier)
    return {"region_row": tile["tile_row"], "region_col": tile["tile_col"]}


def _with_tile_position(
    observations: DataFrame, catalog: Catalog, tiling: TilingConfig
) -> DataFrame:
    return filter_finite_positions(observations).withColumns(
        tile_position(catalog, tiling.cells)
    )


def _aggregate_tiles(rows: DataFrame) -> DataFrame:
    return rows.groupBy(TILE_KEY).agg(
        *geo.bounding_box_aggs(), count("*").alias("row_count")
    )


def _with_tile_struct(tiles: DataFrame) -> DataFrame:
    edges = [to_exact_double(edge).alias(edge) for edge in EDGES]
    return tiles.withColumn("tile", struct(*TILE_POSITION, *edges, "row_count"))


def _group_by_parent(children: DataFrame, parent_keys: list[str]) -> DataFrame:
    return children.groupBy(parent_keys).agg(
        *geo.enclosing_box_aggs(),
        F.sum("row_count").alias("row_count"),
        collect_list("tile").alias("tiles"),
    )


def _compute_tile_stats(tiles: DataFrame) -> Row:
    per_snapshot = tiles.groupBy(SNAPSHOT).agg(
        count("*").alias("tiles"), F.max("row_count").alias("fullest_tile")
    )
    overall = per_snapshot.agg(
        count("*").alias("snapshots"),
        F.sum("tiles").alias("tiles"),
        F.max("tiles").alias("widest_snapshot"),
        F.max("fullest_tile").alias("fullest_tile"),
    )
    return overall.fillna(0).first()
