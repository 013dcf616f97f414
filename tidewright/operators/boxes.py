"""Range joins between boxes and snapshots that list or aggregate the readings inside each box.

``boxes`` has a ``key`` column, four edge columns, and one row per snapshot that the box queries. Every join uses
the tile index and is an equi-join on the tile key, salted when many boxes overlap the same tile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    row_number,
    size,
    when,
)
from pyspark.sql.types import StructType

from tidewright.functions import currents, geo
from tidewright.functions.numbers import to_exact_double
from tidewright.kernels.tiles import STRIPS_SCHEMA, split_into_strips
from tidewright.operators.grouping import pack_by_key
from tidewright.operators.salting import SaltedJoinSide
from tidewright.operators.tile_index import TILE_KEY, TileIndex, TilingConfig, zip_cells
from tidewright.schemas import EDGES, OBSERVATION, SNAPSHOT
from tidewright.sizing import spread
from tidewright.sources.staging import stage

# Keep tiles small, because every cell of a tile on a box boundary has to be checked.
TILING = TilingConfig(cells=8, fan_out=32)

_OVERLAPS = "tile.south <= north AND tile.north >= south AND tile.west <= east AND tile.east >= west"
_ENCLOSED = "tile.south >= south AND tile.north <= north AND tile.west >= west AND tile.east <= east"


def find_overlapping_tiles(
    index: TileIndex, boxes: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one row per box and overlapping tile, with ``enclosed`` true if the box contains all its readings."""
    tiles = index.search(
        boxes.filter(geo.is_valid_box()),
        lambda candidates: candidates.filter(_OVERLAPS),
    )
    return tiles.select(
        *passthrough_cols, *EDGES, *TILE_KEY, expr(_ENCLOSED).alias("enclosed")
    )


def get_first_rows_in_boxes(
    index: TileIndex, boxes: DataFrame, key: str, limit: int
) -> DataFrame:
    """Return each box's first ``limit`` rows by time, position and value, including duplicates, numbered by ``seq``.

    The cost per box scales with ``limit`` rather than box size, because tiles past the limit are pruned.
    Rows are joined as tiles, then sorted and numbered as *strips* (one latitude of one tile), and only exploded at
    the end. Each output partition contains complete boxes, sorted by ``key`` and ``seq``.
    """
    box_tiles = SaltedJoinSide.of(
        _prune_tiles_by_limit(index, boxes, key, limit), TILE_KEY
    )
    is_strip_enclosed = expr(
        "cells[0].lon >= west AND element_at(cells, -1).lon <= east"
    )
    cells_in_box = expr("filter(cells, cell -> cell.lon BETWEEN west AND east)")
    preceding_strips = (
        Window.partitionBy(key)
        .orderBy("obs_time", "lat", "tile_col")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        box_tiles.join(_build_latitude_strips(index, box_tiles, limit))
        .select(key, *EDGES, *TILE_KEY, inline("strips"))
        .filter("lat BETWEEN south AND north")
        .withColumn(
            "cells", when(is_strip_enclosed, col("cells")).otherwise(cells_in_box)
        )
        .withColumn(
            "rows_ahead", coalesce(F.sum(size("cells")).over(preceding_strips), lit(0))
        )
        .filter(col("rows_ahead") < limit)
        .selectExpr(
            key, *SNAPSHOT, "lat", "rows_ahead", "posexplode(cells) AS (place, cell)"
        )
        .selectExpr(
            key, "int(rows_ahead + place + 1) AS seq", *SNAPSHOT, "lat", "cell.*"
        )
        .filter(col("seq") <= limit)
    )


def get_cutoff_rows(
    index: TileIndex, boxes: DataFrame, key: str, limit: int
) -> DataFrame:
    """Return row number ``limit`` from :func:`get_first_rows_in_boxes` for each box that may exceed the limit."""
    tiles = find_overlapping_tiles(index, boxes, key, "tile.row_count")
    over_limit = (
        tiles.groupBy(key)
        .agg(F.sum("row_count").alias("at_most"))
        .filter(col("at_most") > limit)
    )
    return get_first_rows_in_boxes(
        index, boxes.join(over_limit, key, "left_semi"), key, limit
    ).filter(col("seq") == limit)


def get_readings_in_boxes(
    index: TileIndex, boxes: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the distinct readings inside each box, along with the box's ``passthrough_cols``."""
    box_tiles = SaltedJoinSide.of(
        find_overlapping_tiles(index, boxes, *passthrough_cols), TILE_KEY
    )
    return (
        box_tiles.join(index.readings(box_tiles))
        .filter(geo.is_inside_box())
        .select(*passthrough_cols, *OBSERVATION)
    )


def aggregate_readings_in_boxes(
    index: TileIndex, boxes: DataFrame, key: str
) -> DataFrame:
    """Return ``matched_rows`` per non-empty box, plus the count, sums and maximum speed of its distinct readings.

    In large snapshots, boxes are split into *parts* along parent tile boundaries. Identical parts are aggregated only
    once, so each box that encloses a parent tile costs one row for the parent and none for its child tiles.
    """
    if not index.has_parents:
        return _add_up(_compute_partial_aggregates(index, boxes, key), key)
    parents = index.search(
        boxes.filter(geo.is_valid_box()),
        lambda candidates: candidates.filter(_OVERLAPS),
        to_parents=True,
    )
    clip_funcs = {"south": greatest, "north": least, "west": greatest, "east": least}
    parts = stage(
        parents.select(
            key,
            *SNAPSHOT,
            *[clip_funcs[edge](edge, f"tile.{edge}").alias(edge) for edge in EDGES],
        )
    )
    part_keys = [*SNAPSHOT, *EDGES]
    totals = _add_up(
        _compute_partial_aggregates(
            index, spread(parts.select(part_keys).distinct(), *part_keys)
        ),
        *part_keys,
    )
    return _add_up(parts.join(totals, part_keys), key)


def find_non_empty_boxes(index: TileIndex, boxes: DataFrame, key: str) -> DataFrame:
    """Return the keys of boxes that contain a reading. Readings are checked only for boxes that enclose no tile."""
    tiles = stage(find_overlapping_tiles(index, boxes, key))
    known_non_empty = tiles.filter("enclosed").select(key).distinct()
    box_tiles = SaltedJoinSide.of(
        tiles.join(known_non_empty, key, "left_anti"), TILE_KEY
    )
    matches = box_tiles.join(index.readings(box_tiles)).filter(geo.is_inside_box())
    return known_non_empty.unionByName(matches.select(key).distinct())


def _compute_partial_aggregates(
    index: TileIndex, boxes: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return partial aggregates per box: one for each enclosed tile and one for each match in a boundary tile."""
    box_tiles = SaltedJoinSide.of(
        find_overlapping_tiles(index, boxes, *passthrough_cols), TILE_KEY
    )
    reading_metrics = {
        "matched_rows": col("copies"),
        "readings": lit(1),
        "sum_u": to_exact_double("u"),
        "sum_v": to_exact_double("v"),
        "sum_speed": currents.speed(),
        "max_speed": currents.speed(),
    }
    is_enclosed = col("enclosed")
    exploded_cells = inline_outer(
        when(~is_enclosed, zip_cells("lat", "lon", "u", "v", "copies"))
    )
    matches = (
        box_tiles.join(index.tile_readings(box_tiles))
        .select("*", exploded_cells)
        .filter(is_enclosed | geo.is_inside_box())
    )
    partial_aggs = {
        name: when(is_enclosed, col(name)).otherwise(value)
        for name, value in reading_metrics.items()
    }
    return matches.withColumns(partial_aggs)


def _add_up(partial_aggs: DataFrame, *keys: str) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("matched_rows", "readings", "sum_u", "sum_v", "sum_speed")
    ]
    return partial_aggs.groupBy(*keys).agg(*sums, F.max("max_speed").alias("max_speed"))


def _prune_tiles_by_limit(
    index: TileIndex, boxes: DataFrame, key: str, limit: int
) -> DataFrame:
    """Return each box's tiles, pruning latitude bands known to be preceded by at least ``limit`` of its rows."""
    cumulative_window = Window.partitionBy(key).orderBy("obs_time", "tile.tile_row")
    band_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    enclosed_row_count = F.sum(expr(f"IF({_ENCLOSED}, tile.row_count, 0)"))

    def prune_candidates(candidates: DataFrame) -> DataFrame:
        return (
            candidates.filter(_OVERLAPS)
            .withColumn(
                "rows_ahead",
                enclosed_row_count.over(cumulative_window)
                - enclosed_row_count.over(band_window),
            )
            .filter(col("rows_ahead") < limit)
            .drop("rows_ahead")
        )

    return index.search(boxes.filter(geo.is_valid_box()), prune_candidates).select(
        key, *EDGES, *TILE_KEY
    )


def _build_latitude_strips(
    index: TileIndex, wanted: SaltedJoinSide, limit: int
) -> DataFrame:
    """Build each requested tile's ``strips``: one per latitude, with its rows sorted west to east in ``cells``."""
    rows = index.rows(wanted)
    if index.has_crowded_tile:
        rows = _limit_duplicates_per_reading(rows, limit)
    tiles = pack_by_key(rows, TILE_KEY, ["lat", "lon", "u", "v"])
    return tiles.mapInArrow(
        split_into_strips,
        StructType(
            [*tiles.select(TILE_KEY).schema, *StructType.fromDDL(STRIPS_SCHEMA)]
        ),
    )


def _limit_duplicates_per_reading(rows: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` rows of each reading, since later ones can never appear in a result.

    Before a reading's rows are shuffled to one task, exact duplicates are collapsed into counts and each task drops
    its excess revisions.
    """
    revision_window = Window.partitionBy(*TILE_KEY, "lat", "lon").orderBy("u", "v")
    return (
        rows.groupBy(*TILE_KEY, "lat", "lon", "u", "v")
        .agg(count("*").alias("copies"))
        .withColumn("revision", row_number().over(revision_window))
        .filter(col("revision") <= limit)
        .withColumn(
            "room", limit - (F.sum("copies").over(revision_window) - col("copies"))
        )
        .filter("room > 0")
        .withColumn("copy", expr("explode(sequence(1L, least(copies, room)))"))
    )
