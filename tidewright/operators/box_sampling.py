"""Deterministic stratified sampling of the readings inside each box, without exploding all matches into rows.

The sample is allocated across a box's tiles in proportion to their match counts, by systematic sampling from a hashed
offset. Within a tile, readings are sorted by hash and the quota is a contiguous slice from another hashed offset. Every
reading is thus equally likely to be selected, the sample covers the whole box, and the same input always gives the
same sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    flatten,
    inline,
    least,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tidewright.functions import geo
from tidewright.operators.boxes import find_overlapping_tiles
from tidewright.operators.salting import SaltedJoinSide
from tidewright.operators.tile_index import TILE_KEY, TileIndex, zip_cells
from tidewright.sources.staging import stage


def sample_readings_in_boxes(
    index: TileIndex, boxes: DataFrame, key: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct readings per box, numbered by ``seq``.

    Each row also includes ``matched_readings``, the exact number of readings in its box.
    """
    box_tiles = SaltedJoinSide.of(find_overlapping_tiles(index, boxes, key), TILE_KEY)
    hashed_cells = transform(zip_cells("lat", "lon", "u", "v"), _with_hash)
    tiles = stage(
        index.tile_readings(box_tiles).select(
            *TILE_KEY, sort_array(hashed_cells)["cell"].alias("cells")
        )
    )

    match_counts = (
        box_tiles.join(tiles).withColumn("matches", size(_cells_in_box())).drop("cells")
    )
    quotas = _with_sample_quota(
        _with_cumulative_matches(match_counts, key), key, sample_size
    )

    # Repeat the tile's array so that the slice can wrap around its end.
    start = pmod(F.hash(key, *TILE_KEY), "matches") + 1
    cell_slice = F.slice(flatten(array_repeat(_cells_in_box(), 2)), start, col("quota"))
    sampled = (
        SaltedJoinSide.of(quotas, TILE_KEY)
        .join(tiles)
        .select(key, "obs_time", "matched_readings", inline(cell_slice))
    )

    seq = row_number().over(Window.partitionBy(key).orderBy("obs_time", "lat", "lon"))
    return sampled.select(
        key, seq.alias("seq"), "obs_time", "lat", "lon", "u", "v", "matched_readings"
    )


def _with_hash(cell: Column) -> Column:
    return struct(
        xxhash64("obs_time", cell.lat, cell.lon).alias("hash"), cell.alias("cell")
    )


def _cells_in_box() -> Column:
    filtered = F.filter("cells", lambda cell: geo.is_inside_box(cell.lat, cell.lon))
    return when(col("enclosed"), col("cells")).otherwise(filtered)


def _with_cumulative_matches(match_counts: DataFrame, key: str) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of matches over a box's tiles, and its total ``matched_readings``.

    The sum is computed in two stages, within each band (row) of tiles and then across bands, so no single task
    processes all the tiles of a very large box.
    """
    band_keys = [key, "tile_row"]
    band_window = Window.partitionBy(band_keys).orderBy(
        xxhash64(key, *TILE_KEY), "tile_col", "obs_time"
    )
    tiles = stage(
        match_counts.withColumn(
            "earlier_in_band", _exclusive_running_sum("matches", band_window)
        )
    )

    band_sizes = tiles.groupBy(band_keys).agg(F.sum("matches").alias("size"))
    band_offsets = band_sizes.select(
        *band_keys,
        _exclusive_running_sum(
            "size", Window.partitionBy(key).orderBy("tile_row")
        ).alias("in_earlier_bands"),
        F.sum("size").over(Window.partitionBy(key)).alias("matched_readings"),
    )
    return tiles.join(band_offsets, band_keys).withColumn(
        "before", expr("in_earlier_bands + earlier_in_band")
    )


def _with_sample_quota(tiles: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Add each tile's ``quota`` of sampled readings and drop the tiles that contribute none."""

    def cumulative_quota(count_expr: str) -> Column:
        return expr(
            f"(({count_expr}) * {sample_size} + pmod(xxhash64({key}), matched_readings)) DIV matched_readings"
        )

    quota = least(
        cumulative_quota("before + matches") - cumulative_quota("before"), "matches"
    )
    return tiles.withColumn(
        "quota", when(col("matches") > 0, quota).cast("int")
    ).filter("quota > 0")


def _exclusive_running_sum(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(window) - col(col_name)
