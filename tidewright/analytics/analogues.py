"""Find the most similar earlier flow fields for each area and hour, so that planners can see what followed them.

A *field* is the set of readings for one tier, quarter-degree area and whole hour. It is compared with every earlier
field in its area, with no lookback limit, over their common cells. Fields are packed into one row each and bucketed
into time blocks. Each task compares two blocks using matrix products and keeps only the top k matches per field, so
the pairs are never materialized as rows. Task memory is bounded by the block and area size, regardless of the length
of the history.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    least,
    row_number,
    struct,
)

from tidewright.analytics.timeseries import filter_whole_hours
from tidewright.functions import geo, times
from tidewright.kernels.likeness import AnalogueCriteria, find_best_analogues
from tidewright.operators.filters import filter_finite_positions
from tidewright.sizing import spread
from tidewright.sources.staging import stage, stage_for_join

AREAS_PER_DEGREE = 4
BLOCK_HOURS = 720

_AREA_KEYS = ["resolution", "tile_row", "tile_col"]
_BLOCK_PAIR_KEYS = [*_AREA_KEYS, "later", "earlier"]
_MATCH_SCHEMA = """
    resolution string, tile_row int, tile_col int, hour long, analogue_hour long, common_cells long, rms_diff double"""


def find_analogues(
    readings: DataFrame, rules: AnalogueCriteria = AnalogueCriteria()
) -> DataFrame:
    """Return each field's top analogues, ranked in ``place`` by lowest ``rms_diff`` (to 6 decimals), then earliest."""

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        return find_best_analogues(block_pair, rules)

    tiled = filter_whole_hours(filter_finite_positions(readings)).withColumns(
        geo.tile_columns(AREAS_PER_DEGREE, "int")
    )
    packed = tiled.groupBy(*_AREA_KEYS, "hour").agg(
        collect_list(struct("lat", "lon", "u", "v")).alias("cells")
    )
    fields = stage(packed.withColumn("block", floor(col("hour") / BLOCK_HOURS)))

    blocks = stage_for_join(
        fields.select(*_AREA_KEYS, col("block").alias("other")).distinct()
    )
    pair_key_cols = {
        "later": greatest("block", "other"),
        "earlier": least("block", "other"),
    }
    paired = spread(
        fields.join(blocks, _AREA_KEYS).withColumns(pair_key_cols),
        *_BLOCK_PAIR_KEYS,
        waves=2,
    )
    candidates = paired.groupBy(_BLOCK_PAIR_KEYS).applyInArrow(
        compare_blocks, _MATCH_SCHEMA
    )

    rank = row_number().over(
        Window.partitionBy(*_AREA_KEYS, "hour").orderBy("rms_diff", "analogue_hour")
    )
    return (
        candidates.withColumn("place", rank)
        .filter(col("place") <= rules.count)
        .select(
            *_AREA_KEYS,
            times.epoch_hour_to_timestamp("hour").alias("obs_time"),
            "place",
            times.epoch_hour_to_timestamp("analogue_hour").alias("analogue_time"),
            "common_cells",
            "rms_diff",
        )
    )
