"""Cross-tier mosaic and agreement metrics. ``readings`` must be deduplicated to one row per reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)

from tidewright.analytics.statistics import count_and_mean_aggs
from tidewright.catalog import Catalog
from tidewright.functions import geo, times
from tidewright.kernels.regridding import (
    BLOCK_KEYS,
    BLOCK_BITS,
    DIFF_SUMS_SCHEMA,
    sum_tier_differences,
)
from tidewright.operators.filters import with_obs_day
from tidewright.operators.grouping import first_by, pack_within_partitions
from tidewright.sizing import spread

MOSAIC_TILES_PER_DEGREE = 16


def build_finest_mosaic(
    readings: DataFrame,
    catalog: Catalog,
    tiles_per_degree: int = MOSAIC_TILES_PER_DEGREE,
) -> DataFrame:
    """Build an hourly mosaic on a common tile grid, using the mean of the finest tier with readings in each tile."""
    key_cols = {"hour_start": times.hour_start("obs_time")} | geo.tile_columns(
        tiles_per_degree, "int"
    )
    tier_means = (
        readings.withColumns(key_cols)
        .groupBy(*key_cols, "resolution")
        .agg(*count_and_mean_aggs())
        .withColumn("res_rank", catalog.tier_rank())
    )
    order_cols = ["res_rank", "resolution", "readings", "mean_u", "mean_v"]
    return first_by(
        tier_means, list(key_cols), order_cols, count("*").cast("int").alias("tiers")
    ).drop("res_rank")


def compute_tier_agreement(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute daily bias and RMS difference per pair of tiers, averaging the finer tier onto the coarser grid.

    Readings are packed within each partition, then shuffled to the blocks of their own grid and of every coarser one.
    Each block emits only partial sums.
    """
    tiers = lit(catalog.tiers)
    block_mask = 2**BLOCK_BITS - 1
    block_cols = {
        "micros": unix_micros("obs_time"),
        "block_row": shiftright("grid_row", BLOCK_BITS),
        "block_col": shiftright("grid_col", BLOCK_BITS),
        "cell": expr(
            f"smallint(shiftleft(grid_row & {block_mask}, {BLOCK_BITS}) + (grid_col & {block_mask}))"
        ),
    }
    gridded = (
        readings.withColumn(
            "tier", array_position(tiers, col("resolution")).cast("int")
        )
        .withColumn("coarse", explode(_comparison_tiers(catalog)))
        .withColumn("coarse_resolution", element_at(tiers, col("coarse")))
        .withColumns(catalog.grid_position("coarse_resolution"))
        .withColumns(block_cols)
        .filter("obs_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL")
    )
    packed = spread(
        pack_within_partitions(gridded, [*BLOCK_KEYS, "tier"], ["cell", "u", "v"]),
        *BLOCK_KEYS,
    )
    partial_sums = packed.sortWithinPartitions(*BLOCK_KEYS, "tier").mapInArrow(
        sum_tier_differences, DIFF_SUMS_SCHEMA
    )
    resolution_cols = {
        f"{side}_resolution": element_at(tiers, col(side).cast("int"))
        for side in ("fine", "coarse")
    }
    sums_with_day = with_obs_day(
        partial_sums.withColumns(
            resolution_cols | {"obs_time": timestamp_micros("micros")}
        )
    )
    return sums_with_day.groupBy(*resolution_cols, "obs_day").agg(
        F.sum("pairs").alias("pairs"),
        expr("sum(u_gap) / sum(pairs)").alias("bias_u"),
        expr("sum(v_gap) / sum(pairs)").alias("bias_v"),
        expr("sqrt(sum(squared_gap) / sum(pairs))").alias("rms_diff"),
    )


def _comparison_tiers(catalog: Catalog) -> Column:
    """Return the tier indices from column ``tier`` to the coarsest, excluding the finest; null for an unknown tier."""
    first = greatest("tier", lit(2))
    last = lit(len(catalog.tiers))
    return when((col("tier") > 0) & (first <= last), sequence(first, last))
