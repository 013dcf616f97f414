"""Spatial autocorrelation of currents by distance and direction, which models need to assimilate the archive.

*Anomalies* are a position's values minus their mean. Snapshots are split into blocks with a halo, and each task sums
the products for all lags of a block at once, so the 312 pairs per anomaly are never materialized as rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, lag

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.functions.numbers import to_exact_double
from tidewright.kernels.lag_sums import LAG_SUM_OPERANDS, sum_by_lag
from tidewright.operators.grouping import hashed_window
from tidewright.operators.stencil import in_blocks, is_in_own_block
from tidewright.schemas import GRID_POSITION
from tidewright.sizing import spread

MAX_LAG_CELLS = 12
MIN_VALUES = 24
HOURS_PER_GROUP = 96

_GROUP_KEYS = ["resolution", "period", "block"]


def compute_anomalies(
    readings: DataFrame, catalog: Catalog, min_values: int = MIN_VALUES
) -> DataFrame:
    """Subtract each grid position's mean from ``u`` and ``v``, dropping positions with under ``min_values`` values.

    Readings are first deduplicated by grid position and snapshot, keeping the lowest ``u``, then ``v``.
    """
    position_window = hashed_window("resolution", *GRID_POSITION)
    is_first = (
        ~lag("obs_time")
        .over(position_window.orderBy("obs_time", "u", "v"))
        .eqNullSafe(col("obs_time"))
    )
    gridded = readings.withColumns(catalog.grid_position()).dropna(subset=GRID_POSITION)
    anomaly_cols = {
        name: to_exact_double(name) - avg(name).over(position_window)
        for name in ("u", "v")
    }
    return (
        gridded.repartition("resolution", *GRID_POSITION)
        .withColumn("is_first", is_first)
        .filter("is_first")
        .withColumns(anomaly_cols | {"n_values": count("*").over(position_window)})
        .filter(col("n_values") >= min_values)
        .select("resolution", "obs_time", *GRID_POSITION, "u", "v")
    )


def compute_spatial_correlation(
    anomalies: DataFrame, max_lag: int = MAX_LAG_CELLS
) -> DataFrame:
    """Return the pair count, correlations and semivariance for each tier and northward or due-east lag."""

    def compute_lag_sums(block: pa.Table) -> pa.Table:
        return sum_by_lag(block, max_lag)

    def correlation(component: str) -> Column:
        return expr(
            f"try_divide(ab_{component}, sqrt(aa_{component} * bb_{component}))"
        ).alias(f"corr_{component}")

    period = floor(times.epoch_hour("obs_time") / HOURS_PER_GROUP)
    blocks = in_blocks(anomalies, halo=max_lag).withColumns(
        {"period": period, "is_own": is_in_own_block()}
    )
    schema = ", ".join(
        [
            "resolution string, row_lag int, col_lag int",
            *(f"{name} double" for name in LAG_SUM_OPERANDS),
        ]
    )
    partial_sums = (
        spread(blocks, *_GROUP_KEYS, waves=2)
        .groupBy(_GROUP_KEYS)
        .applyInArrow(compute_lag_sums, schema)
    )
    totals = partial_sums.groupBy("resolution", "row_lag", "col_lag").agg(
        *(F.sum(name).alias(name) for name in LAG_SUM_OPERANDS)
    )
    return totals.select(
        "resolution",
        "row_lag",
        "col_lag",
        col("pairs").cast("long"),
        correlation("u"),
        correlation("v"),
        expr(
            "greatest(aa_u + bb_u - 2 * ab_u + aa_v + bb_v - 2 * ab_v, 0) / (2 * pairs)"
        ).alias("semivariance"),
    )
