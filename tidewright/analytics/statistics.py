"""Summary statistics of the currents per cell or area. ``readings`` must be deduplicated to one row per reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    desc,
    expr,
    floor,
    least,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    var_pop,
)

from tidewright.functions import currents, geo
from tidewright.operators.filters import with_obs_day
from tidewright.operators.grouping import earliest_time_of_peak, share_of_group_total
from tidewright.schemas import CELL, TIER_DAY

AREA_TILES_PER_DEGREE = 4
SPEED_BINS_PER_KNOT = 2
MAX_SPEED_BIN = 6
MIN_VARIABILITY_READINGS = 24
TOP_N_CELLS = 10

# A variance below this fraction of the eddy energy is floating-point error, which the square root would amplify.
VARIANCE_EPSILON = 1e-13

# Percentiles to estimate, and the percentile_approx accuracy (the inverse of the relative rank error).
SPEED_PERCENTILES = (50, 90, 99)
PERCENTILE_ACCURACY = 1000

_AREA_KEYS = ["resolution", "tile_row", "tile_col"]


def count_and_mean_aggs() -> list[Column]:
    """Return aggregate expressions for the row count (``readings``), ``mean_u`` and ``mean_v``."""
    return [
        count("*").alias("readings"),
        avg("u").alias("mean_u"),
        avg("v").alias("mean_v"),
    ]


def daily_means(readings: DataFrame) -> DataFrame:
    """Compute mean velocity, mean and maximum speed, and steadiness (1 for a constant direction) per cell and day."""
    speed = currents.speed()
    net_speed = least(currents.speed("mean_u", "mean_v"), "mean_speed")
    return (
        with_obs_day(readings)
        .groupBy(*CELL, "obs_day")
        .agg(
            *count_and_mean_aggs(),
            avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
        )
        .withColumn("steadiness", try_divide(net_speed, "mean_speed"))
    )


def compute_variance_ellipses(
    readings: DataFrame, min_readings: int = MIN_VARIABILITY_READINGS
) -> DataFrame:
    """Compute mean flow, eddy kinetic energy and the variance ellipse for each cell with at least ``min_readings``.

    The eigenvalues of the covariance matrix are the eddy energy plus and minus the ellipse's elongation.
    """
    moments = readings.groupBy(CELL).agg(
        *count_and_mean_aggs(),
        var_pop("u").alias("uu"),
        var_pop("v").alias("vv"),
        covar_pop("u", "v").alias("uv"),
    )
    ellipse_cols = {
        "eddy_energy": expr("(uu + vv) / 2"),
        "elongation": expr("hypot((uu - vv) / 2, uv)"),
    }
    ellipses = (
        moments.filter(col("readings") >= min_readings)
        .withColumns(ellipse_cols)
        .withColumn("minor_variance", expr("eddy_energy - elongation"))
    )
    return ellipses.selectExpr(
        *CELL,
        "readings",
        "mean_u",
        "mean_v",
        "eddy_energy",
        "sqrt(eddy_energy + elongation) AS major_std",
        f"IF(minor_variance > {VARIANCE_EPSILON} * eddy_energy, sqrt(minor_variance), 0) AS minor_std",
        "IF(elongation > 0, pmod(degrees(atan2(2 * uv, vv - uu)) / 2, 180), NULL) AS axis_deg",
    )


def compute_current_roses(readings: DataFrame) -> DataFrame:
    """Compute the share of readings flowing toward each compass point, by half-knot speed bin, per tier and area."""
    speed_bin = floor(currents.knots(currents.speed()) * SPEED_BINS_PER_KNOT)
    bin_cols = {
        "compass": currents.compass_point(currents.direction()),
        "speed_class": least(speed_bin, lit(MAX_SPEED_BIN)).cast("int"),
    }
    return (
        readings.withColumns(geo.tile_columns(AREA_TILES_PER_DEGREE, "int") | bin_cols)
        .groupBy(*_AREA_KEYS, *bin_cols)
        .agg(count("*").alias("readings"))
        .withColumn("share", share_of_group_total("readings", *_AREA_KEYS))
    )


def estimate_speed_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the ``SPEED_PERCENTILES`` per tier and area using a mergeable sketch of bounded size."""
    quantiles = [percentile / 100 for percentile in SPEED_PERCENTILES]
    estimates = percentile_approx(currents.speed(), quantiles, PERCENTILE_ACCURACY)
    percentile_cols = [
        col("estimates")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(SPEED_PERCENTILES)
    ]
    return (
        readings.withColumns(geo.tile_columns(AREA_TILES_PER_DEGREE, "int"))
        .groupBy(_AREA_KEYS)
        .agg(count("*").alias("readings"), estimates.alias("estimates"))
        .select(*_AREA_KEYS, "readings", *percentile_cols)
    )


def find_daily_fastest_cells(
    readings: DataFrame, top_n: int = TOP_N_CELLS
) -> DataFrame:
    """Return the ``top_n`` cells by peak speed per tier and day. Each task shuffles only its local top N for ranking."""
    rank_window = Window.partitionBy(TIER_DAY).orderBy(desc("peak_speed"), "lat", "lon")
    return (
        with_obs_day(readings)
        .withColumn("speed", currents.speed())
        .groupBy("lat", "lon", *TIER_DAY)
        .agg(
            earliest_time_of_peak("speed").alias("peak_time"),
            F.max("speed").alias("peak_speed"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*TIER_DAY, "place", "lat", "lon", "peak_time", "peak_speed")
    )
