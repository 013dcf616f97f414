"""Rotary spectra: current variance decomposed by frequency into clockwise and anticlockwise components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    expr,
    floor,
    pmod,
    posexplode,
    size,
    struct,
)

from tidewright.analytics.timeseries import filter_whole_hours
from tidewright.functions import geo
from tidewright.kernels.spectra import HOURS_PER_WEEK, compute_periodograms
from tidewright.schemas import CELL

AREA_TILES_PER_DEGREE = 4
MIN_SEGMENT_READINGS = HOURS_PER_WEEK // 2

# The Unix epoch falls on a Thursday; this offset aligns weeks to start on Monday.
_EPOCH_HOURS_SINCE_MONDAY = 72


def compute_rotary_spectra(
    readings: DataFrame, min_readings: int = MIN_SEGMENT_READINGS
) -> DataFrame:
    """Compute the mean ``power`` across segments per tier, area and ``cycles_per_week`` (negative for clockwise).

    A segment is one week of a cell's whole-hour readings; those with fewer than ``min_readings`` are dropped. Summed
    over all frequencies, the power equals the segments' mean variance of ``u`` plus that of ``v``.
    """
    hour = col("hour") + _EPOCH_HOURS_SINCE_MONDAY
    series = collect_list(
        struct(pmod(hour, HOURS_PER_WEEK).cast("int").alias("hour"), "u", "v")
    ).alias("record")
    segments = (
        filter_whole_hours(readings)
        .groupBy(*CELL, floor(hour / HOURS_PER_WEEK))
        .agg(series)
    )
    periodograms = (
        segments.filter(size("record") >= min_readings)
        .withColumns(geo.tile_columns(AREA_TILES_PER_DEGREE, "int"))
        .select(
            "*",
            posexplode(
                arrow_udf(compute_periodograms, "array<double>")("record")
            ).alias("cycles", "power"),
        )
        .filter("cycles > 0")
    )
    signed_frequency = expr(
        f"IF(2 * cycles > {HOURS_PER_WEEK}, cycles - {HOURS_PER_WEEK}, cycles)"
    ).alias("cycles_per_week")
    return periodograms.groupBy(
        "resolution", "tile_row", "tile_col", signed_frequency
    ).agg(
        count("*").alias("segments"),
        avg("power").alias("power"),
    )
