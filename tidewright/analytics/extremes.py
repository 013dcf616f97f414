"""Monthly and annual return levels of current speed per cell, from a Gumbel fit to its daily peaks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    count,
    size,
    sort_array,
)

from tidewright.analytics.quality import remove_spikes
from tidewright.functions import currents, times
from tidewright.kernels.gumbel import fit_gumbel
from tidewright.schemas import CELL

RETURN_PERIOD_DAYS = (30, 365)

# A day with too few readings may have missed its peak, and a fit needs enough peaks with enough spread.
MIN_DAY_READINGS = 12
MIN_PEAKS = 20
MIN_PEAK_SPREAD_MS = 0.0001


def compute_daily_peaks(readings: DataFrame) -> DataFrame:
    """Return the maximum speed as ``peak`` for each cell and UTC day with enough readings after spike removal."""
    by_cell_day = remove_spikes(readings).groupBy(
        *CELL, times.utc_day("obs_time").alias("obs_day")
    )
    peaks = by_cell_day.agg(
        F.max(currents.speed()).alias("peak"), count("*").alias("readings")
    )
    return peaks.filter(col("readings") >= MIN_DAY_READINGS).drop("readings")


def estimate_return_levels(
    peaks: DataFrame, return_periods: Sequence[int] = RETURN_PERIOD_DAYS
) -> DataFrame:
    """Fit a Gumbel distribution to each cell's daily peaks and return its parameters and return levels.

    For each ``n`` in ``return_periods``, ``level_<n>`` is the speed exceeded on average one day in ``n``.
    A cell's peaks are collected into a single array, which holds at most one value per day of history.
    """
    cell_peaks = peaks.groupBy(CELL).agg(
        sort_array(collect_list("peak")).alias("peaks")
    )
    has_spread = array_max("peaks") - array_min("peaks") > MIN_PEAK_SPREAD_MS
    fit = arrow_udf(fit_gumbel, "location double, scale double")("peaks")
    location = col("fit.location")
    scale = col("fit.scale")
    return (
        cell_peaks.filter((size("peaks") >= MIN_PEAKS) & has_spread)
        .withColumn("fit", fit)
        .select(
            *CELL,
            size("peaks").cast("long").alias("days"),
            array_max("peaks").alias("max_speed"),
            location.alias("peak_location"),
            scale.alias("peak_scale"),
            *(
                (location - scale * math.log(-math.log1p(-1 / n))).alias(f"level_{n}")
                for n in return_periods
            ),
        )
    )
