"""Data quality checks for individual readings. ``readings`` must be deduplicated to one row per reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    pmod,
    sort_array,
    sqrt,
    struct,
    unix_micros,
    when,
)

from tidewright.analytics.timeseries import with_offset_velocities
from tidewright.catalog import Catalog
from tidewright.functions import currents, times
from tidewright.functions.numbers import to_exact_double
from tidewright.operators.grouping import hashed_window
from tidewright.operators.stencil import SIDES, with_four_neighbours
from tidewright.schemas import CELL, OBSERVATION

SPIKE_JUMP_MS = 0.6
MAX_LAG_HOURS = 24


def find_spikes(readings: DataFrame, min_jump: float = SPIKE_JUMP_MS) -> DataFrame:
    """Return readings that differ by more than ``min_jump`` m/s from both the previous and next hour in their cell."""

    def interpolate(component: str) -> Column:
        return (
            to_exact_double(f"before.{component}")
            + to_exact_double(f"after.{component}")
        ) / 2

    spikes = _with_velocity_jump(readings).filter(col("jump_ms") > min_jump)
    return spikes.select(
        *OBSERVATION,
        "jump_ms",
        interpolate("u").alias("expected_u"),
        interpolate("v").alias("expected_v"),
    )


def remove_spikes(readings: DataFrame, min_jump: float = SPIKE_JUMP_MS) -> DataFrame:
    """Filter out the readings flagged by :func:`find_spikes`."""
    return (
        _with_velocity_jump(readings)
        .filter(isnull("jump_ms") | (col("jump_ms") <= min_jump))
        .select(OBSERVATION)
    )


def find_spatial_outliers(
    readings: DataFrame, catalog: Catalog, min_jump: float = SPIKE_JUMP_MS
) -> DataFrame:
    """Return readings more than ``min_jump`` m/s from the median of their four neighbours in the same snapshot.

    Unlike :func:`find_spikes`, this does not need the next hour, so it can validate the latest snapshot. Using the
    median prevents a single bad cell from causing its neighbours to be flagged.
    """

    def neighbour_median(component: str) -> Column:
        sorted_values = sort_array(
            array([to_exact_double(f"{side}.{component}") for side in SIDES])
        )
        return (sorted_values[1] + sorted_values[2]) / 2

    return (
        with_four_neighbours(
            readings.withColumns(catalog.grid_position()), struct("u", "v")
        )
        .withColumns(
            {"expected_u": neighbour_median("u"), "expected_v": neighbour_median("v")}
        )
        .withColumn("jump_ms", _velocity_difference("expected_u", "expected_v"))
        .filter(col("jump_ms") > min_jump)
        .select(*OBSERVATION, "jump_ms", "expected_u", "expected_v")
    )


def compute_persistence_error(
    readings: DataFrame, max_hours: int = MAX_LAG_HOURS
) -> DataFrame:
    """Compute the error of predicting each reading from its cell's value ``lag_hours`` earlier, per tier and lag."""
    hour = col("hour")
    # Two readings are a whole number of hours apart if and only if they have the same offset within the hour.
    lookback_window = (
        hashed_window(*CELL, "past_hour").orderBy(hour).rangeBetween(-max_hours, -1)
    )
    pairs = (
        readings.withColumn("hour", times.epoch_hour("obs_time"))
        .withColumn("past_hour", pmod(unix_micros("obs_time"), times.MICROS_PER_HOUR))
        .withColumn(
            "earlier", collect_list(struct(hour, "u", "v")).over(lookback_window)
        )
        .select("resolution", hour, "u", "v", explode("earlier").alias("old"))
        .withColumn("lag_hours", (hour - col("old.hour")).cast("int"))
    )
    error = _velocity_difference("old.u", "old.v")
    return pairs.groupBy("resolution", "lag_hours").agg(
        count("*").alias("pairs"),
        avg(error).alias("mean_error_ms"),
        sqrt(avg(error * error)).alias("rms_error_ms"),
    )


def _with_velocity_jump(readings: DataFrame) -> DataFrame:
    """Add the velocities an hour ``before`` and ``after`` and, if both exist, the smaller difference as ``jump_ms``."""
    min_difference = least(
        _velocity_difference("before.u", "before.v"),
        _velocity_difference("after.u", "after.v"),
    )
    jump = when(isnotnull("before") & isnotnull("after"), min_difference)
    return with_offset_velocities(readings, before=-1, after=1).withColumn(
        "jump_ms", jump
    )


def _velocity_difference(other_u: str, other_v: str) -> Column:
    """Return the magnitude of the vector difference between a reading's velocity and ``(other_u, other_v)``."""
    return currents.speed(
        to_exact_double("u") - to_exact_double(other_u),
        to_exact_double("v") - to_exact_double(other_v),
    )
