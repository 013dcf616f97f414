"""Per-cell time series operations: lag and lead velocities, tide removal, and spells of strong current.

``readings`` must be deduplicated to one row per reading, so a cell's window partition holds one row per snapshot: under
10,000 a year for an hourly feed, regardless of how many cells or duplicate loads the archive contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, row_number, struct, unix_micros, when

from tidewright.functions import currents, times
from tidewright.operators.grouping import earliest_time_of_peak, hashed_window
from tidewright.schemas import CELL

TIDE_HALF_WINDOW_HOURS = 12
MIN_TIDE_WINDOW_READINGS = 20
STRONG_CURRENT_KNOTS = 1.0
MIN_SPELL_HOURS = 3


def with_offset_velocities(readings: DataFrame, **hour_offsets: int) -> DataFrame:
    """Add a struct column per keyword with the cell's ``u`` and ``v`` exactly that many hours later, or null."""
    cell_window = hashed_window(*CELL).orderBy("obs_micros")

    def velocity_at_offset(hours: int) -> Column:
        offset = hours * times.MICROS_PER_HOUR
        return first(struct("u", "v")).over(cell_window.rangeBetween(offset, offset))

    with_micros = readings.withColumn("obs_micros", unix_micros("obs_time"))
    return with_micros.withColumns(
        {name: velocity_at_offset(hours) for name, hours in hour_offsets.items()}
    ).drop("obs_micros")


def filter_whole_hours(readings: DataFrame) -> DataFrame:
    """Keep readings taken exactly on the hour and add the epoch hour as ``hour``."""
    return readings.filter(times.is_multiple_of_hours("obs_time")).withColumn(
        "hour", times.epoch_hour("obs_time")
    )


def is_strong_current(min_knots: float = STRONG_CURRENT_KNOTS) -> Column:
    """Return whether a reading's unrounded speed is at least ``min_knots``."""
    return currents.knots(currents.speed()) >= min_knots


def remove_tide(readings: DataFrame) -> DataFrame:
    """Compute each cell's centred 25-hour moving average of whole-hour readings; null if too many hours are missing."""
    tide_window = (
        hashed_window(*CELL)
        .orderBy("hour")
        .rangeBetween(-TIDE_HALF_WINDOW_HOURS, TIDE_HALF_WINDOW_HOURS)
    )
    window_aggs = {
        "window_readings": F.count("*").over(tide_window).cast("int"),
        "sum_u": F.sum("u").over(tide_window),
        "sum_v": F.sum("v").over(tide_window),
    }
    count = col("window_readings")

    def mean_or_null(sum_col: str) -> Column:
        return when(count >= MIN_TIDE_WINDOW_READINGS, col(sum_col) / count)

    rolling_sums = filter_whole_hours(readings).withColumns(window_aggs)
    detided_cols = [
        mean_or_null("sum_u").alias("slow_u"),
        mean_or_null("sum_v").alias("slow_v"),
    ]
    return rolling_sums.select(*CELL, "obs_time", count, *detided_cols)


def find_strong_current_spells(
    readings: DataFrame,
    min_knots: float = STRONG_CURRENT_KNOTS,
    min_hours: int = MIN_SPELL_HOURS,
) -> DataFrame:
    """Find each cell's runs of at least ``min_hours`` consecutive strong whole-hour readings, with their peak speed."""
    # Gaps and islands: the hour minus the row number is constant within a run, so it serves as the run ID.
    run_id = col("hour") - row_number().over(hashed_window(*CELL).orderBy("hour"))
    strong_readings = (
        filter_whole_hours(readings)
        .filter(is_strong_current(min_knots))
        .withColumns({"speed": currents.speed(), "run": run_id})
    )
    spells = strong_readings.groupBy(*CELL, "run").agg(
        F.min("obs_time").alias("start_time"),
        F.max("obs_time").alias("end_time"),
        F.count("*").alias("readings"),
        F.max("speed").alias("peak_speed"),
        earliest_time_of_peak("speed").alias("peak_time"),
    )
    return spells.filter(col("readings") >= min_hours).drop("run")
