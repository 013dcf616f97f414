"""Output formatting for readings: rounded decimal values with derived speed and direction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format

from tidewright.functions import currents, times
from tidewright.functions.numbers import to_shortest_decimal, fast_round

# Number of decimal places for each output field.
POSITION_DIGITS = {"lat": 6, "lon": 6}
VELOCITY_DIGITS = {"u_ms": 4, "v_ms": 4, "speed_ms": 4, "direction_deg": 1}

VELOCITY_FIELDS = list(VELOCITY_DIGITS)
READING_FIELDS = ["obs_time", "lat", "lon", *VELOCITY_FIELDS, "resolution"]


def with_decimals(df: DataFrame, *names: str) -> DataFrame:
    """Replace the named float columns with their shortest decimal values."""
    return df.withColumns({name: to_shortest_decimal(name) for name in names})


def with_rounding(df: DataFrame, digits: dict[str, int]) -> DataFrame:
    """Round each column in ``digits`` to the given number of decimal places."""
    return df.withColumns(
        {name: fast_round(name, scale) for name, scale in digits.items()}
    )


def with_display_velocity(df: DataFrame) -> DataFrame:
    """Derive ``VELOCITY_FIELDS`` from decimal ``u`` and ``v``. Speed and direction use the unrounded values."""
    velocity_cols = {
        "u_ms": col("u"),
        "v_ms": col("v"),
        "speed_ms": currents.speed(),
        "direction_deg": currents.direction(),
    }
    return with_rounding(df.withColumns(velocity_cols), VELOCITY_DIGITS)


def with_display_reading(df: DataFrame) -> DataFrame:
    """Convert the stored ``lat``, ``lon``, ``u`` and ``v`` to the rounded position and velocity output fields."""
    decimal_df = with_decimals(df, "lat", "lon", "u", "v")
    return with_rounding(with_display_velocity(decimal_df), POSITION_DIGITS)


def format_readings(observations: DataFrame) -> DataFrame:
    """Format every row for display with ISO time, rounded values, speed, direction, knots and compass point."""
    display_df = with_display_reading(observations).withColumn(
        "knots", currents.knots("speed_ms")
    )
    return display_df.select(
        "resolution",
        date_format("obs_time", times.ISO_OFFSET_FORMAT).alias("time_iso"),
        "lat",
        "lon",
        *VELOCITY_FIELDS,
        "knots",
        currents.intensity("knots").alias("intensity"),
        currents.compass_point("direction_deg").alias("compass"),
    )
