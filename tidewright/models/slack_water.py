"""Tidal current tables: predicted times of slack water and peak current for each cell."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    timestamp_add,
    when,
)

from tidewright.functions import currents, times
from tidewright.models.tides import tidal_terms
from tidewright.operators.grouping import hashed_window
from tidewright.operators.regression import predict
from tidewright.schemas import CELL
from tidewright.sizing import spread

TABLE_HOURS = 24
STEP_MINUTES = 10


def predict_tidal_events(
    fits: DataFrame, start: datetime, hours: int = TABLE_HOURS
) -> DataFrame:
    """Find local minima (``slack``) and maxima (``peak``) of each cell's predicted speed for ``hours`` from ``start``.

    ``fits`` is the output of ``tides.fit_tides``. The prediction is the mean flow plus the tide, evaluated every ten
    minutes. Wind is not modelled, and ``uncertainty_ms`` is the RMS residual of the fit on historical data.
    """
    num_steps = hours * 60 // STEP_MINUTES
    step_time = timestamp_add(
        "MINUTE", col("step") * STEP_MINUTES, times.timestamp_literal(start)
    )
    terms = tidal_terms()

    # Pad the range by one step at each end so that lag and lead are defined for the first and last steps.
    predicted = (
        spread(fits, *CELL)
        .withColumn("step", explode(sequence(lit(-1), lit(num_steps))))
        .withColumn("obs_time", step_time)
        .withColumns(
            {"u": predict("u_weights", terms), "v": predict("v_weights", terms)}
        )
        .withColumn("speed_ms", currents.speed())
    )
    window = hashed_window(*CELL).orderBy("step")
    speed = col("speed_ms")
    prev_speed = lag("speed_ms").over(window)
    next_speed = lead("speed_ms").over(window)
    event = when((speed < prev_speed) & (speed <= next_speed), "slack").when(
        (speed > prev_speed) & (speed >= next_speed), "peak"
    )
    events = predicted.withColumn("event", event).filter("event IS NOT NULL")
    return events.select(
        *CELL,
        col("obs_time").alias("event_time"),
        "event",
        "speed_ms",
        currents.direction().alias("direction_deg"),
        col("residual_rms").alias("uncertainty_ms"),
    )
