"""Hourly time series of the current at a location. ``validated`` is the output of ``validation.validate_series``.

A valid range has at most 721 hours, which bounds the size of every per-request window and set in this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lead,
    lit,
    row_number,
    size,
    struct,
    when,
)

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.lookups import validation
from tidewright.operators import presentation
from tidewright.operators.grouping import earliest_time_of_peak
from tidewright.operators.nearest import find_nearest_readings
from tidewright.operators.snapshots import (
    SnapshotList,
    filter_to_finest_tier,
    join_snapshots_in_window,
)
from tidewright.sizing import spread

MAX_INTERPOLATED_HOURS = 6
INTERPOLATED_DIGITS = 8
KM_PER_HOUR_AT_ONE_MS = 3.6
DISPLACEMENT_DIGITS = 5


def answer_series(
    validated: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    *,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the nearest reading for each request and clock hour with data in its range, numbered by ``seq``.

    A series never mixes tiers: it uses the requested tier or the finest with any data in the range. The cell may
    change from hour to hour. Passing a stored archive's snapshot ``sizes`` avoids a scan of the observations.
    """
    probes = validation.filter_valid(validated).selectExpr(
        "request_id",
        "lat AS probe_lat",
        "lon AS probe_lon",
        "resolution AS tier",
        "start_time AS window_start",
        "end_time AS window_end",
    )
    snapshot_list = SnapshotList(observations, probes, sizes)
    matches = join_snapshots_in_window(
        spread(probes, "request_id"), snapshot_list.table
    )
    hourly_matches = filter_to_finest_tier(matches, catalog, ["request_id"]).withColumn(
        "hour_start", times.hour_start("obs_time")
    )
    nearest = find_nearest_readings(
        hourly_matches, ["request_id", "hour_start"], snapshot_list, catalog
    )
    numbered = nearest.withColumn("seq", row_number().over(_request_time_window()))
    formatted = presentation.with_display_reading(numbered)
    return formatted.select(
        "request_id", "hour_start", "seq", *presentation.READING_FIELDS
    )


def summarise_series(validated: DataFrame, series: DataFrame) -> DataFrame:
    """Aggregate each answered request's series into completeness, mean and peak speed, and net displacement."""

    def displacement_km(component: str) -> Column:
        return F.round(F.sum(component) * KM_PER_HOUR_AT_ONE_MS, DISPLACEMENT_DIGITS)

    requested_hours = times.epoch_hour("end_time") - times.epoch_hour("start_time") + 1
    request_durations = validated.select(
        "request_id", requested_hours.cast("int").alias("hours_asked")
    )
    per_request = series.join(request_durations, "request_id").groupBy(
        "request_id", "resolution"
    )
    return per_request.agg(
        count("*").cast("int").alias("hours_found"),
        F.max("hours_asked").alias("hours_asked"),
        size(collect_set(struct("lat", "lon"))).alias("cells_used"),
        avg("speed_ms").alias("mean_speed_ms"),
        F.max("speed_ms").alias("max_speed_ms"),
        earliest_time_of_peak("speed_ms").alias("peak_time"),
        displacement_km("u_ms").alias("east_km"),
        displacement_km("v_ms").alias("north_km"),
    )


def fill_series_gaps(
    series: DataFrame, max_gap_hours: int = MAX_INTERPOLATED_HOURS
) -> DataFrame:
    """Return one row per hour from the start to the end of each series, linearly interpolating short gaps.

    ``origin`` is ``observed``, ``interpolated`` or ``missing``. Each observed row is exploded into the missing hours
    up to the next one, so no calendar join is needed.
    """
    hours_to_next = times.hours_between("hour_start", "following.hour_start").cast(
        "int"
    )
    exploded = (
        series.withColumn(
            "following",
            lead(struct("hour_start", "u_ms", "v_ms")).over(_request_time_window()),
        )
        .withColumn("stride", coalesce(hours_to_next, lit(1)))
        .withColumn("offset", expr("explode(sequence(0, stride - 1))"))
    )
    is_observed = col("offset") == 0
    is_short_gap = col("stride") - 1 <= max_gap_hours

    def interpolate(col_name: str) -> Column:
        interpolated = expr(
            f"{col_name} + (following.{col_name} - {col_name}) * offset / stride"
        )
        return when(is_observed, col(col_name)).when(
            is_short_gap, F.round(interpolated, INTERPOLATED_DIGITS)
        )

    return exploded.select(
        "request_id",
        times.add_hours("hour_start", col("offset")).alias("hour_start"),
        interpolate("u_ms").alias("u_ms"),
        interpolate("v_ms").alias("v_ms"),
        when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
        .alias("origin"),
    )


def _request_time_window() -> WindowSpec:
    return Window.partitionBy("request_id").orderBy("hour_start")
