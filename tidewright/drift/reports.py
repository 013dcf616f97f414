"""Per-track reports on ``tracks.trace_requests`` output. A track has at most 121 rows, so group sizes are bounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_format,
    element_at,
    expr,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from tidewright.drift.tracks import DISTANCE_DIGITS
from tidewright.functions import currents, geo, times
from tidewright.functions.nested import collect_in_order, json_text
from tidewright.operators.presentation import VELOCITY_FIELDS
from tidewright.schemas import EDGES
from tidewright.sources.outputs import OutputStore

MAP_PADDING = 0.15

NO_DATA_WARNING = "The archive has no currents for the start time, so the track begins by standing still."

TRACK_DOCUMENT_SCHEMA = """
    request_id bigint,
    document struct<
        incident: struct<lat: double, lon: double, time: string>,
        hours: int,
        trajectory: array<struct<
            hour: int, time: string, lat: double, lon: double, u_ms: double, v_ms: double, speed_ms: double,
            direction_deg: double, resolution: string, no_data: boolean>>,
        warnings: array<string>>"""


def summarise_tracks(tracks: DataFrame) -> DataFrame:
    """Return each track's endpoints, net drift, count of steps without data, and whether its first step had no data."""
    endpoint_aggs = {
        "start_lat": min_by("lat", "step"),
        "start_lon": min_by("lon", "step"),
        "end_lat": max_by("lat", "step"),
        "end_lon": max_by("lon", "step"),
    }
    return tracks.groupBy("request_id").agg(
        min_by("step_time", "step").alias("start_time"),
        F.max("step").alias("horizon_hours"),
        *[coordinate.alias(name) for name, coordinate in endpoint_aggs.items()],
        F.round(geo.great_circle_nm(*endpoint_aggs.values()), DISTANCE_DIGITS).alias(
            "net_drift_nm"
        ),
        count_if("no_data").cast("int").alias("gap_steps"),
        _starts_without_data().alias("warned"),
    )


def compute_track_extents(tracks: DataFrame, padding: float = MAP_PADDING) -> DataFrame:
    """Return each track's path and bounding box, expanded on each side by ``padding`` times its span."""
    return (
        tracks.groupBy("request_id")
        .agg(
            *geo.bounding_box_aggs(),
            collect_in_order(struct("lat", "lon"), "step").alias("path"),
        )
        .withColumns(
            geo.expand_box(
                expr("north - south") * padding, expr("east - west") * padding
            )
        )
        .selectExpr(
            "request_id", *EDGES, "path.lat AS path_lat", "path.lon AS path_lon"
        )
    )


def build_track_markers(tracks: DataFrame) -> DataFrame:
    """Build the map marker labels and display attributes for each track point."""
    step, has_data = col("step"), ~col("no_data")
    last_step = F.max(step).over(Window.partitionBy("request_id"))
    return tracks.select(
        "request_id",
        "step",
        (step / last_step).alias("progress"),
        (step == 0).alias("is_first"),
        (step == last_step).alias("is_last"),
        when(step == 0, "Incident")
        .otherwise(expr("concat('+', step, 'h')"))
        .alias("label"),
        date_format("step_time", times.LABEL_MINUTES_FORMAT).alias("time_label"),
        when(has_data, F.round(currents.knots("speed_ms"), currents.KNOT_DIGITS)).alias(
            "knots"
        ),
        when(has_data, currents.compass_point("direction_deg")).alias("compass"),
    )


def export_tracks(
    validated_requests: DataFrame, tracks: DataFrame, output: OutputStore, name: str
) -> DataFrame:
    """Write one JSON document per track.

    Returns the documents as read back, each with its start time, point count, final position and warning count.
    """
    last_point = element_at("document.trajectory", -1)
    return output.documents(
        name, build_track_documents(validated_requests, tracks), TRACK_DOCUMENT_SCHEMA
    ).select(
        "request_id",
        col("document.incident.time").alias("incident_time"),
        size("document.trajectory").alias("points"),
        last_point["lat"].alias("end_lat"),
        last_point["lon"].alias("end_lon"),
        size("document.warnings").alias("warning_count"),
        json_text("document").alias("document"),
    )


def build_track_documents(
    validated_requests: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Build one nested document per track, matching ``TRACK_DOCUMENT_SCHEMA``. Incident coordinates are not rounded."""
    hour = col("step").alias("hour")
    time = times.format_iso_time("step_time").alias("time")
    point = struct(hour, time, "lat", "lon", *VELOCITY_FIELDS, "resolution", "no_data")

    # Repartition first to shuffle raw points. Partial aggregates are larger: they hold times as strings and steps twice.
    trajectories = (
        tracks.repartition("request_id")
        .groupBy("request_id")
        .agg(
            collect_in_order(point, "step").alias("trajectory"),
            _starts_without_data().alias("warned"),
        )
    )
    document = struct(
        struct("lat", "lon", times.format_iso_time("start_time").alias("time")).alias(
            "incident"
        ),
        col("horizon_hours").alias("hours"),
        "trajectory",
        when(col("warned"), lit([NO_DATA_WARNING]))
        .otherwise(array())
        .alias("warnings"),
    )
    return trajectories.join(validated_requests, "request_id").select(
        "request_id", document.alias("document")
    )


def _starts_without_data() -> Column:
    return bool_or((col("step") == 1) & col("no_data"))
