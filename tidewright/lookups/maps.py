"""Lookups for an interactive map of the last 24 hours: the time slider, the arrows in view, and tapped arrows.

``newest`` is any subset of the observations that contains the latest one, such as the archive's last day. If it is
omitted, all observations are scanned for the latest timestamp. ``tile_counts`` are a stored archive's precomputed
counts, which save a scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    expr,
    greatest,
    isnull,
    least,
    lit,
    size,
    struct,
    when,
)

from tidewright.catalog import Catalog
from tidewright.functions import currents, geo, times
from tidewright.functions.numbers import all_finite, fast_round
from tidewright.lookups import areas
from tidewright.operators import boxes, presentation
from tidewright.operators.filters import filter_to_request_windows
from tidewright.operators.grouping import first_by
from tidewright.operators.tile_index import TileIndex
from tidewright.schemas import EDGES
from tidewright.session import run_concurrently

SLIDER_HOURS = 24
VIEW_MARGIN_DEGREES = 0.5
VIEW_EDGE_DIGITS = 3
TAP_RADIUS_DEGREES = 0.02

_LATEST_SLIDER_POSITION = SLIDER_HOURS - 1
_ARROW_KEY = ["obs_time", "lat", "lon"]


def get_slider_hours(
    observations: DataFrame, catalog: Catalog, newest: DataFrame | None = None
) -> DataFrame:
    """Return the hour, label and row count per slider position and tier, flagging the finest tier with data."""
    hours = (
        catalog.frame(observations.sparkSession)
        .select(
            expr(f"explode(sequence(0, {_LATEST_SLIDER_POSITION}))").alias("slider"),
            "resolution",
            "res_rank",
        )
        .withColumn("hour_start", _slider_time(newest or observations))
        .dropna(subset="hour_start")
    )
    windows = hours.selectExpr(
        "resolution AS tier",
        "hour_start AS window_start",
        "hour_start + INTERVAL 1 HOUR AS window_end",
    )
    counts = (
        filter_to_request_windows(observations, windows)
        .groupBy("resolution", times.hour_start("obs_time").alias("hour_start"))
        .agg(count("*").alias("total_rows"))
    )
    hours_with_counts = hours.join(counts, ["resolution", "hour_start"], "left").fillna(
        0, ["total_rows"]
    )
    finest_rank = F.min(when(col("total_rows") > 0, col("res_rank"))).over(
        Window.partitionBy("slider")
    )
    return hours_with_counts.select(
        "slider",
        "resolution",
        "hour_start",
        date_format("hour_start", times.LABEL_SECONDS_FORMAT).alias("label"),
        "total_rows",
        col("res_rank").eqNullSafe(finest_rank).alias("is_finest"),
    )


def pad_boxes(views: DataFrame, margin: float = VIEW_MARGIN_DEGREES) -> DataFrame:
    """Expand each bounding box so that a small pan needs no new data, and round its edges."""
    padded_edges = geo.expand_box(margin, margin)
    return views.withColumns(
        {edge: F.round(value, VIEW_EDGE_DIGITS) for edge, value in padded_edges.items()}
    )


def get_view_arrows(
    views: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    newest: DataFrame | None = None,
    tile_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the arrows for each valid view, using an area lookup of its padded box at the selected slider hour."""
    index, matches = _match_views(views, observations, catalog, newest, tile_counts)
    arrows = _with_direction_and_knots(
        boxes.get_first_rows_in_boxes(index, matches, "view_id", areas.MAX_ROWS)
    )
    intensity = currents.intensity("knots").alias("intensity")
    return arrows.select(
        "view_id", "seq", *_ARROW_KEY, "direction_deg", "knots", intensity
    )


def get_tap_readings(
    views: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    radius: float = TAP_RADIUS_DEGREES,
    newest: DataFrame | None = None,
    tile_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the nearest arrow in each tap's view strictly within ``radius`` degrees, with its speed and compass label.

    Only the readings near each tap are searched. A view's arrows are enumerated only if the row limit may truncate
    them, in order to exclude readings past the last one displayed.
    """
    tapped_views = views.filter(size("taps") > 0)
    index, matches = _match_views(
        tapped_views, observations, catalog, newest, tile_counts
    )
    taps = _explode_taps(tapped_views)
    search_boxes = taps.join(matches, "view_id").withColumns(_tap_search_box(radius))
    nearby_readings, cutoff_rows = run_concurrently(
        views.sparkSession,
        lambda: boxes.get_readings_in_boxes(index, search_boxes, *taps.columns),
        lambda: boxes.get_cutoff_rows(index, matches, "view_id", areas.MAX_ROWS),
    )

    sort_key = struct(*_ARROW_KEY)
    candidates = (
        nearby_readings.join(
            cutoff_rows.select("view_id", sort_key.alias("last_shown")),
            "view_id",
            "left",
        )
        .filter(isnull("last_shown") | (sort_key <= col("last_shown")))
        .withColumn("distance", geo.planar_distance("tap_lat", "tap_lon", "lat", "lon"))
        .filter(col("distance") < radius)
    )
    nearest = first_by(
        candidates, ["view_id", "tap_no"], ["distance", *_ARROW_KEY, "u", "v"]
    )
    return _with_direction_and_knots(nearest).select(
        "view_id",
        "tap_no",
        *_ARROW_KEY,
        fast_round("knots", currents.KNOT_DIGITS).alias("knots"),
        currents.compass_point("direction_deg").alias("compass"),
        currents.compass_arrow("direction_deg").alias("arrow"),
    )


def _match_views(
    views: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    newest: DataFrame | None,
    tile_counts: DataFrame | None,
) -> tuple[TileIndex, DataFrame]:
    valid_views = views.fillna(_LATEST_SLIDER_POSITION, ["slider"]).filter(
        all_finite(*EDGES) & col("slider").between(0, _LATEST_SLIDER_POSITION)
    )
    padded_views = pad_boxes(valid_views).withColumn(
        "view_time", _slider_time(newest or observations)
    )
    timed_boxes = areas.build_timed_boxes(padded_views, "view_time", "view_id")
    return areas.match_boxes(timed_boxes, "view_id", observations, catalog, tile_counts)


def _explode_taps(views: DataFrame) -> DataFrame:
    return (
        views.selectExpr("view_id", "posexplode(taps) AS (position, tap)")
        .selectExpr(
            "view_id",
            "position + 1 AS tap_no",
            "tap.lat AS tap_lat",
            "tap.lon AS tap_lon",
        )
        .filter(all_finite("tap_lat", "tap_lon"))
    )


def _tap_search_box(radius: float) -> dict[str, Column]:
    return {
        "south": greatest("south", col("tap_lat") - radius),
        "north": least("north", col("tap_lat") + radius),
        "west": greatest("west", col("tap_lon") - radius),
        "east": least("east", col("tap_lon") + radius),
    }


def _with_direction_and_knots(readings: DataFrame) -> DataFrame:
    formatted = presentation.with_display_velocity(
        presentation.with_decimals(readings, "u", "v")
    )
    return formatted.withColumn("knots", currents.knots("speed_ms"))


def _slider_time(newest: DataFrame) -> Column:
    """Convert ``slider`` to a timestamp, counting back from the archive's latest hour. Null if the archive is empty."""
    (latest_hour,) = newest.select(times.epoch_hour(F.max("obs_time"))).first()
    return times.epoch_hour_to_timestamp(
        lit(latest_hour).cast("long") - _LATEST_SLIDER_POSITION + col("slider")
    )
