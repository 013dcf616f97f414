"""Exposure of map tiles and watch areas to the drift tracks from ``tracks.trace_requests``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    min_by,
    sequence,
)

from tidewright.functions import geo, times
from tidewright.lookups import validation
from tidewright.operators import containment
from tidewright.operators.salting import SaltedJoinSide
from tidewright.schemas import EDGES

EXPOSURE_TILES_PER_DEGREE = 16
WATCH_HOURS = 24

# Each point joins to every box that overlaps its tile, so salt skewed tiles at a low threshold.
POINTS_PER_SALT = 2_000


def build_exposure_map(
    tracks: DataFrame, tiles_per_degree: int = EXPOSURE_TILES_PER_DEGREE
) -> DataFrame:
    """Aggregate tracks by tile: distinct track count, earliest arrival and total hours of exposure."""
    tiled_points = tracks.withColumns(geo.tile_columns(tiles_per_degree))
    return tiled_points.groupBy("tile_row", "tile_col").agg(
        count("*").alias("track_points"),
        count_distinct("request_id").alias("tracks"),
        count_if("no_data").alias("gap_points"),
        F.min("step").alias("soonest_step"),
        F.min("step_time").alias("first_time"),
        F.max("step_time").alias("last_time"),
    )


def find_box_entries(
    tracks: DataFrame, validated_areas: DataFrame, watch_hours: int = WATCH_HOURS
) -> DataFrame:
    """Return when and for how long each track is inside each area's box within ``watch_hours`` of the area's start time.

    Points are matched to boxes with an equi-join on time bucket and map tile, salted for skewed tiles.
    """

    def time_bucket(time_col: str) -> Column:
        return floor(times.epoch_hour(time_col) / watch_hours)

    watch_areas = (
        validation.filter_valid(validated_areas)
        .selectExpr("request_id AS area_id", *EDGES, "start_time")
        .withColumn("until", times.add_hours("start_time", watch_hours))
        .withColumn(
            "period", explode(sequence(time_bucket("start_time"), time_bucket("until")))
        )
    )
    points = tracks.selectExpr(
        "request_id AS drift_id", "step", "step_time", "lat", "lon"
    )
    keyed_points = containment.explode_points_to_tiles(
        points.withColumn("period", time_bucket("step_time"))
    )
    matches = (
        SaltedJoinSide.of(
            keyed_points, ["period", *containment.TILE_JOIN_KEYS], POINTS_PER_SALT
        )
        .join(containment.explode_boxes_to_tiles(watch_areas))
        .filter(geo.is_inside_box() & expr("step_time BETWEEN start_time AND until"))
    )
    return matches.groupBy("drift_id", "area_id").agg(
        F.min("step").alias("first_step"),
        min_by("step_time", "step").alias("first_time"),
        F.max("step").alias("last_step"),
        count("*").alias("points_inside"),
    )
