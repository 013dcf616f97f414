"""Cluster drift tracks into typical routes per origin tile and flag outliers.

K-means runs independently for each origin tile, with all origins processed together. A track's feature vector is its
``pace``: the mean velocity since the start, in knots, at each hour of drift. A route's centroid is the hourly mean pace
of its tracks, padded with its last value for longer tracks. Distance to a centroid is measured over the track's own
hours. Hours without data, during which the object is stationary, are excluded.

Every reassignment lowers the origin's sum of squared deviations, so each origin converges. Converged origins are
excluded from later iterations, so one origin's result never depends on another.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    collect_list,
    cos,
    count,
    count_if,
    desc,
    element_at,
    floor,
    get,
    least,
    lit,
    posexplode,
    radians,
    row_number,
    size,
    sqrt,
    stddev_pop,
    struct,
    transform,
    when,
)

from tidewright.functions import currents, geo
from tidewright.functions.nested import collect_in_order
from tidewright.operators.grouping import share_of_group_total
from tidewright.sizing import broadcast_if_small
from tidewright.sources.staging import stage, stage_with_metrics, stage_for_join

MAX_ROUTES_PER_ORIGIN = 4
ORIGIN_TILES_PER_DEGREE = 4
NM_PER_DEGREE = 60

# Reassign a track only if another centroid is closer by more than this tolerance, which is far below radar precision.
MIN_GAIN_KNOTS = 0.001

# A track is an outlier if its deviation exceeds its route's mean by more than this many standard deviations,
# or if its route has fewer than MIN_ROUTE_TRACKS tracks.
OUTLIER_DEVIATIONS = 2
MIN_ROUTE_TRACKS = 3

_ORIGIN_KEYS = ["origin_row", "origin_col"]
_ROUTE_KEYS = [*_ORIGIN_KEYS, "route"]
_ROUTE_OUTPUT_COLUMNS = [
    "route",
    "role",
    "deviation_knots",
    "route_tracks",
    "origin_share",
    "usual_end_lat",
    "usual_end_lon",
]


def cluster_routes(
    tracks: DataFrame, max_routes: int = MAX_ROUTES_PER_ORIGIN
) -> DataFrame:
    """Assign each track a ``role`` and a ``route``, ranked by size from 0 within its quarter-degree origin tile.

    Each origin has up to ``max_routes`` routes, initialised from the compass sector of each track's first hour. The
    role is ``typical``, ``outlier``, or ``no_data`` (with a null route) for a track that matched no readings.
    ``origin_share`` is the fraction of the origin's tracks on the route. ``usual_end_lat`` and ``usual_end_lon`` are
    the object's end position had it followed the route's centroid.
    """
    features = stage(_extract_track_features(tracks))
    initial_velocity = get("pace", 0)
    sector = (
        floor(
            currents.direction(initial_velocity.east, initial_velocity.north)
            * max_routes
            / 360
            + 0.5
        )
        % max_routes
    )
    assignments = _run_kmeans(
        features.filter("size(pace) > 0").withColumn("route", sector), features.columns
    )

    is_small_cluster = col("route_tracks") < MIN_ROUTE_TRACKS
    exceeds_threshold = F.round(col("deviation_knots") - col("usual_knots"), 6) > 0
    return (
        assignments.join(stage_for_join(_compute_route_stats(assignments)), _ROUTE_KEYS)
        .withColumns(
            {
                "route": col("place"),
                "role": when(is_small_cluster | exceeds_threshold, "outlier").otherwise(
                    "typical"
                ),
            }
        )
        .unionByName(
            features.filter("size(pace) = 0").withColumn("role", lit("no_data")),
            allowMissingColumns=True,
        )
        .select("request_id", *_ORIGIN_KEYS, *_ROUTE_OUTPUT_COLUMNS)
    )


def _extract_track_features(tracks: DataFrame) -> DataFrame:
    """Return each track's ``start`` position, origin tile and ``pace`` feature vector."""
    start = col("start")

    def mean_velocity(position: Column, hour_index: Column) -> Column:
        north = (position.lat - start.lat) * NM_PER_DEGREE
        east = (position.lon - start.lon) * _nm_per_degree_east()
        return struct(
            (north / (hour_index + 1)).alias("north"),
            (east / (hour_index + 1)).alias("east"),
        )

    path = collect_in_order(struct("lat", "lon"), "step").alias("path")
    paths = (
        tracks.filter("NOT no_data")
        .groupBy("request_id")
        .agg(path)
        .withColumn("start", get("path", 0))
    )
    return paths.select(
        "request_id",
        "start",
        geo.tile_index(start.lat, ORIGIN_TILES_PER_DEGREE).alias("origin_row"),
        geo.tile_index(start.lon, ORIGIN_TILES_PER_DEGREE).alias("origin_col"),
        transform(F.slice("path", 2, size("path")), mean_velocity).alias("pace"),
    )


def _run_kmeans(assignments: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Iterate k-means for each origin until none of its tracks is reassigned."""
    converged_parts = []
    while True:
        assignments, metrics = stage_with_metrics(
            _assign_nearest_route(assignments, passthrough_columns),
            moved=count_if("has_moved"),
        )
        if not metrics["moved"]:
            return stage(reduce(DataFrame.unionByName, converged_parts, assignments))
        unconverged_origins = broadcast_if_small(
            assignments.filter("has_moved").select(_ORIGIN_KEYS), metrics["moved"]
        )
        converged_parts.append(
            assignments.join(unconverged_origins, _ORIGIN_KEYS, "left_anti")
        )
        assignments = assignments.join(unconverged_origins, _ORIGIN_KEYS, "left_semi")


def _assign_nearest_route(
    assignments: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    """Run one k-means iteration: recompute the centroids and assign each track to the nearest one for its origin."""
    by_hour = assignments.select(
        *_ROUTE_KEYS, posexplode("pace").alias("hour", "at")
    ).groupBy(*_ROUTE_KEYS, "hour")
    hourly_means = by_hour.agg(
        struct(avg("at.north").alias("north"), avg("at.east").alias("east")).alias("at")
    )
    centroids = hourly_means.groupBy(_ROUTE_KEYS).agg(
        collect_in_order(col("at"), "hour").alias("pace")
    )
    candidates = stage(
        centroids.groupBy(_ORIGIN_KEYS).agg(
            collect_list(struct("route", "pace")).alias("choices")
        )
    )
    hours = size("pace")

    def score_candidate(candidate: Column) -> Column:
        def squared_distance(velocity: Column, hour_index: Column) -> Column:
            mean = get(candidate.pace, least(hour_index, size(candidate.pace) - 1))
            return F.pow(velocity.north - mean.north, 2) + F.pow(
                velocity.east - mean.east, 2
            )

        rms_knots = sqrt(
            aggregate(transform("pace", squared_distance), lit(0.0), operator.add)
            / hours
        )
        switch_penalty = when(candidate.route == col("route"), 0.0).otherwise(
            MIN_GAIN_KNOTS
        )
        final_pace = element_at(
            candidate.pace, least(hours, size(candidate.pace))
        ).alias("last")
        return struct(
            (rms_knots + switch_penalty).alias("cost"),
            candidate.route.alias("route"),
            rms_knots.alias("knots"),
            final_pace,
        )

    best = col("best")
    scored = assignments.join(candidates, _ORIGIN_KEYS).withColumn(
        "best", array_min(transform("choices", score_candidate))
    )
    return scored.select(
        *passthrough_columns,
        best.route.alias("route"),
        (best.route != col("route")).alias("has_moved"),
        best.knots.alias("deviation_knots"),
        (col("start.lat") + best.last.north * hours / NM_PER_DEGREE).alias(
            "usual_end_lat"
        ),
        (col("start.lon") + best.last.east * hours / _nm_per_degree_east()).alias(
            "usual_end_lon"
        ),
    )


def _compute_route_stats(assignments: DataFrame) -> DataFrame:
    """Return each route's track count, share of its origin, size rank (``place``) and outlier threshold (``usual_knots``)."""
    route_stats = assignments.groupBy(_ROUTE_KEYS).agg(
        count("*").alias("route_tracks"),
        (
            avg("deviation_knots") + OUTLIER_DEVIATIONS * stddev_pop("deviation_knots")
        ).alias("usual_knots"),
    )
    size_rank = (
        row_number().over(
            Window.partitionBy(_ORIGIN_KEYS).orderBy(desc("route_tracks"), "route")
        )
        - 1
    )
    return route_stats.withColumns(
        {
            "place": size_rank,
            "origin_share": share_of_group_total("route_tracks", *_ORIGIN_KEYS),
        }
    )


def _nm_per_degree_east() -> Column:
    return NM_PER_DEGREE * cos(radians("start.lat"))
