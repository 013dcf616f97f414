"""Diagnose why valid requests return no data, without computing their answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.lookups import areas, points, validation
from tidewright.operators import boxes
from tidewright.operators.snapshots import SnapshotList, join_snapshots_in_window
from tidewright.session import run_concurrently
from tidewright.sizing import spread
from tidewright.sources.staging import stage

_REQUEST_KEY = ["kind", "request_id"]


def explain_unanswered(
    validated_points: DataFrame,
    validated_series: DataFrame,
    validated_areas: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    tile_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the valid requests that have no data, each with the first cause that applies.

    ``no_data_at_time``: no tier has data in the time window. ``tier_missing``: the requested tier has none.
    ``empty_box``: the tier has data, but not inside the requested area.
    """
    requests = stage(
        spread(
            _windows(validated_points, validated_series, validated_areas), *_REQUEST_KEY
        )
    )

    def find_non_empty_areas() -> DataFrame:
        area_requests = requests.filter("kind = 'area'")
        index, matches = areas.match_boxes(
            area_requests, "request_id", observations, catalog, tile_counts
        )
        return boxes.find_non_empty_boxes(index, matches, "request_id")

    non_empty_areas, with_data = run_concurrently(
        requests.sparkSession,
        find_non_empty_areas,
        lambda: _requests_with_data(requests, observations),
    )
    cause = (
        when(isnull("has_tier"), "no_data_at_time")
        .when(~col("has_tier"), "tier_missing")
        .when(expr("kind = 'area' AND occupied IS NULL"), "empty_box")
    )
    return (
        requests.join(with_data, _REQUEST_KEY, "left")
        .join(
            non_empty_areas.selectExpr(
                "'area' AS kind", "request_id", "true AS occupied"
            ),
            _REQUEST_KEY,
            "left",
        )
        .select(*_REQUEST_KEY, cause.alias("cause"))
        .filter("cause IS NOT NULL")
    )


def _windows(
    validated_points: DataFrame, validated_series: DataFrame, validated_areas: DataFrame
) -> DataFrame:
    """Union the valid point, series and area requests, each with its tier and time window."""
    columns = ["request_id", "resolution AS tier", "window_start", "window_end"]
    point_window = times.window_around("start_time", points.TOLERANCE_MINUTES)
    series_window = {"window_start": col("start_time"), "window_end": col("end_time")}
    return validation.union_by_kind(
        {
            "point": validation.filter_valid(validated_points)
            .withColumns(point_window)
            .selectExpr(*columns),
            "series": validation.filter_valid(validated_series)
            .withColumns(series_window)
            .selectExpr(*columns),
            "area": areas.get_requested_boxes(validated_areas),
        }
    )


def _requests_with_data(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the requests with a snapshot of any tier in their window.

    ``has_tier`` is true if a snapshot matches the requested tier, or if no tier was requested.
    """
    any_tier_requests = requests.withColumns(
        {"own_tier": col("tier"), "tier": lit(None).cast("string")}
    )
    snapshots = SnapshotList(observations, any_tier_requests).table
    has_tier = expr("bool_or(own_tier IS NULL OR own_tier = resolution)")
    return (
        join_snapshots_in_window(any_tier_requests, snapshots)
        .groupBy(_REQUEST_KEY)
        .agg(has_tier.alias("has_tier"))
    )
