"""Compute drift tracks for requests. ``validated_requests`` is the output of ``validation.validate_drifts``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from tidewright.catalog import Catalog
from tidewright.functions import geo
from tidewright.lookups import validation
from tidewright.operators.advection import TOLERANCE_MINUTES, advect
from tidewright.operators.presentation import (
    VELOCITY_FIELDS,
    with_rounding,
    with_display_velocity,
)
from tidewright.schemas import EDGES
from tidewright.session import run_concurrently
from tidewright.sources.archive import ArchiveSource, read_request_window
from tidewright.sources.outputs import OutputStore

# Decimal places for track positions and distances in the output.
POSITION_DIGITS = 5
DISTANCE_DIGITS = 1

START_UNCERTAINTY_DEGREES = 0.01

TRACK_FIELDS = [
    "request_id",
    "step",
    "step_time",
    "lat",
    "lon",
    *VELOCITY_FIELDS,
    "resolution",
    "no_data",
]


def trace_requests(
    validated_requests: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    *,
    backward: bool = False,
    radius: float | None = None,
) -> DataFrame:
    """Return one row per valid request and hour of its horizon, with step 0 at the requested position and time.

    Each row holds the position after the step and the current applied during it. The tier is selected at every step,
    ignoring any tier in the request. Steps without data are flagged ``no_data`` and do not end the track.
    """
    points = advect(
        _build_seeds(validated_requests),
        observations,
        catalog,
        backward=backward,
        radius=radius,
    )
    formatted_points = _with_rounded_positions(
        with_display_velocity(points), "lat", "lon"
    )
    return formatted_points.withColumns(
        {"request_id": col("seed"), "no_data": _has_no_data()}
    ).select(TRACK_FIELDS)


def run_drift(
    requests: DataFrame,
    source: ArchiveSource,
    catalog: Catalog,
    output: OutputStore,
    *,
    backward: bool = False,
    radius: float | None = None,
) -> DataFrame:
    """Write the ``tracks`` table, with each track sorted by step, and the ``rejected`` requests. Returns the tracks."""
    validated_requests = validation.validate_drifts(requests)

    def write_tracks() -> DataFrame:
        margin_minutes = TOLERANCE_MINUTES + (
            60 * validation.MAX_DRIFT_HOURS if backward else 0
        )
        observations = read_request_window(source, validated_requests, margin_minutes)
        tracks = trace_requests(
            validated_requests, observations, catalog, backward=backward, radius=radius
        )
        return output.table(
            "tracks", tracks.repartition("request_id"), order=["request_id", "step"]
        )

    return run_concurrently(
        output.spark,
        write_tracks,
        lambda: output.table("rejected", validation.rejected(validated_requests)),
    )[0]


def compare_forced_tier(
    validated_requests: DataFrame, observations: DataFrame, catalog: Catalog
) -> DataFrame:
    """For requests that specify a tier, return the forced-tier and automatic-tier end positions and their separation."""
    paired_seeds = (
        _build_seeds(validated_requests.filter(col("resolution").isin(catalog.tiers)))
        .withColumn("forced", explode(lit([True, False])))
        .withColumn("tier", when(col("forced"), col("resolution")))
        .withColumn("seed", struct("request_id", "resolution", "forced"))
    )
    last_position = [
        when(col("step") == col("steps"), col(name)).alias(name)
        for name in ("lat", "lon")
    ]
    output_columns = [col("seed"), *last_position, _has_no_data().alias("no_data")]
    points = _with_rounded_positions(
        advect(paired_seeds, observations, catalog, report=output_columns), "lat", "lon"
    )
    is_forced = col("seed.forced")

    def end_coordinate(coordinate: str, track_filter: Column) -> Column:
        return F.max(when(track_filter, col(coordinate)))

    end_positions = points.groupBy("seed.request_id", "seed.resolution").agg(
        end_coordinate("lat", is_forced).alias("end_lat"),
        end_coordinate("lon", is_forced).alias("end_lon"),
        end_coordinate("lat", ~is_forced).alias("auto_lat"),
        end_coordinate("lon", ~is_forced).alias("auto_lon"),
        count_if(is_forced & col("no_data")).cast("int").alias("gap_steps"),
    )
    separation = geo.great_circle_nm("end_lat", "end_lon", "auto_lat", "auto_lon")
    return end_positions.withColumn(
        "separation_nm", F.round(separation, DISTANCE_DIGITS)
    )


def compute_search_areas(
    validated_requests: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    uncertainty: float = START_UNCERTAINTY_DEGREES,
) -> DataFrame:
    """Return the hourly centroid, bounding box and radius of a 3x3 ensemble seeded around each request's position."""
    offsets = explode(lit([-uncertainty, 0.0, uncertainty]))
    ensemble_seeds = (
        _build_seeds(validated_requests)
        .withColumn("lat_offset", offsets)
        .withColumn("lon_offset", offsets)
        .withColumns({"lat": expr("lat + lat_offset"), "lon": expr("lon + lon_offset")})
    )
    output_columns = [
        col("seed").alias("request_id"),
        *map(col, ["step", "lat", "lon"]),
    ]
    points = advect(ensemble_seeds, observations, catalog, report=output_columns)

    # Repartition first to shuffle raw points. Partial aggregates are larger: the same points plus their sums and bounds.
    by_hour = points.repartition("request_id").groupBy("request_id", "step")
    ensembles = by_hour.agg(
        avg("lat").alias("centre_lat"),
        avg("lon").alias("centre_lon"),
        *geo.bounding_box_aggs(),
        collect_list(struct("lat", "lon")).alias("members"),
    )

    def distance_from_centre(member: Column) -> Column:
        return geo.great_circle_nm("centre_lat", "centre_lon", member.lat, member.lon)

    search_areas = ensembles.withColumn(
        "radius_nm", array_max(transform("members", distance_from_centre))
    )
    return _with_rounded_positions(
        search_areas.drop("members"), "centre_lat", "centre_lon", *EDGES
    )


def _build_seeds(validated_requests: DataFrame) -> DataFrame:
    valid_requests = validation.filter_valid(validated_requests)
    return valid_requests.selectExpr(
        "*", "request_id AS seed", "horizon_hours AS steps", "string(NULL) AS tier"
    )


def _has_no_data() -> Column:
    return (col("step") > 0) & isnull("resolution")


def _with_rounded_positions(df: DataFrame, *names: str) -> DataFrame:
    return with_rounding(df, dict.fromkeys(names, POSITION_DIGITS))
