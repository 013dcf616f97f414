"""Lagrangian transport statistics, computed from objects released at every observed grid cell each UTC midnight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    count_if,
    expr,
    hypot,
    isnull,
    least,
    lit,
    product,
    radians,
    struct,
    try_divide,
    when,
)

from tidewright.catalog import Catalog
from tidewright.functions import geo, times
from tidewright.functions.numbers import to_exact_double
from tidewright.operators.advection import advect
from tidewright.operators.filters import filter_finite_positions
from tidewright.operators.grouping import share_of_group_total
from tidewright.operators.stencil import with_four_neighbours
from tidewright.schemas import READING

RELEASE_HOURS = 24
TRANSPORT_TILES_PER_DEGREE = 16
RESIDENCE_RADIUS_NM = 3.0


def build_midnight_seeds(
    observations: DataFrame, hours: int = RELEASE_HOURS
) -> DataFrame:
    """Build one seed per reading at UTC midnight, restricted to that reading's tier. ``seed`` holds the reading's key."""
    midnight_readings = (
        filter_finite_positions(observations)
        .filter(times.is_multiple_of_hours("obs_time", 24))
        .select(READING)
        .distinct()
    )
    return midnight_readings.select(
        struct(*READING).alias("seed"),
        col("resolution").alias("tier"),
        col("obs_time").alias("start_time"),
        lit(hours).alias("steps"),
        "lat",
        "lon",
    )


def trace_daily_releases(
    observations: DataFrame, catalog: Catalog, hours: int = RELEASE_HOURS
) -> DataFrame:
    """Advect an object from each UTC midnight reading within its own tier, adding ``end_lat`` and ``end_lon``."""
    end_positions = advect(
        build_midnight_seeds(observations, hours), observations, catalog, ends_only=True
    )
    return end_positions.selectExpr("seed.*", "lat AS end_lat", "lon AS end_lon")


def compute_connectivity(
    releases: DataFrame, tiles_per_degree: int = TRANSPORT_TILES_PER_DEGREE
) -> DataFrame:
    """Count objects by tier, start tile and end tile, with each count's share of the start tile's total."""
    tile_coordinates = {
        "from_row": "lat",
        "from_col": "lon",
        "to_row": "end_lat",
        "to_col": "end_lon",
    }
    tile_columns = [
        geo.tile_index(coordinate, tiles_per_degree).alias(name)
        for name, coordinate in tile_coordinates.items()
    ]
    links = releases.groupBy("resolution", *tile_columns).agg(
        count("*").alias("objects")
    )
    return links.withColumn(
        "share", share_of_group_total("objects", "resolution", "from_row", "from_col")
    )


def compute_stretching_factors(releases: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the stretching factor of one day's flow at each release point (1 for still water).

    The factor is the largest singular value of the flow map gradient, estimated by central differences over the four
    neighbouring releases. Ridges of high values mark transport barriers that drifting objects do not cross.
    """
    endpoints = struct(
        to_exact_double("lat").alias("lat"),
        to_exact_double("lon").alias("lon"),
        "end_lat",
        "end_lon",
    )
    with_neighbours = with_four_neighbours(
        releases.withColumns(catalog.grid_position()), endpoints
    )
    cos_lat = cos(radians(to_exact_double("lat")))

    def central_difference(
        next_neighbour: str, prev_neighbour: str, initial_separation: Column
    ) -> tuple[Column, Column]:
        dx = expr(f"{next_neighbour}.end_lon - {prev_neighbour}.end_lon") * cos_lat
        dy = expr(f"{next_neighbour}.end_lat - {prev_neighbour}.end_lat")
        return dx / initial_separation, dy / initial_separation

    xx, yx = central_difference("east", "west", expr("east.lon - west.lon") * cos_lat)
    xy, yy = central_difference("north", "south", expr("north.lat - south.lat"))
    stretch = (hypot(xx + yy, yx - xy) + hypot(xx - yy, yx + xy)) / 2
    return with_neighbours.select(
        "resolution",
        col("obs_time").alias("start_time"),
        "lat",
        "lon",
        stretch.alias("stretch"),
    )


def compute_residence_times(
    observations: DataFrame,
    catalog: Catalog,
    radius_nm: float = RESIDENCE_RADIUS_NM,
    hours: int = RELEASE_HOURS,
) -> DataFrame:
    """Compute residence time statistics per tier and release tile, which indicate how slowly a spill would clear.

    An object is ``flushed`` at the first step that takes it more than ``radius_nm`` from its release point. It is
    ``censored`` if a step without data occurs first, since its later positions are unknown. ``retained_share`` is the
    Kaplan-Meier estimate of the fraction remaining after ``hours``, or null if data gaps leave it undetermined.
    ``mean_flush_hours`` averages over flushed objects only.
    """
    points = advect(
        build_midnight_seeds(observations, hours), observations, catalog
    ).filter("step > 0")
    is_outside_radius = (
        geo.great_circle_nm("seed.lat", "seed.lon", "lat", "lon") > radius_nm
    )
    first_events = points.groupBy([f"seed.{name}" for name in READING]).agg(
        F.min(when(is_outside_radius, col("step"))).alias("first_away"),
        F.min(when(isnull("resolution"), col("step"))).alias("first_gap"),
    )

    tile_keys = ["resolution", "tile_row", "tile_col"]
    follow_up_hours = col("followed_hours")
    at_risk = F.sum("objects").over(
        Window.partitionBy(tile_keys).orderBy(follow_up_hours.desc())
    )
    survival_table = (
        first_events.withColumns(geo.tile_columns(TRANSPORT_TILES_PER_DEGREE))
        .withColumn(
            "followed_hours", least("first_away", col("first_gap") - 1, lit(hours))
        )
        .groupBy(*tile_keys, follow_up_hours)
        .agg(
            count("*").alias("objects"),
            count_if(col("first_away") == follow_up_hours).alias("flushed"),
        )
        .withColumn("staying", 1 - col("flushed") / at_risk)
    )
    retained_share = product("staying")
    return survival_table.groupBy(tile_keys).agg(
        F.sum("objects").alias("objects"),
        F.sum("flushed").alias("flushed"),
        F.sum(
            when(follow_up_hours < hours, expr("objects - flushed")).otherwise(0)
        ).alias("censored"),
        when(
            (F.max(follow_up_hours) == hours) | (retained_share == 0), retained_share
        ).alias("retained_share"),
        try_divide(F.sum(follow_up_hours * col("flushed")), F.sum("flushed")).alias(
            "mean_flush_hours"
        ),
    )
