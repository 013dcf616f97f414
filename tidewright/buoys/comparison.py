"""Validation of the archived currents against the velocities of collocated buoys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    hypot,
    lag,
    lead,
    lit,
    sqrt,
    try_divide,
)

from tidewright.catalog import Catalog
from tidewright.functions import geo, times
from tidewright.functions.numbers import to_exact_double
from tidewright.operators.nearest import SearchParams, find_nearest_readings
from tidewright.operators.snapshots import SnapshotList, join_snapshots_in_window
from tidewright.sources.staging import stage

AREA_TILES_PER_DEGREE = 4


def compare_currents(
    paths: DataFrame, observations: DataFrame, catalog: Catalog
) -> DataFrame:
    """Compute the bias, RMS difference and complex correlation of the archive against the buoys, per tier and area.

    In each tier, an hourly buoy position is matched to the nearest reading with the same timestamp that is strictly
    within one ``lat_step``. The reading's position determines the area.
    """
    search_cols = times.window_around("track_time", 0) | {
        "tier": lit(None).cast("string")
    }
    probes = stage(_compute_velocities(paths)).withColumns(search_cols)
    snapshot_list = SnapshotList(observations, probes)
    search_params = SearchParams(radius=max(feed.lat_step for feed in catalog))
    keys = ["buoy_id", "track_time", "resolution"]
    nearest = find_nearest_readings(
        join_snapshots_in_window(probes, snapshot_list.table),
        keys,
        snapshot_list,
        catalog,
        search_params,
    )
    pairs = nearest.filter(col("distance_deg") < catalog.of_tier("lat_step"))

    u = to_exact_double("u")
    v = to_exact_double("v")
    buoy_u = col("buoy_u")
    buoy_v = col("buoy_v")
    covariance = hypot(F.sum(u * buoy_u + v * buoy_v), F.sum(v * buoy_u - u * buoy_v))
    energy_product = F.sum(u * u + v * v) * F.sum(buoy_u * buoy_u + buoy_v * buoy_v)
    pairs_by_area = pairs.withColumns(
        geo.tile_columns(AREA_TILES_PER_DEGREE, "int")
    ).groupBy("resolution", "tile_row", "tile_col")
    return pairs_by_area.agg(
        count("*").alias("pairs"),
        count_distinct("buoy_id").alias("buoys"),
        avg(u - buoy_u).alias("bias_u"),
        avg(v - buoy_v).alias("bias_v"),
        sqrt(avg((u - buoy_u) ** 2 + (v - buoy_v) ** 2)).alias("rms_diff"),
        try_divide(covariance, sqrt(energy_product)).alias("correlation"),
    )


def _compute_velocities(paths: DataFrame) -> DataFrame:
    """Compute buoy velocities in m/s by central difference, dropping the first and last hour of each leg."""
    leg_window = Window.partitionBy("buoy_id", "leg").orderBy("track_time")
    delta_lat, delta_lon = (
        lead(name).over(leg_window) - lag(name).over(leg_window)
        for name in ("lat", "lon")
    )
    interval_seconds = 2 * times.SECONDS_PER_HOUR
    return paths.select(
        "buoy_id",
        "track_time",
        col("lat").alias("probe_lat"),
        col("lon").alias("probe_lon"),
        (delta_lon * geo.metres_per_degree_east("lat") / interval_seconds).alias(
            "buoy_u"
        ),
        (delta_lat * geo.METRES_PER_DEGREE / interval_seconds).alias("buoy_v"),
    ).dropna(subset="buoy_u")
