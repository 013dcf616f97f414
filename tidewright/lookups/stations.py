"""Current lookups for one fixed location. No join is needed: each task pre-aggregates to its nearest readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, sqrt

from tidewright.functions import geo, times
from tidewright.operators.grouping import first_by


def find_nearest_to_point(
    observations: DataFrame, lat: float, lon: float, *keys: str
) -> DataFrame:
    """Return the nearest reading per tier and ``keys``, breaking ties by lowest time, position, then velocity."""
    with_distance = observations.withColumn(
        "squared", geo.squared_distance(lit(lat), lit(lon), "lat", "lon")
    )
    nearest = first_by(
        with_distance,
        ["resolution", *keys],
        ["squared", "obs_time", "lat", "lon", "u", "v"],
    )
    return nearest.withColumn("distance_deg", sqrt("squared")).drop("squared")


def build_station_record(observations: DataFrame, lat: float, lon: float) -> DataFrame:
    """Return the reading nearest to the location for each tier and clock hour in the archive."""
    hourly = observations.withColumn("hour_start", times.hour_start("obs_time"))
    return find_nearest_to_point(hourly, lat, lon, "hour_start")
