"""Pair dispersion: how fast buoys separate after an encounter, which indicates how far objects lost together spread.

The self-join is keyed on the hour and a small 3D Cartesian cube, which avoids discontinuities at the poles and the
antimeridian. Buoys deployed together all pair with each other and skew the join, so such cubes are salted across many
tasks, and no later step groups by cube or by buoy without pre-aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    try_divide,
)

from tidewright.functions import geo, times
from tidewright.operators.grouping import first_by
from tidewright.operators.medians import exact_medians
from tidewright.operators.salting import SaltedJoinSide
from tidewright.sizing import spread
from tidewright.sources.staging import stage, stage_for_join

ENCOUNTER_RADIUS_NM = 1.0
MAX_LAG_HOURS = 120
METRES_PER_NM = 1852

# Cube side length in multiples of the encounter radius. At 4, a position's search range overlaps three or four cubes.
CUBE_SIDE = 4
POSITIONS_PER_SALT = 256

_AXIS_COLUMNS = ["x", "y", "z"]
_PAIR_KEYS = ["one", "other"]


def compute_pair_dispersion(
    paths: DataFrame,
    radius_nm: float = ENCOUNTER_RADIUS_NM,
    max_lag: int = MAX_LAG_HOURS,
) -> DataFrame:
    """Compute pair and buoy counts, separation statistics and ``diffusivity`` per ``lag_hours`` since the encounter.

    A pair is tracked as long as both buoys stay in the legs in which they met. The diffusivity, in m^2/s, is the mean
    growth of the squared separation divided by four times the lag.
    """
    encounters = stage(
        find_first_encounters(paths, radius_nm).withColumn(
            "last_lag", least("hours_left", lit(max_lag))
        )
    )
    lags = explode(sequence(lit(0), col("last_lag").cast("int"))).alias("lag_hours")
    separations = stage(
        _compute_separations(spread(encounters, *_PAIR_KEYS).select("*", lags), paths)
    )

    tracked_buoys = encounters.select(
        explode(array(*_PAIR_KEYS)).alias("buoy_id"), "last_lag"
    )
    max_lag_per_buoy = tracked_buoys.groupBy("buoy_id").agg(
        F.max("last_lag").alias("last_lag")
    )
    buoy_counts = max_lag_per_buoy.select(lags).groupBy("lag_hours").count()
    squared_separation_growth = (
        avg(expr("nm * nm - first_nm * first_nm")) * METRES_PER_NM**2
    )
    lag_stats = separations.groupBy("lag_hours").agg(
        count("*").alias("pairs"),
        sqrt(avg(expr("nm * nm"))).alias("rms_nm"),
        F.max("nm").alias("max_nm"),
        try_divide(
            squared_separation_growth, 4.0 * times.SECONDS_PER_HOUR * col("lag_hours")
        ).alias("diffusivity"),
    )
    return (
        lag_stats.join(buoy_counts, "lag_hours")
        .join(exact_medians(separations, ["lag_hours"], "nm"), "lag_hours")
        .selectExpr(
            "lag_hours",
            "pairs",
            "count AS buoys",
            "rms_nm",
            "median AS median_nm",
            "max_nm",
            "diffusivity",
        )
    )


def find_first_encounters(
    paths: DataFrame, radius_nm: float = ENCOUNTER_RADIUS_NM
) -> DataFrame:
    """Find the first ``hour`` at which each pair of buoys (``one`` < ``other``) is less than ``radius_nm`` apart.

    ``first_nm`` is their separation at that hour, and ``hours_left`` is the time until either buoy's leg ends.
    """
    hour = times.epoch_hour("track_time")
    hours_left = F.max(hour).over(Window.partitionBy("buoy_id", "leg")) - hour
    paths_with_hours = paths.withColumns({"hour": hour, "hours_left": hours_left})
    positions = stage(
        paths_with_hours.select(
            "hour", struct("buoy_id", "lat", "lon", "hours_left").alias("a")
        )
    )

    bucketed, probes = positions, positions
    for axis, coordinate in zip(_AXIS_COLUMNS, _to_cartesian("a.lat", "a.lon")):
        # A chord is shorter than its arc, so buoys within the radius also differ by at most the radius on each axis.
        min_cube, own_cube, max_cube = (
            floor((coordinate / radius_nm + offset) / CUBE_SIDE)
            for offset in (-1.001, 0, 1.001)
        )
        bucketed = bucketed.withColumn(axis, own_cube)
        probes = probes.withColumn(axis, explode(sequence(min_cube, max_cube)))

    candidates = SaltedJoinSide.of(
        bucketed, ["hour", *_AXIS_COLUMNS], POSITIONS_PER_SALT
    ).multiply(probes.withColumnRenamed("a", "b"))
    pairs = candidates.filter("a.buoy_id < b.buoy_id").select(
        col("a.buoy_id").alias("one"),
        col("b.buoy_id").alias("other"),
        "hour",
        geo.great_circle_nm("a.lat", "a.lon", "b.lat", "b.lon").alias("first_nm"),
        least("a.hours_left", "b.hours_left").alias("hours_left"),
    )
    return first_by(
        pairs.filter(col("first_nm") < radius_nm),
        _PAIR_KEYS,
        ["hour", "first_nm", "hours_left"],
    )


def _to_cartesian(lat: str, lon: str) -> list[Column]:
    """Convert a position to Earth-centred Cartesian coordinates in nautical miles."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    unit_vector = cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
    return [geo.EARTH_RADIUS_NM * component for component in unit_vector]


def _compute_separations(pair_lags: DataFrame, paths: DataFrame) -> DataFrame:
    hour = times.epoch_hour("track_time").alias("hour")
    positions = stage_for_join(
        paths.select("buoy_id", hour, struct("lat", "lon").alias("place"))
    )
    pair_positions = (
        pair_lags.withColumn("hour", col("hour") + col("lag_hours"))
        .join(positions.toDF("one", "hour", "a"), ["one", "hour"])
        .join(positions.toDF("other", "hour", "b"), ["other", "hour"])
    )
    return pair_positions.select(
        "lag_hours",
        "first_nm",
        geo.great_circle_nm("a.lat", "a.lon", "b.lat", "b.lon").alias("nm"),
    )
