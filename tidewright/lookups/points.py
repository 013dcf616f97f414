"""Look up the current at a given position and time. ``checked`` is always the output of ``validation.check_points``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    isnull,
    least,
    row_number,
    try_divide,
    when,
)

from tidewright.catalog import Catalog
from tidewright.functions import geo, times
from tidewright.functions.numbers import to_exact_double
from tidewright.lookups import validation
from tidewright.operators import advection, presentation
from tidewright.operators.nearest import NEAREST, SearchParams, find_nearest_readings
from tidewright.operators.snapshots import (
    SnapshotList,
    filter_to_finest_tier,
    join_snapshots_in_window,
)
from tidewright.schemas import OBSERVATION, SNAPSHOT
from tidewright.sizing import spread

TOLERANCE_MINUTES = 60
COVERAGE_RADIUS_DEGREES = 0.05
APPROXIMATE_EXCESS = 0.1
INTERPOLATION_NEIGHBOURS = 4

# Epsilon added to the squared distance to keep the weight finite when a request lies exactly on a grid cell.
WEIGHT_SOFTENING = 1e-12

_REQUEST_KEY = ["request_id"]
_RESULT_COLUMNS = ["request_id", *OBSERVATION, "distance_deg"]


def find_best_readings(
    checked: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    *,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return each request's nearest stored reading within an hour, at any distance. Unmatched requests are omitted.

    The reading comes from the requested tier or, if none is given, the finest tier with data anywhere at that time.
    Distance ties are broken by the smallest time difference. Passing a stored archive's snapshot ``sizes`` saves a
    scan of the observations.
    """
    return _search_finest_tier(
        _build_probes(checked), observations, catalog, sizes=sizes
    )


def answer_points(
    checked: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    *passthrough_cols: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per request with its ``status``, best reading formatted for display, and ``passthrough_cols``."""
    readings = presentation.with_display_reading(
        find_best_readings(checked, observations, catalog, sizes=sizes)
    )
    status = coalesce(
        "reason", when(isnull("obs_time"), validation.NO_DATA).otherwise("ok")
    )
    return (
        checked.select("request_id", "reason", *passthrough_cols)
        .join(readings, "request_id", "left")
        .select(
            "request_id",
            status.alias("status"),
            *presentation.READING_FIELDS,
            *passthrough_cols,
        )
    )


def find_nearest_per_tier(
    checked: DataFrame, observations: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the nearest reading and its distance for each request and each tier with data at the request time."""
    nearest = _search_each_tier(
        _build_probes(checked, any_tier=True), observations, catalog
    )
    return nearest.select(
        *_RESULT_COLUMNS,
        geo.great_circle_nm("probe_lat", "probe_lon", "lat", "lon").alias(
            "distance_nm"
        ),
    )


def find_best_readings_in_radius(
    checked: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    radius: float = COVERAGE_RADIUS_DEGREES,
) -> DataFrame:
    """Like :func:`find_best_readings`, but only consider tiers with a reading strictly within ``radius`` degrees."""
    nearest_per_tier = _search_each_tier(
        _build_probes(checked), observations, catalog, SearchParams(radius=radius)
    )
    return filter_to_finest_tier(nearest_per_tier, catalog, _REQUEST_KEY).select(
        _RESULT_COLUMNS
    )


def find_approx_best_readings(
    checked: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    rel_tolerance: float = APPROXIMATE_EXCESS,
) -> DataFrame:
    """Run a cheaper, approximate :func:`find_best_readings` that may miss the exact nearest neighbour.

    The distance error is at most ``rel_tolerance`` times the true distance, plus one grid step. This tolerance lets
    the search prune tiles and cells that could only marginally improve the result, in snapshots of any size. It helps
    most when there are too many requests to broadcast, since fewer readings are then shuffled.
    """
    return _search_finest_tier(
        _build_probes(checked),
        observations,
        catalog,
        SearchParams(excess=rel_tolerance, slack_cells=1),
    )


def sample_currents(
    checked: DataFrame, observations: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the unrounded current that drift would use for each valid request, and the position an hour later.

    If there is no reading, the velocity defaults to zero and the cell position defaults to the request's position.
    """
    probes = _build_probes(checked, advection.TOLERANCE_MINUTES, any_tier=True)
    nearest = _search_finest_tier(probes, observations, catalog)
    sampled = probes.join(
        presentation.with_decimals(nearest, "lat", "lon", "u", "v"),
        "request_id",
        "left",
    )
    next_lat, next_lon = geo.displaced("probe_lat", "probe_lon", "u", "v")
    return sampled.fillna(0.0, ["u", "v"]).select(
        "request_id",
        "resolution",
        "u",
        "v",
        coalesce("lat", "probe_lat").alias("data_lat"),
        coalesce("lon", "probe_lon").alias("data_lon"),
        next_lat.alias("next_lat"),
        next_lon.alias("next_lon"),
    )


def interpolate_points(
    checked: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    n_neighbours: int = INTERPOLATION_NEIGHBOURS,
) -> DataFrame:
    """Interpolate each request's current by inverse distance weighting (power 2) of its nearest readings.

    The readings come from the snapshot closest in time in the finest matching tier.
    """
    snapshots, matches = _match_snapshots(_build_probes(checked), observations)
    rank_window = Window.partitionBy("request_id").orderBy(
        catalog.tier_rank(), "resolution", _time_gap(), "obs_time"
    )
    best_matches = (
        matches.withColumn("choice", row_number().over(rank_window))
        .filter("choice = 1")
        .drop("choice")
    )
    nearest = find_nearest_readings(
        best_matches, _REQUEST_KEY, snapshots, catalog, SearchParams(count=n_neighbours)
    )
    return nearest.groupBy("request_id", *SNAPSHOT).agg(
        count("*").cast("int").alias("neighbours"),
        F.max("distance_deg").alias("farthest_deg"),
        _weighted_mean(to_exact_double("u")).alias("u"),
        _weighted_mean(to_exact_double("v")).alias("v"),
    )


def find_affected_requests(checked: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the requests whose result could depend on any of ``observations``, based on time and tier."""
    affected = join_snapshots_in_window(
        _build_probes(checked), observations.select(SNAPSHOT).distinct()
    )
    return checked.join(affected, "request_id", "left_semi")


def _build_probes(
    checked: DataFrame,
    tolerance_minutes: int = TOLERANCE_MINUTES,
    *,
    any_tier: bool = False,
) -> DataFrame:
    probes = validation.filter_valid(checked).selectExpr(
        "request_id",
        "lat AS probe_lat",
        "lon AS probe_lon",
        "start_time AS probe_time",
        "string(NULL) AS tier" if any_tier else "resolution AS tier",
    )
    return probes.withColumns(times.window_around("probe_time", tolerance_minutes))


def _match_snapshots(
    probes: DataFrame, observations: DataFrame, sizes: DataFrame | None = None
) -> tuple[SnapshotList, DataFrame]:
    snapshots = SnapshotList(observations, probes, sizes)
    return snapshots, join_snapshots_in_window(
        spread(probes, "request_id"), snapshots.table
    )


def _search_finest_tier(
    probes: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    params: SearchParams = NEAREST,
    sizes: DataFrame | None = None,
) -> DataFrame:
    snapshots, matches = _match_snapshots(probes, observations, sizes)
    finest_matches = filter_to_finest_tier(matches, catalog, _REQUEST_KEY)
    return find_nearest_readings(
        finest_matches, _REQUEST_KEY, snapshots, catalog, params, ties=[_time_gap()]
    ).select(_RESULT_COLUMNS)


def _search_each_tier(
    probes: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    params: SearchParams = NEAREST,
) -> DataFrame:
    snapshots, matches = _match_snapshots(probes, observations)
    return find_nearest_readings(
        matches,
        [*_REQUEST_KEY, "resolution"],
        snapshots,
        catalog,
        params,
        ties=[_time_gap()],
    )


def _time_gap() -> Column:
    return times.abs_diff_micros("obs_time", "probe_time")


def _weighted_mean(value: Column) -> Column:
    """Return the mean weighted by inverse squared distance, clamped to the values' range to guard against rounding."""
    weight = 1 / (
        geo.squared_distance("probe_lat", "probe_lon", "lat", "lon") + WEIGHT_SOFTENING
    )
    mean = try_divide(F.sum(weight * value), F.sum(weight))
    return least(greatest(mean, F.min(value)), F.max(value))
