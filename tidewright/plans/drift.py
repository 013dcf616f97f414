"""Jobs that simulate the drift of floating objects using the current observations in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewright.drift import accumulation, exposure, reports, routes, tracks, transport
from tidewright.lookups import points, validation
from tidewright.operators.presentation import VELOCITY_FIELDS
from tidewright.sources.outputs import OutputStore
from tidewright.sources.tables import InputTables


def drift_tracks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute an hourly track for each drift request from the archived currents."""
    tables = InputTables(spark, data_dir)
    return tracks.run_drift(
        tables.drift_requests, tables.source, tables.catalog, OutputStore(spark, output)
    )


def drift_backtrack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace found objects backward in time to estimate their origin."""
    return _trace_drift_requests(InputTables(spark, data_dir), backward=True).drop(
        *VELOCITY_FIELDS
    )


def drift_in_radius(
    spark: SparkSession, data_dir: str, radius: float = points.COVERAGE_RADIUS_DEGREES
) -> DataFrame:
    """Trace drift using only readings within ``radius`` of the object, switching tiers as it moves."""
    return _trace_drift_requests(InputTables(spark, data_dir), radius=radius).drop(
        *VELOCITY_FIELDS
    )


def drift_forced_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each request in its specified tier and measure the endpoint's offset from automatic tier selection."""
    tables = InputTables(spark, data_dir)
    return tracks.compare_forced_tier(
        _checked(tables), tables.observations, tables.catalog
    )


def drift_search_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly search centre, radius and bounding box from an uncertain last known position."""
    tables = InputTables(spark, data_dir)
    return tracks.compute_search_areas(
        _checked(tables), tables.observations, tables.catalog
    )


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's final position, net drift in nautical miles and missing-data warning flag."""
    return reports.summarise_tracks(_trace_drift_requests(InputTables(spark, data_dir)))


def drift_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's ordered path and a padded bounding box for map display."""
    return reports.compute_track_extents(
        _trace_drift_requests(InputTables(spark, data_dir))
    )


def drift_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every track point with its progress, time, speed in knots and compass heading."""
    return reports.build_track_markers(
        _trace_drift_requests(InputTables(spark, data_dir))
    )


def drift_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every track as one JSON document with its incident, horizon, trajectory and warnings."""
    tables = InputTables(spark, data_dir)
    return reports.export_tracks(
        _checked(tables),
        _trace_drift_requests(tables),
        OutputStore(spark, output),
        "drift",
    )


def drift_exposure_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the drifting object count, arrival time and exposure duration per tile."""
    return exposure.build_exposure_map(
        _trace_drift_requests(InputTables(spark, data_dir))
    )


def drift_box_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects inside each requested area during the following day, with their entry times."""
    tables = InputTables(spark, data_dir)
    return exposure.find_box_entries(
        _trace_drift_requests(tables), validation.check_areas(tables.area_requests)
    )


def drift_route_clusters(
    spark: SparkSession, data_dir: str, route_count: int = routes.MAX_ROUTES_PER_ORIGIN
) -> DataFrame:
    """Cluster tracks into typical routes and outliers to show where debris from an area usually drifts."""
    return routes.cluster_routes(
        _trace_drift_requests(InputTables(spark, data_dir)), route_count
    )


def drift_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release a particle from every observed cell each midnight and count particles by destination a day later."""
    tables = InputTables(spark, data_dir)
    return transport.compute_connectivity(
        transport.trace_daily_releases(tables.observations, tables.catalog)
    )


def debris_accumulation(
    spark: SparkSession, data_dir: str, days: int = accumulation.SIMULATION_DAYS
) -> DataFrame:
    """Simulate ``days`` of typical drift for uniformly distributed debris to map where it accumulates or disperses."""
    return accumulation.simulate_accumulation(drift_connectivity(spark, data_dir), days)


def flow_stretching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily stretching factors (separation of neighbouring particles), which indicate transport barriers."""
    tables = InputTables(spark, data_dir)
    return transport.compute_stretching_factors(
        transport.trace_daily_releases(tables.observations, tables.catalog),
        tables.catalog,
    )


def residence_time(
    spark: SparkSession, data_dir: str, radius_nm: float = transport.RESIDENCE_RADIUS_NM
) -> DataFrame:
    """Compute how long water stays within ``radius_nm`` of its midnight position, showing where spills would persist."""
    tables = InputTables(spark, data_dir)
    return transport.compute_residence_times(
        tables.observations, tables.catalog, radius_nm
    )


def _checked(tables: InputTables) -> DataFrame:
    return validation.validate_drifts(tables.drift_requests)


def _trace_drift_requests(
    tables: InputTables, *, backward: bool = False, radius: float | None = None
) -> DataFrame:
    validated_df = _checked(tables)
    return tracks.trace_requests(
        validated_df,
        tables.observations,
        tables.catalog,
        backward=backward,
        radius=radius,
    )
