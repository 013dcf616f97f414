"""Jobs that answer the point, series, area and map requests in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidewright.lookups import (
    areas,
    documents,
    jobs,
    maps,
    points,
    series,
    shortfall,
    stations,
    unanswered,
    validation,
)
from tidewright.operators.presentation import format_readings
from tidewright.session import run_concurrently
from tidewright.sources.outputs import OutputStore
from tidewright.sources.staging import stage
from tidewright.sources.tables import InputTables

# Default coordinates for the station history job.
STATION_LAT, STATION_LON = 35.8137, -154.1861


def request_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate all four request types, normalise their times to UTC, and quarantine invalid requests with a reason."""
    tables = InputTables(spark, data_dir)
    validated_df = validation.union_by_kind(
        {
            "point": validation.check_points(tables.point_requests, tables.catalog),
            "series": validation.validate_series(tables.series_requests),
            "area": validation.check_areas(tables.area_requests, tables.catalog),
            "drift": validation.validate_drifts(tables.drift_requests),
        }
    )
    OutputStore(spark, output).table("quarantine", validation.rejected(validated_df))
    return validated_df.select("kind", "request_id", "reason", "start_time", "end_time")


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid point, series and area requests that have no matching archive data, with the cause."""
    tables = InputTables(spark, data_dir)
    return unanswered.explain_unanswered(
        validation.check_points(tables.point_requests, tables.catalog),
        validation.validate_series(tables.series_requests),
        validation.check_areas(tables.area_requests, tables.catalog),
        tables.observations,
        tables.catalog,
        tables.tile_counts,
    )


def point_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Answer each point request with the nearest reading from the finest available tier, or a failure reason."""
    tables = InputTables(spark, data_dir)
    return jobs.run_point_lookup(
        tables.point_requests, tables.source, tables.catalog, OutputStore(spark, output)
    )


def point_lookup_in_radius(
    spark: SparkSession, data_dir: str, radius: float = points.COVERAGE_RADIUS_DEGREES
) -> DataFrame:
    """Answer point requests from the finest tier that has a reading within ``radius``, excluding distant readings."""
    tables = InputTables(spark, data_dir)
    return points.find_best_readings_in_radius(
        _points(tables), tables.observations, tables.catalog, radius
    )


def point_lookup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer point requests with an approximate nearest-neighbour search, trading some accuracy for lower cost."""
    tables = InputTables(spark, data_dir)
    return points.find_approx_best_readings(
        _points(tables), tables.observations, tables.catalog
    )


def nearest_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest reading in each tier for every point request, with its distance."""
    tables = InputTables(spark, data_dir)
    return points.find_nearest_per_tier(
        _points(tables), tables.observations, tables.catalog
    )


def coverage_shortfall(
    spark: SparkSession, data_dir: str, radius: float = points.COVERAGE_RADIUS_DEGREES
) -> DataFrame:
    """Map where point requests match a distant reading or none, and whether a coarser tier would have covered them."""
    tables = InputTables(spark, data_dir)
    validated_df = stage(validation.check_points(tables.point_requests, tables.catalog))
    return shortfall.build_shortfall_map(
        validated_df, tables.observations, tables.catalog, radius
    )


def sample_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each requested point with the local current and its projected position after one hour of drift."""
    tables = InputTables(spark, data_dir)
    return points.sample_currents(_points(tables), tables.observations, tables.catalog)


def point_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the current at each requested point from its four nearest cells."""
    tables = InputTables(spark, data_dir)
    return points.interpolate_points(
        _points(tables), tables.observations, tables.catalog
    )


def station_history(
    spark: SparkSession,
    data_dir: str,
    lat: float = STATION_LAT,
    lon: float = STATION_LON,
) -> DataFrame:
    """Return the full hourly history of one station per tier, without the 30-day limit of a series request."""
    return stations.build_station_record(
        InputTables(spark, data_dir).observations, lat, lon
    )


def series_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Answer each series request with the nearest reading for each hour in its range, all from a single tier."""
    tables = InputTables(spark, data_dir)
    return jobs.run_series_lookup(
        tables.series_requests,
        tables.source,
        tables.catalog,
        OutputStore(spark, output),
    )


def series_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each requested series: completeness, mean and peak speed, and net displacement."""
    tables = InputTables(spark, data_dir)
    validated_df = _stage_validated_series(tables)
    return series.summarise_series(
        validated_df,
        series.answer_series(validated_df, tables.observations, tables.catalog),
    )


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each requested series to a regular interval, interpolating short gaps and flagging long ones."""
    tables = InputTables(spark, data_dir)
    return series.fill_series_gaps(
        series.answer_series(
            _stage_validated_series(tables), tables.observations, tables.catalog
        )
    )


def area_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Answer each area request with up to 10,000 readings from its tier inside the bounding box."""
    tables = InputTables(spark, data_dir)
    return jobs.run_area_lookup(
        tables.area_requests, tables.source, tables.catalog, OutputStore(spark, output)
    )


def area_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all readings in each requested bounding box and flag the answers truncated by the row limit."""
    tables = InputTables(spark, data_dir)
    return areas.summarise_areas(
        _stage_validated_areas(tables),
        tables.observations,
        tables.catalog,
        tile_counts=tables.tile_counts,
    )


def area_sample(
    spark: SparkSession, data_dir: str, size: int = areas.SAMPLE_SIZE
) -> DataFrame:
    """Downsample large area answers evenly, since truncation would drop one side of the area."""
    tables = InputTables(spark, data_dir)
    return areas.sample_areas(
        _stage_validated_areas(tables),
        tables.observations,
        tables.catalog,
        size,
        tables.tile_counts,
    )


def reading_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each point, series and area answer as a JSON document, with one directory per request type."""
    tables = InputTables(spark, data_dir)
    out = OutputStore(spark, output)
    observations = tables.observations
    catalog = tables.catalog
    answer_areas = partial(areas.answer_areas, tile_counts=tables.tile_counts)
    point_docs_df, series_docs_df, area_docs_df = run_concurrently(
        spark,
        lambda: documents.export_points(
            points.answer_points(_points(tables), observations, catalog), out, "point"
        ),
        lambda: documents.export_lists(
            series.answer_series(
                _stage_validated_series(tables), observations, catalog
            ),
            out,
            "series",
        ),
        lambda: documents.export_lists(
            answer_areas(_stage_validated_areas(tables), observations, catalog),
            out,
            "area",
        ),
    )
    return validation.union_by_kind(
        {"point": point_docs_df, "series": series_docs_df, "area": area_docs_df}
    )


def reading_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all archived readings for display: speed, direction, knots, compass point and ISO timestamp."""
    return format_readings(InputTables(spark, data_dir).observations)


def recent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the map slider's 24 hours, ending at the latest observation, with the data available per tier and hour."""
    tables = InputTables(spark, data_dir)
    return maps.get_slider_hours(tables.observations, tables.catalog, tables.newest)


def map_view_arrows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the velocity arrows to display in each map view."""
    tables = InputTables(spark, data_dir)
    return maps.get_view_arrows(
        tables.map_views,
        tables.observations,
        tables.catalog,
        tables.newest,
        tables.tile_counts,
    )


def map_tap_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading for the arrow nearest to each tap on a map view, if one is within range."""
    tables = InputTables(spark, data_dir)
    return maps.get_tap_readings(
        tables.map_views,
        tables.observations,
        tables.catalog,
        newest=tables.newest,
        tile_counts=tables.tile_counts,
    )


def _points(tables: InputTables) -> DataFrame:
    return stage(validation.check_points(tables.point_requests))


def _stage_validated_series(tables: InputTables) -> DataFrame:
    return stage(validation.validate_series(tables.series_requests))


def _stage_validated_areas(tables: InputTables) -> DataFrame:
    return stage(validation.check_areas(tables.area_requests))
