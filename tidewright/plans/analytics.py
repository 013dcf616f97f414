"""Jobs that derive statistics and fields from the deduplicated observations in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewright.analytics import (
    analogues,
    correlation,
    eddies,
    extremes,
    fields,
    quality,
    spectra,
    statistics,
    streamfunction,
    tiers,
    timeseries,
)
from tidewright.analytics.daily_table import DailyMeansTable
from tidewright.functions import times
from tidewright.operators.filters import with_obs_day
from tidewright.plans.stores import bootstrap_archive
from tidewright.schemas import TIER_DAY
from tidewright.sources.grid_csv import good_lines
from tidewright.sources.outputs import OutputStore
from tidewright.sources.tables import InputTables


def daily_mean_currents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean current, peak speed and steadiness of each cell."""
    return statistics.daily_means(InputTables(spark, data_dir).readings)


def daily_means_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily cell means, then incrementally refresh only the days affected by the landed files."""
    tables = InputTables(spark, data_dir)
    output_store = OutputStore(spark, output)
    archive = bootstrap_archive(tables, output_store)
    means_table = DailyMeansTable(spark, output_store.path("daily_means"))
    means_table.build(tables.readings)
    return means_table.refresh(good_lines(tables.grid_lines, tables.catalog), archive)


def cell_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-term mean flow, eddy energy and variance ellipse of each cell."""
    return statistics.compute_variance_ellipses(InputTables(spark, data_dir).readings)


def current_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by flow direction (compass point) and speed class, per tier and area."""
    return statistics.compute_current_roses(InputTables(spark, data_dir).readings)


def speed_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, high and extreme current speeds per tier and area."""
    return statistics.estimate_speed_percentiles(InputTables(spark, data_dir).readings)


def fastest_cells(
    spark: SparkSession, data_dir: str, places: int = statistics.TOP_N_CELLS
) -> DataFrame:
    """Rank cells by current speed per tier and day, keeping the top ``places``."""
    return statistics.find_daily_fastest_cells(
        InputTables(spark, data_dir).readings, places
    )


def detided_currents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the tide from each cell's time series with a centred 25-hour moving average."""
    return timeseries.remove_tide(InputTables(spark, data_dir).readings)


def spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that differ sharply from the previous and next hour in the same cell."""
    return quality.find_spikes(InputTables(spark, data_dir).readings)


def neighbour_outliers(
    spark: SparkSession, data_dir: str, min_jump: float = quality.SPIKE_JUMP_MS
) -> DataFrame:
    """Find readings that are outliers relative to neighbouring cells. This check does not need data for later hours."""
    tables = InputTables(spark, data_dir)
    return quality.find_spatial_outliers(tables.readings, tables.catalog, min_jump)


def persistence_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of readings that are 1 to 24 hours stale, per tier, to quantify the cost of a stalled feed."""
    return quality.compute_persistence_error(InputTables(spark, data_dir).readings)


def strong_current_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive hours in which a cell's current speed is at least one knot."""
    return timeseries.find_strong_current_spells(InputTables(spark, data_dir).readings)


def strong_current_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected patches of cells with a current speed of at least one knot in each snapshot."""
    tables = InputTables(spark, data_dir)
    return fields.strong_patches(tables.readings, tables.catalog)


def divergence_vorticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the divergence and vorticity of the current field in each snapshot."""
    tables = InputTables(spark, data_dir)
    return fields.divergence_and_vorticity(tables.readings, tables.catalog)


def snapshot_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill small gaps in each snapshot from the surrounding cells, working inward."""
    tables = InputTables(spark, data_dir)
    return fields.fill_snapshot_holes(tables.readings, tables.catalog)


def eddy_tracks(
    spark: SparkSession,
    data_dir: str,
    max_unseen_hours: int = eddies.MAX_UNSEEN_HOURS,
    min_core_bins: int = eddies.MIN_CORE_BINS,
) -> DataFrame:
    """Detect eddies in each snapshot and track their path, size, rotation direction and lifetime."""
    tables = InputTables(spark, data_dir)
    return eddies.track_eddies(
        tables.readings, tables.catalog, min_core_bins, max_unseen_hours
    )


def cross_tier_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrid each finer tier onto each coarser one and measure their daily agreement."""
    tables = InputTables(spark, data_dir)
    return tiers.compute_tier_agreement(tables.readings, tables.catalog)


def best_available_mosaic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the tiers into one hourly field using the finest data at each location, and write it partitioned by day."""
    tables = InputTables(spark, data_dir)
    mosaic = tiers.build_finest_mosaic(tables.readings, tables.catalog).withColumn(
        "obs_day", times.utc_day("hour_start")
    )
    return (
        OutputStore(spark, output)
        .table("mosaic", mosaic, ["obs_day"], ["hour_start"])
        .drop("obs_day")
    )


def dense_grid_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export snapshots as dense grid blocks with gaps marked, partitioned by tier and day.

    When several readings map to the same grid position, those not kept are written to the ``displaced`` side table.
    """
    tables = InputTables(spark, data_dir)
    output_store = OutputStore(spark, output)
    blocks, displaced = fields.dense_blocks(tables.observations, tables.catalog)
    output_store.table("displaced", displaced)
    return output_store.table(
        "blocks", with_obs_day(blocks), TIER_DAY, ["obs_time"]
    ).drop("obs_day")


def current_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rotary spectra of the currents per tier and area, for periods from two hours to a week."""
    return spectra.compute_rotary_spectra(InputTables(spark, data_dir).readings)


def extreme_current_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cell's one-month and one-year return levels for speed from its despiked daily peaks."""
    return extremes.estimate_return_levels(
        extremes.compute_daily_peaks(InputTables(spark, data_dir).readings)
    )


def flow_analogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each area and hour, find the three earlier hours with the most similar flow."""
    return analogues.find_analogues(InputTables(spark, data_dir).readings)


def flow_streamfunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a stream function to each snapshot. Its contours are streamlines and its differences are transports."""
    tables = InputTables(spark, data_dir)
    return streamfunction.compute_stream_function(tables.observations, tables.catalog)


def spatial_correlation(
    spark: SparkSession, data_dir: str, max_lag: int = correlation.MAX_LAG_CELLS
) -> DataFrame:
    """Compute the spatial correlation of current anomalies by distance and direction, per tier."""
    tables = InputTables(spark, data_dir)
    return correlation.compute_spatial_correlation(
        correlation.compute_anomalies(tables.readings, tables.catalog), max_lag
    )
