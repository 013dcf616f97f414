"""Archive coverage and gap reports. Unless noted otherwise, inputs are the stored rows, including duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    map_from_entries,
    sort_array,
    struct,
    xxhash64,
)

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.functions.nested import json_text
from tidewright.functions.numbers import to_exact_double
from tidewright.operators.filters import with_obs_day
from tidewright.operators.grouping import hashed_window
from tidewright.operators.repeats import split_duplicate_candidates
from tidewright.schemas import CELL, READING, SNAPSHOT, TIER_DAY
from tidewright.sizing import broadcast_if_small
from tidewright.sources.staging import stage_for_join

# 2^14 registers per sketch give a standard error below 1%.
CELL_SKETCH_BITS = 14


def compute_tier_spans(observations: DataFrame) -> DataFrame:
    """Return the time range and row count of each non-empty tier.

    For a stored archive, ``Archive.spans`` reads the same values from the Parquet footers.
    """
    return observations.groupBy("resolution").agg(
        F.min("obs_time").alias("earliest"),
        F.max("obs_time").alias("latest"),
        count("*").alias("total_rows"),
    )


def compute_tier_status(spans: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each catalog tier's span and the latest time across tiers. ``available`` is false for empty tiers."""
    catalog_spans = spans.filter(col("resolution").isin(catalog.tiers))
    status_cols = ["resolution", "earliest", "latest", "total_rows"]
    return (
        catalog.frame(spans.sparkSession)
        .join(
            broadcast_if_small(catalog_spans, len(catalog.feeds)), "resolution", "left"
        )
        .fillna(0, ["total_rows"])
        .agg(
            collect_list(struct(status_cols)).alias("tiers"),
            F.max("latest").alias("archive_latest"),
        )
        .select(inline("tiers"), "archive_latest")
        .selectExpr(*status_cols, "total_rows > 0 AS available", "archive_latest")
    )


def build_status_document(status: DataFrame) -> DataFrame:
    """Build a single JSON object that maps each tier to its earliest time, latest time and row count."""
    span_cols = [
        times.format_iso_time(name).alias(name) for name in ("earliest", "latest")
    ]
    entry = struct("resolution", struct(*span_cols, "total_rows"))
    return status.agg(
        json_text(map_from_entries(sort_array(collect_list(entry)))).alias("document")
    )


def find_tier_gaps(observations: DataFrame) -> DataFrame:
    """Find each run of missing clock hours within a tier's time range, and count those that another tier covers.

    The input is first reduced to one row per tier and hour, so each window partition has under 10,000 rows per year.
    """
    tier_hours = observations.select(
        "resolution", times.epoch_hour("obs_time").alias("hour")
    ).distinct()
    previous_hour = lag("hour").over(Window.partitionBy("resolution").orderBy("hour"))
    gap_bounds = {
        "hole_start": times.epoch_hour_to_timestamp(previous_hour + 1),
        "hole_end": times.epoch_hour_to_timestamp(col("hour") - 1),
    }
    return (
        tier_hours.withColumns(gap_bounds)
        .filter("hole_start <= hole_end")
        .withColumn("hour", explode(times.epoch_hour_range("hole_start", "hole_end")))
        .join(
            tier_hours.selectExpr("hour", "true AS covered").distinct(), "hour", "left"
        )
        .groupBy("resolution", *gap_bounds)
        .agg(count("*").alias("missing_hours"), count("covered").alias("covered_hours"))
    )


def compute_cell_coverage(readings: DataFrame) -> DataFrame:
    """Return each cell's first and last observation times, reading count, share of tier snapshots and longest gap.

    ``readings`` must already be deduplicated.
    """
    previous_time = lag("obs_time").over(hashed_window(*CELL).orderBy("obs_time"))
    readings_with_gaps = readings.withColumn(
        "gap_hours", times.hours_between(previous_time, "obs_time")
    )
    cell_stats = readings_with_gaps.groupBy(CELL).agg(
        F.min("obs_time").alias("first_seen"),
        F.max("obs_time").alias("last_seen"),
        count("*").alias("times_seen"),
        F.max("gap_hours").alias("longest_gap_hours"),
    )
    snapshot_counts = stage_for_join(
        readings.groupBy("resolution").agg(
            count_distinct("obs_time").alias("snapshots")
        )
    )
    return (
        cell_stats.join(snapshot_counts, "resolution")
        .withColumn("coverage", col("times_seen") / col("snapshots"))
        .select(
            *CELL,
            "first_seen",
            "last_seen",
            "times_seen",
            "coverage",
            "longest_gap_hours",
        )
    )


def estimate_distinct_cells(observations: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog estimate of distinct cells per tier and span (day, month or ``all``).

    One sketch is built per tier and day; the monthly and overall estimates are unions of those sketches.
    """
    sketch = hll_sketch_agg(xxhash64("lat", "lon"), CELL_SKETCH_BITS)
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    spans = array(
        date_format("obs_day", "yyyy-MM-dd"),
        date_format("obs_day", "yyyy-MM"),
        lit("all"),
    )
    return (
        with_obs_day(observations)
        .groupBy(TIER_DAY)
        .agg(count("*").alias("total_rows"), sketch.alias("sketch"))
        .withColumn("span", explode(spans))
        .groupBy("resolution", "span")
        .agg(F.sum("total_rows").alias("total_rows"), estimate.alias("cells_estimate"))
    )


def audit_duplicates(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Report the snapshots with duplicate readings from replayed loads, and how much the duplicates differ."""
    _, duplicate_candidates = split_duplicate_candidates(observations, catalog)
    value_range = greatest(
        *[
            to_exact_double(F.max(name)) - to_exact_double(F.min(name))
            for name in ("u", "v")
        ]
    )
    reading_stats = duplicate_candidates.groupBy(READING).agg(
        count("*").alias("copies"), value_range.alias("spread")
    )
    snapshot_stats = reading_stats.groupBy(SNAPSHOT).agg(
        F.sum("copies").alias("total_rows"),
        count("*").alias("readings"),
        count_if(col("copies") > 1).alias("repeated_readings"),
        count_if(col("spread") > 0).alias("conflicting_readings"),
        F.max("copies").alias("max_copies"),
        F.max("spread").alias("max_spread"),
    )
    return snapshot_stats.filter("repeated_readings > 0")
