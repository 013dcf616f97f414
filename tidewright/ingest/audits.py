"""Audits of delivered files, and reconciliation of the ingest log with the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lag, lit, when

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.operators.grouping import first_by
from tidewright.operators.repeats import split_duplicate_candidates
from tidewright.schemas import OBSERVATION, READING, SNAPSHOT
from tidewright.session import run_concurrently
from tidewright.sources import grid_csv
from tidewright.sources.ingest_log import ENTRY_KEY
from tidewright.sources.outputs import OutputStore
from tidewright.sources.staging import stage

SLOW_DELIVERY_MINUTES = 120

_FILE_KEYS = ["file_id", "dataset", "landed_at"]
_READING_KEYS = ["obs_time", "dataset", "lat", "lon"]
_STORED_COUNT_COLUMNS = ["stored_rows", "stored_readings"]


def validate_and_quarantine_lines(
    lines: DataFrame, catalog: Catalog, output: OutputStore
) -> DataFrame:
    """Write parsed lines to ``good_lines`` and invalid raw lines to ``quarantine``. Return every line's verdict."""
    is_invalid = ~col("verdict").isin(grid_csv.ROUTINE_VERDICTS)
    text_if_invalid = when(is_invalid, col("line_text"))
    validated = stage(
        grid_csv.validate_lines(lines, catalog).withColumn("line_text", text_if_invalid)
    )
    valid = validated.filter("verdict = 'good'").select(*grid_csv.ORIGIN, *OBSERVATION)
    invalid = validated.filter(is_invalid).select(
        *grid_csv.ORIGIN, "line_text", "verdict"
    )
    run_concurrently(
        output.spark,
        lambda: output.table("good_lines", valid),
        lambda: output.table("quarantine", invalid),
    )
    return validated.select("file_id", "line_no", "verdict", *OBSERVATION)


def audit_files(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Count each landed file's total lines, valid lines, distinct readings and readings not in any earlier file."""
    valid_lines = grid_csv.good_lines(lines, catalog)
    reading_counts = stage(
        valid_lines.groupBy(*_FILE_KEYS, "obs_time", "lat", "lon").agg(
            count("*").alias("copies")
        )
    )
    valid_line_stats = reading_counts.groupBy("file_id").agg(
        F.sum("copies").alias("good_lines"),
        F.min("obs_time").alias("first_time"),
        F.max("obs_time").alias("last_time"),
        count("*").alias("readings"),
    )
    first_deliveries = first_by(reading_counts, _READING_KEYS, ["landed_at", "file_id"])
    new_reading_counts = first_deliveries.groupBy("file_id").agg(
        count("*").alias("new_readings")
    )
    return (
        lines.groupBy(_FILE_KEYS)
        .agg(count("*").alias("total_lines"))
        .join(valid_line_stats, "file_id", "left")
        .join(new_reading_counts, "file_id", "left")
        .fillna(0, ["good_lines", "readings", "new_readings"])
    )


def compute_delivery_delays(
    valid_lines: DataFrame, slow_threshold_minutes: float = SLOW_DELIVERY_MINUTES
) -> DataFrame:
    """Compute exact percentiles of the delay in minutes from observation to first delivery, per dataset and day.

    Readings are pre-aggregated by delay, so the window functions run over a small histogram rather than every reading.
    """
    histogram = (
        valid_lines.groupBy(_READING_KEYS)
        .agg(F.min("landed_at").alias("landed_at"))
        .withColumns(
            {
                "obs_day": times.utc_day("obs_time"),
                "delay": times.minutes_between("obs_time", "landed_at"),
            }
        )
        .groupBy("dataset", "obs_day", "delay")
        .agg(count("*").alias("readings"))
    )
    day_window = Window.partitionBy("dataset", "obs_day")
    count_cols = {
        "up_to_delay": F.sum("readings").over(day_window.orderBy("delay")),
        "total": F.sum("readings").over(day_window),
    }
    cumulative_histogram = histogram.withColumns(count_cols)

    def percentile(percent: int) -> Column:
        return expr(f"min(delay) FILTER (WHERE up_to_delay * 100 >= total * {percent})")

    return cumulative_histogram.groupBy("dataset", "obs_day").agg(
        F.sum("readings").alias("readings"),
        percentile(50).alias("p50_minutes"),
        percentile(95).alias("p95_minutes"),
        F.max("delay").alias("max_minutes"),
        F.sum(
            when(col("delay") > slow_threshold_minutes, col("readings")).otherwise(0)
        ).alias("slow_readings"),
    )


def reconcile_log(
    log: DataFrame, observations: DataFrame, catalog: Catalog
) -> DataFrame:
    """Compare each log entry with the archive's counts from the previous entry's time to its own, and add a verdict.

    The archive is aggregated to one row per snapshot before the union with the log, so each dataset's window partition
    has only a couple of rows per hour regardless of the number of cells. An entry's counts are the running totals at
    its time minus those at the previous entry's time.
    """
    snapshot_counts = _count_rows_per_snapshot(observations, catalog).withColumn(
        "dataset", catalog.of_tier("dataset")
    )
    dataset_window = Window.partitionBy("dataset").orderBy("obs_time")
    verdict = (
        when(~col("dataset").isin(catalog.datasets), "unknown_dataset")
        .when(expr("stored_rows = rows_added"), "match")
        .when(expr("stored_readings = rows_added"), "replayed")
        .when(expr("stored_rows > rows_added"), "surplus")
        .otherwise("deficit")
    )
    return (
        log.withColumn("obs_time", col("last_time"))
        .unionByName(snapshot_counts, allowMissingColumns=True)
        .fillna(0, _STORED_COUNT_COLUMNS)
        .withColumns(
            {name: F.sum(name).over(dataset_window) for name in _STORED_COUNT_COLUMNS}
        )
        .filter("last_time IS NOT NULL")
        .withColumns(
            {
                name: col(name) - lag(name, 1, 0).over(dataset_window)
                for name in _STORED_COUNT_COLUMNS
            }
        )
        .withColumn("previous_time", lag("last_time").over(dataset_window))
        .select(
            *ENTRY_KEY,
            "previous_time",
            "rows_added",
            *_STORED_COUNT_COLUMNS,
            verdict.alias("verdict"),
        )
    )


def classify_log_changes(
    log_before: DataFrame, entries: DataFrame, log_after: DataFrame
) -> DataFrame:
    """Label each row of ``log_after`` as ``inserted``, ``updated`` or ``kept`` by the upsert of ``entries``."""
    outcome = (
        when(isnull("existed"), "inserted")
        .when(col("offered"), "updated")
        .otherwise("kept")
    )
    return (
        log_after.join(
            log_before.selectExpr(*ENTRY_KEY, "true AS existed"), ENTRY_KEY, "left"
        )
        .join(entries.selectExpr(*ENTRY_KEY, "true AS offered"), ENTRY_KEY, "left")
        .select(*log_after.columns, outcome.alias("outcome"))
    )


def _count_rows_per_snapshot(observations: DataFrame, catalog: Catalog) -> DataFrame:
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        observations, catalog
    )
    unique_counts = unique_rows.select(*READING, lit(1).cast("long").alias("copies"))
    reading_counts = unique_counts.unionByName(
        duplicate_candidates.groupBy(READING).agg(count("*").alias("copies"))
    )
    return reading_counts.groupBy(SNAPSHOT).agg(
        F.sum("copies").alias("stored_rows"), count("*").alias("stored_readings")
    )
