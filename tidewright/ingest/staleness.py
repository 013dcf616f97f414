"""Freshness check for datasets whose ingestion has stalled. All results have at most one row per catalog dataset."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    format_string,
    lit,
    size,
    struct,
)

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.functions.nested import collect_in_order
from tidewright.sources.ingest_log import get_high_water_marks
from tidewright.sources.outputs import OutputStore
from tidewright.sources.staging import stage

# A dataset more than a week behind is assumed to be backfilling, not stalled.
STALE_AFTER_HOURS = 2
BACKFILLING_AFTER_HOURS = 168

# Alert heading and line template. The placeholders are dataset, last observation time and age in hours.
ALERT_HEADING = "Surface current collection has stalled for:"
ALERT_LINE = "• `%s` — last data %s (%.1fh ago)"


def find_stale_datasets(
    log: DataFrame,
    catalog: Catalog,
    now: datetime,
    min_age_hours: float = STALE_AFTER_HOURS,
    max_age_hours: float = BACKFILLING_AFTER_HOURS,
) -> DataFrame:
    """Return datasets whose high-water mark age is strictly within the bounds, with alert lines numbered coarsest first."""
    entry = struct("dataset", col("mark").alias("last_time"), "age_hours")
    coarsest_first = -catalog.of_dataset("res_rank")
    alert_line = format_string(
        ALERT_LINE,
        "dataset",
        date_format("last_time", times.LABEL_MINUTES_FORMAT),
        "age_hours",
    )
    return (
        get_high_water_marks(log, catalog)
        .withColumn(
            "age_hours", times.hours_between("mark", times.timestamp_literal(now))
        )
        .filter((col("age_hours") > min_age_hours) & (col("age_hours") < max_age_hours))
        .agg(collect_in_order(entry, coarsest_first).alias("entries"))
        .selectExpr("posexplode(entries) AS (position, entry)")
        .selectExpr("entry.*", "position + 1 AS line_no")
        .withColumn("alert_line", alert_line)
    )


def build_alert_message(stale_datasets: DataFrame) -> DataFrame:
    """Return a single row with the heading and ordered alert lines, or no rows if nothing is stale."""
    return (
        stale_datasets.agg(
            collect_in_order(col("alert_line"), "line_no").alias("lines")
        )
        .filter(size("lines") > 0)
        .select(concat_ws("\n", lit(ALERT_HEADING), "lines").alias("message"))
    )


def run_staleness_check(
    log: DataFrame, catalog: Catalog, now: datetime, output: OutputStore
) -> DataFrame:
    """Write an ``alert`` message for a downstream notifier if any dataset is stale, and return the stale datasets."""
    stale_datasets = stage(find_stale_datasets(log, catalog, now))
    output.message("alert", build_alert_message(stale_datasets))
    return stale_datasets
