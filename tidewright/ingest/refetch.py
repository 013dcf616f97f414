"""Planning of refetch requests for the hours that the collector skipped.

A failed fetch followed by a successful one advances the high-water mark past a gap, which the collector never revisits.
The source has a rolling retention window, so a gap can only be filled until it ages out of that window.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, sequence

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.ingest.backlog import to_fetch_requests, floor_to_utc_hour

SOURCE_RETENTION_DAYS = 90


def build_refetch_plan(
    gaps: DataFrame,
    catalog: Catalog,
    run_time: datetime,
    source_keeps_days: int = SOURCE_RETENTION_DAYS,
) -> DataFrame:
    """Build fetch requests of at most ``chunk_hours`` for the part of each gap within the source's retention window.

    ``gaps`` is the output of ``coverage.find_tier_gaps``. Use ``late_data.repair_holes`` to load the fetched files.
    """
    retention_cutoff = times.timestamp_literal(
        floor_to_utc_hour(run_time) - timedelta(days=source_keeps_days)
    )
    chunk_hours = col("chunk_hours")
    chunk_start_hours = sequence(
        times.epoch_hour("hole_start"), times.epoch_hour("hole_end"), chunk_hours
    )
    chunks = (
        gaps.withColumn("hole_start", greatest("hole_start", retention_cutoff))
        .filter("hole_start <= hole_end")
        .join(catalog.frame(gaps.sparkSession), "resolution")
        .withColumn("first_hour", explode(chunk_start_hours))
        .withColumn("chunk_start", times.epoch_hour_to_timestamp("first_hour"))
        .withColumn(
            "chunk_end",
            least(times.add_hours("chunk_start", chunk_hours - 1), "hole_end"),
        )
    )
    return to_fetch_requests(chunks)
