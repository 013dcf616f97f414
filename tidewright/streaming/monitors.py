"""Stateful monitors for the stream of landed files. Files must arrive complete and in landing order.

State is keyed by dataset, so datasets do not affect each other. Lines are pre-aggregated by file and observation time
before the shuffle, so the state function receives only a few rows per file regardless of file size. Results are
written exactly once through Spark's file sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.kernels import deliveries
from tidewright.sources.grid_csv import good_lines
from tidewright.streaming.running import StreamConfig

FEED_GAP_GRACE_HOURS = 2

FEED_GAPS_SCHEMA = (
    "dataset string, silent_from timestamp, silent_until timestamp, silent_hours double"
)
LATE_FILES_SCHEMA = """
    file_id bigint, dataset string, mark_before timestamp, good_lines bigint, late_lines bigint,
    advances_mark boolean"""

_LINE_COUNTS_SCHEMA = (
    "dataset string, file_id bigint, landed bigint, time bigint, lines bigint"
)


def monitor_feed_gaps(
    lines: DataFrame, catalog: Catalog, path: str, config: StreamConfig
) -> StreamingQuery:
    """Record gaps between valid deliveries that exceed the dataset's fetch interval by more than two hours."""
    delivery_pairs_df = _apply_stateful_per_dataset(
        good_lines(lines, catalog),
        deliveries.pair_consecutive_deliveries,
        output="dataset string, earlier bigint, later bigint",
        state="landed bigint",
    )
    gaps_df = (
        delivery_pairs_df.withColumn("silent_from", timestamp_micros("earlier"))
        .withColumn("silent_until", timestamp_micros("later"))
        .withColumn("silent_hours", times.hours_between("silent_from", "silent_until"))
        .where(
            col("silent_hours")
            > catalog.of_dataset("chunk_hours") + FEED_GAP_GRACE_HOURS
        )
        .drop("earlier", "later")
    )
    return config.writer(gaps_df).start(path, "parquet")


def monitor_late_files(
    lines: DataFrame, catalog: Catalog, path: str, config: StreamConfig
) -> StreamingQuery:
    """Record how many lines of each valid file a collector resuming from the high-water mark would have skipped."""
    lateness_df = _apply_stateful_per_dataset(
        good_lines(lines, catalog),
        deliveries.compute_file_lateness,
        output="file_id bigint, dataset string, mark bigint, good_lines bigint, late_lines bigint, latest_time bigint",
        state="landed bigint, mark_before bigint, mark bigint",
    )
    report_df = lateness_df.selectExpr(
        "file_id",
        "dataset",
        f"timestamp_micros(nullif(mark, {deliveries.MIN_TIMESTAMP})) AS mark_before",
        "good_lines",
        "late_lines",
        "latest_time > mark AS advances_mark",
    )
    return config.writer(report_df).start(path, "parquet")


def _apply_stateful_per_dataset(
    valid_df: DataFrame, update_fn: Callable, *, output: str, state: str
) -> DataFrame:
    return (
        valid_df.selectExpr(
            "dataset",
            "file_id",
            "unix_micros(landed_at) AS landed",
            "unix_micros(obs_time) AS time",
        )
        .mapInArrow(deliveries.preaggregate_lines, _LINE_COUNTS_SCHEMA)
        .groupBy("dataset")
        .applyInPandasWithState(
            update_fn, output, state, "append", GroupStateTimeout.NoTimeout
        )
    )
