"""Spark session configuration required by the library."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# All dates and hours are UTC, and Parquet keeps usable min/max statistics only for microsecond timestamps.
# Adaptive query execution splits skewed partitions in joins and writes. The window group limit threshold
# lets tasks apply the 10,000-row limit of an area answer to replicated readings before the shuffle.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
}

# Spark's defaults assume large inputs on remote storage. In local mode they leave most cores idle, launch a job just
# to list a few local directories, and spawn several processes for each file that a streaming query renames.
SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Static settings that can only be set at session startup. Capturing a call site for every column slows down plan
# construction, and these jobs share more generated code than the default codegen cache holds.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_STEPS = 16

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4 << 20


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and, in local mode, any defaults that the user has not overridden."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    if is_single_machine(spark):
        shuffle_defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        for key, value in (SINGLE_MACHINE_DEFAULTS | shuffle_defaults).items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
    return spark


def get_or_create_session(
    name: str = "tidewright", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map=STARTUP_DEFAULTS | (settings or {})
    )
    return configure(builder.getOrCreate())


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to a few megabytes within the block, unless the user has configured a size.

    Use this for rows containing large arrays, where a Python worker would otherwise hold thousands in memory at once.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_SETTING, str(SMALL_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_SETTING)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so short stages do not leave the cluster idle. Returns results in order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(step)) for step in steps
        ]
        return [future.result() for future in futures]
