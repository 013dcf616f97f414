"""Materialize intermediate tables in the cluster's shared storage.

A staged table truncates lineage, survives executor loss and is computed only once. Its size is also known,
so Spark can choose between a broadcast and a shuffle join from accurate statistics. Staged tables are deleted
when the application exits, or earlier at the end of a :func:`staging_scope`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tidewright.sizing import broadcast_if_small
from tidewright.sources.folders import ManagedFolder, get_shared_root

_scoped_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_application_folders: dict[str, ManagedFolder] = {}


def stage(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a staging table and return that table."""
    return _write(frame, _get_staging_folder(frame.sparkSession))


def stage_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build``, then delete any intermediate tables that it staged."""
    folder = _get_staging_folder(spark)
    with staging_scope(spark):
        return _write(build(), folder)


def stage_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Stage ``frame`` and also return ``metrics`` observed during the write, with no extra scan. Nulls become 0."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    staged_df = stage(frame.observe(observation, *metric_cols))
    return staged_df, {name: value or 0 for name, value in observation.get.items()}


def stage_for_join(frame: DataFrame) -> DataFrame:
    """Stage and count a narrow lookup table. Broadcast it if small; otherwise rely on AQE skew join handling."""
    staged_df, metrics = stage_with_metrics(frame, rows=count("*"))
    return broadcast_if_small(staged_df, metrics["rows"])


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so that they do not accumulate in long-running jobs."""
    folder = _create_scratch_folder(spark)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _write(frame: DataFrame, folder: ManagedFolder) -> DataFrame:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_staging_folder(spark: SparkSession) -> ManagedFolder:
    if (folder := _scoped_folder.get()) is not None:
        return folder
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = _create_scratch_folder(spark)
    return _application_folders[app_id]


def _create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(spark, get_shared_root(spark), "scratch-")
    folder.remove_on_exit()
    return folder
