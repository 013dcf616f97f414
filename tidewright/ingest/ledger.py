"""Indexes of the observation times in each landed file, so that a run reads only files with pending data.

A file's landing time says nothing about its contents: a backfill may be copied in with its old modification times.
Each file is therefore scanned once, when it is first seen or when its size or modification time changes. After that,
files are selected by joining the directory listing with the index.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, isnull, lit, when

from tidewright.ingest.backlog import Backlog
from tidewright.sources import grid_csv
from tidewright.sources.ingest_log import IngestLog
from tidewright.sources.split_table import ShardedTable
from tidewright.sources.staging import stage, stage_with_metrics
from tidewright.sources.stored import VersionedTable


class FileIndex:
    """Metadata that ``survey`` extracts from each file under ``landing``, stored per dataset with the ingest ``log``."""

    folder: str
    findings: str
    survey: Callable[[str, DataFrame], DataFrame]

    def __init__(self, log: IngestLog, landing: str) -> None:
        self.landing = landing
        schema = f"{grid_csv.LISTING}, {self.findings}"
        self.table = ShardedTable(
            log.table.spark, f"{log.table.path}/{self.folder}", schema, ["dataset"]
        )

    def entries(self, datasets: list[str], *, remember: bool = True) -> DataFrame:
        """Return the current files of ``datasets`` with their metadata, if any. ``remember`` persists new entries."""
        spark = self.table.spark
        self.table.refresh()
        listing = grid_csv.list_grid_files(spark.read, self.landing).filter(
            col("dataset").isin(datasets)
        )
        indexed = self.table.read(
            lambda partition: partition[0] in datasets
        ).withColumn("is_known", lit(True))
        files = listing.coalesce(spark.sparkContext.defaultParallelism).join(
            indexed, listing.columns, "left"
        )
        files, metrics = stage_with_metrics(
            files, with_new=collect_set(when(isnull("is_known"), col("dataset")))
        )
        existing_entries = files.filter("is_known").drop("is_known")
        if not metrics["with_new"]:
            return existing_entries

        new_files = files.filter(isnull("is_known")).select(listing.columns)
        new_entries = stage(
            new_files.join(self.survey(self.landing, new_files), "path", "left")
        )
        if remember:
            self.table.change(new_entries, VersionedTable.append, metrics["with_new"])
        return existing_entries.unionByName(new_entries)


class TimeRangeIndex(FileIndex):
    """Index of each file's first and last observation time, which is all the collector needs."""

    folder = "_files"
    findings = "first_time timestamp, last_time timestamp"
    survey = staticmethod(grid_csv.read_file_time_ranges)

    def due_lines(self, backlog: Backlog, *, remember: bool = True) -> DataFrame:
        """Read the lines that may be pending, scanning only the :meth:`due_files`."""
        files = self.due_files(backlog, remember=remember)
        return grid_csv.read_grid_files(
            self.table.spark, self.landing, files, backlog.may_be_due()
        )

    def due_files(self, backlog: Backlog, *, remember: bool = True) -> DataFrame:
        """Return the :meth:`entries` whose time range overlaps the ``backlog``."""
        return self.entries(backlog.datasets, remember=remember).filter(
            backlog.overlaps("first_time", "last_time")
        )


class TimestampIndex(FileIndex):
    """Index with one row per file and observation time. A range would hide a half-hour snapshot between stored ones."""

    folder = "_times"
    findings = "obs_time timestamp"
    survey = staticmethod(grid_csv.read_file_obs_times)
