"""Batch collector that loads each dataset's pending chunks from the landed files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.ingest.backlog import BACKFILL_DAYS, Backlog, aggregate_chunk_stats
from tidewright.ingest.staleness import run_staleness_check
from tidewright.schemas import OBSERVATION
from tidewright.session import run_concurrently
from tidewright.sources.archive import Archive
from tidewright.sources.grid_csv import good_lines
from tidewright.sources.ingest_log import IngestLog
from tidewright.sources.outputs import OutputStore
from tidewright.sources.staging import stage, stage_with_metrics
from tidewright.sources.tile_counts import TileCounts

logger = logging.getLogger(__name__)


class CollectionResult(NamedTuple):
    """A run's per-dataset totals and its appended rows, read back from the archive."""

    report: DataFrame
    appended: DataFrame


class Collector:
    """A single ingestion run at ``run_time`` over the landed ``lines``, for one ``dataset`` or all of them.

    ``lines`` may be a callable that reads the lines for a backlog, such as ``TimeRangeIndex.due_lines``.

    Rows are written before they are logged, and the write is idempotent. The log is therefore never ahead of the
    archive, and a run that fails at any point can be completed by rerunning it.

    Runs may be concurrent, such as a long backfill and the hourly run. Each locks its datasets before reading their
    high-water marks, and skips any that another run has locked instead of waiting.
    """

    def __init__(
        self,
        lines: DataFrame | Callable[[Backlog], DataFrame],
        archive: Archive,
        log: IngestLog,
        catalog: Catalog,
        run_time: datetime,
        *,
        dataset: str | None = None,
        backfill_days: int = BACKFILL_DAYS,
    ) -> None:
        self.lines = lines
        self.archive = archive
        self.log = log
        self.run_time = run_time
        self.dataset = dataset
        self.catalog = catalog.only(dataset)
        self.backfill_days = backfill_days
        self.skipped: list[str] = []
        self._folders_before = archive.table.folders()

    def run(
        self, output: OutputStore, *, check_staleness: bool = True
    ) -> CollectionResult:
        """Lock, load and log the datasets, then write the ``report`` and, for an all-dataset run, any ``alert``."""
        with self.claim():
            appended = self.store()
            self.record()
        tasks = [lambda: output.table("report", self.report())]
        if check_staleness and self.dataset is None:
            tasks.append(
                lambda: run_staleness_check(
                    self.log.read(), self.catalog, self.run_time, output
                )
            )
        return CollectionResult(run_concurrently(output.spark, *tasks)[0], appended)

    @contextmanager
    def claim(self) -> Iterator[None]:
        """Lock the run's datasets until the block exits. Those already locked are listed in ``skipped``."""
        with self.archive.table.claim(self.catalog.tiers) as busy_tiers:
            self.skipped = [
                feed.dataset for feed in self.catalog if feed.resolution in busy_tiers
            ]
            for dataset in self.skipped:
                logger.info("%s is busy with another run, and is skipped", dataset)
            self.log.table.refresh()
            self._folders_before = self.archive.table.folders()
            yield

    @cached_property
    def backlog(self) -> Backlog:
        """The pending work, based on the high-water marks at the time of first access."""
        return Backlog(
            self.catalog,
            self.log.read(),
            self.run_time,
            self.backfill_days,
            self.skipped,
        )

    def store(self) -> DataFrame:
        """Append the readings missing from the archive and return them. This is the first phase of a run."""
        pending = self._offered
        return run_concurrently(
            pending.sparkSession,
            lambda: self.archive.append_missing(pending),
            lambda: self._chunks,
        )[0]

    def record(self) -> None:
        """Log each non-empty chunk, advancing the high-water marks, and update the tile counts (second phase)."""
        run_concurrently(
            self.log.table.spark,
            lambda: self.log.upsert(
                self._chunks.withColumn(
                    "ingested_at", times.timestamp_literal(self.run_time)
                )
            ),
            lambda: TileCounts(self.archive, self.catalog).update(self._folders_before),
        )

    def report(self) -> DataFrame:
        """Return each dataset's resume point, input counts and new high-water mark."""
        return _build_run_report(self.backlog, self._chunks)

    @cached_property
    def _offered(self) -> DataFrame:
        lines = (
            self.lines
            if isinstance(self.lines, DataFrame)
            else self.lines(self.backlog)
        )
        pending, metrics = stage_with_metrics(
            _select_pending_lines(self.backlog, lines), lines=count("*")
        )
        logger.info(
            "%d good lines are due for %s",
            metrics["lines"],
            self.dataset or "all datasets",
        )
        return pending

    @cached_property
    def _chunks(self) -> DataFrame:
        return stage(aggregate_chunk_stats(self._offered))


def dry_run(lines: DataFrame, backlog: Backlog) -> DataFrame:
    """Return the report that a :class:`Collector` would produce, without access to the archive or ingest log."""
    return _build_run_report(
        backlog, aggregate_chunk_stats(_select_pending_lines(backlog, lines))
    )


def _select_pending_lines(backlog: Backlog, lines: DataFrame) -> DataFrame:
    valid_lines = good_lines(lines.filter(backlog.may_be_due()), backlog.catalog)
    return backlog.in_chunks(valid_lines.select("dataset", *OBSERVATION))


def _build_run_report(backlog: Backlog, chunk_stats: DataFrame) -> DataFrame:
    totals = chunk_stats.groupBy("dataset").agg(
        count("*").alias("filled_chunks"),
        F.sum("rows_added").alias("rows_offered"),
        F.max("last_time").alias("new_mark"),
    )
    return (
        backlog.resume_points()
        .join(totals, "dataset", "left")
        .fillna(0, ["filled_chunks", "rows_offered"])
    )
