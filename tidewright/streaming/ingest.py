"""Streaming ingestion of landed grid files into the archive and the ingest log.

No watermark is used. Spark keeps one per query, so an up-to-date dataset would cause rows from a backfilling dataset
to be dropped. Deduplication runs against the archive itself, so rows can arrive arbitrarily late.

A micro-batch locks its datasets just as a collector run does. It cannot skip a dataset that is already locked, so it
loads the others first and then waits.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tidewright.catalog import Catalog
from tidewright.ingest.receipts import ReceiptStore, batch_files_by_size
from tidewright.session import run_concurrently
from tidewright.sources.archive import Archive
from tidewright.sources.grid_csv import good_lines, list_grid_files, read_grid_files
from tidewright.sources.ingest_log import IngestLog, build_file_entries
from tidewright.sources.staging import stage_with_metrics, staging_scope
from tidewright.sources.stored import MicroBatchId
from tidewright.sources.tile_counts import TileCounts
from tidewright.streaming.running import StreamConfig, for_each_batch

BATCH_BYTES = 32 << 30
RECHECK_SECONDS = 900
RECEIPTS_FOLDER = "receipts"

# Effectively disables maxFileAge. By default, Spark ignores files over a week older than the newest it has seen.
_ANY_AGE = f"{10_000 * 366}d"


def start_ingest_stream(
    lines: DataFrame,
    catalog: Catalog,
    archive_path: str,
    log_path: str,
    progress: StreamConfig,
) -> StreamingQuery:
    """Start a stream that appends new readings, however late, and logs each file. The earliest file wins on duplicates.

    ``lines`` must arrive as complete files, in landing order.
    """
    return for_each_batch(
        good_lines(lines, catalog),
        progress,
        partial(_ingest_batch, catalog, archive_path, log_path),
    )


@dataclass
class LandingFileIngestor:
    """Like :func:`start_ingest_stream`, but reads the CSV files in ``<landing>/<dataset>/``, regardless of their age.

    New files are discovered by streaming the file listing. Spark emits each path only once, even if the file is still
    empty or its dataset is not yet in the catalog. Loaded files are therefore tracked with receipts stored alongside
    the checkpoint, and :meth:`catch_up` loads any file without one. A modified file adds its new readings and leaves
    existing ones unchanged. Landing files by atomic rename is still recommended: a truncated number parses as valid.
    """

    spark: SparkSession
    landing: str
    catalog: Catalog
    archive_path: str
    log_path: str
    progress: StreamConfig
    batch_bytes: int = BATCH_BYTES

    def __post_init__(self) -> None:
        self._loading = threading.Lock()

    def run(self, recheck_seconds: float = RECHECK_SECONDS) -> None:
        """Run the stream until it terminates, catching up every ``recheck_seconds`` and once more at the end."""
        query, terminated = self.start(), False
        try:
            while not terminated:
                terminated = query.awaitTermination(recheck_seconds)
                self.catch_up()
        finally:
            query.stop()

    def start(self) -> StreamingQuery:
        """Start the stream. Each batch takes the oldest new files up to ``batch_bytes``, or a single larger file."""
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.batch_bytes, maxFileAge=_ANY_AGE
        )
        return for_each_batch(
            self._listing(reader),
            self.progress,
            lambda files, _: self._load_files(files),
        )

    def catch_up(self) -> int:
        """Load files that have no receipt in batches of about ``batch_bytes``, and return the number loaded."""
        loaded_count = 0
        with staging_scope(self.spark):
            pending_df = self._receipts(self.spark).outstanding(
                self._listing(self.spark.read)
            )
            for files in batch_files_by_size(pending_df, self.batch_bytes):
                with staging_scope(self.spark):
                    loaded_count += self._load_files(files)
        return loaded_count

    def _listing(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return list_grid_files(reader, self.landing).filter(
            col("dataset").isin(self.catalog.datasets)
        )

    def _receipts(self, spark: SparkSession) -> ReceiptStore:
        return ReceiptStore(spark, f"{self.progress.checkpoint}/{RECEIPTS_FOLDER}")

    def _load_files(self, files: DataFrame) -> int:
        """Load the pending files, then record their receipts. A failure in between causes an idempotent reload."""
        spark = files.sparkSession
        with self._loading:
            receipts = self._receipts(spark)
            listing_df = files.coalesce(spark.sparkContext.defaultParallelism)
            pending_df, metrics = stage_with_metrics(
                receipts.outstanding(listing_df), files=count("*")
            )
            if metrics["files"]:
                valid_df = good_lines(
                    read_grid_files(spark, self.landing, pending_df), self.catalog
                )
                _ingest_batch(
                    self.catalog, self.archive_path, self.log_path, valid_df, None
                )
                receipts.record(pending_df)
        return metrics["files"]


def _ingest_batch(
    catalog: Catalog,
    archive_path: str,
    log_path: str,
    good: DataFrame,
    batch: MicroBatchId | None,
) -> None:
    """Write to the archive and then the ingest log, so a failure in between never leaves the log ahead of the data."""
    spark = good.sparkSession
    incoming_df, metrics = stage_with_metrics(good, tiers=collect_set("resolution"))
    archive = Archive(spark, archive_path)

    def ingest_tiers(tiers: set[str]) -> None:
        tiers_df = incoming_df.filter(col("resolution").isin(tiers))
        existing_folders = archive.table.folders()
        archive.append_missing(tiers_df, precedence=["landed_at", "file_id"])
        run_concurrently(
            spark,
            lambda: IngestLog(spark, log_path).upsert(
                build_file_entries(tiers_df), batch
            ),
            lambda: TileCounts(archive, catalog).update(existing_folders),
        )

    archive.table.in_turn(metrics["tiers"] or [], ingest_tiers)
