"""Backfill of archive gaps from the landing folder, at a cost proportional to the gaps.

The collector never loads data behind a high-water mark, so a late-arriving file leaves a gap. Stored snapshots are read
from the archive's tile counts, and landed snapshots from a file index. Only files with a missing snapshot are opened.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tidewright.catalog import Catalog
from tidewright.ingest.late_data import find_missing_snapshots
from tidewright.ingest.ledger import TimestampIndex
from tidewright.schemas import OBSERVATION, SNAPSHOT
from tidewright.sources.archive import Archive
from tidewright.sources.grid_csv import good_lines, read_grid_files
from tidewright.sources.ingest_log import IngestLog
from tidewright.sources.staging import stage, stage_for_join
from tidewright.sources.tile_counts import TileCounts


class RepairResult(NamedTuple):
    """A repair's appended rows, read back from the archive, and the datasets skipped as locked by another run."""

    appended: DataFrame
    skipped: list[str]


def repair_from_folder(
    landing: str, archive: Archive, log: IngestLog, catalog: Catalog
) -> RepairResult:
    """Backfill the unlocked datasets, equivalent to ``late_data.repair_holes`` over every line under ``landing``."""
    with archive.table.claim(catalog.tiers) as busy_tiers:
        skipped = [feed.dataset for feed in catalog if feed.resolution in busy_tiers]
        log.table.refresh()
        tile_counts = TileCounts(archive, catalog)
        folders_before = archive.table.folders()

        index_entries = TimestampIndex(log, landing).entries(
            [dataset for dataset in catalog.datasets if dataset not in skipped]
        )
        index_entries = index_entries.withColumn(
            "resolution", catalog.of_dataset("resolution")
        )
        missing_snapshots = stage_for_join(
            find_missing_snapshots(
                index_entries, tile_counts.read(), log.read(), catalog
            )
        )
        files = (
            index_entries.join(missing_snapshots, SNAPSHOT, "left_semi")
            .select("path")
            .distinct()
        )

        valid_lines = good_lines(
            read_grid_files(archive.table.spark, landing, files), catalog
        )
        appended = archive.append_missing(
            stage(
                valid_lines.join(missing_snapshots, SNAPSHOT, "left_semi").select(
                    OBSERVATION
                )
            )
        )
        tile_counts.update(folders_before)
    return RepairResult(appended, skipped)
