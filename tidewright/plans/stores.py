"""Working copies of the archive and ingest log for jobs that modify them. The input data directory is read-only."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidewright.session import run_concurrently
from tidewright.sources.archive import Archive
from tidewright.sources.ingest_log import IngestLog
from tidewright.sources.outputs import OutputStore
from tidewright.sources.split_table import ShardedTable
from tidewright.sources.tables import ARCHIVE_FOLDER, LOG_FOLDER, InputTables

# Default run time for jobs. It is fixed so that runs over a data directory are reproducible.
RUN_TIME = datetime(2025, 4, 3, 12, 5, tzinfo=UTC)


def bootstrap_archive(tables: InputTables, output: OutputStore) -> Archive:
    """Open the archive in ``output`` and seed missing tiers from the input observations, including duplicates."""
    archive = Archive(tables.spark, output.path(ARCHIVE_FOLDER))
    archive.append(_filter_to_missing_subtables(tables.observations, archive.table))
    return archive


def bootstrap_ingest_log(tables: InputTables, output: OutputStore) -> IngestLog:
    """Open the ingest log in ``output`` and seed missing datasets from the input log entries."""
    log = IngestLog(tables.spark, output.path(LOG_FOLDER))
    log.upsert(_filter_to_missing_subtables(tables.ingest_log, log.table))
    return log


def bootstrap_stores(
    tables: InputTables, output: OutputStore
) -> tuple[Archive, IngestLog]:
    """Bootstrap the archive and the ingest log concurrently."""
    steps = (
        partial(bootstrap_archive, tables, output),
        partial(bootstrap_ingest_log, tables, output),
    )
    archive, log = run_concurrently(tables.spark, *steps)
    return archive, log


def _filter_to_missing_subtables(df: DataFrame, table: ShardedTable) -> DataFrame:
    return df.filter(
        ~col(table.key).isin(
            [value for value, subtable in table.parts.items() if subtable.exists()]
        )
    )
