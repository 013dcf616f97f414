"""Ingest log with one entry per loaded chunk, used to determine where each dataset's ingestion resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, struct

from tidewright import schemas
from tidewright.catalog import Catalog
from tidewright.sizing import broadcast_if_small
from tidewright.sources.split_table import ShardedTable
from tidewright.sources.stored import MicroBatchId, VersionedTable

ENTRY_KEY = ["dataset", "last_time"]


class IngestLog:
    """The ingest log at ``path``, sharded by dataset so that runs for different datasets can write concurrently."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ShardedTable(spark, path, schemas.INGEST_LOG, ["dataset"])

    def read(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if the log has never been written."""
        return self.table.read()

    def upsert(self, entries: DataFrame, batch: MicroBatchId | None = None) -> None:
        """Upsert ``entries`` into the stored log using :func:`upsert_entries`."""

        def upsert_shard(shard: VersionedTable, shard_df: DataFrame) -> DataFrame:
            return shard.replace(
                upsert_entries(shard.read(), shard_df), ["last_time"], batch
            )

        self.table.change(entries, upsert_shard)


def upsert_entries(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert ``entries``, one per key. Existing keys get the new row count and keep their original ingest time."""
    incoming_df = entries.selectExpr(
        *ENTRY_KEY, "rows_added AS offered_rows", "ingested_at AS offered_at"
    )
    return log.join(incoming_df, ENTRY_KEY, "full").select(
        *ENTRY_KEY,
        coalesce("offered_rows", "rows_added").alias("rows_added"),
        coalesce("ingested_at", "offered_at").alias("ingested_at"),
    )


def build_file_entries(valid_lines: DataFrame) -> DataFrame:
    """Build log entries from landed files. Files with the same key are treated as upserts in landing order."""
    file_stats_df = valid_lines.groupBy("dataset", "landed_at", "file_id").agg(
        F.max("obs_time").alias("last_time"),
        count("*").alias("rows_added"),
    )
    return file_stats_df.groupBy(ENTRY_KEY).agg(
        max_by("rows_added", struct("landed_at", "file_id")).alias("rows_added"),
        F.min("landed_at").alias("ingested_at"),
    )


def get_high_water_marks(log: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the high-water ``mark`` (latest logged time) for each catalog dataset that has log entries."""
    catalog_entries_df = log.filter(col("dataset").isin(catalog.datasets))
    return catalog_entries_df.groupBy("dataset").agg(F.max("last_time").alias("mark"))


def with_high_water_marks(df: DataFrame, log: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the high-water ``mark`` of each row's dataset, or null if the dataset has no log entries."""
    marks_df = broadcast_if_small(
        get_high_water_marks(log, catalog), len(catalog.feeds)
    )
    return df.join(marks_df, "dataset", "left")
