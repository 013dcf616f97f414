"""Receipts that track which landed files a stream has loaded.

A file is identified by its path, size and modification time. A file that was populated, appended to or replaced after
loading therefore has no receipt, and an anti join of the directory listing with the receipts finds it without reading it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tidewright.sources.grid_csv import LISTING
from tidewright.sources.staging import stage
from tidewright.sources.stored import VersionedTable


class ReceiptStore:
    """Table of receipts stored at ``path``. All ``files`` arguments are rows from ``grid_csv.list_grid_files``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, LISTING)

    def outstanding(self, files: DataFrame) -> DataFrame:
        """Return the ``files`` that are new or have changed since they were loaded."""
        return files.join(self.table.read(), self.table.schema.names, "left_anti")

    def record(self, files: DataFrame) -> None:
        """Mark ``files`` as loaded. They must have been listed before being read, or a change could be missed."""
        self.table.append(files)


def batch_files_by_size(files: DataFrame, batch_bytes: int) -> Iterator[DataFrame]:
    """Yield each dataset's ``files`` in batches, oldest first, splitting at each cumulative multiple of ``batch_bytes``."""
    dataset_window = Window.partitionBy("dataset").orderBy("landed_at", "path")
    bytes_before = F.sum("size").over(dataset_window) - col("size")
    batched_files = stage(
        files.withColumn("instalment", floor(bytes_before / batch_bytes))
    )
    for batch_index, dataset in sorted(
        batched_files.select("instalment", "dataset").distinct().collect()
    ):
        yield batched_files.filter(
            (col("instalment") == batch_index) & (col("dataset") == dataset)
        ).select(files.columns)
