"""Output folder for the results of a single job run."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewright.sources.folders import get_shared_root

# JSON repeats its keys in every object, so even the fastest gzip level compresses it well. Gzip files are not
# splittable, so the number of records per file is capped.
_DOCUMENT_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "20000",
}


class OutputStore:
    """Writes named outputs under one folder, which defaults to a new folder in the cluster's shared storage.

    Existing outputs are never overwritten; writing to one raises an error.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else f"{get_shared_root(spark)}/output-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``rows`` as Parquet, sorted by ``order`` within each file, and return them as read back."""
        output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
        if order:
            output_df = output_df.sortWithinPartitions(*partition_by, *order)
        output_df.write.partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.path(name))
            .select(rows.columns)
        )

    def documents(self, name: str, rows: DataFrame, schema: str) -> DataFrame:
        """Write ``rows`` as gzipped JSON Lines, including nulls, and return them as read back with ``schema``."""
        rows.write.options(**_DOCUMENT_WRITE_OPTIONS).json(
            self.path(name), ignoreNullFields=False
        )
        return self.spark.read.schema(schema).json(self.path(name), mode="FAILFAST")

    def message(self, name: str, text_df: DataFrame) -> None:
        """Write a single-column DataFrame as text, skipping the write if it is empty."""
        if not text_df.isEmpty():
            text_df.write.text(self.path(name))
