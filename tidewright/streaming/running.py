"""Helpers for starting checkpointed Structured Streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tidewright.sources.staging import staging_scope
from tidewright.sources.stored import MicroBatchId


class StreamConfig(NamedTuple):
    """Checkpoint location and trigger interval. Without ``every``, the query processes available data and stops."""

    checkpoint: str
    every: str | None = None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer for ``stream_df`` configured with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)


def read_stream(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream, using an explicit schema."""
    return spark.readStream.schema(schema).parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    config: StreamConfig,
    handler: Callable[[DataFrame, MicroBatchId], None],
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its ID, then cleans up any data it staged.

    The ID includes the query ID, which is stable across restarts but changes with a new checkpoint,
    where batch numbering starts over.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with staging_scope(spark):
            handler(batch_df, MicroBatchId(query_id or config.checkpoint, batch_number))

    return config.writer(stream_df).foreachBatch(process_batch).start()
