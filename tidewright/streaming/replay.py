"""Replay a historical table through a stream to backfill the stream's output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, pmod, unix_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tidewright.streaming.running import read_stream

NUM_REPLAY_BATCHES = 3


class TableReplay:
    """Replays a table by writing all of its rows, unchanged, to ``folder`` in a few batches.

    With ``ordered_by``, batches are split by that timestamp column and ties stay in the same batch. Otherwise rows
    are hash-partitioned, so every batch spans the full time range.
    """

    def __init__(
        self, rows: DataFrame, folder: str, ordered_by: str | None = None
    ) -> None:
        self.rows = rows
        self.folder = folder
        self._is_dealt = ordered_by is None
        if self._is_dealt:
            self._instalment = pmod(xxhash64(*rows.columns), NUM_REPLAY_BATCHES)
        else:
            self._instalment = _assign_batch_by_time(rows, unix_micros(ordered_by))

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads the batches as they are written."""
        return read_stream(self.rows.sparkSession, self.folder, self.rows.schema)

    def deliver(self, batch_index: int) -> None:
        """Append the batch with the given zero-based index to the folder."""
        batch_df = self.rows.filter(self._instalment == batch_index)

        # Hashing selects the same fraction of every task's rows, so file sizes are balanced without a shuffle.
        (batch_df if self._is_dealt else batch_df.hint("rebalance")).write.mode(
            "append"
        ).parquet(self.folder)


def run_replays(
    start_query: Callable[[], StreamingQuery], *replays: TableReplay
) -> None:
    """Write each batch, then restart the query from its checkpoint and wait for it to process all available data."""
    for batch_index in range(NUM_REPLAY_BATCHES):
        for replay in replays:
            replay.deliver(batch_index)
        start_query().awaitTermination()


def _assign_batch_by_time(rows: DataFrame, time_col: Column) -> Column:
    """Return each row's batch index, bucketing ``time_col`` by approximate quantiles for similar batch sizes."""
    quantiles = [i / NUM_REPLAY_BATCHES for i in range(1, NUM_REPLAY_BATCHES)]
    (boundaries,) = rows.select(percentile_approx(time_col, quantiles)).first()
    return sum(
        ((time_col > boundary).cast("int") for boundary in boundaries or []), lit(0)
    )
