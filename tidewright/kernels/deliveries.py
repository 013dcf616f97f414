"""Stateful per-dataset processing of the stream of landed files. All times are in microseconds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

from tidewright.functions.times import MICROS_PER_HOUR

# Sentinel for "no watermark yet": earlier than any timestamp, and safe to add an hour to.
MIN_TIMESTAMP = -(2**62)


def preaggregate_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count identical rows map-side, so the stateful operator receives a few rows per file instead of every line."""
    for batch in batches:
        counts = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.rename_columns({"count_all": "lines"}).to_batches()


def pair_consecutive_deliveries(
    key: tuple, tallies: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield each pair of consecutive landing times. The state holds the latest landing time seen so far."""
    landing_times = np.unique(np.concatenate([pdf["landed"] for pdf in tallies]))
    if state.exists:
        (latest_landing,) = state.get
        landing_times = np.concatenate(
            [[latest_landing], landing_times[landing_times > latest_landing]]
        )
    state.update((int(landing_times[-1]),))
    yield pd.DataFrame(
        {"dataset": key[0], "earlier": landing_times[:-1], "later": landing_times[1:]}
    )


def compute_file_lateness(
    key: tuple, tallies: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Count each file's late lines against the watermark set by files that landed strictly earlier.

    The state holds the latest landing time and the watermarks before and after it, because files with the same landing
    time may be split across two micro-batches.
    """
    latest_landing, prev_watermark, watermark = (
        state.get if state.exists else (MIN_TIMESTAMP, MIN_TIMESTAMP, MIN_TIMESTAMP)
    )
    pdf = pd.concat(tallies, ignore_index=True)
    watermark_by_landing = {}
    for landing_time, max_event_time in pdf.groupby("landed")["time"].max().items():
        if landing_time > latest_landing:
            latest_landing = landing_time
            prev_watermark = watermark
        watermark_by_landing[landing_time] = prev_watermark
        watermark = max(watermark, max_event_time)
    state.update((int(latest_landing), int(prev_watermark), int(watermark)))

    pdf["mark"] = pdf["landed"].map(watermark_by_landing)
    pdf["late"] = pdf["lines"].where(pdf["time"] < pdf["mark"] + MICROS_PER_HOUR, 0)
    yield pdf.groupby(["file_id", "dataset", "mark"], as_index=False).agg(
        good_lines=("lines", "sum"),
        late_lines=("late", "sum"),
        latest_time=("time", "max"),
    )
