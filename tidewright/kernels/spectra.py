"""Periodograms of a batch of weekly records."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

HOURS_PER_WEEK = 168


def compute_periodograms(records: pa.Array) -> pa.Array:
    """Return the power spectrum of each record, at 0 to 167 cycles per week.

    A record is a list of ``(hour, u, v)`` structs, where ``hour`` is the hour of the week. Missing hours are
    zero-filled after mean-centring, so they contribute no power.
    """
    hour, u, v = (values.to_numpy() for values in records.flatten().flatten())
    sizes = records.value_lengths().to_numpy()
    record_idx = np.repeat(np.arange(len(records)), sizes)

    signals = np.zeros((len(records), HOURS_PER_WEEK), complex)
    signals[record_idx, hour] = u + 1j * v
    signals[record_idx, hour] -= (signals.sum(axis=1) / sizes)[record_idx]
    power = np.abs(np.fft.fft(signals)) ** 2 / (HOURS_PER_WEEK * sizes[:, None])
    return pa.ListArray.from_arrays(
        np.arange(len(records) + 1, dtype=np.int32) * HOURS_PER_WEEK, power.ravel()
    )
