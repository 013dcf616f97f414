"""Compare resolution tiers within one block of a coarse grid."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from tidewright.kernels.arrays import flag_run_starts

BLOCK_BITS = 6
BLOCKS_PER_BATCH = 1000

BLOCK_KEYS = ["micros", "coarse", "block_row", "block_col"]
DIFF_SUMS_SCHEMA = "micros bigint, coarse bigint, fine bigint, pairs bigint, u_gap double, v_gap double, squared_gap double"

_DIFF_SUMS_COLUMNS = [field.split()[0] for field in DIFF_SUMS_SCHEMA.split(", ")]


def sum_tier_differences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the fine-minus-coarse differences per block and finer tier. The input must be sorted by ``BLOCK_KEYS``.

    Each packed row lists readings of one ``tier`` with their ``cell`` index in the block. Tiers are numbered from finest
    to coarsest.
    """
    buffer = []
    for (micros, coarse_tier, *_), packs in groupby(
        _iter_packs(batches), key=lambda pack: pack[0]
    ):
        buffer += [
            (micros, coarse_tier, *tier_sums)
            for tier_sums in _compare_tiers(packs, coarse_tier)
        ]
        if len(buffer) >= BLOCKS_PER_BATCH:
            yield pa.record_batch(dict(zip(_DIFF_SUMS_COLUMNS, zip(*buffer))))
            buffer = []
    if buffer:
        yield pa.record_batch(dict(zip(_DIFF_SUMS_COLUMNS, zip(*buffer))))


def _iter_packs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the block key, tier and ``cell``, ``u`` and ``v`` arrays for each run of rows with the same block and tier."""
    for batch in batches:
        keys = [batch[name].to_numpy() for name in (*BLOCK_KEYS, "tier")]
        for start, end in pairwise(
            [*np.flatnonzero(flag_run_starts(*keys)), len(batch)]
        ):
            *block_key, tier = (int(values[start]) for values in keys)
            yield block_key, tier, *(
                batch[f"{name}_list"][start:end].flatten()
                for name in ("cell", "u", "v")
            )


def _compare_tiers(packs: Iterable[tuple], coarse_tier: int) -> Iterator[tuple]:
    """Yield difference sums per finer tier. Finer readings are aggregated incrementally, so only coarse ones are buffered."""
    coarse_readings, totals_by_tier = [], {}
    for _, tier, *arrays in packs:
        cell, u, v = (values.to_numpy(zero_copy_only=False) for values in arrays)
        if tier == coarse_tier:
            coarse_readings.append((cell, u, v))
        else:
            partial_sums = np.array(
                [np.bincount(cell, weights, 4**BLOCK_BITS) for weights in (None, u, v)]
            )
            totals_by_tier[tier] = totals_by_tier.get(tier, 0) + partial_sums
    if not coarse_readings:
        return
    cell, u, v = map(np.concatenate, zip(*coarse_readings))
    for tier, totals in totals_by_tier.items():
        is_paired = totals[0, cell] > 0
        if is_paired.any():
            count, sum_u, sum_v = totals[:, cell[is_paired]]
            u_diff = sum_u / count - u[is_paired]
            v_diff = sum_v / count - v[is_paired]
            yield tier, len(count), u_diff.sum(), v_diff.sum(), (
                u_diff * u_diff + v_diff * v_diff
            ).sum()
