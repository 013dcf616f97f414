"""Per-partition products of a tier's anomaly matrix ``X`` with a tall-and-skinny basis over the snapshots."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

# Limits memory use: building a block allocates several index arrays of about the same size.
MAX_BLOCK_ENTRIES = 500_000


def compute_gram_products(
    batches: Iterable[pa.RecordBatch], bases: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's partial sum of ``X X' B`` per tier, one row per entry. ``bases`` maps a tier to its times and ``B``."""
    partial_sums = defaultdict(float)
    for tier, _, block in _iter_anomaly_blocks(batches, bases.value):
        partial_sums[tier] += block @ (block.T @ bases.value[tier][1])
    for tier, total in partial_sums.items():
        yield pa.record_batch(
            {
                "resolution": pa.repeat(tier, total.size),
                "entry": np.arange(total.size),
                "value": total.ravel(),
            }
        )


def compute_loadings(
    batches: Iterable[pa.RecordBatch], modes: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each cell's loadings on each mode. ``modes`` maps a tier to its times and the eigenpairs of ``X X'``."""
    for tier, cells, block in _iter_anomaly_blocks(batches, modes.value):
        _, eigenvectors, variances = modes.value[tier]
        for mode_idx, variance in enumerate(variances):
            loadings = eigenvectors[:, mode_idx] @ block / np.sqrt(variance)
            yield pa.record_batch(
                {
                    "resolution": cells["resolution"],
                    "mode_no": np.full(len(cells), mode_idx + 1, np.int32),
                    "lat": cells["lat"],
                    "lon": cells["lon"],
                    "variance": np.full(len(cells), variance),
                    "loading_u": loadings[0::2],
                    "loading_v": loadings[1::2],
                }
            )


def _iter_anomaly_blocks(
    batches: Iterable[pa.RecordBatch], tiers: Mapping[str, tuple]
) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for tier, (times, *_) in tiers.items():
            tier_indices = pc.indices_nonzero(pc.equal(batch["resolution"], tier))
            cells_per_block = max(1, MAX_BLOCK_ENTRIES // (2 * len(times)))
            for start in range(0, len(tier_indices), cells_per_block):
                cells = batch.take(tier_indices.slice(start, cells_per_block))
                yield tier, cells, _build_anomaly_matrix(cells["record"], times)


def _build_anomaly_matrix(records: pa.ListArray, times: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per snapshot and mean-centred ``u, v`` columns per cell. Missing readings are 0."""
    time, u, v = (values.to_numpy() for values in records.flatten().flatten())
    sizes = records.value_lengths().to_numpy()
    snapshot = np.searchsorted(times, time)
    cell = np.repeat(np.arange(len(records)), sizes)
    matrix = np.zeros((len(times), len(records), 2))
    for component, values in enumerate((u, v)):
        matrix[snapshot, cell, component] = (
            values - (np.bincount(cell, values) / sizes)[cell]
        )
    return matrix.reshape(len(times), -1)
