"""Gap filling within one grid block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MIN_NEIGHBOURS = 2


def fill_block(measured: pa.Table, known_cells: pa.Table, n_passes: int) -> pa.Table:
    """Fill missing ``known_cells`` per snapshot from their neighbours. Return the filled cells and their fill pass."""
    min_row = known_cells["grid_row"].to_numpy().min()
    min_col = known_cells["grid_col"].to_numpy().min()

    def to_local_indices(cells: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (
            cells["grid_row"].to_numpy() - min_row,
            cells["grid_col"].to_numpy() - min_col,
        )

    is_known = np.zeros(
        [index.max() + 1 for index in to_local_indices(known_cells)], bool
    )
    is_known[to_local_indices(known_cells)] = True

    # Three layers indexed by snapshot, row and column: the value count, the sum of u and the sum of v.
    _, snapshot_first_idx, snapshot = np.unique(
        measured["obs_time"].to_numpy(), return_index=True, return_inverse=True
    )
    shape = (len(snapshot_first_idx), *is_known.shape)
    flat_idx = np.ravel_multi_index((snapshot, *to_local_indices(measured)), shape)
    weights = (None, measured["u"].to_numpy(), measured["v"].to_numpy())
    layers = np.stack(
        [
            np.bincount(flat_idx, weight, np.prod(shape)).reshape(shape)
            for weight in weights
        ]
    )

    fill_round = np.zeros(shape, np.int32)
    for pass_number in range(1, n_passes + 1):
        neighbour_sums = _sum_neighbours(layers)
        is_fillable = (
            is_known & (layers[0] == 0) & (neighbour_sums[0] >= MIN_NEIGHBOURS)
        )
        layers[:, is_fillable] = (
            neighbour_sums[:, is_fillable] / neighbour_sums[0, is_fillable]
        )
        fill_round[is_fillable] = pass_number

    snapshot, row, col = filled_idx = np.nonzero(fill_round)
    snapshot_keys = measured.take(snapshot_first_idx[snapshot])
    return pa.table(
        {
            "resolution": snapshot_keys["resolution"],
            "obs_time": snapshot_keys["obs_time"],
            "block": snapshot_keys["block"],
            "grid_row": (row + min_row).astype(np.int32),
            "grid_col": (col + min_col).astype(np.int32),
            "fill_round": fill_round[filled_idx],
            "u": layers[1][filled_idx],
            "v": layers[2][filled_idx],
        }
    )


def _sum_neighbours(layers: np.ndarray) -> np.ndarray:
    padded = np.pad(layers, [(0, 0), (0, 0), (1, 1), (1, 1)])
    return (
        padded[..., 2:, 1:-1]
        + padded[..., :-2, 1:-1]
        + padded[..., 1:-1, 2:]
        + padded[..., 1:-1, :-2]
    )
