"""Sums over all pairs of grid positions at each spatial lag, within one block and its halo."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SNAPSHOTS_PER_PRODUCT = 64

# Each sum multiplies one layer at a pair's first position by one layer at its second position.
_PRESENT, _U, _V, _UU, _VV = range(5)
LAG_SUM_OPERANDS = {
    "pairs": (_PRESENT, _PRESENT),
    "ab_u": (_U, _U),
    "aa_u": (_UU, _PRESENT),
    "bb_u": (_PRESENT, _UU),
    "ab_v": (_V, _V),
    "aa_v": (_VV, _PRESENT),
    "bb_v": (_PRESENT, _VV),
}


def sum_by_lag(block: pa.Table, max_lag: int) -> pa.Table:
    """Compute the ``LAG_SUM_OPERANDS`` sums per ``row_lag`` and ``col_lag``, omitting lags with no pairs.

    Only pairs whose first position has ``is_own`` set are counted. The grid rows of all snapshots are stacked.
    Multiplying that stack by itself, shifted by a row lag, gives the sums for every pair of columns, and the diagonals
    of the product correspond to the column lags.
    """
    snapshot = np.unique(block["obs_time"].to_numpy(), return_inverse=True)[1]
    row, col, u, v, is_own = (
        block[name].to_numpy() for name in ("grid_row", "grid_col", "u", "v", "is_own")
    )
    row = row - row.min()
    col = col - col.min()
    values = np.stack([np.ones(len(u)), u, v, u * u, v * v])
    height, width = row.max() + 1, col.max() + 1

    col_pair_sums = np.zeros((len(LAG_SUM_OPERANDS), max_lag + 1, width, width))
    for start in range(0, snapshot.max() + 1, SNAPSHOTS_PER_PRODUCT):
        in_chunk = (snapshot >= start) & (snapshot < start + SNAPSHOTS_PER_PRODUCT)
        left, right = np.zeros(
            (2, len(values), height, snapshot[in_chunk].max() + 1 - start, width)
        )
        for layers, mask in ((left, in_chunk & is_own), (right, in_chunk)):
            layers[:, row[mask], snapshot[mask] - start, col[mask]] = values[:, mask]
        for sums, (left_layer, right_layer) in zip(
            col_pair_sums, LAG_SUM_OPERANDS.values()
        ):
            for lag in range(min(max_lag + 1, height)):
                sums[lag] += left[left_layer, : height - lag].reshape(
                    -1, width
                ).T @ right[right_layer, lag:].reshape(-1, width)

    col_lags = range(-max_lag, max_lag + 1)
    totals = np.stack(
        [col_pair_sums.trace(lag, axis1=2, axis2=3) for lag in col_lags], axis=2
    ).reshape(len(LAG_SUM_OPERANDS), -1)
    row_lag, col_lag = np.array(
        np.meshgrid(range(max_lag + 1), col_lags, indexing="ij"), np.int32
    ).reshape(2, -1)
    key_columns = {
        "resolution": pa.repeat(block["resolution"][0], len(row_lag)),
        "row_lag": row_lag,
        "col_lag": col_lag,
    }
    return pa.table(key_columns | dict(zip(LAG_SUM_OPERANDS, totals))).filter(
        (totals[0] > 0) & ((row_lag > 0) | (col_lag > 0))
    )
