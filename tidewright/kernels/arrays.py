"""Index arithmetic on parallel NumPy arrays."""

from __future__ import annotations

import numpy as np


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the first row and wherever any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_run_start


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``(i, j)`` with ``starts[i] <= j < stops[i]``, as parallel arrays of ``i`` and ``j``."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), sizes)
    return (
        range_indices,
        np.arange(sizes.sum()) + (stops - np.cumsum(sizes))[range_indices],
    )


def select(indexer: np.ndarray | slice, *columns: np.ndarray) -> list[np.ndarray]:
    """Select the same rows from each column."""
    return [values[indexer] for values in columns]


def make_composite_keys(
    primary: np.ndarray, secondary: np.ndarray, dtype: np.dtype | type = complex
) -> np.ndarray:
    """Build composite keys for sorting and binary search. NumPy orders complex numbers by real, then imaginary part."""
    keys = np.empty(len(primary), dtype)
    keys.real, keys.imag = primary, secondary
    return keys
