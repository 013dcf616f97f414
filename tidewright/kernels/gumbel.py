"""Vectorized maximum-likelihood fitting of the Gumbel distribution to many samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Enough bisection steps to reach double precision.
_BISECTION_STEPS = 60


def fit_gumbel(samples: pa.Array) -> pa.Array:
    """Estimate ``location`` and ``scale`` for each list of values. The values in a list must not all be equal.

    At the likelihood maximum, the scale equals the sample mean minus the mean weighted by ``exp(-value / scale)``. That
    difference decreases as the scale grows, so bisection finds the solution. Values are shifted by the sample minimum
    to keep the weights from overflowing.
    """
    sizes = samples.value_lengths().to_numpy()
    values = samples.flatten().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    minima = np.minimum.reduceat(values, offsets)
    shifted = values - np.repeat(minima, sizes)
    mean = np.add.reduceat(shifted, offsets) / sizes

    low, high = np.zeros(len(sizes)), mean
    for _ in range(_BISECTION_STEPS):
        scale = (low + high) / 2
        weights = np.exp(-shifted / np.repeat(scale, sizes))
        weight_sums = np.add.reduceat(weights, offsets)
        is_too_small = (
            scale < mean - np.add.reduceat(weights * shifted, offsets) / weight_sums
        )
        low = np.where(is_too_small, scale, low)
        high = np.where(is_too_small, high, scale)
    return pa.StructArray.from_arrays(
        [minima - scale * np.log(weight_sums / sizes), scale], ["location", "scale"]
    )
