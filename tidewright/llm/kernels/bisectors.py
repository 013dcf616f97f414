"""Nearest-centroid search for integer points, using sign tests against the centroids' perpendicular bisectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidewright.llm.kernels.arrays import from_list_array

# Up to this squared length, every sign test and squared distance fits in 64 bits.
MAX_SQUARED_LENGTH = 1 << 60

# Number of vector components processed per chunk, chosen to keep the working arrays in the CPU cache.
_COMPONENTS_PER_STEP = 1 << 16

# The number of bisectors is quadratic in the group size, so larger sets of centroids are split into several groups.
CENTROIDS_PER_GROUP = 32


class BisectorGroup:
    """Precomputed bisectors for all pairs of ``centroids``, which holds one centroid per row.

    Centroid ``j`` is strictly closer to ``x`` than centroid ``i`` iff ``normals[j, i] @ x > thresholds[j, i]``.
    """

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        squared_lengths = _rowwise_dot(centroids, centroids)
        self.normals = 2 * (centroids[:, None] - centroids[None, :])
        self.thresholds = squared_lengths[:, None] - squared_lengths[None, :]

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid. Ties go to the lowest index, which is tested first."""
        nearest = np.zeros(len(points), np.int32)
        chunk_size = max(1, _COMPONENTS_PER_STEP // points.shape[1])
        for start in range(0, len(points), chunk_size):
            chunk = points[start : start + chunk_size]
            best = nearest[start : start + chunk_size]
            for candidate in range(1, len(self.centroids)):
                best[
                    _rowwise_dot(self.normals[candidate][best], chunk)
                    > self.thresholds[candidate][best]
                ] = candidate
        return nearest


class NearestCentroidSearch:
    """Searches any number of ``centroids`` in groups. Eliminating one takes one sign test, whatever the group size."""

    def __init__(
        self, centroids: np.ndarray, group_size: int = CENTROIDS_PER_GROUP
    ) -> None:
        self.centroids = centroids
        self.heat_size = group_size
        self.squared_lengths = _rowwise_dot(centroids, centroids)
        self.first_heat = BisectorGroup(centroids[:group_size])

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, testing each group's best against the best so far."""
        nearest = self.first_heat.winners(points)
        for start in range(self.heat_size, len(self.centroids), self.heat_size):
            candidates = start + BisectorGroup(
                self.centroids[start : start + self.heat_size]
            ).winners(points)
            normals = 2 * (self.centroids[candidates] - self.centroids[nearest])
            thresholds = (
                self.squared_lengths[candidates] - self.squared_lengths[nearest]
            )
            nearest = np.where(
                _rowwise_dot(normals, points) > thresholds, candidates, nearest
            )
        return nearest

    def assign(self, vectors: pa.Array) -> pa.StructArray:
        """Return each point's ``cluster`` and its squared ``distance`` to that cluster's centroid."""
        points = self._points(vectors)
        nearest = self.winners(points)
        residuals = points - self.centroids[nearest]
        return pa.StructArray.from_arrays(
            [nearest, _rowwise_dot(residuals, residuals)], ["cluster", "distance"]
        )

    def subtotals(self, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        """Return the component ``total`` and point ``count`` for each non-empty ``cluster`` and each ``axis``."""
        totals = np.zeros_like(self.centroids)
        counts = np.zeros(len(self.centroids), np.int64)
        for batch in batches:
            points = self._points(batch["point"])
            nearest = self.winners(points)
            counts += np.bincount(nearest, minlength=len(counts))
            order = np.argsort(nearest)
            clusters, starts = np.unique(nearest[order], return_index=True)
            totals[clusters] += np.add.reduceat(points[order], starts)
        cluster, axis = np.nonzero(np.broadcast_to(counts[:, None], totals.shape))
        aggregates = {"total": totals[cluster, axis], "count": counts[cluster]}
        return pa.record_batch({"cluster": cluster, "axis": axis} | aggregates)

    def _points(self, vectors: pa.Array) -> np.ndarray:
        points = from_list_array(vectors)[0].reshape(-1, self.centroids.shape[1])
        if (
            np.square(points, dtype=np.float64).sum(axis=1).max(initial=0)
            > MAX_SQUARED_LENGTH
        ):
            raise OverflowError(
                "a vector is too long for its squared distances to fit in 64 bits; lower the scale"
            )
        return points


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
