"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies are points that take few random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# An internal node splits on ``feature`` at a value between ``low`` and ``high``, the minimum and maximum of its points.
# An unsplit node routes all points to its left child. ``length`` is the node's contribution to the path length: 1 for
# a split, and for a leaf the expected number of further splits needed to isolate one of its points.
_NODE_DTYPE = np.dtype(
    [
        ("feature", int),
        ("low", float),
        ("split", float),
        ("high", float),
        ("length", float),
    ]
)
_UNSPLIT_NODE = (0, -np.inf, np.inf, np.inf, 0.0)


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per row of ``nodes``. The children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    nodes: np.ndarray
    height: int
    points_per_tree: int

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, points_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random subsample of ``points``."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        height = math.ceil(math.log2(max(sample_size, 1)))
        forest = cls(
            np.full((n_trees, (2 << height) - 1), np.array(_UNSPLIT_NODE, _NODE_DTYPE)),
            height,
            sample_size,
        )
        for tree in forest.nodes:
            forest._grow_node(
                tree, 0, 0, points[rng.permutation(len(points))[:sample_size]], rng
            )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. Inliers score about 0.5 or less; a one-point forest always gives 0.5.

        Each tree is fitted on a small sample. A point outside a node's range would have widened that range, and the
        split would have isolated it with probability equal to the added fraction of the range. The rest of its path
        is discounted by that probability.
        """
        if self.points_per_tree < 2:
            return np.full(len(points), 0.5)
        rows = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for tree in self.nodes:
            node_index = np.zeros(len(points), np.int64)
            reach_probability = np.ones(len(points))
            for _ in range(self.height + 1):
                node = tree.take(node_index)
                value = points[rows, node["feature"]]
                total_path_length += reach_probability * node["length"]
                distance_outside = np.maximum(
                    node["low"] - value, value - node["high"]
                ).clip(0)
                reach_probability /= 1 + distance_outside / (node["high"] - node["low"])
                node_index = 2 * node_index + 1 + (value > node["split"])
        return 2.0 ** (
            -total_path_length
            / len(self.nodes)
            / average_path_length(self.points_per_tree)
        )

    def _grow_node(
        self,
        tree: np.ndarray,
        node_index: int,
        depth: int,
        points: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self.height or not len(splittable_features):
            tree["length"][node_index] = average_path_length(len(points))
            return
        feature = rng.choice(splittable_features)
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        tree[node_index] = (feature, values.min(), threshold, values.max(), 1.0)
        self._grow_node(
            tree, 2 * node_index + 1, depth + 1, points[values <= threshold], rng
        )
        self._grow_node(
            tree, 2 * node_index + 2, depth + 1, points[values > threshold], rng
        )


def average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / k for k in range(2, n_points + 1))
