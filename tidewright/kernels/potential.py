"""Least-squares fit of node potentials on a graph to a target difference along each edge.

This is a Poisson problem, solved by conjugate gradients with one multigrid V-cycle as the preconditioner. Coarsening
merges only connected nodes, so coastlines, holes and long thin components do not degrade it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tidewright.kernels.labelling import find_component_roots

# The Jacobi damping factor, and the over-correction factor that compensates for a coarse graph being about twice too stiff.
_DAMPING = 0.7
_COARSE_BOOST = 1.7


@dataclass
class Graph:
    """A graph with nodes at (``row``, ``col``) and weighted edges from ``tail`` to a nearby ``head``."""

    row: np.ndarray
    col: np.ndarray
    tail: np.ndarray
    head: np.ndarray
    weight: np.ndarray | float = 1.0

    @cached_property
    def patch(self) -> np.ndarray:
        """The zero-based connected-component label of each node."""
        return _roots_to_labels(
            find_component_roots(len(self.row), self.tail, self.head)
        )

    @cached_property
    def patch_sizes(self) -> np.ndarray:
        return np.bincount(self.patch)

    def rises(self, potentials: np.ndarray) -> np.ndarray:
        """Return the gradient of ``potentials``: head minus tail for each edge."""
        return potentials[self.head] - potentials[self.tail]

    def pull(self, edge_values: np.ndarray) -> np.ndarray:
        """Return each node's net inflow: the weighted ``edge_values`` of incoming edges minus those of outgoing edges."""
        weighted = edge_values * self.weight
        return _sum_by_group(self.head, weighted, len(self.row)) - _sum_by_group(
            self.tail, weighted, len(self.row)
        )

    def solve(self, rhs: np.ndarray, tolerance: float) -> np.ndarray:
        """Solve ``pull(rises(x)) = rhs`` for the potentials ``x``, with zero mean in every component.

        The maximum error is bounded by the square root of the error's energy times the component's node count, and a
        solution's energy by its squared range times the edge count. Each component therefore iterates until the energy
        norm of its error has shrunk by a factor of ``tolerance`` divided by its size, which limits errors to about
        ``tolerance`` times its range.
        """
        labels, sizes = self.patch, self.patch_sizes
        potentials = np.zeros(len(labels))
        direction = np.zeros(len(labels))
        residual = self._centred(rhs)
        threshold = None
        energy = np.ones(len(sizes))
        is_active = np.ones(len(sizes), bool)
        while True:
            preconditioned = self._cycle(residual)
            prev_energy = energy
            energy = _sum_by_group(labels, residual * preconditioned, len(sizes))
            threshold = (
                energy * (tolerance / sizes) ** 2 if threshold is None else threshold
            )
            is_active &= energy > threshold
            if not is_active.any():
                return self._centred(potentials)
            direction = (
                preconditioned
                + masked_divide(energy, prev_energy, is_active)[labels] * direction
            )
            matvec = self.pull(self.rises(direction))
            step_size = masked_divide(
                energy, _sum_by_group(labels, direction * matvec, len(sizes)), is_active
            )[labels]
            potentials += step_size * direction
            residual = self._centred(residual - step_size * matvec)

    def _cycle(self, residual: np.ndarray) -> np.ndarray:
        correction = self._sweep * residual
        if len(self.tail):
            coarse_graph, fine_to_coarse = self._coarser
            coarse_residual = _sum_by_group(
                fine_to_coarse,
                residual - self.pull(self.rises(correction)),
                len(coarse_graph.row) + 1,
            )
            correction += (
                _COARSE_BOOST
                * np.append(coarse_graph._cycle(coarse_residual[:-1]), 0)[
                    fine_to_coarse
                ]
            )
            correction += self._sweep * (residual - self.pull(self.rises(correction)))
        return correction

    @cached_property
    def _sweep(self) -> np.ndarray:
        weights = np.broadcast_to(self.weight, self.tail.shape)
        degree = _sum_by_group(self.head, weights, len(self.row)) + _sum_by_group(
            self.tail, weights, len(self.row)
        )
        return _DAMPING / np.maximum(degree, 1)

    @cached_property
    def _coarser(self) -> tuple[Graph, np.ndarray]:
        """The coarse graph that merges connected nodes within each 2x2 square, and the fine-to-coarse node mapping.

        Aggregates with no remaining edges are dropped. They all map to a sentinel index one past the last coarse node.
        """
        row, col = self.row >> 1, self.col >> 1
        is_internal = (row[self.tail] == row[self.head]) & (
            col[self.tail] == col[self.head]
        )
        roots = find_component_roots(
            len(row), self.tail[is_internal], self.head[is_internal]
        )
        tail = roots[self.tail[~is_internal]]
        head = roots[self.head[~is_internal]]

        is_coarse_node = np.zeros(len(row), bool)
        is_coarse_node[tail] = is_coarse_node[head] = True
        n_coarse = is_coarse_node.sum()
        coarse_ids = np.where(is_coarse_node, np.cumsum(is_coarse_node) - 1, n_coarse)
        edge_keys, edge_ids = np.unique(
            coarse_ids[tail] * n_coarse + coarse_ids[head], return_inverse=True
        )
        weight = _sum_by_group(
            edge_ids,
            np.broadcast_to(self.weight, is_internal.shape)[~is_internal],
            len(edge_keys),
        )
        return (
            Graph(
                row[is_coarse_node],
                col[is_coarse_node],
                *np.divmod(edge_keys, max(n_coarse, 1)),
                weight,
            ),
            coarse_ids[roots],
        )

    def _centred(self, values: np.ndarray) -> np.ndarray:
        return (
            values
            - (_sum_by_group(self.patch, values, 0) / self.patch_sizes)[self.patch]
        )


def masked_divide(
    numerator: np.ndarray, denominator: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return ``numerator / denominator`` where ``mask`` is true, and 0 elsewhere."""
    return np.divide(numerator, denominator, out=np.zeros(len(numerator)), where=mask)


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, values, n_groups).astype(np.float64, copy=False)


def _roots_to_labels(roots: np.ndarray) -> np.ndarray:
    return (np.cumsum(roots == np.arange(len(roots))) - 1)[roots]
