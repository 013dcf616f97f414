"""Per-block stream function solves, and the domain decomposition iteration that couples blocks along their seams.

A *node* has a ``snapshot_id``, a zero-based ``row`` and ``col``, and its half of the target difference along an edge to
the ``east`` and to the ``north``. A *piece* is a connected component within one block, a *patch* is a connected
component of the whole snapshot, and a *seam link* is an edge between two blocks.

Once the misfits (``miss``) on the seam links are known, each piece can be solved independently, up to a constant
offset. The misfits are found by projected conjugate gradients, as in FETI (Farhat and Roux, 1991): in each iteration
the blocks compute their boundary response to a search ``direction``, and the offsets are fitted to the remaining
residuals (``gap``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidewright.kernels.arrays import flag_run_starts
from tidewright.kernels.labelling import ROW_BITS, ROW_STRIDE
from tidewright.kernels.potential import Graph, masked_divide

# The outer iteration treats the block solves and its own offset fits as exact.
_INNER_TOLERANCE = 1e-8

# The preconditioner weights a residual that is uniform along a seam of n links by this value divided by n.
_UNIFORM_RESIDUAL_WEIGHT = 9.0


class GridNodes:
    """Grid nodes and their ``graph``. Rows are deduplicated per node, keeping the lowest ``u``, then ``v``."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("snapshot_id", "row", "col", "u", "v")]
        )
        self.rows = rows.filter(
            flag_run_starts(*_columns_to_numpy(rows, "snapshot_id", "row", "col"))
        )
        row, col = _columns_to_numpy(self.rows, "row", "col")
        self.key = row * ROW_STRIDE + col
        tail, head, self.rise = _build_edges(self.rows)
        self.graph = Graph(row, col, tail, head)

    def fit(self, tolerance: float) -> pa.Table:
        """Solve complete snapshots and return each node with its ``patch_nodes`` and ``psi``."""
        return self._result(
            self.graph.patch_sizes,
            self.graph.solve(self.graph.pull(self.rise), tolerance),
        )

    def border(self, block_cells: int) -> pa.Table:
        """Return one block's boundary nodes with their ``piece``, its ``size`` and their local potential (``level``)."""
        graph = self.graph
        piece_columns = {
            "node": self.key,
            "piece": self.key[np.unique(graph.patch, return_index=True)[1]][
                graph.patch
            ],
            "size": graph.patch_sizes[graph.patch],
            "level": graph.solve(graph.pull(self.rise), _INNER_TOLERANCE),
        }
        input_columns = {
            name: self.rows[name]
            for name in ("snapshot_id", "row", "col", "east", "north")
        }
        is_boundary = ((graph.row + 1) % block_cells < 2) | (
            (graph.col + 1) % block_cells < 2
        )
        return pa.table(input_columns | piece_columns).filter(is_boundary)

    def respond(self, endpoints: pa.Table) -> pa.Table:
        """Return the potential (``level``) at the seam link ``endpoints``, using only their ``direction`` as the source term."""
        node_idx = np.searchsorted(self.key, endpoints["node"].to_numpy())
        potentials = self.graph.solve(
            np.bincount(node_idx, endpoints["direction"].to_numpy(), len(self.key)),
            _INNER_TOLERANCE,
        )
        return endpoints.select(["snapshot_id", "node"]).append_column(
            "level", [potentials[node_idx]]
        )

    def finish(self, endpoints: pa.Table) -> pa.Table:
        """Solve one block like :meth:`fit`, given the ``miss`` and ``offset`` at its seam link ``endpoints``."""
        graph = self.graph
        node_idx = np.searchsorted(self.key, endpoints["node"].to_numpy())
        rhs = graph.pull(self.rise) - np.bincount(
            node_idx, endpoints["miss"].to_numpy(), len(self.key)
        )
        sizes = graph.patch_sizes.copy()
        offsets = np.zeros(len(graph.patch_sizes))
        sizes[graph.patch[node_idx]], offsets[graph.patch[node_idx]] = (
            _columns_to_numpy(endpoints, "patch_nodes", "offset")
        )
        return self._result(
            sizes, graph.solve(rhs, _INNER_TOLERANCE) + offsets[graph.patch]
        )

    def _result(self, patch_sizes: np.ndarray, psi: np.ndarray) -> pa.Table:
        node_keys = self.rows.select(["snapshot_id", "row", "col"])
        return node_keys.append_column(
            "patch_nodes", [patch_sizes[self.graph.patch]]
        ).append_column("psi", [psi])


def init_seam_links(
    boundary_nodes: pa.Table, block_cells: int, tolerance: float
) -> pa.Table:
    """Build the seam links of one snapshot, initialized for the first iteration."""
    boundary_nodes = boundary_nodes.sort_by("node")
    snapshot, node, piece, size, potential = _columns_to_numpy(
        boundary_nodes, "snapshot_id", "node", "piece", "size", "level"
    )
    tail, head, target_diff = _build_edges(boundary_nodes)
    is_seam = piece[tail] != piece[head]
    tail = tail[is_seam]
    head = head[is_seam]
    target_diff = target_diff[is_seam]

    links = {
        "snapshot_id": snapshot[tail],
        "level": potential[tail],
        "gap": potential[head] - potential[tail] - target_diff,
    }
    links |= {"energy": np.ones(len(tail)), "is_open": np.ones(len(tail), bool)}
    for end, node_idx in (("tail", tail), ("head", head)):
        links |= {
            end: node[node_idx],
            f"{end}_piece": piece[node_idx],
            f"{end}_size": size[node_idx],
        }
    links |= dict.fromkeys(
        ["miss", "direction", "tail_offset", "head_offset"], np.zeros(len(tail))
    )
    return _SeamSystem(pa.table(links), block_cells).aim(tolerance)


def update_seam_links(
    links: pa.Table, responses: pa.Table, block_cells: int, tolerance: float
) -> pa.Table:
    """Run one iteration on the seam links of one snapshot, clearing ``is_open`` for patches that have converged."""
    if not len(responses):
        return links
    system = _SeamSystem(links, block_cells)
    system.advance(*_columns_to_numpy(responses.sort_by("node"), "node", "level"))
    return system.aim(tolerance)


class _SeamSystem:
    """The seam links of one snapshot, sorted along each seam, and the graph of the pieces they connect."""

    def __init__(self, links: pa.Table, block_cells: int) -> None:
        links = links.sort_by(
            [(name, "ascending") for name in ("tail_piece", "head_piece", "tail")]
        )
        self.of = {name: links[name].to_numpy().copy() for name in links.column_names}
        piece_ids, endpoints = np.unique(
            [self.of["tail_piece"], self.of["head_piece"]], return_inverse=True
        )
        self.pieces = Graph(
            (piece_ids >> ROW_BITS) // block_cells,
            piece_ids % ROW_STRIDE // block_cells,
            *endpoints.reshape(2, -1),
        )
        self.sizes = np.zeros(len(piece_ids))
        self.sizes[self.pieces.tail], self.sizes[self.pieces.head] = (
            self.of["tail_size"],
            self.of["head_size"],
        )
        self.patch = self.pieces.patch[self.pieces.tail]

    def advance(self, nodes: np.ndarray, potentials: np.ndarray) -> None:
        """Step the misfits along the search direction, given the ``potentials`` it produces at ``nodes``."""
        links = self.of
        tail_potential, head_potential = (
            potentials.take(np.searchsorted(nodes, links[end]), mode="clip")
            for end in ("tail", "head")
        )
        matvec = links["direction"] + head_potential - tail_potential
        step_size = masked_divide(
            links["energy"], self._total(links["direction"] * matvec), links["is_open"]
        )
        links["miss"] += step_size * links["direction"]
        links["gap"] -= step_size * matvec
        links["level"] -= step_size * tail_potential

    def aim(self, tolerance: float) -> pa.Table:
        """Fit the offsets to the residuals, check each patch for convergence and compute the next search direction."""
        links, pieces = self.of, self.pieces
        node_counts = np.bincount(pieces.patch, self.sizes)
        shift = self._offsets_for(-links["gap"])
        shift -= (np.bincount(pieces.patch, self.sizes * shift) / node_counts)[
            pieces.patch
        ]
        links["gap"] += pieces.rises(shift)
        links["tail_offset"] += shift[pieces.tail]
        links["head_offset"] += shift[pieces.head]
        links["patch_nodes"] = node_counts[self.patch].astype(np.int64)

        # The error's energy is bounded by the sum of squared residuals.
        max_error = tolerance * (self._range(links["level"] + links["tail_offset"]) + 1)
        links["is_open"] &= (
            self._total(links["gap"] ** 2) * links["patch_nodes"] > max_error**2
        )

        preconditioned = self._likely_misses(links["gap"])
        preconditioned -= pieces.rises(self._offsets_for(preconditioned))
        prev_energy, links["energy"] = links["energy"], self._total(
            links["gap"] * preconditioned
        )
        links["direction"] = links["is_open"] * (
            preconditioned
            + masked_divide(links["energy"], prev_energy, links["is_open"])
            * links["direction"]
        )
        return pa.table(links)

    def _likely_misses(self, residuals: np.ndarray) -> np.ndarray:
        """Precondition the residuals by damping long wavelengths, to which the pieces respond most strongly."""
        is_seam_start = flag_run_starts(self.pieces.tail, self.pieces.head)
        seam_id = np.cumsum(is_seam_start) - 1
        next_idx = np.flatnonzero(~is_seam_start)
        position = (self.of["tail"] >> ROW_BITS) + self.of["tail"] % ROW_STRIDE
        path_graph = Graph(
            seam_id,
            position,
            next_idx - 1,
            next_idx,
            1 / (position[next_idx] - position[next_idx - 1]),
        )
        return (
            path_graph.pull(path_graph.rises(residuals))
            + residuals
            * np.minimum(_UNIFORM_RESIDUAL_WEIGHT / np.bincount(seam_id), 1)[seam_id]
        )

    def _offsets_for(self, target_diffs: np.ndarray) -> np.ndarray:
        return self.pieces.solve(self.pieces.pull(target_diffs), _INNER_TOLERANCE)

    def _total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.patch, values)[self.patch].astype(np.float64)

    def _range(self, values: np.ndarray) -> np.ndarray:
        minima, maxima = np.full((2, len(self.sizes)), [[np.inf], [-np.inf]])
        np.minimum.at(minima, self.patch, values)
        np.maximum.at(maxima, self.patch, values)
        return (maxima - minima)[self.patch]


def _build_edges(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each edge's tail, head and target difference. ``nodes`` must be sorted by snapshot, row and column."""
    snapshot, row, col, east, north = _columns_to_numpy(
        nodes, "snapshot_id", "row", "col", "east", "north"
    )
    key, edges = row * ROW_STRIDE + col, []
    for order, stride, half_diff in (
        (np.arange(len(key)), 1, east),
        (np.lexsort((col, snapshot)), ROW_STRIDE, north),
    ):
        is_adjacent = (np.diff(key[order]) == stride) & (np.diff(snapshot[order]) == 0)
        tail = order[:-1][is_adjacent]
        head = order[1:][is_adjacent]
        edges.append((tail, head, half_diff[tail] + half_diff[head]))
    return tuple(map(np.concatenate, zip(*edges)))


def _columns_to_numpy(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy() for name in names]
