"""Connected-component labelling within one grid block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# A node ID is a grid position packed into one integer that sorts by row, then column.
ROW_BITS = 32
ROW_STRIDE = 1 << ROW_BITS


def label_cells(cells: pa.Table) -> pa.Table:
    """Add ``piece``: the smallest node ID in each cell's 4-connected component at its ``obs_time``."""
    nodes, snapshot, vertex_ids = _factorize_nodes(
        cells["obs_time"].to_numpy(), cells["node"].to_numpy()
    )
    column_order = np.lexsort((nodes, nodes % ROW_STRIDE, snapshot))
    edges = []
    for order, stride in ((np.arange(len(nodes)), 1), (column_order, ROW_STRIDE)):
        is_adjacent = (np.diff(nodes[order]) == stride) & (
            np.diff(snapshot[order]) == 0
        )
        edges.append([order[:-1][is_adjacent], order[1:][is_adjacent]])
    roots = find_component_roots(len(nodes), *np.hstack(edges))
    return cells.append_column("piece", pa.array(nodes[roots[vertex_ids]]))


def label_edges(edges: pa.Table) -> pa.Table:
    """Add ``root``: the smallest node ID in the component of each (``one``, ``other``) edge at its ``obs_time``."""
    endpoints = np.concatenate([edges["one"].to_numpy(), edges["other"].to_numpy()])
    nodes, _, vertex_ids = _factorize_nodes(
        np.tile(edges["obs_time"].to_numpy(), 2), endpoints
    )
    src, dst = np.split(vertex_ids, 2)
    return edges.append_column(
        "root", pa.array(nodes[find_component_roots(len(nodes), src, dst)[src]])
    )


def _factorize_nodes(
    times: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign sorted IDs to distinct (time, node) pairs. Return each ID's node and time, and each input's ID."""
    unique_times, time_rank = np.unique(times, return_inverse=True)
    unique_nodes, node_rank = np.unique(nodes, return_inverse=True)
    pairs, vertex_ids = np.unique(
        time_rank * len(unique_nodes) + node_rank, return_inverse=True
    )
    return (
        unique_nodes[pairs % len(unique_nodes)],
        unique_times.astype(np.int64)[pairs // len(unique_nodes)],
        vertex_ids,
    )


def find_component_roots(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest vertex in each vertex's component, using union-find with path compression."""
    parent = np.arange(n_vertices)
    while (is_unmerged := parent[src] != parent[dst]).any():
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent
