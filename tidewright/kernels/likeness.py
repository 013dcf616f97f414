"""Analogue search: find the most similar earlier velocity fields of one tile, across two blocks of its fields."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Number of cells per field held in the dense matrices at a time.
CELLS_PER_PRODUCT = 1024

_ROUND_DIGITS = 6


class AnalogueCriteria(NamedTuple):
    """Select the ``count`` most similar fields that are at least ``min_age_hours`` older and cover ``min_share`` of the cells."""

    count: int = 3
    min_age_hours: int = 48
    min_share: float = 0.5


class _VelocityFields:
    """Time-ordered velocity fields, with the ``cell`` index and ``velocity`` of each reading."""

    def __init__(self, rows: pa.Table) -> None:
        cell_lists = rows["cells"].combine_chunks()
        lat, lon, u, v = (
            values.to_numpy() for values in cell_lists.flatten().flatten()
        )
        (_, row), (lons, col) = (
            np.unique(values, return_inverse=True) for values in (lat, lon)
        )
        self.cell = np.unique(row * len(lons) + col, return_inverse=True)[1]
        self.velocity = np.stack([u, v]).astype(np.float64)
        self.hour = rows["hour"].to_numpy()
        self.size = cell_lists.value_lengths().to_numpy()
        self.field, self.start = (
            np.repeat(np.arange(len(rows)), self.size),
            np.cumsum(self.size) - self.size,
        )

    def compare(
        self, later: np.ndarray, earlier: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pair's number of common cells, and the sums of both squared speeds and of dot products over them."""
        n_common, energy, dot_products = np.zeros((3, len(later), len(earlier)))
        for start in range(0, self.cell.max() + 1, CELLS_PER_PRODUCT):
            in_chunk = (self.cell >= start) & (self.cell < start + CELLS_PER_PRODUCT)
            present, u, v = dense = np.zeros(
                (3, len(self.hour), self.cell[in_chunk].max() + 1 - start)
            )
            dense[:, self.field[in_chunk], self.cell[in_chunk] - start] = (
                np.ones(in_chunk.sum()),
                *self.velocity[:, in_chunk],
            )
            squared_speed = u * u + v * v
            n_common += present[later] @ present[earlier].T
            energy += (
                squared_speed[later] @ present[earlier].T
                + present[later] @ squared_speed[earlier].T
            )
            dot_products += u[later] @ u[earlier].T + v[later] @ v[earlier].T
        return n_common, energy, dot_products

    def squared_difference(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the sum of squared cell-wise differences between the ``query`` field and each of ``candidates``."""
        is_query = self.field == query
        reference = np.full((2, self.cell.max() + 1), np.nan)
        reference[:, self.cell[is_query]] = self.velocity[:, is_query]
        spans = (
            slice(self.start[candidate], self.start[candidate] + self.size[candidate])
            for candidate in candidates
        )
        return np.array(
            [
                np.nansum((self.velocity[:, span] - reference[:, self.cell[span]]) ** 2)
                for span in spans
            ]
        )


def find_best_analogues(rows: pa.Table, rules: AnalogueCriteria) -> pa.Table:
    """For each field in block ``later``, find the top analogues in block ``earlier`` by rounded RMS difference, then time.

    Matrix products give lower and upper bounds on each pair's difference. They lose precision when fields are nearly
    equal, so the few top candidates whose rounded value is ambiguous are recomputed cell by cell.
    """
    rows = rows.sort_by("hour")
    fields = _VelocityFields(rows)
    block = rows["block"].to_numpy()
    later, earlier = (
        np.flatnonzero(block == rows[side][0].as_py()) for side in ("later", "earlier")
    )
    n_common, energy, dot_products = fields.compare(later, earlier)
    is_old_enough = (
        fields.hour[later, None] - fields.hour[earlier] >= rules.min_age_hours
    )
    is_candidate = is_old_enough & (
        n_common >= np.maximum(rules.min_share * fields.size[later, None], 1)
    )

    error_bound = 2 * np.finfo(float).eps * (n_common + 4) * energy
    lower, upper = (
        np.where(
            is_candidate,
            _rounded_rms(energy - 2 * dot_products + error, n_common),
            np.inf,
        )
        for error in (-error_bound, error_bound)
    )
    cutoff = np.sort(upper, axis=1)[:, : rules.count].max(axis=1, initial=0)
    is_ambiguous = (lower < upper) & (lower <= cutoff[:, None])
    for query_idx in np.flatnonzero(is_ambiguous.any(axis=1)):
        mask = is_ambiguous[query_idx]
        upper[query_idx, mask] = _rounded_rms(
            fields.squared_difference(later[query_idx], earlier[mask]),
            n_common[query_idx, mask],
        )

    top_k = np.argsort(upper, axis=1, kind="stable")[:, : rules.count]
    query_idx, rank = np.nonzero(np.take_along_axis(is_candidate, top_k, axis=1))
    pairs = query_idx, top_k[query_idx, rank]
    match_columns = {
        "analogue_hour": fields.hour[earlier[pairs[1]]],
        "common_cells": n_common[pairs].astype(np.int64),
    }
    query_keys = rows.select(["resolution", "tile_row", "tile_col", "hour"]).take(
        later[query_idx]
    )
    return pa.table(
        dict(zip(query_keys.column_names, query_keys.columns))
        | match_columns
        | {"rms_diff": upper[pairs]}
    )


def _rounded_rms(sum_squares: np.ndarray, n_cells: np.ndarray) -> np.ndarray:
    return (
        np.floor(
            np.sqrt(np.maximum(sum_squares, 0) / np.maximum(n_cells, 1))
            * 10**_ROUND_DIGITS
            + 0.5
        )
        / 10**_ROUND_DIGITS
    )
