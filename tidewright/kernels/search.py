"""Exact nearest-neighbour search over the readings within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewright.kernels.arrays import (
    expand_ranges,
    make_composite_keys,
    flag_run_starts,
    select,
)
from tidewright.kernels.packing import coalesce_batches, unpack_rows

PROBES_PER_SEARCH = 4096
LINE_VISITS_PER_SEARCH = 100_000
ROWS_PER_SEARCH = 300_000

# Schema of the columns that a search appends to each probe (query point).
FOUND = "lat float, lon float, u float, v float, squared double"


class Matches(NamedTuple):
    """Parallel arrays of probe indices, cell indices and the squared distances between them."""

    probe: np.ndarray
    cell: np.ndarray
    squared: np.ndarray


class CellIndex:
    """Spatial index of readings, sorted into *lines* of equal snapshot and latitude for binary search.

    Duplicate readings are removed, keeping the row with the lowest ``u``, then ``v``.
    """

    def __init__(
        self,
        snapshot: np.ndarray,
        lat: np.ndarray,
        lon: np.ndarray,
        u: np.ndarray,
        v: np.ndarray,
    ) -> None:
        unique_idx = _sort_and_deduplicate(snapshot, lat, lon, u, v)
        snapshot, self.lat, self.lon, self.u, self.v = select(
            unique_idx, snapshot, lat, lon, u, v
        )
        del unique_idx

        is_line_start = flag_run_starts(snapshot, self.lat)
        self._line_snapshot = snapshot[is_line_start]
        self._line_keys = make_composite_keys(
            self._line_snapshot, self.lat[is_line_start]
        )
        self._line_start = np.append(np.flatnonzero(is_line_start), len(snapshot))

        starts = np.flatnonzero(flag_run_starts(snapshot))
        self._snapshots = snapshot[starts]
        self._west, self._east = (
            np.append(ufunc.reduceat(self.lon, starts), 0)
            for ufunc in (np.minimum, np.maximum)
        )
        del snapshot, is_line_start

        # The (line, longitude) keys are the largest array, so build them last and in place to limit peak memory.
        self._cell_keys = np.repeat(
            np.arange(len(self._line_keys), dtype=complex), np.diff(self._line_start)
        )
        self._cell_keys.imag = self.lon

    def nearest(
        self,
        snapshot: np.ndarray,
        lat: np.ndarray,
        lon: np.ndarray,
        count: int = 1,
        slack: np.ndarray | float = 0.0,
    ) -> Matches:
        """Return the ``count`` nearest cells to each probe within its snapshot.

        Ties are broken by lowest latitude, then longitude. A returned cell may be up to ``slack`` farther away than
        the exact match.
        """
        slack = np.broadcast_to(slack, lat.shape)
        results = [Matches(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for start in range(0, len(lat), PROBES_PER_SEARCH):
            chunk = slice(start, start + PROBES_PER_SEARCH)
            probes = select(chunk, snapshot, lat, lon)

            # Get an upper bound on the distance from the adjacent lines, then search all lines within that bound.
            reach = np.zeros(len(lat[chunk]))
            initial = self._closest_within(*probes, reach, count)
            np.maximum.at(
                reach,
                initial.probe,
                np.sqrt(initial.squared) * (1 + 1e-9) - slack[chunk][initial.probe],
            )
            reach = self._reach_in_latitude(snapshot[chunk], lon[chunk], reach)
            best = self._closest_within(*probes, reach, count)
            results.append(best._replace(probe=best.probe + start))
        return _concat_matches(results)

    def _reach_in_latitude(
        self, snapshot: np.ndarray, lon: np.ndarray, reach: np.ndarray
    ) -> np.ndarray:
        """Return the search radius in latitude, which shrinks for probes outside their snapshot's longitude range."""
        snapshot_idx = np.searchsorted(self._snapshots, snapshot)
        lon_gap = np.maximum(
            self._west[snapshot_idx] - lon, lon - self._east[snapshot_idx]
        ).clip(0)
        with np.errstate(over="ignore"):
            return np.sqrt((reach - lon_gap).clip(0) * (reach + lon_gap).clip(0))

    def _closest_within(
        self,
        snapshot: np.ndarray,
        lat: np.ndarray,
        lon: np.ndarray,
        reach: np.ndarray,
        count: int,
    ) -> Matches:
        """Return each probe's ``count`` nearest cells on the lines within ``reach``, plus ``count`` lines either side.

        A distant probe may have every line in range, so probes are chunked to bound the number of lines visited.
        """
        line_bounds = [
            np.searchsorted(self._line_snapshot, snapshot, side)
            for side in ("left", "right")
        ]
        south = (
            np.searchsorted(self._line_keys, make_composite_keys(snapshot, lat - reach))
            - count
        )
        north = (
            np.searchsorted(self._line_keys, make_composite_keys(snapshot, lat + reach))
            + count
        )
        south = south.clip(*line_bounds)
        north = north.clip(*line_bounds)

        results = []
        chunk_ids = np.cumsum(north - south) // LINE_VISITS_PER_SEARCH
        for start, end in pairwise(
            [*np.flatnonzero(flag_run_starts(chunk_ids)), len(chunk_ids)]
        ):
            probe, line = expand_ranges(south[start:end], north[start:end])
            results.append(
                _select_k_nearest(
                    self._candidates(probe + start, line, lat, lon, count), count
                )
            )
        return _concat_matches(results)

    def _candidates(
        self,
        probe: np.ndarray,
        line: np.ndarray,
        lat: np.ndarray,
        lon: np.ndarray,
        count: int,
    ) -> Matches:
        """Return up to ``count`` cells on either side of each ``probe`` along the corresponding ``line``."""
        bounds = self._line_start[line], self._line_start[line + 1]
        first_east = np.searchsorted(
            self._cell_keys, make_composite_keys(line, lon[probe])
        )
        pair_idx, cell = expand_ranges(
            (first_east - count).clip(*bounds), (first_east + count).clip(*bounds)
        )

        probe = probe[pair_idx]
        with np.errstate(over="ignore"):
            return Matches(
                probe,
                cell,
                (self.lat[cell] - lat[probe]) ** 2 + (self.lon[cell] - lon[probe]) ** 2,
            )


def find_nearest_in_rows(probes: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """Join each probe to its ``count`` nearest rows with the same ``snapshot_id``, adding the ``squared`` distance."""
    index = CellIndex(
        *(rows[name].to_numpy() for name in ("snapshot_id", "lat", "lon", "u", "v"))
    )
    probes = probes.sort_by("snapshot_id")
    snapshot, lat, lon, slack = (
        probes[name].to_numpy()
        for name in ("snapshot_id", "probe_lat", "probe_lon", "slack")
    )
    probe, cell, sq_dist = index.nearest(snapshot, lat, lon, count, slack)

    probe_cols = dict(zip(probes.column_names, probes.take(probe).columns))
    match_cols = {
        "lat": index.lat[cell],
        "lon": index.lon[cell],
        "u": index.u[cell],
        "v": index.v[cell],
        "squared": sq_dist,
    }
    return pa.table(probe_cols | match_cols)


def find_nearest_in_packs(probes: pa.Table, packs: pa.Table, count: int) -> pa.Table:
    """Run :func:`find_nearest_in_rows` on rows packed by ``snapshot_id``, unpacking a few snapshots at a time."""
    probe_snapshots = probes["snapshot_id"].to_numpy()
    snapshots, inverse = np.unique(packs["snapshot_id"].to_numpy(), return_inverse=True)
    chunk_ids = (
        np.cumsum(
            np.bincount(inverse, pc.list_value_length(packs["lat_list"]).to_numpy())
        )
        // ROWS_PER_SEARCH
    )
    results = []
    for chunk_id in np.union1d(chunk_ids, [0]):
        rows = unpack_rows(
            packs.filter(chunk_ids[inverse] == chunk_id),
            ["snapshot_id"],
            ["lat", "lon", "u", "v"],
        )
        results.append(
            find_nearest_in_rows(
                probes.filter(
                    np.isin(probe_snapshots, snapshots[chunk_ids == chunk_id])
                ),
                rows,
                count,
            )
        )
    return pa.concat_tables(results)


def find_nearest_in_scan(
    probes: pa.Table, batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Run :func:`find_nearest_in_rows` on each chunk of a scan, using the ``probes`` whose snapshots appear in it.

    The probes must be sorted by ``snapshot_id``.
    """
    probe_snapshots = probes["snapshot_id"].to_numpy()
    for rows in coalesce_batches(batches, ROWS_PER_SEARCH):
        snapshots = rows["snapshot_id"].unique().to_numpy()
        _, probe_idx = expand_ranges(
            np.searchsorted(probe_snapshots, snapshots),
            np.searchsorted(probe_snapshots, snapshots, "right"),
        )
        yield from find_nearest_in_rows(
            probes.take(probe_idx), rows, count
        ).to_batches()


def _sort_and_deduplicate(
    snapshot: np.ndarray, lat: np.ndarray, lon: np.ndarray, u: np.ndarray, v: np.ndarray
) -> np.ndarray:
    """Return the index of the row with the lowest ``(u, v)`` for each reading, ordered by snapshot and position.

    Only duplicate readings are sorted by value.
    """
    order = np.lexsort(
        (
            make_composite_keys(lat, lon, np.result_type(lat, lon, np.complex64)),
            snapshot,
        )
    )
    is_first = flag_run_starts(*select(order, snapshot, lat, lon))
    is_duplicate = ~(is_first & np.roll(is_first, -1))
    duplicates = order[is_duplicate]
    reading_ids = np.cumsum(is_first[is_duplicate])
    order[is_duplicate] = duplicates[
        np.lexsort((make_composite_keys(u[duplicates], v[duplicates]), reading_ids))
    ]
    return order[is_first]


def _select_k_nearest(candidates: Matches, count: int) -> Matches:
    """Return the ``count`` nearest candidates per probe.

    Each probe's candidates must be contiguous. Ties are broken by input order.
    """
    matches_by_rank = []
    while True:
        is_probe_start = flag_run_starts(candidates.probe)
        min_sq_dist = np.minimum.reduceat(
            candidates.squared, np.flatnonzero(is_probe_start)
        )
        tied = np.flatnonzero(
            candidates.squared == min_sq_dist[np.cumsum(is_probe_start) - 1]
        )
        best = tied[flag_run_starts(candidates.probe[tied])]
        matches_by_rank.append(Matches(*select(best, *candidates)))
        if len(matches_by_rank) == count:
            return _concat_matches(matches_by_rank)
        candidates = Matches(*(np.delete(values, best) for values in candidates))


def _concat_matches(parts: list[Matches]) -> Matches:
    return Matches(*(np.concatenate(values) for values in zip(*parts)))
