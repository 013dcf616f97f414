"""Time-stepping of drifting objects, one group at a time, through a stream of snapshots pre-sorted by Spark."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewright.functions.currents import KNOTS_PER_MS
from tidewright.functions.geo import METRES_PER_DEGREE
from tidewright.functions.numbers import SHORT_DECIMAL_DIGITS, SHORT_DECIMAL_LIMIT
from tidewright.functions.times import MICROS_PER_HOUR, SECONDS_PER_HOUR
from tidewright.kernels.arrays import (
    expand_ranges,
    make_composite_keys,
    flag_run_starts,
    select,
)
from tidewright.kernels.search import CellIndex

CELLS_PER_CHUNK = 300_000
POINTS_PER_BATCH = 50_000

CELL_VALUES = ["lat", "lon", "u", "v"]

_LIST_COLUMNS = [f"{name}_list" for name in CELL_VALUES]
_FIELD_COLUMNS = ["clock", "resolution", "res_rank", "zone", *_LIST_COLUMNS]
_NO_INDEX = -1
_MAX_CLOCK = np.iinfo(np.int64).max


class SteppingConfig(NamedTuple):
    """Time-stepping settings.

    ``sign`` is 1 to step forward in time and -1 to step backward. A *clock* is a timestamp in microseconds multiplied
    by ``sign``, so it increases in either direction.
    """

    sign: int
    tolerance_micros: int
    radius: float | None
    ends_only: bool


def step_partition(
    batches: Iterable[pa.RecordBatch], rules: SteppingConfig
) -> Iterator[pa.RecordBatch]:
    """Compute the trajectories of each group in a partition.

    Within a group, objects and known positions must come first, followed by zones and cells sorted by clock.
    """
    for _, chunks in groupby(
        _split_groups(batches), key=lambda chunk: chunk["group"][0].as_py()
    ):
        yield from _trace_group(chunks, rules)


def to_shortest_decimals(values: np.ndarray) -> np.ndarray:
    """Return the shortest decimals that round-trip to these floats, matching ``numbers.to_shortest_decimal``."""
    decimals = values.astype(float).round(SHORT_DECIMAL_DIGITS)
    needs_fallback = (decimals.astype(values.dtype) != values) | (
        np.abs(values) >= SHORT_DECIMAL_LIMIT
    )
    decimals[needs_fallback] = values[needs_fallback].astype(str).astype(float)
    return decimals


def _split_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with a bounded cell count, a single group, and all-null or all-non-null clocks."""
    for batch in batches:
        group_ids = batch["group"].dictionary_encode().indices.to_numpy()
        chunk_ids = (
            np.cumsum(batch["lat_list"].value_lengths().fill_null(0).to_numpy())
            // CELLS_PER_CHUNK
        )
        is_start = flag_run_starts(
            group_ids,
            batch["clock"].is_valid().to_numpy(zero_copy_only=False),
            chunk_ids,
        )
        for start, end in pairwise([*np.flatnonzero(is_start), len(batch)]):
            yield batch.slice(start, end - start)


def _trace_group(
    chunks: Iterator[pa.RecordBatch], rules: SteppingConfig
) -> Iterator[pa.RecordBatch]:
    """Advance the objects as far as the buffered rows allow, then evict snapshots that are no longer needed.

    This keeps only a few hours of cells in memory. A snapshot is indexed only after all its rows have arrived.
    """
    sections = (
        section
        for _, section in groupby(chunks, key=lambda chunk: chunk["clock"][0].is_valid)
    )
    header = pa.Table.from_batches(next(sections))
    objects = _ObjectStates(header, rules)
    buffer = header.select(_FIELD_COLUMNS).schema.empty_table()
    last_clock = None
    del header
    for chunk in next(sections, ()):
        clock = chunk["clock"][0].as_py()
        if clock != last_clock:
            retain_from, complete_end = np.searchsorted(
                buffer["clock"].to_numpy(), [clock - 2 * rules.tolerance_micros, clock]
            )
            yield from objects.advance(
                _SnapshotWindow(buffer[:complete_end]), clock - rules.tolerance_micros
            )
            buffer, last_clock = buffer[retain_from:], clock
        buffer = pa.concat_tables([buffer, pa.table(chunk.select(_FIELD_COLUMNS))])
    yield from objects.advance(_SnapshotWindow(buffer), _MAX_CLOCK)


class _SnapshotWindow:
    """A window of consecutive snapshots in clock order, each with its resolution tier, zone and cells."""

    def __init__(self, rows: pa.Table) -> None:
        clock = rows["clock"].to_numpy()
        tier = rows["resolution"].combine_chunks()
        is_start = flag_run_starts(clock, tier.dictionary_encode().indices.to_numpy())
        row_to_snapshot = np.cumsum(is_start, dtype=np.int32) - 1
        self.clock = clock[is_start]
        self.rank = rows["res_rank"].to_numpy()[is_start]
        self.tier = tier.filter(is_start)

        zones = rows["zone"].combine_chunks()
        has_zone = zones.is_valid().to_numpy(zero_copy_only=False)
        self.zone = np.tile([-np.inf, np.inf, -np.inf, np.inf], (len(self.clock), 1))
        self.zone[row_to_snapshot[has_zone]] = zones.flatten().to_numpy().reshape(-1, 4)

        list_arrays = [rows[name].combine_chunks() for name in _LIST_COLUMNS]
        cell_to_snapshot = np.repeat(
            row_to_snapshot, list_arrays[0].value_lengths().fill_null(0).to_numpy()
        )
        self.cells = CellIndex(
            cell_to_snapshot, *(values.flatten().to_numpy() for values in list_arrays)
        )

    def sample(
        self, clock: np.ndarray, lat: np.ndarray, lon: np.ndarray, rules: SteppingConfig
    ) -> tuple[np.ndarray, ...]:
        """Return each object's best-matching snapshot and cell, and whether it is outside a candidate snapshot's zone.

        Both indices are ``_NO_INDEX`` for an object with no match.
        """
        obj_idx, snapshot = self._consulted(clock, rules)

        south, north, west, east = self.zone[snapshot].T
        is_outside = (
            (lat[obj_idx] < south)
            | (lat[obj_idx] > north)
            | (lon[obj_idx] < west)
            | (lon[obj_idx] > east)
        )
        out_of_zone = np.zeros(len(clock), bool)
        out_of_zone[obj_idx[is_outside]] = True

        probe, cell, sq_dist = self.cells.nearest(snapshot, lat[obj_idx], lon[obj_idx])
        if rules.radius is not None:
            probe, cell, sq_dist = select(
                np.sqrt(sq_dist) < rules.radius, probe, cell, sq_dist
            )
        obj_idx, snapshot = select(probe, obj_idx, snapshot)

        # Rank matches by finest tier, then nearest cell, then smallest time gap, then earliest time.
        best = np.flatnonzero(flag_run_starts(obj_idx))
        if len(best) < len(obj_idx):
            time = self.clock[snapshot] * rules.sign
            time_gap = np.abs(self.clock[snapshot] - clock[obj_idx])
            best = np.lexsort((time, time_gap, sq_dist, self.rank[snapshot], obj_idx))[
                best
            ]
        best_snapshot, best_cell = np.full((2, len(clock)), _NO_INDEX)
        best_snapshot[obj_idx[best]], best_cell[obj_idx[best]] = (
            snapshot[best],
            cell[best],
        )
        return best_snapshot, best_cell, out_of_zone

    def _consulted(self, clock: np.ndarray, rules: SteppingConfig) -> list[np.ndarray]:
        """Return the candidate (object, snapshot) index pairs within the time tolerance.

        If no radius is set, only the finest tier available to each object is kept.
        """
        obj_idx, snapshot = expand_ranges(
            np.searchsorted(self.clock, clock - rules.tolerance_micros),
            np.searchsorted(self.clock, clock + rules.tolerance_micros, side="right"),
        )
        if rules.radius is not None:
            return [obj_idx, snapshot]
        rank = self.rank[snapshot].astype(float)
        finest_rank = np.full(len(clock), np.inf)
        np.minimum.at(finest_rank, obj_idx, rank)
        return select(rank == finest_rank[obj_idx], obj_idx, snapshot)


class _Trajectories:
    """A group's known positions, sorted by path and clock, with the offset of each object's step 0."""

    def __init__(self, positions: pa.StructArray, state: pa.StructArray) -> None:
        path_id, clock, lat, lon = positions.flatten()
        unique_ids = path_id.unique()
        keys = make_composite_keys(
            pc.index_in(path_id, unique_ids).to_numpy(), clock.to_numpy()
        )
        order = np.argsort(keys)
        self.lat, self.lon = select(order, lat.to_numpy(), lon.to_numpy())
        path_idx = pc.index_in(
            state.field("seed").field("path_id"), unique_ids
        ).to_numpy()
        current_idx = np.searchsorted(
            keys[order], make_composite_keys(path_idx, state.field("clock").to_numpy())
        )
        self.start = current_idx - state.field("step").to_numpy()

    def at(self, obj_idx: np.ndarray, step: np.ndarray) -> dict[str, np.ndarray]:
        """Return the known path position of each given object at ``step``."""
        position_idx = self.start[obj_idx] + step
        return {"path_lat": self.lat[position_idx], "path_lon": self.lon[position_idx]}


class _ObjectStates:
    """The full-precision state of a group's objects."""

    def __init__(self, header: pa.Table, rules: SteppingConfig) -> None:
        state = header["object"].drop_null().combine_chunks()
        has_paths = "position" in header.column_names
        self.paths = (
            _Trajectories(header["position"].drop_null().combine_chunks(), state)
            if has_paths
            else None
        )
        self.rules = rules
        self.identity = {name: state.field(name) for name in ("seed", "tier", "steps")}
        self.steps, self.step, self.clock, self.lat, self.lon, self.drifted_nm = (
            state.field(name).to_numpy().copy()
            for name in ("steps", "step", "clock", "lat", "lon", "drifted_nm")
        )
        self.paused = np.zeros(len(state), bool)

    def advance(
        self, window: _SnapshotWindow, watermark: int
    ) -> Iterator[pa.RecordBatch]:
        """Step each object until its clock reaches ``watermark``, it finishes, or it leaves its zone."""
        pending, n_points = [], 0
        while len(
            active := np.flatnonzero(
                (self.clock < watermark) & (self.step < self.steps) & ~self.paused
            )
        ):
            for start in range(0, len(active), POINTS_PER_BATCH):
                pending.append(
                    self._move(window, active[start : start + POINTS_PER_BATCH])
                )
                n_points += len(pending[-1]["who"])
                if n_points >= POINTS_PER_BATCH:
                    yield self._as_batch(window, pending)
                    pending, n_points = [], 0
        if pending:
            yield self._as_batch(window, pending)

    def _as_batch(
        self, window: _SnapshotWindow, results: list[dict[str, np.ndarray]]
    ) -> pa.RecordBatch:
        points = {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
        obj_idx = points.pop("who")
        snapshot = points.pop("snapshot")
        identity = {
            name: values.take(obj_idx) for name, values in self.identity.items()
        }
        resolution = window.tier.take(pa.array(snapshot, mask=snapshot == _NO_INDEX))
        path_cols = self.paths.at(obj_idx, points["step"]) if self.paths else {}
        return pa.record_batch(
            identity | points | {"resolution": resolution} | path_cols
        )

    def _move(
        self, window: _SnapshotWindow, obj_idx: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Advance the given objects by one step, pausing any that are out of zone, and return the points to emit."""
        snapshot, cell, out_of_zone = window.sample(
            self.clock[obj_idx], self.lat[obj_idx], self.lon[obj_idx], self.rules
        )
        has_velocity = (cell != _NO_INDEX) & ~out_of_zone
        u, v = np.zeros((2, len(obj_idx)))
        u[has_velocity] = to_shortest_decimals(window.cells.u[cell[has_velocity]])
        v[has_velocity] = to_shortest_decimals(window.cells.v[cell[has_velocity]])

        # Update longitude first, because its scale factor depends on the latitude before the step.
        seconds = SECONDS_PER_HOUR * self.rules.sign
        self.lon[obj_idx] += (
            u * seconds / (METRES_PER_DEGREE * np.cos(np.radians(self.lat[obj_idx])))
        )
        self.lat[obj_idx] += v * seconds / METRES_PER_DEGREE
        self.drifted_nm[obj_idx] += np.sqrt(u * u + v * v) * KNOTS_PER_MS
        self.step[obj_idx] += ~out_of_zone
        self.clock[obj_idx] += ~out_of_zone * MICROS_PER_HOUR
        self.paused[obj_idx] = out_of_zone

        state = {
            "step": self.step[obj_idx],
            "clock": self.clock[obj_idx],
            "lat": self.lat[obj_idx],
            "lon": self.lon[obj_idx],
        }
        outcome = {
            "drifted_nm": self.drifted_nm[obj_idx],
            "paused": out_of_zone,
            "u": u,
            "v": v,
        }
        points = {"who": obj_idx, "snapshot": snapshot} | state | outcome
        if not self.rules.ends_only:
            return points
        has_stopped = out_of_zone | (self.step[obj_idx] == self.steps[obj_idx])
        return {name: values[has_stopped] for name, values in points.items()}
