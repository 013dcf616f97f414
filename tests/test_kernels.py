"""Property-based tests comparing the NumPy kernels with brute-force implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewright.kernels.labelling import ROW_STRIDE, label_cells
from tidewright.kernels.search import CellIndex
from tidewright.kernels.stepping import to_shortest_decimals

property_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)

# Half steps on a small grid make exact ties common.
half_steps = st.integers(-8, 8).map(lambda n: n / 2)
wide_range_coordinates = st.integers(-9000, 9000).map(lambda n: n / 64)
coordinates = st.one_of(half_steps, wide_range_coordinates)
few = st.integers(0, 2)
stored_rows = st.lists(st.tuples(few, coordinates, coordinates, few, few), max_size=60)
probe_rows = st.lists(
    st.tuples(st.integers(0, 3), coordinates, coordinates), min_size=1, max_size=10
)


def build_cell_search(rows: list[tuple]) -> CellIndex:
    return CellIndex(*np.array(rows, np.float32).reshape(-1, 5).T)


def sort_by_distance(rows: list[tuple], probe: tuple) -> list[tuple]:
    snapshot, probe_lat, probe_lon = probe
    min_reading_by_cell = {
        row[1:3]: row[1:] for row in sorted(rows, reverse=True) if row[0] == snapshot
    }
    return sorted(
        ((lat - probe_lat) ** 2 + (lon - probe_lon) ** 2, lat, lon, u, v)
        for lat, lon, u, v in min_reading_by_cell.values()
    )


@property_settings
@given(stored_rows, probe_rows, st.integers(1, 4))
def test_nearest_neighbour_search_matches_brute_force(rows, probes, k):
    cell_index = build_cell_search(rows)
    actual = [
        (
            probe_idx,
            squared_distance,
            cell_index.lat[cell],
            cell_index.lon[cell],
            cell_index.u[cell],
            cell_index.v[cell],
        )
        for probe_idx, cell, squared_distance in zip(
            *cell_index.nearest(*np.array(probes, float).T, k)
        )
    ]
    expected = [
        (probe_idx, *neighbour)
        for probe_idx, probe in enumerate(probes)
        for neighbour in sort_by_distance(rows, probe)[:k]
    ]
    assert sorted(actual) == expected


@property_settings
@given(stored_rows, probe_rows, st.floats(0, 5))
def test_approximate_search_error_is_bounded_by_slack(rows, probes, slack):
    probe_indices, _, squared_distances = build_cell_search(rows).nearest(
        *np.array(probes, float).T, slack=slack
    )
    assert list(probe_indices) == [
        probe_idx
        for probe_idx, probe in enumerate(probes)
        if sort_by_distance(rows, probe)
    ]
    for probe_idx, distance in zip(probe_indices, np.sqrt(squared_distances)):
        assert (
            distance
            <= np.sqrt(sort_by_distance(rows, probes[probe_idx])[0][0]) + slack + 1e-9
        )


@property_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.integers(0, 6), st.integers(0, 6)),
        min_size=1,
        max_size=80,
    )
)
def test_connected_component_labels_match_flood_fill(cells):
    def find_component_root(start: tuple) -> int:
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            offsets = ((0, 1), (0, -1), (1, 0), (-1, 0))
            frontier = {
                (time, row + d_row, col + d_col)
                for time, row, col in frontier
                for d_row, d_col in offsets
            }
            frontier = frontier.intersection(cells) - visited
        return min(row * ROW_STRIDE + col for _, row, col in visited)

    time, row, col = np.array(cells).T
    labelled = label_cells(pa.table({"obs_time": time, "node": row * ROW_STRIDE + col}))
    assert labelled["piece"].to_pylist() == [
        find_component_root(cell) for cell in cells
    ]


@property_settings
@given(
    st.lists(
        st.one_of(
            st.floats(width=32, allow_nan=False),
            st.integers(-30_000, 30_000).map(lambda n: n / 1000),
        )
    )
)
def test_shortest_decimals_match_string_round_trip(numbers):
    floats = np.array(numbers, np.float32)
    assert list(to_shortest_decimals(floats)) == [
        float(str(number)) for number in floats
    ]
