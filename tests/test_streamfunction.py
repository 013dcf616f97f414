"""Compare the whole-snapshot and blockwise stream function solvers with a dense least-squares reference."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pytest

from tests.builders import (
    CATALOG,
    at,
    make_observations_df,
    make_reading,
    collect_sorted_rows,
)
from tests.comparison import run_sql
from tidewright.analytics import streamfunction
from tidewright.kernels.potential import Graph
from tidewright.plans import analytics, sql
from tidewright.schemas import GRID_POSITION, SNAPSHOT
from tidewright.sources.tables import InputTables

FEED = CATALOG.feeds[1]
FIRST_ROW, FIRST_COL = 7 * 64, 7 * 64


@pytest.fixture(params=["whole", "in blocks"])
def either_route(request, monkeypatch):
    if request.param == "in blocks":
        monkeypatch.setattr(streamfunction, "WHOLE_SNAPSHOT_ROWS", 3)
        monkeypatch.setattr(streamfunction, "BLOCK_CELLS", 8)


def reference_least_squares(
    velocities: dict[tuple[int, int], tuple[float, float]], feed
) -> dict:
    """Map each node of one snapshot to its connected component's size, its psi and the component's psi range."""
    node_index = {node: i for i, node in enumerate(velocities)}
    incidence_rows = []
    psi_deltas = []
    components = {node: {node} for node in velocities}
    for (row, col), (u, v) in velocities.items():
        dx = (
            feed.lon_step
            * 111_000
            * math.cos(math.radians(feed.south + row * feed.lat_step))
        )
        for neighbour in velocities.keys() & {(row, col + 1), (row + 1, col)}:
            incidence_rows.append(
                np.bincount(
                    [node_index[neighbour], node_index[row, col]],
                    [1, -1],
                    len(node_index),
                )
            )
            neighbour_u, neighbour_v = velocities[neighbour]
            psi_deltas.append(
                dx * (v + neighbour_v) / 2
                if neighbour[0] == row
                else -feed.lat_step * 111_000 * (u + neighbour_u) / 2
            )
            merged = components[neighbour] | components[row, col]
            components.update(dict.fromkeys(merged, merged))
    # The minimum-norm solution has zero mean in every connected component.
    psi = dict(
        zip(
            node_index,
            np.linalg.lstsq(
                np.reshape(incidence_rows, (-1, len(node_index))), psi_deltas
            )[0],
        )
    )
    return {
        node: (len(component), psi[node], np.ptp([psi[member] for member in component]))
        for node, component in components.items()
    }


def assert_matches_reference(actual: list[tuple], expected: dict) -> None:
    assert [row[:2] for row in actual] == sorted(expected)
    for row, col, patch_nodes, psi in actual:
        expected_size, expected_psi, psi_range = expected[row, col]
        assert patch_nodes == expected_size
        assert abs(psi - expected_psi) <= streamfunction.ACCURACY * (psi_range + 1)


def test_irregular_snapshots_match_least_squares(either_route):
    rng = random.Random(11)
    grid = list(product(range(20), repeat=2))
    shapes = [
        [node for node in grid if rng.random() < 0.9],
        [node for node in grid if rng.random() < 0.55],
        [
            (row, col)
            for row, col in grid
            if row % 2 == 0 or col == (19 if row % 4 == 1 else 0)
        ],
        [(row, col) for row, col in grid if {row, col} & {0, 19}],
        [(0, 0), (0, 1), (1, 0), (1, 1)],
        [(3, 3)],
    ]
    fields = [
        {node: (rng.randint(-64, 64) / 64, rng.randint(-64, 64) / 64) for node in shape}
        for shape in shapes
    ]
    rows = [
        make_reading("2km", hour, *node, *velocity)
        for hour, field in enumerate(fields)
        for node, velocity in field.items()
    ]
    conflicting_rows = [
        make_reading("2km", 0, row + offset, col, 2, 0)
        for row, col in shapes[0][::7]
        for offset in (0, 0.25)
    ]

    observations = make_observations_df(
        *rows, *rows[:50], *rows[-1:] * 5, *conflicting_rows
    )
    actual = collect_sorted_rows(
        streamfunction.compute_stream_function(observations, CATALOG)
    )

    for hour, field in enumerate(fields):
        grid_velocities = {
            (FIRST_ROW + row, FIRST_COL + col): velocity
            for (row, col), velocity in field.items()
        }
        assert_matches_reference(
            [row[2:] for row in actual if row[1] == at(hour)],
            reference_least_squares(grid_velocities, FEED),
        )


def test_psi_decreases_northward_for_uniform_eastward_flow_and_is_zero_without_flow(
    either_route,
):
    rows = [
        make_reading("2km", hour, row, col, hour, 0)
        for hour, row, col in product(range(2), range(-4, 5), range(9))
    ]
    result_df = streamfunction.compute_stream_function(
        make_observations_df(*rows), CATALOG
    )
    expected = [
        -hour * row * 111_000 / 64
        for hour, row, _ in product(range(2), range(-4, 5), range(9))
    ]
    assert [row[-1] for row in collect_sorted_rows(result_df)] == pytest.approx(
        expected, abs=0.5
    )


def test_empty_input_returns_no_rows():
    assert streamfunction.compute_stream_function(
        make_observations_df(), CATALOG
    ).isEmpty()


def test_long_path_graph_is_solved_within_tolerance():
    col = np.arange(30_000)
    path_graph = Graph(np.zeros_like(col), col, col[:-1], col[1:])
    potentials = np.cumsum(np.random.default_rng(1).normal(size=len(col)))
    actual = path_graph.solve(path_graph.pull(np.diff(potentials)), 1e-4)
    assert np.abs(actual - (potentials - potentials.mean())).max() < 1e-4 * np.ptp(
        potentials
    )


def test_job_covers_all_nodes_and_matches_reference_on_sampled_snapshots(
    spark, data_dir
):
    result_groups = (
        analytics.flow_streamfunction(spark, data_dir)
        .toArrow()
        .to_pandas()
        .groupby(SNAPSHOT)
    )
    readings = (
        run_sql(sql.load_sql("gridded_readings"), data_dir)
        .to_pandas()
        .sort_values(["u", "v"])
    )
    node_groups = readings.drop_duplicates([*SNAPSHOT, *GRID_POSITION]).groupby(
        SNAPSHOT
    )
    feeds = {feed.resolution: feed for feed in InputTables(spark, data_dir).catalog}

    assert result_groups.size().tolist() == node_groups.size().tolist()
    for ((tier, _), nodes), (_, fitted) in list(zip(node_groups, result_groups))[::40]:
        velocities = {
            (node.grid_row, node.grid_col): (node.u, node.v)
            for node in nodes.itertuples()
        }
        assert_matches_reference(
            sorted(fitted.iloc[:, 2:].itertuples(False, None)),
            reference_least_squares(velocities, feeds[tier]),
        )
