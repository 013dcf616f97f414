"""Tests for extremes, analogues, correlations, accumulation and dispersion on synthetic time series with known results."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import (
    at,
    make_observations_df,
    make_reading,
    collect_sorted_rows,
    write_data_dir,
)
from tidewright.analytics import analogues, extremes
from tidewright.buoys import dispersion
from tidewright.drift.accumulation import simulate_accumulation
from tidewright.kernels.gumbel import fit_gumbel
from tidewright.plans import sql


@pytest.mark.parametrize(
    "peaks",
    [
        np.random.default_rng(2).gumbel(0.7, 0.1, 500),
        [0.5] * 999 + [9],
        [0] + [9] * 999,
        [5] * 10 + [5.0002] * 10,
    ],
    ids=["drawn", "one high", "one low", "nearly flat"],
)
def test_gumbel_fit_has_zero_log_likelihood_gradient(peaks):
    (fit,) = fit_gumbel(pa.array([list(map(float, peaks))])).to_pylist()
    standardised = (np.array(peaks) - fit["location"]) / fit["scale"]
    gradient = np.mean(1 - np.exp(-standardised)), np.mean(
        standardised * (1 - np.exp(-standardised)) - 1
    )
    assert gradient == pytest.approx((0, 0), abs=1e-9)


def test_extremes_exclude_spikes_sparse_days_short_series_and_constant_cells():
    def make_cell_series(
        col: int, days: int, daily_increase: float, first_day_hours: int = 12
    ) -> list[tuple]:
        day_hours = [
            (day, hour)
            for day in range(days)
            for hour in range(12 if day else first_day_hours)
        ]
        speeds = {
            (day, hour): 5 if (day, hour) == (0, 5) else 0.25 + day * daily_increase
            for day, hour in day_hours
        }
        return [
            make_reading("2km", 24 * day + hour - 12, 0, col, speed, 0)
            for (day, hour), speed in speeds.items()
        ]

    rows = (
        make_cell_series(0, 20, 1 / 64, 13)
        + make_cell_series(1, 20, 1 / 64)
        + make_cell_series(2, 25, 0)
        + make_cell_series(3, 21, 1 / 64)
    )
    return_levels_df = extremes.estimate_return_levels(
        extremes.compute_daily_peaks(make_observations_df(*rows))
    )

    baseline, shifted = (row[3:] for row in collect_sorted_rows(return_levels_df))
    assert (baseline[:2], shifted[:2]) == ((20, 0.25 + 19 / 64), (20, 0.25 + 20 / 64))
    assert np.subtract(shifted[2:], baseline[2:]) == pytest.approx(
        [1 / 64, 0, 1 / 64, 1 / 64]
    )
    assert math.exp(
        -math.exp(-(baseline[4] - baseline[2]) / baseline[3])
    ) == pytest.approx(29 / 30)


def test_analogues_require_two_day_lag_and_half_overlap_and_break_rounded_ties_by_age():
    fields_by_hour = {
        0: [1, 1, 1, 1],
        -47: [1, 1, 1, 1],
        -48: [1, 1],
        -49.5: [1, 1, 1, 1],
        -50: [1],
        -60: [1 + 1 / 128] * 4,
        -61: [2] * 4,
        -90_000: [1 + 2**-22] * 6,
    }
    rows = [
        make_reading("2km", hour, 0, col, u, 3)
        for hour, field in fields_by_hour.items()
        for col, u in enumerate(field)
    ]
    actual = collect_sorted_rows(analogues.find_analogues(make_observations_df(*rows)))
    assert [row[4:] for row in actual if row[3] == at(0)] == [
        (1, at(-90_000), 4, 0.0),
        (2, at(-48), 2, 0.0),
        (3, at(-60), 4, 0.007813),
    ]


@pytest.fixture(scope="module")
def patchy_record(tmp_path_factory) -> str:
    """Write a dataset with intermittent cell coverage, low-cardinality values to force ties, and a tier with constant ``u``."""
    rng = random.Random(4)
    grid_points = [
        point
        for point in product(range(0, 200, 4), range(-3, 3), range(-9, 9))
        if rng.random() < 0.6
    ]
    rows = [
        make_reading("6km", *point, rng.randint(0, 2) / 2, 0.3 * rng.randint(1, 2))
        for point in grid_points
    ]
    off_grid_rows = [
        make_reading("6km", hour, row + 0.25, col, 0.5, 0.1)
        for hour, row, col in grid_points[::9]
    ]
    constant_u_rows = [
        make_reading("12km", hour / 2, 0, col, 0.1, hour % 3)
        for hour, col in product(range(24), range(2))
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("patchy"),
        observations=rows + rows[:99] + off_grid_rows + constant_u_rows,
    )


def test_accumulation_moves_mass_along_tile_chain_into_absorbing_tile(spark):
    transitions = [
        ("2km", 0, 0, 0, 1, 1.0),
        ("2km", 0, 1, 0, 1, 0.5),
        ("2km", 0, 1, 0, 2, 0.5),
        ("6km", 0, 2, 0, 2, 1.0),
    ]
    schema = "resolution string, from_row long, from_col long, to_row long, to_col long, share double"

    actual = collect_sorted_rows(
        simulate_accumulation(spark.createDataFrame(transitions, schema), days=8)
    )

    def compute_expected_tiles(day: int) -> list[tuple]:
        return [
            (0, True, 0, 0.5 ** (day - 1)),
            (1, True, 3 * 0.5**day, 0.5**day),
            (2, False, 2 - 3 * 0.5**day, None),
        ]

    assert actual == [
        *[
            ("2km", day, 0, *tile)
            for day in range(1, 9)
            for tile in compute_expected_tiles(day)
        ],
        *[("6km", day, 0, 2, True, 1, 1) for day in range(1, 9)],
    ]
