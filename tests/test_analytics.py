"""Tests for analytics with no exact SQL equivalent, and edge cases for those that have one."""

from __future__ import annotations

import math
import random
from itertools import product
from statistics import median

import pytest

from tests.builders import (
    CATALOG,
    at,
    cell,
    make_observations_df,
    make_reading,
    collect_sorted_rows,
    table,
    write_data_dir,
)
from tidewright.analytics import quality, spectra, statistics
from tidewright.plans import analytics


def test_speed_percentile_rank_error_is_within_half_a_percent(spark, tmp_path):
    rng = random.Random(1)
    speeds = [rng.randrange(4096) ** 2 / 2**23 for _ in range(20_000)]
    keys = product(range(50), range(20), range(20))
    rows = [make_reading("500m", *key, speed, 0) for key, speed in zip(keys, speeds)]
    revised_duplicates = [(*rows[0][:4], 99, 0)] * 5000
    input_dir = write_data_dir(
        tmp_path,
        observations=[*rows, *revised_duplicates, make_reading("6km", 0, 0, 0, 0, 0)],
    )

    actual = collect_sorted_rows(analytics.speed_percentiles_approx(spark, input_dir))

    assert [row[:4] for row in actual] == [
        ("500m", 148, -492, 20_000),
        ("6km", 148, -492, 1),
    ]
    assert actual[1][4:] == (0, 0, 0)
    speeds.sort()
    for estimate, rank in zip(actual[0][4:], (10_000, 18_000, 19_800)):
        assert speeds[rank - 100] <= estimate <= speeds[rank + 100]


def test_rectilinear_current_has_zero_minor_axis():
    rng = random.Random(6)
    rows = []
    for col in range(50):
        ebb, flood = (rng.random(), rng.random()), (-rng.random(), rng.random())
        rows += [
            make_reading("2km", hour, 0, col, *rng.choice([ebb, flood]))
            for hour in range(30)
        ]
    assert (
        collect_sorted_rows(
            statistics.compute_variance_ellipses(make_observations_df(*rows)),
            "minor_std",
        )
        == [(0.0,)] * 50
    )


def test_spatial_outlier_is_flagged_but_not_its_neighbours():
    inliers = [
        make_reading("2km", 0, *position, 0.25, 0)
        for position in product(range(5), repeat=2)
        if position != (2, 2)
    ]
    outlier = make_reading("2km", 0, 2, 2, 3.25, 0)
    assert collect_sorted_rows(
        quality.find_spatial_outliers(make_observations_df(*inliers, outlier), CATALOG)
    ) == [(*outlier, 3.0, 0.25, 0.0)]


def test_persistence_error_counts_only_whole_hour_lags():
    accelerating_df = make_observations_df(
        *[make_reading("2km", hour, 0, 0, hour / 4, 0) for hour in (0, 1, 1.5, 3)]
    )
    assert collect_sorted_rows(quality.compute_persistence_error(accelerating_df)) == [
        ("2km", lag, 1, lag / 4, lag / 4) for lag in (1, 2, 3)
    ]


def test_persistence_error_covers_every_lag_up_to_24_hours():
    accelerating_df = make_observations_df(
        *[make_reading("2km", hour + 0.5, 0, 0, hour / 4, 0) for hour in range(26)]
    )
    expected = [("2km", lag, 26 - lag, lag / 4, lag / 4) for lag in range(1, 25)]
    assert (
        collect_sorted_rows(quality.compute_persistence_error(accelerating_df))
        == expected
    )


def test_clockwise_semidiurnal_current_has_single_spectral_peak():
    # Hour 0 is noon on a Monday. The second cell is one hour short of the minimum for a segment.
    velocities = [
        (hour, math.cos(math.pi * hour / 6), -math.sin(math.pi * hour / 6))
        for hour in range(-12, 156)
    ]
    rows = [
        make_reading("2km", hour, 0, 0, 0.3 + u / 2, v / 2) for hour, u, v in velocities
    ]
    rows += [
        make_reading("2km", hour, 0, 1, u, v) for hour, u, v in velocities[:83]
    ] + [make_reading("2km", 90.5, 0, 1)]

    actual = collect_sorted_rows(
        spectra.compute_rotary_spectra(make_observations_df(*rows)),
        "cycles_per_week",
        "segments",
        "power",
    )

    assert actual == [
        (k, 1, pytest.approx(0.25 * (k == -14), abs=1e-7)) for k in range(-83, 85) if k
    ]


@pytest.mark.parametrize(
    ("max_unseen_hours", "tracks"),
    [(0, [[0, 1, 2, 2.5, 3, 4], [6]]), (1, [[0, 1, 2, 2.5, 3, 4, 6]])],
    ids=["a missing hour ends a track", "a missing hour is bridged"],
)
def test_detects_and_tracks_two_moving_eddies(
    spark, tmp_path, max_unseen_hours, tracks
):
    def get_centres(hour: float) -> dict[str, tuple]:
        return {
            "anticlockwise": (14 + hour / 2, 14, 1),
            "clockwise": (44, 44 - hour, -1),
        }

    rng, rows = random.Random(2), []
    for hour, row, col in product([0, 1, 2, 2.5, 3, 4, 6], range(60), range(60)):
        u, v = 0.3 * math.sin(hour), 0.1
        for centre_row, centre_col, rotation_sign in get_centres(hour).values():
            north = row - centre_row
            east = 0.8 * (col - centre_col)
            angular_velocity = (
                0.2 * rotation_sign * math.exp(-(north**2 + east**2) / 32)
            )
            u = u - angular_velocity * north
            v = v + angular_velocity * east
        rows += [
            make_reading("2km", hour, row, col, u + rng.gauss(0, 0.005), v)
        ] * rng.choices([0, 1, 2], [3, 90, 7])[0]
    spike = make_reading("2km", 2, 30, 30, -9, 9)

    tracks_df = analytics.eddy_tracks(
        spark, write_data_dir(tmp_path, observations=[*rows, spike]), max_unseen_hours
    )

    track_points = [
        (at(hour), hour - hours[0], hours[-1] - hours[0] + 1)
        for hours in tracks
        for hour in hours
    ]
    expected = [(sense, *point) for sense in get_centres(0) for point in track_points]
    assert (
        collect_sorted_rows(
            tracks_df, "sense", "obs_time", "age_hours", "lifetime_hours"
        )
        == expected
    )
    assert tracks_df.select("eddy_id").distinct().count() == 2 * len(tracks)
    for sense, obs_time, lat, lon, radius_km in collect_sorted_rows(
        tracks_df, "sense", "obs_time", "lat", "lon", "radius_km"
    ):
        hour = (obs_time - at()).total_seconds() / 3600
        assert (lat, lon) == pytest.approx(
            cell("2km", *get_centres(hour)[sense][:2]), abs=1 / 64
        )
        assert radius_km == pytest.approx(4 * 111 / 64, rel=0.2)
