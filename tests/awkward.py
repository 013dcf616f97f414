"""Generate a small synthetic dataset covering the edge cases that the input tables allow.

Coverage has spatial gaps, isolated cells and outages; a third of the rows share one observation key; requests are
skewed to one location, equidistant between cells or far outside coverage; and the landed files contain deliberately
corrupted lines.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator
from itertools import product
from pathlib import Path

from tests.builders import (
    CATALOG,
    at,
    cell,
    to_csv_line,
    iso_timestamp,
    make_grid_lines,
    make_reading,
    write_data_dir,
)

HOURS = range(-13, 15)
GRID_SIDES = {"500m": 26, "2km": 18, "6km": 6}
OUTAGE_PROBABILITIES = {"500m": 0.4, "2km": 0.2, "6km": 0.05}

_NAN = float("nan")
_TIERS = [None, None, None, "500m", "2km", "6km", "12km", "2KM", ""]
_HORIZONS = [None, 0, 1, 6, 13, 121]
_SLIDER_VALUES = [None, -1, 9, 16, 23, 24]
_INVALID_TIMES = [
    None,
    "",
    "soon",
    "2025",
    "2025-02-30T00:00:00Z",
    f" {iso_timestamp()}",
    "2025-03-10T24:00:00Z",
    "1999-01-01",
]


def write(data_dir: Path) -> str:
    rng = random.Random(7)
    observations = _generate_observations(rng)
    ingest_log_keys = product(("bay", "inshore", "retired", ""), (-6, 3, 8.5))
    return write_data_dir(
        data_dir,
        observations=observations,
        ingest_log=[
            (dataset, at(hour), 40, at(hour + 1)) for dataset, hour in ingest_log_keys
        ],
        grid_lines=_generate_grid_lines(rng, observations),
        point_requests=_generate_requests(
            rng, 150, lambda: (*_random_location(rng), _random_time(rng))
        ),
        series_requests=_generate_requests(
            rng,
            40,
            lambda: (*_random_location(rng), _random_time(rng), _random_time(rng)),
        ),
        area_requests=_generate_requests(
            rng, 80, lambda: (*_random_bbox(rng), _random_time(rng))
        ),
        drift_requests=_generate_requests(
            rng,
            40,
            lambda: (*_random_location(rng), _random_time(rng), rng.choice(_HORIZONS)),
        ),
        map_views=[
            (
                view_id,
                *_random_bbox(rng),
                rng.choice(_SLIDER_VALUES),
                rng.choice(_TIERS),
                _random_taps(rng),
            )
            for view_id in range(40)
        ],
        buoy_fixes=[
            fix for buoy_id in range(6) for fix in _generate_buoy_fixes(rng, buoy_id)
        ],
    )


def _generate_observations(rng: random.Random) -> list[tuple]:
    rows = []
    for tier, hour in product(GRID_SIDES, [*HOURS, 2.5]):
        is_outage = hour in (5, 6) or (
            hour != 0 and rng.random() < OUTAGE_PROBABILITIES[tier]
        )
        if not is_outage:
            rows += _generate_snapshot(rng, tier, hour)

    def make_replayed_row(row: tuple) -> tuple:
        *key, u, v = row
        return *key, rng.choice([u, u - 0.01]), rng.choice([v, 0.5])

    replayed_rows = [make_replayed_row(row) for row in rows if row[1] == at(3)]
    hot_key_rows = [
        make_reading("500m", 0, 4, 4, rng.choice([0.3, 0.4]), i % 50 / 100)
        for i in range(len(rows) // 2)
    ]
    off_grid_rows = [
        make_reading("2km", 1, 3.3, 4.2),
        make_reading("6km", -12, 2.1, 1.9),
    ]
    rows += replayed_rows + hot_key_rows + off_grid_rows
    rng.shuffle(rows)
    return rows


def _generate_snapshot(rng: random.Random, tier: str, hour: float) -> Iterator[tuple]:
    side = GRID_SIDES[tier]
    for row, col in product(range(side), repeat=2):
        in_coverage_gap = side / 3 < row < 2 * side / 3 and col > side / 2
        if not in_coverage_gap and rng.random() < 0.88:
            u, v = (
                round(0.55 * math.sin(hour / 2 + index / 5) + rng.gauss(0, 0.1), 3)
                for index in (row, -col)
            )
            normal = (u, v)
            zero = (0, 0)
            spike = (2.5, v)
            high_precision = (u / 7, v)
            (velocity,) = rng.choices(
                [normal, zero, spike, high_precision], [96, 1, 1, 2]
            )
            yield make_reading(tier, hour, row, col, *velocity)
    yield make_reading(tier, hour, 70, -45)


def _generate_grid_lines(rng: random.Random, observations: list[tuple]) -> list[tuple]:
    corruptions = [
        lambda text: None,
        lambda text: text[:30],
        lambda text: text + "\r",
        lambda text: text + ",7",
        lambda text: text.replace(",", ", "),
        lambda text: text.replace("T", " "),
        lambda text: text.replace(",37", ",87"),
        lambda text: text.rpartition(",")[0] + ",NaN",
        lambda text: text.rpartition(",")[0] + ",1e39",
    ]
    rows = [
        *make_grid_lines(900, "retired", 1, observations[:5]),
        *make_grid_lines(901, "bay", 2, ["<html>", "</html>"]),
    ]
    for file_id in range(48):
        feed, hour = rng.choice(CATALOG.feeds), rng.choice(
            [0, 2.5, 5, 6, 9.5, 10, 11, 15.5, 16, 30]
        )
        readings = [
            _random_delivered_reading(rng, feed.resolution, hour) for _ in range(30)
        ]
        lines = [
            rng.choice(corruptions)(to_csv_line(row)) if rng.random() < 0.3 else row
            for row in readings
        ]
        rows += make_grid_lines(file_id, feed.dataset, rng.randrange(0, 60, 4), lines)
    return rows


def _random_delivered_reading(rng: random.Random, tier: str, hour: float) -> tuple:
    return make_reading(
        tier,
        hour + rng.choice([0, 1]),
        rng.randrange(6),
        rng.randrange(6),
        rng.randrange(9) / 10,
    )


def _generate_requests(
    rng: random.Random, count: int, make_fields: Callable[[], tuple]
) -> list[tuple]:
    return [
        (request_id, *make_fields(), rng.choice(_TIERS), at(rng.randrange(-8, 40)))
        for request_id in range(count)
    ]


def _random_location(rng: random.Random) -> tuple:
    tier, side = rng.choice(list(GRID_SIDES.items()))
    location_weights = {
        cell("500m", 4.1, 3.9): 30,
        cell(tier, rng.randrange(2 * side) / 2, rng.randrange(2 * side) / 2): 25,
        cell(tier, rng.uniform(-side, 2 * side), rng.uniform(-side, 2 * side)): 30,
        rng.choice([(0.0, 0.0), (-123.0, 37.0), (37.1, 123.0)]): 8,
        rng.choice([(None, -123.0), (37.0, _NAN), (math.inf, 0.0)]): 7,
    }
    return rng.choices(list(location_weights), location_weights.values())[0]


def _random_bbox(rng: random.Random) -> tuple:
    south, west = cell("2km", rng.randrange(-3, 8), rng.randrange(-3, 8))
    size = rng.choice([0, 1 / 64, 0.07, 0.3, 3.0])
    edge_cases = [
        (-1e300, 1e300, -1e300, 1e300),
        (south + 1, south, west, west + 1),
        (None, 38.0, -124.0, _NAN),
    ]
    return rng.choices(
        [(south, south + size, west, west + size), *edge_cases], [85, 5, 5, 5]
    )[0]


def _random_time(rng: random.Random) -> str | None:
    hour = rng.choice(
        [
            0,
            0,
            rng.choice(HOURS),
            rng.choice(HOURS) + rng.choice([0.5, 25 / 60, 35 / 60, 0.123]),
        ]
    )
    valid_times = [
        iso_timestamp(hour),
        at(hour - 8).strftime("%Y-%m-%d %H:%M-08:00"),
        at(hour).strftime("%Y-%m-%dT%H:%M:%S.%f"),
    ]
    return (
        rng.choice(_INVALID_TIMES) if rng.random() < 0.08 else rng.choice(valid_times)
    )


def _random_taps(rng: random.Random) -> list | None:
    return rng.choice(
        [None, [], *[[_random_location(rng) for _ in range(8)] + [None]] * 6]
    )


def _generate_buoy_fixes(rng: random.Random, buoy_id: int) -> Iterator[tuple]:
    """Yield position fixes along a random walk. Buoy 0 reports every minute; the others have occasional gaps."""
    lat, lon = cell("2km", rng.uniform(0, 6), rng.uniform(0, 6))
    minute = HOURS[0] * 60
    while minute < HOURS[-1] * 60:
        bad_positions = [
            (None, lon),
            (lat, _NAN),
            (0.0, 0.0),
            (999.999, 999.999),
            (lat, -lon),
            (lat + 0.5, lon),
        ]
        valid = [(lat, lon)]
        duplicated = [(lat, lon), (lat, lon + 1e-4)]
        invalid = [rng.choice(bad_positions)]
        for position in rng.choices([valid, duplicated, invalid], [8, 1, 1])[0]:
            yield buoy_id, at(minute / 60), *position
        interval = rng.choices([20, 60, 360, 380], [10, 10, 1, 1])[0] if buoy_id else 1
        minute = minute + interval
        lat = lat + rng.gauss(0, interval / 9000)
        lon = lon + rng.gauss(0, interval / 9000)
