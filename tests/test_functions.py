"""Tests for column expressions against hand-computed values."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, struct

from tests.builders import CATALOG, at
from tidewright.catalog import Catalog
from tidewright.functions import currents, geo, times
from tidewright.functions.numbers import (
    all_finite,
    to_shortest_decimal,
    to_exact_double,
    fast_round,
)
from tidewright.operators.presentation import with_display_velocity


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema: str, inputs) -> list:
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        return (
            spark.createDataFrame(rows, schema)
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return evaluate_expression


def test_parses_request_times_in_all_supported_formats(evaluate):
    expected = {
        "2025-03-10": at(-12),
        "2025-03-10T12:00": at(),
        "2025-03-10T12:00Z": at(),
        "2025-03-10 12:00:00": at(),
        "2025-03-10T04:00-08:00": at(),
        "2025-03-11T06:00:00+18:00": at(),
        "2025-03-10T11:30:00-00:30": at(),
        "2025-03-10T12:00:00.25Z": at().replace(microsecond=250_000),
        "2024-02-29T23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59, 999_999, UTC),
    }
    assert evaluate(times.parse_request_time("text"), "text string", expected) == list(
        expected.values()
    )


def test_malformed_request_times_are_null(evaluate):
    # Synthetic, deliberately malformed inputs.
    dates = [
        None,
        "",
        "now",
        "2025",
        "20250310",
        "2025-3-10",
        "2025-02-29",
        "0000-01-01",
        "２０25-03-10",
        " 2025-03-10",
    ]
    suffixes = [
        "\n",
        "Z",
        "T",
        "T12",
        "T24:00",
        "T12:60",
        "T12:00:60",
        "T12:00z",
        "T12:00+18:01",
        "T12:00:00.1234567",
    ]
    texts = dates + [f"2025-03-10{suffix}" for suffix in suffixes]
    assert evaluate(times.parse_request_time("text"), "text string", texts) == [
        None
    ] * len(texts)


def test_iso_time_includes_fractional_seconds_only_when_nonzero(evaluate):
    assert evaluate(
        times.format_iso_time("time"),
        "time timestamp",
        [at(), at().replace(microsecond=2500)],
    ) == [
        "2025-03-10T12:00:00+00:00",
        "2025-03-10T12:00:00.002500+00:00",
    ]


def test_floors_pre_epoch_timestamps_to_hour_and_day(evaluate):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    floored = struct(
        times.hour_start("time").alias("hour"), times.utc_day("time").alias("day")
    )
    assert evaluate(floored, "time timestamp", [timestamp]) == [
        {"hour": datetime(1969, 12, 31, 23, tzinfo=UTC), "day": timestamp.date()}
    ]


def test_direction_is_bearing_that_current_flows_toward(spark):
    velocities = [
        (0.0, 1.0),
        (1.0, 0.0),
        (0.0, -1.0),
        (-0.21, 0.0),
        (0.0, -0.0),
        (0.3, 0.4),
        (-0.0001, 1.0),
    ]
    result = with_display_velocity(
        spark.createDataFrame(velocities, "u double, v double")
    ).toArrow()
    assert result["direction_deg"].to_pylist() == [0, 90, 180, 270, 0, 36.9, 360]
    assert result["speed_ms"].to_pylist() == [1, 1, 1, 0.21, 0, 0.5, 1]


def test_compass_sectors_are_centred_on_their_points(evaluate):
    bearings = [11.2, 11.25, 22.5, 200.0, 348.75, 360.0, None]
    assert evaluate(currents.compass_point("d"), "d double", bearings) == [
        "N",
        "NNE",
        "NNE",
        "SSW",
        "N",
        "N",
        "—",
    ]
    assert evaluate(currents.compass_arrow("d"), "d double", bearings) == [
        "↑",
        "↑",
        "↗",
        "↓",
        "↑",
        "↑",
        "",
    ]


def test_intensity_saturates_at_three_knots(evaluate):
    assert evaluate(
        currents.intensity("knots"), "knots double", [0.0, 1.5, 7.0, None]
    ) == [0, 0.5, 1, None]


def test_converts_float_to_exact_double_and_shortest_decimal(evaluate):
    assert evaluate(
        array(to_exact_double("x"), to_shortest_decimal("x")), "x float", [37.6]
    ) == [[37.599998474121094, 37.6]]


def test_shortest_decimal_matches_cast_via_string(evaluate):
    rng = random.Random(5)
    numbers = [
        round(rng.uniform(-magnitude, magnitude), digits)
        for magnitude in (1, 180, 5000)
        for digits in range(9)
    ]
    numbers += [rng.randrange(-1_800_000, 1_800_000) / 10_000 for _ in range(2000)] + [
        1e-30,
        3e38,
        None,
    ]
    assert evaluate(to_shortest_decimal("x"), "x float", numbers) == evaluate(
        expr("double(string(x))"), "x float", numbers
    )


@pytest.mark.parametrize("digits", [1, 4, 6])
def test_fast_round_matches_spark_round_including_ties(evaluate, digits):
    rng = random.Random(digits)
    numbers = [(step + 0.5) / 10**digits for step in range(-500, 500)] + [
        rng.uniform(-360, 360) for _ in range(1000)
    ]
    numbers += [-1e-9, 1e308, float("inf"), None]
    actual, expected = (
        evaluate(expression, "x double", numbers)
        for expression in (fast_round("x", digits), F.round("x", digits))
    )
    assert list(map(repr, actual)) == list(map(repr, expected))


def test_all_finite_rejects_null_nan_and_infinity(evaluate):
    numbers = [1e308, None, float("nan"), float("-inf")]
    assert evaluate(all_finite("x"), "x double", numbers) == [True, False, False, False]


def test_eastward_displacement_is_scaled_by_starting_latitude(evaluate):
    (new_position,) = evaluate(
        array(*geo.displaced("lat", "lon", lit(1), lit(1))),
        "lat int, lon int",
        [(60, 0)],
    )
    assert new_position == pytest.approx([60.03243, 0.06486], abs=5e-6)


def test_great_circle_distances(evaluate):
    point_pairs = [(37, -123, 38, -123), (37, -123, 37, -123), (0, 0, 0, 180)]
    distances = evaluate(
        geo.great_circle_nm(*"abcd"), "a int, b int, c int, d int", point_pairs
    )
    assert distances == pytest.approx([60.04, 0, 10807.28], abs=0.01)


def test_catalog_lookups_are_null_for_unknown_names(evaluate):
    assert evaluate(
        CATALOG.of_tier("dataset"), "resolution string", ["2km", "2KM", None]
    ) == ["inshore", None, None]


def test_catalog_round_trips_through_dataframe(spark):
    assert Catalog.from_frame(CATALOG.frame(spark)).feeds == CATALOG.feeds


def test_catalog_rejects_unknown_dataset():
    with pytest.raises(ValueError, match="unknown dataset"):
        CATALOG.only("lake")


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"lat_step": 0.0}, "positive"),
        ({"source_id": None}, "no source_id"),
        ({"dataset": "twin"}, "same resolution"),
    ],
)
def test_catalog_rejects_invalid_feed(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        Catalog([*CATALOG, replace(CATALOG.feeds[0], **change)])
