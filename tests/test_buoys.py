"""Tests for buoy paths against hand-computed values, drift skill against brute force, and error radius on held-out cases."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.builders import at, table
from tidewright.buoys import error_radius
from tidewright.plans import sql

NM_PER_RADIAN = 3440.065


def make_fixes(*reports: tuple, buoy_id: int = 1) -> list[tuple]:
    return [(buoy_id, at(hours), lat, -123.0) for hours, lat in reports]


def test_fit_radius_model_recovers_parameters_and_uses_defaults_on_empty_input(spark):
    cases_df = spark.range(60_000).selectExpr(
        "id % 120 + 1 AS horizon_hours", "id % 7 * (id % 120) / 9 AS path_nm"
    )
    cases_df = cases_df.selectExpr(
        "*", "rand(1) * pow(horizon_hours + 4 * path_nm, 0.8) AS error_nm"
    )
    assert error_radius.fit_radius_model(cases_df) == pytest.approx(
        (0.9, 4, 0.8), rel=0.02
    )
    assert (
        error_radius.fit_radius_model(cases_df.limit(0)) == error_radius.RadiusModel()
    )
