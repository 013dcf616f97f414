"""Run jobs on small edge-case inputs and check them against hand-computed results.

These catch logic errors shared by the code and its reference SQL. The examples run concurrently in one Spark session.
"""

from __future__ import annotations

import math
from itertools import product
from typing import NamedTuple

import pytest

from tests.builders import (
    at,
    cell,
    iso_timestamp,
    make_request_rows,
    make_observations_df,
    make_reading,
    collect_sorted_rows,
    write_data_dir,
)
from tidewright.plans import analytics

NM_PER_DEGREE = 3440.065 * math.pi / 180
ORIGIN = (37.0, -123.0)
ORIGIN_BBOX = (36.0, 38.0, -124.0, -122.0)


class WorkedExample(NamedTuple):
    """Input ``tables`` and the ``rows`` expected after filtering job output by ``where`` and selecting ``columns``."""

    tables: dict[str, list[tuple]]
    columns: str
    rows: list[tuple]
    where: str = "true"


def make_eastward_readings(tier: str, *readings: tuple) -> list[tuple]:
    """Build readings with ``v = 0`` from ``(hour, row, col, u)`` tuples."""
    return [make_reading(tier, *values, 0) for values in readings]


def make_hourly_tables(speeds_by_hour: dict[float, float]) -> dict[str, list[tuple]]:
    return {
        "observations": make_eastward_readings(
            "2km", *((hour, 0, 0, speed) for hour, speed in speeds_by_hour.items())
        )
    }


# 0.37 m/s is 0.012 degrees per hour. Using the finest tier, the latitudes are 37.05, 37.062, 37.062 (no data), 37.086.
DRIFT_TABLES = {
    "observations": [
        make_reading(tier, hour, 0, 0, 0, v)
        for tier, hour, v in [("2km", 0, 0.37), ("6km", 0, -0.37), ("6km", 2, 0.74)]
    ],
    "drift_requests": make_request_rows([(37.05, -123.0, iso_timestamp(), 3, "6km")]),
}
CORNER_NM = NM_PER_DEGREE * math.hypot(0.01, 0.01 * math.cos(math.radians(37.081)))
COLOCATED_READINGS = make_eastward_readings(
    "2km", (0, 0, 0, 2), (0, 0, 0, 5), (0, 0.25, 0.25, 1), (0, 1, 2, 3)
)


def test_dense_grid_export_writes_displaced_readings_separately(
    spark, tmp_path, output
):
    analytics.dense_grid_export(
        spark, write_data_dir(tmp_path, observations=COLOCATED_READINGS), output.folder
    )
    assert (
        collect_sorted_rows(spark.read.parquet(output.path("displaced")))
        == COLOCATED_READINGS[:1]
    )


def test_readings_only_job_does_not_require_catalog(spark, tmp_path):
    make_observations_df(*COLOCATED_READINGS).write.parquet(
        str(tmp_path / "observations.parquet")
    )
    assert collect_sorted_rows(
        analytics.daily_mean_currents(spark, str(tmp_path)), "mean_u"
    ) == [(1,), (2,), (3,)]
