"""Tests for drift tracks and derived outputs, using currents simple enough to verify by hand."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size

from tests.builders import (
    CATALOG,
    at,
    cell,
    iso_timestamp,
    make_request_rows,
    make_observations_df,
    make_reading,
    collect_sorted_rows,
    table,
)
from tests.comparison import run_sql
from tidewright.drift import reports, routes, tracks, transport
from tidewright.lookups import validation
from tidewright.operators import zoning
from tidewright.plans import drift, sql


def trace(requests, observations, **options):
    validated_df = validation.validate_drifts(
        table("drift_requests", make_request_rows(requests))
    )
    return tracks.trace_requests(
        validated_df, table("observations", observations), CATALOG, **options
    )


def test_track_holds_position_during_gap_and_resumes_in_another_tier(spark, output):
    observations = make_observations_df(
        make_reading("2km", 0, 0, 0, 1, 1),
        make_reading("6km", 0, 0, 0, 9, 9),
        make_reading("6km", 2, 0, 0, 0, -1),
    )
    requests = table(
        "drift_requests",
        make_request_rows(
            [
                (60.0, 0.0, iso_timestamp(), 3, "6km"),
                (60.0, 0.0, iso_timestamp(), 0, None),
            ]
        ),
    )

    assert collect_sorted_rows(
        tracks.run_drift(requests, observations, CATALOG, output)
    ) == [
        (1, 0, at(0), 60.0, 0.0, None, None, None, None, None, False),
        (1, 1, at(1), 60.03243, 0.06486, 1.0, 1.0, 1.4142, 45.0, "2km", False),
        (1, 2, at(2), 60.03243, 0.06486, 0.0, 0.0, 0.0, 0.0, None, True),
        (1, 3, at(3), 60.0, 0.06486, 0.0, -1.0, 1.0, 180.0, "6km", False),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(output.path("rejected")), "request_id", "reason"
    ) == [(2, "bad_horizon")]


def test_warns_only_for_gap_at_first_step():
    requests = [
        (37.0, -123.0, iso_timestamp(minutes / 60), 2, None) for minutes in (35, 36)
    ]
    tracks_df = trace(requests, [make_reading("2km", 0, 0, 0, 0, 1)])
    summary = collect_sorted_rows(
        reports.summarise_tracks(tracks_df),
        "request_id",
        "net_drift_nm",
        "gap_steps",
        "warned",
    )
    assert summary == [(1, 1.9, 1, False), (2, 0.0, 2, True)]


def test_handles_max_horizon_and_out_of_range_coordinates():
    observations = [make_reading("6km", hour, 0, 0, 0, 0.37) for hour in range(120)]
    starts = [(37.0, -123.0), (90.0, 0.0), (1e308, -1e308)]
    tracks_df = trace(
        [(*start, iso_timestamp(), 120, None) for start in starts], observations
    )
    assert collect_sorted_rows(tracks_df.filter("step = 120"), "lat", "lon") == [
        (38.44, -123.0),
        (91.44, 0.0),
        (1e308, -1e308),
    ]


def test_zero_velocity_gives_unit_stretch_and_only_self_links():
    still_readings = [
        make_reading("6km", 12, row, col, 0, 0)
        for row, col in product(range(3), repeat=2)
    ]
    releases_df = transport.trace_daily_releases(
        make_observations_df(*still_readings, *still_readings), CATALOG
    )
    assert collect_sorted_rows(
        transport.compute_stretching_factors(releases_df, CATALOG), "stretch"
    ) == [(1.0,)]
    links_df = transport.compute_connectivity(releases_df).selectExpr(
        "*", "from_row = to_row AND from_col = to_col AS stays"
    )
    assert (
        collect_sorted_rows(links_df, "stays", "objects", "share")
        == [(True, 1, 1.0)] * 9
    )


def test_flush_time_is_first_exit_from_radius():
    # 0.5 m/s is just under one nautical mile per hour.
    flowing_readings = [
        make_reading("2km", 12 + hour, 0, 0, 0, 0.5) for hour in range(24)
    ]
    still_readings = [make_reading("6km", 12 + hour, 0, 0, 0, 0) for hour in range(24)]
    residence_df = transport.compute_residence_times(
        make_observations_df(*flowing_readings, *still_readings), CATALOG
    )
    assert collect_sorted_rows(
        residence_df, "resolution", "retained_share", "mean_flush_hours"
    ) == [("2km", 0, 4), ("6km", 1, None)]


def test_release_interrupted_by_outage_is_censored_not_retained():
    def make_day_readings(tier: str, day: int, hours: int, speed: float) -> list[tuple]:
        return [
            make_reading(tier, 12 + 24 * day + hour, 0, 0, 0, speed)
            for hour in range(hours)
        ]

    outage_readings = make_day_readings("2km", 0, 3, 0.5)
    # Of the three releases, one is flushed after 4 hours, one is censored after 10, and one is retained all day.
    mixed_readings = (
        make_day_readings("6km", 0, 24, 0.5)
        + make_day_readings("6km", 1, 10, 0)
        + make_day_readings("6km", 2, 24, 0)
    )
    residence_df = transport.compute_residence_times(
        make_observations_df(*outage_readings, *mixed_readings), CATALOG
    )
    assert collect_sorted_rows(residence_df.drop("tile_row", "tile_col")) == [
        ("2km", 1, 0, 1, None, None),
        ("6km", 3, 1, 1, pytest.approx(2 / 3), 4),
    ]


def test_group_count_grows_with_cell_count_without_changing_tracks(monkeypatch):
    requests = [
        (*cell("6km", 1, 1), iso_timestamp(hour), 72, None) for hour in range(0, 96, 4)
    ]
    group_sizes_per_pass = []
    original_groups = zoning.ZonePartitioner.groups

    def make_week_readings(grid_size: int) -> list[tuple]:
        cells = product(range(168), range(grid_size), range(grid_size))
        return [
            make_reading(
                "6km", hour, row, col, 0.01 * (row - hour % 5), 0.01 * (2 - col)
            )
            for hour, row, col in cells
        ]

    def groups_spy(*args) -> zoning.ObjectGroups:
        groups = original_groups(*args)
        group_sizes_per_pass.append(
            [
                cell_count
                for _, cell_count in groups.field.groupBy("group")
                .agg(F.sum(array_size("cells")))
                .collect()
            ]
        )
        return groups

    expected = collect_sorted_rows(trace(requests, make_week_readings(5)))
    monkeypatch.setattr(zoning.ZonePartitioner, "groups", groups_spy)
    monkeypatch.setattr(zoning, "MAX_WHOLE_SNAPSHOT_CELLS", 1000)
    monkeypatch.setattr(zoning, "MAX_GROUP_CELLS", 2400)

    trace(requests, make_week_readings(2))
    assert collect_sorted_rows(trace(requests, make_week_readings(5))) == expected
    small_grid_groups, large_grid_groups, *later_passes = group_sizes_per_pass
    assert len(small_grid_groups) < len(large_grid_groups)
    assert later_passes and max(map(max, group_sizes_per_pass)) <= 2400


def test_documents_match_reference_sql_tracks(spark, awkward_dir):
    requests = {
        row["request_id"]: row
        for row in run_sql(sql.load_sql("usable_drifts"), awkward_dir).to_pylist()
    }
    trajectories = defaultdict(list)
    for row in run_sql(
        f"FROM ({sql.load_sql('drift_tracks')}) ORDER BY step", awkward_dir
    ).to_pylist():
        request_id = row.pop("request_id")
        hour = row.pop("step")
        time = row.pop("step_time")
        trajectories[request_id].append({"hour": hour, "time": time.isoformat()} | row)

    documents = collect_sorted_rows(drift.drift_documents(spark, awkward_dir))

    assert [row[0] for row in documents] == sorted(requests)
    for request_id, *summary_fields, document in documents:
        request = requests[request_id]
        steps = trajectories[request_id]
        warnings = [reports.NO_DATA_WARNING] * steps[1]["no_data"]
        assert json.loads(document) == {
            "incident": {
                "lat": request["lat"],
                "lon": request["lon"],
                "time": steps[0]["time"],
            },
            "hours": request["steps"],
            "trajectory": steps,
            "warnings": warnings,
        }
        assert summary_fields == [
            steps[0]["time"],
            len(steps),
            steps[-1]["lat"],
            steps[-1]["lon"],
            len(warnings),
        ]


def test_route_clustering_separates_main_currents_and_flags_outlier():
    velocity_by_start = {0: (0, 0.5), 10: (0.5, 0), 20: (0.15, 0.6)}
    observations = [
        make_reading("6km", start + hour, 0, 0, *velocity_by_start[start])
        for start in velocity_by_start
        for hour in range(8)
    ]
    starts = [0] * 11 + [10] * 4 + [20, 100]
    requests = [
        (37.01 + i / 1000, -122.9, iso_timestamp(start), 8, None)
        for i, start in enumerate(starts)
    ]

    routes_df = routes.cluster_routes(
        trace([*requests, (math.nan, 0.0, iso_timestamp(), 8, None)], observations)
    )

    assert [
        row[1:]
        for row in collect_sorted_rows(
            routes_df, "request_id", "route", "role", "origin_share"
        )
    ] == [
        *[(0, "typical", 0.75)] * 11,
        *[(1, "typical", 0.25)] * 4,
        (0, "outlier", 0.75),
        (None, "no_data", None),
    ]
    eastward_ends = collect_sorted_rows(
        routes_df.filter("route = 1"), "usual_end_lat", "usual_end_lon"
    )
    assert eastward_ends == [
        pytest.approx((37.021 + i / 1000, -122.7375), abs=1e-4) for i in range(4)
    ]


def test_tracks_with_same_origin_and_current_share_route_regardless_of_length():
    # The track starting at hour 100 heads north like the earlier ones, but then turns east.
    northward = [make_reading("6km", hour, 0, 0, 0, 0.3) for hour in range(101)]
    eastward = [make_reading("6km", hour, 0, 0, 0.3, 0) for hour in range(101, 180)]
    request_windows = [
        (0, 6),
        (0, 72),
        (1, 6),
        (1, 72),
        (2, 1),
        (101, 6),
        (101, 72),
        (100, 72),
    ]
    requests = [
        (37.1, -122.9, iso_timestamp(start), hours, None)
        for start, hours in request_windows
    ] + [(40.1, -122.9, iso_timestamp(101), 6, None)]

    routes_df = routes.cluster_routes(trace(requests, northward + eastward))

    assert [
        row[1:]
        for row in collect_sorted_rows(
            routes_df, "request_id", "origin_row", "route", "route_tracks"
        )
    ] == [
        *[(148, 0, 5)] * 5,
        *[(148, 1, 3)] * 3,
        (160, 0, 1),
    ]


def test_high_volume_origin_does_not_affect_routes_of_other_origins(spark):
    def make_track_rows(
        lat: float, first_id: int, bearings: list[float]
    ) -> list[tuple]:
        return [
            (
                request_id,
                step,
                False,
                lat + step * math.cos(bearing) / 60,
                -122.9 + step * math.sin(bearing) / 48,
            )
            for request_id, bearing in enumerate(map(math.radians, bearings), first_id)
            for step in range(2)
        ]

    def collect_routes(rows: list[tuple]) -> list[tuple]:
        df = spark.createDataFrame(
            rows, "request_id long, step int, no_data boolean, lat double, lon double"
        )
        return collect_sorted_rows(
            routes.cluster_routes(df).filter("origin_row = 148"),
            "request_id",
            "route",
            "route_tracks",
        )

    # The initial sectors split these evenly spaced bearings near one end, so the cluster boundary
    # takes several iterations to converge to the middle.
    evenly_spaced_tracks = make_track_rows(37.1, 0, [42 + 8 * i for i in range(11)])
    baseline_routes = collect_routes(evenly_spaced_tracks)
    assert sorted(row[2] for row in baseline_routes) == [5] * 5 + [6] * 6
    assert (
        collect_routes(evenly_spaced_tracks + make_track_rows(40.1, 100, [0] * 2000))
        == baseline_routes
    )
