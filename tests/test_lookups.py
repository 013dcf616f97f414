"""Tests for point, series, area and map lookups on tables small enough to verify by hand."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from itertools import product

import pytest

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
from tidewright.lookups import areas, jobs, maps, points, series, validation
from tidewright.operators import boxes, snapshots, tile_search
from tidewright.operators import nearest as nearest_join
from tidewright.operators.tile_index import TilingConfig
from tidewright.plans import lookups, sql

FULL_EXTENT_BBOX = (30.0, 50.0, -130.0, -115.0)


def validate_points(*requests):
    return validation.check_points(
        table("point_requests", make_request_rows(requests)), CATALOG
    )


def validate_areas(*requests):
    return validation.check_areas(
        table("area_requests", make_request_rows(requests)), CATALOG
    )


def test_range_and_horizon_limits_are_inclusive():
    end_times = [iso_timestamp(720), iso_timestamp(720 + 1 / 3600), iso_timestamp(-5)]
    series_requests = table(
        "series_requests",
        make_request_rows(
            (37.0, -123.0, iso_timestamp(), end, "no tier") for end in end_times
        ),
    )
    assert collect_sorted_rows(
        validation.validate_series(series_requests), "request_id", "reason"
    ) == [
        (1, None),
        (2, "range_too_long"),
        (3, None),
    ]

    horizons = [0, 1, None, 120, 2**31 - 1]
    drift_requests = table(
        "drift_requests",
        make_request_rows(
            (37.0, -123.0, iso_timestamp(), hours, None) for hours in horizons
        ),
    )
    assert collect_sorted_rows(
        validation.validate_drifts(drift_requests), "request_id", "reason", "end_time"
    ) == [
        (1, "bad_horizon", None),
        (2, None, at(1)),
        (3, None, at(24)),
        (4, None, at(120)),
        (5, "bad_horizon", None),
    ]


def test_point_job_writes_results_and_rejected_requests(spark, output):
    observations = table(
        "observations", [("2km", at(), 37.8016, -122.4893, -0.21, 0.0)] * 2
    )
    requests = [
        (37.8, -122.5, iso_timestamp(1), None),
        (37.8, -122.5, iso_timestamp(1 + 1 / 3600), None),
        (math.nan, -122.5, "never", "3km"),
        (37.8, -122.5, "never", "3km"),
        (37.8, -122.5, iso_timestamp(), "3km"),
    ]
    results = collect_sorted_rows(
        jobs.run_point_lookup(
            table("point_requests", make_request_rows(requests)),
            observations,
            CATALOG,
            output,
        )
    )

    assert results[0] == (
        1,
        "ok",
        at(),
        37.8016,
        -122.4893,
        -0.21,
        0.0,
        0.21,
        270.0,
        "2km",
    )
    rejections = [(3, "bad_coordinates"), (4, "bad_time"), (5, "unknown_resolution")]
    assert results[1:] == [
        (*status, *[None] * 8) for status in [(2, "no_data"), *rejections]
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(output.path("rejected")), "request_id", "reason"
        )
        == rejections
    )


def test_finest_tier_is_preferred_at_any_distance_unless_radius_is_set():
    observations = table(
        "observations", [make_reading("500m", 0, 900, 0), make_reading("6km", 0, 0, 0)]
    )
    validated_df = validate_points((*cell("6km", 0, 0), iso_timestamp(), None))
    assert collect_sorted_rows(
        points.find_best_readings(validated_df, observations, CATALOG), "resolution"
    ) == [("500m",)]
    assert collect_sorted_rows(
        points.find_best_readings_in_radius(validated_df, observations, CATALOG),
        "resolution",
    ) == [("6km",)]


def test_nearest_ranks_by_distance_in_degrees_before_time():
    # The eastern cell is nearer in metres and in time.
    observations = make_observations_df(
        ("2km", at(1), 45.1, -125.0, 0.1, 0.0), ("2km", at(), 45.0, -124.88, 0.2, 0.0)
    )
    result_df = points.find_best_readings(
        validate_points((45.0, -125.0, iso_timestamp(), None)), observations, CATALOG
    )
    assert collect_sorted_rows(result_df, "obs_time") == [(at(1),)]


@pytest.mark.parametrize("whole_snapshot_rows", [snapshots.WHOLE_SNAPSHOT_ROWS, 10])
@pytest.mark.parametrize(
    "searches", [nearest_join.MAX_SCAN_SEARCHES, 0], ids=["in the scan", "shuffled"]
)
def test_approximate_lookup_stays_within_error_bound(
    spark, awkward_dir, monkeypatch, whole_snapshot_rows, searches
):
    monkeypatch.setattr(nearest_join, "MAX_SCAN_SEARCHES", searches)
    monkeypatch.setattr(snapshots, "WHOLE_SNAPSHOT_ROWS", whole_snapshot_rows)
    monkeypatch.setattr(tile_search, "FINE_TILING", TilingConfig(cells=3, fan_out=2))
    exact_matches = {
        row["request_id"]: row
        for row in run_sql(sql.load_sql("point_winners"), awkward_dir).to_pylist()
    }
    stored_rows = set(
        collect_sorted_rows(spark.read.parquet(f"{awkward_dir}/observations.parquet"))
    )

    results = collect_sorted_rows(lookups.point_lookup_approx(spark, awkward_dir))

    assert [row[0] for row in results] == sorted(exact_matches)
    for request_id, tier, time, lat, lon, u, v, distance in results:
        exact = exact_matches[request_id]
        grid_step = cell(tier, 0, 1)[1] + 123
        assert (tier, time, lat, lon, u, v) in stored_rows
        assert tier == exact["resolution"]
        assert exact["earliest"] <= time <= exact["latest"]
        assert distance == pytest.approx(
            math.hypot(lat - exact["at_lat"], lon - exact["at_lon"])
        )
        assert distance <= 1.1 * exact["distance_deg"] + grid_step


def test_approximate_lookup_shuffles_fewer_rows_even_for_small_snapshot(monkeypatch):
    observations = make_observations_df(
        *[
            make_reading("2km", 0, *position)
            for position in product(range(64), repeat=2)
        ]
    )
    validated_df = validate_points(
        (*cell("2km", 20.3, 36.1), iso_timestamp(), None),
        (0.0, -122.5, iso_timestamp(), None),
    )
    shuffled_row_counts = []
    original_search_bundles = nearest_join._search_bundles

    def search_bundles_spy(probes, rows, *args):
        shuffled_row_counts.append(rows.count())
        return original_search_bundles(probes, rows, *args)

    monkeypatch.setattr(nearest_join, "_search_bundles", search_bundles_spy)
    points.find_best_readings(validated_df, observations, CATALOG)
    points.find_approx_best_readings(validated_df, observations, CATALOG)
    assert not shuffled_row_counts, "so few probes go to the rows instead"

    monkeypatch.setattr(nearest_join, "MAX_SCAN_SEARCHES", 0)
    points.find_best_readings(validated_df, observations, CATALOG)
    points.find_approx_best_readings(validated_df, observations, CATALOG)

    # The first request needs its own tile and the two nearest neighbours; the distant request needs one tile.
    assert shuffled_row_counts == [64 * 64, 4 * 8 * 8]


def test_series_uses_single_tier_and_reports_rejected_requests(spark, output):
    observations = make_observations_df(
        make_reading("500m", 5, 0, 0),
        *[make_reading("2km", hour, 0, 0) for hour in range(24)],
    )
    ranges = [
        (iso_timestamp(), iso_timestamp(23), None),
        (iso_timestamp(6), iso_timestamp(7), None),
        (iso_timestamp(7), iso_timestamp(6), None),
        (iso_timestamp(), "later", None),
    ]
    requests = table(
        "series_requests",
        make_request_rows((37.0, -123.0, *time_range) for time_range in ranges),
    )

    result_df = jobs.run_series_lookup(requests, observations, CATALOG, output)

    assert collect_sorted_rows(
        result_df, "request_id", "seq", "obs_time", "resolution"
    ) == [
        (1, 1, at(5), "500m"),
        (2, 1, at(6), "2km"),
        (2, 2, at(7), "2km"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(output.path("rejected")), "request_id", "reason"
    ) == [
        (3, "no_data"),
        (4, "bad_time"),
    ]


def test_interpolates_gaps_of_at_most_six_hours(spark):
    observed = [
        (1, at(hour), value, 0.0) for hour, value in ((0, 0.0), (7, 0.7), (15, 0.1))
    ]
    schema = "request_id int, hour_start timestamp, u_ms double, v_ms double"
    filled_df = series.fill_series_gaps(spark.createDataFrame(observed, schema))
    assert [
        row[1:]
        for row in collect_sorted_rows(filled_df, "hour_start", "u_ms", "origin")
    ] == [
        (0.0, "observed"),
        *[(hour / 10, "interpolated") for hour in range(1, 7)],
        (0.7, "observed"),
        *[(None, "missing")] * 7,
        (0.1, "observed"),
    ]


def test_bbox_edges_use_exact_floats_and_half_hour_request_matches_both_hours():
    observations = table(
        "observations", [("2km", at(hour), 37.6, -123.0, 0.1, 0.2) for hour in (0, 1)]
    )
    validated_df = validate_areas(
        (37.6, 38.0, -123.0, -123.0, iso_timestamp(0.5), None),
        (37.0, 37.6, -123.0, -123.0, iso_timestamp(0.5), None),
    )
    assert collect_sorted_rows(
        areas.answer_areas(validated_df, observations, CATALOG),
        "request_id",
        "obs_time",
    ) == [
        (2, at(0)),
        (2, at(1)),
    ]


@pytest.mark.parametrize(
    "tiling",
    [boxes.TILING, TilingConfig(cells=2, fan_out=2)],
    ids=["one level", "three levels"],
)
def test_row_limit_truncates_in_sort_order_even_within_duplicates(monkeypatch, tiling):
    monkeypatch.setattr(boxes, "TILING", tiling)
    readings = [
        make_reading("2km", hour, row, col)
        for hour, row, col in product((0, 1), range(30), range(20))
    ]
    stored_rows = sorted(readings + [make_reading("2km", 0, 12, 3)] * 40)
    validated_df = validate_areas((*FULL_EXTENT_BBOX, iso_timestamp(0.5), None))

    results = collect_sorted_rows(
        areas.answer_areas(
            validated_df, table("observations", stored_rows), CATALOG, max_rows=260
        )
    )

    assert [row[1:3] for row in results] == [(seq, at()) for seq in range(1, 261)]
    assert [row[3:5] for row in results] == [
        pytest.approx(row[2:4], abs=1e-5) for row in stored_rows[:260]
    ]


def test_revisions_exceeding_row_limit_only_affect_boxes_containing_them():
    revisions = [
        make_reading("2km", 0, 0, 0, revision / 1000, 0) for revision in range(2000)
    ]
    observations = make_observations_df(*revisions, make_reading("2km", 0, 0, 1, 5, 0))
    validated_df = validate_areas(
        (*FULL_EXTENT_BBOX, iso_timestamp(), None),
        (30.0, 50.0, cell("2km", 0, 1)[1], -115.0, iso_timestamp(), None),
    )

    result_df = areas.answer_areas(validated_df, observations, CATALOG, max_rows=3)

    assert collect_sorted_rows(result_df, "request_id", "seq", "u_ms") == [
        (1, 1, 0.0),
        (1, 2, 0.001),
        (1, 3, 0.002),
        (2, 1, 5.0),
    ]


def test_map_tap_ignores_readings_beyond_row_limit(monkeypatch):
    monkeypatch.setattr(areas, "MAX_ROWS", 25)
    observations = table(
        "observations",
        [make_reading("2km", 0, row, col) for row, col in product(range(10), repeat=2)],
    )
    taps = [cell("2km", 1, 1), cell("2km", 2, 5), cell("2km", 8, 8), (None, 1.0)]
    result_df = maps.get_tap_readings(
        table("map_views", [(1, *FULL_EXTENT_BBOX, None, None, taps)]),
        observations,
        CATALOG,
    )
    assert collect_sorted_rows(result_df, "tap_no", "lat", "lon") == [
        (1, *cell("2km", 1, 1)),
        (2, *cell("2km", 1, 5)),
    ]


def test_area_samples_are_deterministic_subsets_of_matches(spark, awkward_dir):
    matches = defaultdict(dict)
    for row in run_sql(
        f"FROM ({sql.load_sql('area_matches')}) ORDER BY u DESC, v DESC", awkward_dir
    ).to_pylist():
        matches[row["request_id"]][row["obs_time"], row["lat"], row["lon"]] = (
            row["u"],
            row["v"],
        )

    sample = collect_sorted_rows(lookups.area_sample(spark, awkward_dir, size=20))

    assert sample == collect_sorted_rows(
        lookups.area_sample(spark, awkward_dir, size=20)
    )
    assert Counter(row[0] for row in sample) == {
        request: min(len(readings), 20) for request, readings in matches.items()
    }
    for request_id, readings in matches.items():
        sampled_keys = sorted({row[2:5] for row in sample if row[0] == request_id})
        expected = [
            (request_id, seq, *key, *readings[key], len(readings))
            for seq, key in enumerate(sampled_keys, 1)
        ]
        assert [row for row in sample if row[0] == request_id] == expected


def test_area_samples_are_spatially_balanced_and_uniform():
    observations = table(
        "observations",
        [
            make_reading("2km", 0, row, col)
            for row, col in product(range(30), range(20))
        ],
    )
    sample = collect_sorted_rows(
        areas.sample_areas(
            validate_areas(*[(*FULL_EXTENT_BBOX, iso_timestamp(), None)] * 300),
            observations,
            CATALOG,
        )
    )

    midpoint = cell("2km", 14.5, 9.5)
    for axis, boundary in zip((3, 4), midpoint):
        first_half_counts = Counter(row[0] for row in sample if row[axis] < boundary)
        assert all(60 <= first_half_counts[request] <= 140 for request in range(1, 301))

    # Each reading is expected in 100 of the 300 samples, with a standard deviation of 8.
    selection_counts = Counter(row[3:5] for row in sample)
    assert len(selection_counts) == 600
    assert 65 <= min(selection_counts.values()) <= max(selection_counts.values()) <= 135


def test_json_documents_match_lookup_results(spark, awkward_dir, output):
    fields = ["lat", "lon", "u_ms", "v_ms", "speed_ms", "direction_deg", "resolution"]
    expected = defaultdict(list)
    for kind, sort_column in (
        ("point", "request_id"),
        ("series", "seq"),
        ("area", "seq"),
    ):
        query = f"FROM ({sql.load_sql(f'{kind}_lookup')}) WHERE obs_time IS NOT NULL ORDER BY {sort_column}"
        for row in run_sql(query, awkward_dir).to_pylist():
            record = {"time": row["obs_time"].isoformat()} | {
                name: row[name] for name in fields
            }
            expected[kind, row["request_id"]].append(record)

    documents = collect_sorted_rows(
        lookups.reading_documents(spark, awkward_dir, output.folder)
    )

    assert [row[:2] for row in documents] == sorted(expected)
    for (
        kind,
        request_id,
        count,
        first_time,
        last_time,
        max_speed,
        document,
    ) in documents:
        readings = expected[kind, request_id]
        assert json.loads(document) == (readings[0] if kind == "point" else readings)
        assert (count, first_time, last_time) == (
            len(readings),
            readings[0]["time"],
            readings[-1]["time"],
        )
        assert max_speed == max(entry["speed_ms"] for entry in readings)
    assert spark.read.text(output.path("series")).count() == sum(
        kind == "series" for kind, _ in expected
    )
