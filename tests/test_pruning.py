"""Tests for the cost of selective queries on a stored archive: files opened, rows read and rows shuffled."""

from __future__ import annotations

from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, DataFrameWriter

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
from tests.comparison import measured, get_physical_plan
from tests.test_storage import get_input_files, corrupt_files
from tidewright.analytics import coverage
from tidewright.kernels import search
from tidewright.kernels.covering import compute_covering_boxes
from tidewright.lookups import areas, jobs, points, series, validation
from tidewright.operators import filters, nearest, scan_search, snapshots
from tidewright.operators.filters import Box, filter_to_request_windows
from tidewright.operators.z_order import sort_in_z_order
from tidewright.sources import stored
from tidewright.sources.archive import Archive
from tidewright.sources.footers import read_tier_stats_from_footers
from tidewright.sources.outputs import OutputStore
from tidewright.sources.tables import InputTables
from tidewright.sources.tile_counts import TileCounts, list_orphaned_count_folders


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def make_full_grid(spark, grid_size: int, hours: int = 1) -> DataFrame:
    """Return hourly snapshots of the 2km tier, each with ``grid_size`` by ``grid_size`` cells."""
    return spark.range(grid_size * grid_size * hours, numPartitions=1).selectExpr(
        "'2km' AS resolution",
        f"timestamp_seconds({int(at().timestamp())} + 3600 * (id DIV {grid_size * grid_size})) AS obs_time",
        f"float(37 + id DIV {grid_size} % {grid_size} / 64) AS lat",
        f"float(-123 + id % {grid_size} / 64) AS lon",
        "float(sin(id)) AS u",
        "float(cos(id)) AS v",
    )


def test_z_order_sorts_quadrant_by_quadrant(spark):
    sorted_rows = sort_in_z_order(
        make_full_grid(spark, 4).orderBy("u").coalesce(1)
    ).collect()
    quadrants = list(product(range(2), repeat=2))
    expected = [
        cell("2km", 2 * row + row_offset, 2 * col + col_offset)
        for (row, col), (row_offset, col_offset) in product(quadrants, repeat=2)
    ]
    assert [(row.lat, row.lon) for row in sorted_rows] == expected


def test_bbox_narrow_on_either_axis_skips_most_row_groups(spark, archive, monkeypatch):
    monkeypatch.setattr(stored, "ROW_GROUP_BYTES", 8_000)
    archive.append(make_full_grid(spark, 256))
    (file,) = get_input_files(archive.scan())
    assert pq.read_metadata(file).num_row_groups > 50

    for box in (Box(30, 50, -121.4, -121.35), Box(38.6, 38.65, -130, -110)):
        df = archive.scan(box=box)
        assert measured(df, "Scan", "numOutputRows") < 256 * 256 / 3
        assert df.count() == 3 * 256


@given(
    st.lists(
        st.tuples(*[st.floats(allow_nan=False) | st.integers(-9, 9)] * 4), max_size=30
    ),
    st.integers(1, 6),
)
@settings(deadline=None)
def test_covering_encloses_arbitrary_boxes(boxes, max_boxes):
    covering = compute_covering_boxes(np.array(boxes, float).reshape(-1, 4), max_boxes)
    assert len(covering) <= max_boxes
    for south, north, west, east in boxes:
        assert any(
            s <= south and north <= n and w <= west and east <= e
            for s, n, w, e in covering
        )


def test_covering_has_one_box_per_cluster_and_does_not_split_uniform_input():
    clustered_boxes = [
        (lat + offset, lat + offset + 9, lon, lon + 9)
        for lat, lon in product((0, 50), repeat=2)
        for offset in (0, 1)
    ]
    expected = [
        [lat, lat + 10, lon, lon + 9] for lat, lon in product((0, 50), repeat=2)
    ]
    assert (
        sorted(compute_covering_boxes(np.array(clustered_boxes), 16).tolist())
        == expected
    )
    uniform_boxes = [
        (lat, lat + 1, lon, lon + 1) for lat, lon in product(range(20), repeat=2)
    ]
    assert compute_covering_boxes(np.array(uniform_boxes), 16).tolist() == [
        [0, 20, 0, 20]
    ]


def test_requests_in_opposite_corners_skip_row_groups_between_them(
    spark, archive, monkeypatch
):
    monkeypatch.setattr(stored, "ROW_GROUP_BYTES", 8_000)
    monkeypatch.setattr(snapshots, "WHOLE_SNAPSHOT_ROWS", 100)
    archive.append(make_full_grid(spark, 256))
    corners = [cell("2km", *position) for position in product((2, 253), repeat=2)]

    request_rows = make_request_rows(
        (lat - 0.02, lat + 0.02, lon - 0.02, lon + 0.02, iso_timestamp(), None)
        for lat, lon in corners
    )
    validated_df = validation.check_areas(table("area_requests", request_rows), CATALOG)
    filtered_df = snapshots.RequestedBoxFilter(
        areas.get_requested_boxes(validated_df)
    ).rows(archive.scan())
    assert measured(filtered_df, "Scan", "numOutputRows") < 256 * 256 / 8
    assert (
        areas.answer_areas(validated_df, archive.scan(), CATALOG).count() == 4 * 3 * 3
    )

    scans = []
    original_rows_in_boxes = scan_search._rows_in_boxes
    monkeypatch.setattr(
        scan_search,
        "_rows_in_boxes",
        lambda *args: scans.append(original_rows_in_boxes(*args)) or scans[-1],
    )
    validated_df = validation.check_points(
        table(
            "point_requests",
            make_request_rows((*corner, iso_timestamp(), None) for corner in corners),
        )
    )
    assert (
        collect_sorted_rows(
            points.find_best_readings(validated_df, archive.scan(), CATALOG),
            "lat",
            "lon",
        )
        == corners
    )
    assert (
        sum(measured(scan, "Scan", "numOutputRows") for scan in scans) < 256 * 256 / 3
    )


def test_tier_status_reads_only_parquet_footers_of_live_files(archive):
    rows = [
        make_reading(tier, hour, 0, 0)
        for tier in ("500m", "6km")
        for hour in (-500_000, 0, 0, 1.5, 30)
    ]
    archive.append(make_observations_df(*rows[::2]))
    archive.append(make_observations_df(*rows[1::2]))
    archive.compact(CATALOG, at(24 * 32))
    expected = collect_sorted_rows(
        coverage.compute_tier_status(
            coverage.compute_tier_spans(make_observations_df(*rows)), CATALOG
        )
    )
    for file in get_input_files(archive.scan()):
        content = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
        file.with_name(f".{file.name}.crc").write_bytes(b"")

    plan = get_physical_plan(read_tier_stats_from_footers(archive.table))
    assert "PushedAggregation: [MIN(obs_time), MAX(obs_time), COUNT(*)]" in plan
    assert (
        collect_sorted_rows(coverage.compute_tier_status(archive.spans(), CATALOG))
        == expected
    )


@pytest.mark.parametrize(
    "listed_days", [5000, 1], ids=["few days", "too many days to list"]
)
@pytest.mark.parametrize(
    ("tiers", "n_files"), [(("2km", "6km"), 2), (("2km", None), 4)]
)
def test_requested_days_trigger_dynamic_partition_pruning(
    spark, archive, monkeypatch, listed_days, tiers, n_files
):
    monkeypatch.setattr(filters, "MAX_LISTED_DAYS", listed_days)
    archive.append(
        make_observations_df(
            *[
                make_reading(tier, 24 * day, 0, 0)
                for tier in ("2km", "6km")
                for day in range(6)
            ]
        )
    )
    request_rows = [
        (tiers[0], at(0), at(1)),
        (tiers[1], at(120), at(121)),
        ("2km", at(-900_000), at(-900_000)),
    ]
    requests = spark.createDataFrame(
        request_rows, "tier string, window_start timestamp, window_end timestamp"
    )

    filtered_df = filter_to_request_windows(archive.scan(), requests)

    assert (
        measured(filtered_df, "Scan", "numFiles") == n_files + 1
    ), "the one other file lists the requested days"
    assert "dynamicpruning" in get_physical_plan(filtered_df)
    assert {("2km", at(0)), ("6km", at(120))} <= set(
        collect_sorted_rows(filtered_df, "resolution", "obs_time")
    )


def test_lookup_lists_only_requested_day_partitions(archive, output, monkeypatch):
    archive.append(
        make_observations_df(
            *[make_reading("2km", hour, 0, 0) for hour in (-48, 11.5, 12.5, 48)]
        )
    )
    scanned_folders = []
    original_scan = archive.table.scan
    monkeypatch.setattr(
        archive.table,
        "scan",
        lambda folders: scanned_folders.extend(folders) or original_scan(folders),
    )
    requests = table(
        "point_requests",
        make_request_rows(
            [(37.0, -123.0, iso_timestamp(12), None), (37.0, -123.0, "never", None)]
        ),
    )

    result_df = jobs.run_point_lookup(requests, archive, CATALOG, output)

    assert collect_sorted_rows(result_df, "request_id", "obs_time") == [
        (1, at(11.5)),
        (2, None),
    ]
    assert sorted(folder[-10:] for folder in scanned_folders) == [
        "2025-03-10",
        "2025-03-11",
    ]


def test_single_series_lookup_shuffles_only_result_rows(spark, archive, monkeypatch):
    archive.append(make_full_grid(spark, 32, hours=60))
    validated_df = validation.validate_series(
        table(
            "series_requests",
            make_request_rows(
                [(37.2, -122.8, iso_timestamp(), iso_timestamp(99), None)]
            ),
        )
    )

    map_side_df = series.answer_series(validated_df, archive.scan(), CATALOG)
    monkeypatch.setattr(nearest, "MAX_SCAN_SEARCHES", 0)
    shuffled_df = series.answer_series(validated_df, archive.scan(), CATALOG)

    assert measured(map_side_df, "Exchange", "shuffleRecordsWritten") <= 2 * 60
    assert measured(shuffled_df, "Exchange", "shuffleRecordsWritten") == 5 * 60
    assert sorted(map_side_df.collect()) == sorted(shuffled_df.collect())


def test_large_snapshot_is_fully_scanned_only_when_probe_has_no_nearby_readings(
    spark, archive, monkeypatch
):
    monkeypatch.setattr(stored, "ROW_GROUP_BYTES", 8_000)
    monkeypatch.setattr(snapshots, "WHOLE_SNAPSHOT_ROWS", 100)
    archive.append(make_full_grid(spark, 256))
    scanned_row_counts = []
    original_rows_in_boxes = scan_search._rows_in_boxes

    def rows_in_boxes_spy(*args) -> DataFrame:
        scanned_row_counts.append(
            measured(original_rows_in_boxes(*args), "Scan", "numOutputRows")
        )
        return original_rows_in_boxes(*args)

    monkeypatch.setattr(scan_search, "_rows_in_boxes", rows_in_boxes_spy)
    for position, nearest_cell in (
        ((100.2, 90.7), (100, 91)),
        ((100.2, 300), (100, 255)),
    ):
        validated_df = validation.check_points(
            table(
                "point_requests",
                make_request_rows([(*cell("2km", *position), iso_timestamp(), None)]),
            )
        )
        result_df = points.find_best_readings(validated_df, archive.scan(), CATALOG)
        assert collect_sorted_rows(result_df, "lat", "lon") == [
            cell("2km", *nearest_cell)
        ]

    assert [n_rows > 256 * 256 / 4 for n_rows in scanned_row_counts] == [
        False,
        False,
        False,
        True,
    ]


def test_deduplicates_readings_across_scan_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "ROWS_PER_SEARCH", 1)
    for u in (3, 1, 2):
        df = make_observations_df(
            *[make_reading("2km", 0, 0, col, u, 0) for col in range(u, 8)]
        )
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/rows")
    observations = spark.read.parquet(f"{tmp_path}/rows")
    validated_df = validation.check_points(
        table(
            "point_requests",
            make_request_rows([(*cell("2km", 0, 4.25), iso_timestamp(), None)]),
        )
    )

    assert collect_sorted_rows(
        points.find_best_readings(validated_df, observations, CATALOG), "lon", "u"
    ) == [(cell("2km", 0, 4)[1], 1)]
    interpolated_df = points.interpolate_points(validated_df, observations, CATALOG)
    assert collect_sorted_rows(interpolated_df, "neighbours", "farthest_deg", "u") == [
        (4, 1.75 / 64, 1)
    ]


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[DataFrame]:
    """Record every DataFrame written during the test."""
    written_dfs, df_class = [], type(spark.range(0))
    original_write_getter = df_class.write.fget

    def write_spy(df: DataFrame) -> DataFrameWriter:
        written_dfs.append(df)
        return original_write_getter(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return written_dfs


def test_area_lookup_with_tile_counts_scans_archive_once(
    spark, awkward_dir, archive, output, written_plans
):
    tables = InputTables(spark, awkward_dir)
    for predicate in ("u < 0", "u >= 0"):
        archive.append(tables.observations.filter(predicate))
    TileCounts(archive, CATALOG).update()
    written_plans.clear()

    result_df = jobs.run_area_lookup(tables.area_requests, archive, CATALOG, output)

    assert (
        len(
            [
                df
                for df in written_plans
                if get_input_files(df) & get_input_files(archive.scan())
            ]
        )
        == 1
    )
    validated_df = validation.check_areas(tables.area_requests, CATALOG)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        areas.answer_areas(validated_df, tables.observations, CATALOG)
    )


def test_point_and_series_lookups_with_tile_counts_scan_archive_once(
    spark, awkward_dir, archive, written_plans
):
    tables = InputTables(spark, awkward_dir)
    archive.append(tables.observations)
    TileCounts(archive, CATALOG).update()
    counted_files = get_input_files(archive.scan("2km"))
    uncounted_df = make_observations_df(
        make_reading("500m", 0.25, 0, 0), ("unlisted", at(-200), 37, -123, 1, 1)
    )
    archive.append(uncounted_df)
    unlisted_tier_request = table(
        "point_requests", [(-77, 37.0, -123.0, iso_timestamp(-200), None, at())]
    )

    for job, requests in (
        (jobs.run_point_lookup, tables.point_requests.union(unlisted_tier_request)),
        (jobs.run_series_lookup, tables.series_requests),
    ):
        written_plans.clear()
        result_df = job(requests, archive, CATALOG, OutputStore(spark))
        assert (
            len([df for df in written_plans if get_input_files(df) & counted_files])
            == 1
        )
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            job(
                requests,
                tables.observations.union(uncounted_df),
                CATALOG,
                OutputStore(spark),
            )
        )


def test_tile_counts_stay_correct_after_archive_changes_with_or_without_update(archive):
    tile_counts = TileCounts(archive, CATALOG)

    def total_row_count() -> int:
        return tile_counts.read().groupBy().sum("row_count").first()[0]

    archive.append(
        make_observations_df(
            make_reading("2km", 0, 0, 0), ("2km", at(24), float("nan"), 0, 0, 0)
        )
    )
    tile_counts.update()
    archive.append(
        make_observations_df(
            make_reading("2km", 0, 0, 1), ("unlisted", at(0), 0, 0, 0, 0)
        )
    )
    assert total_row_count() == 3

    archive.compact(CATALOG, at(9999))
    assert total_row_count() == 3
    tile_counts.update()
    corrupt_files(get_input_files(archive.scan("2km")))
    tile_counts.update()
    assert total_row_count() == 3
    assert [Path(folder).suffix for folder in list_orphaned_count_folders(archive)] == [
        ".snappy"
    ]
