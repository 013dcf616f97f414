"""Tests for the storage, shuffle and memory footprint of jobs. All readings are synthetic."""

from __future__ import annotations

import gzip
import json
import math
import tracemalloc
from collections.abc import Callable
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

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
    write_data_dir,
)
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tidewright.analytics import tiers
from tidewright.drift import reports, tracks
from tidewright.kernels import projection, search
from tidewright.lookups import areas, documents, jobs, points, validation
from tidewright.operators import advection, boxes, nearest, zoning
from tidewright.operators.salting import SaltedJoinSide
from tidewright.operators.tile_index import (
    TILE_KEY,
    TileIndex,
    TilingConfig,
    count_tiles,
)
from tidewright.plans import drift, sql
from tidewright.session import ARROW_BATCH_SETTING
from tidewright.sources import staging
from tidewright.streaming.live_tables import CoverageStats


@pytest.fixture
def staged(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to staging during the test."""
    staged_dfs, original_write = [], staging._write

    def write_spy(*args) -> DataFrame:
        staged_dfs.append(original_write(*args))
        return staged_dfs[-1]

    monkeypatch.setattr(staging, "_write", write_spy)
    return staged_dfs


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def measure_peak_memory_mb(func: Callable[[], object]) -> float:
    """Return the peak memory in MB allocated by NumPy and Python while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def make_square_grid(tier: str, grid_size: int, hour: float = 0) -> list[tuple]:
    return [
        make_reading(tier, hour, row, col, row / 64, col / 64)
        for row, col in product(range(grid_size), repeat=2)
    ]


def test_high_volume_point_lookup_shuffles_packed_readings(monkeypatch):
    monkeypatch.setattr(nearest, "MAX_SCAN_SEARCHES", 0)
    validated_df = validation.check_points(
        table(
            "point_requests",
            make_request_rows([(*cell("2km", 8.2, 15.9), iso_timestamp(), None)]),
        )
    )

    result_df = points.find_best_readings(
        validated_df, make_observations_df(*make_square_grid("2km", 60)), CATALOG
    )

    assert 0 < count_shuffled_rows(result_df) < 360
    assert collect_sorted_rows(result_df, "u", "v") == [(0.125, 0.25)]


def test_tile_index_deduplicates_repeatedly_loaded_snapshot():
    unique_rows = make_square_grid("2km", 8) + make_square_grid("2km", 8, hour=1)
    tiling = TilingConfig(cells=4, fan_out=2)
    revisions = [
        (*row[:4], row[4] + revision, row[5])
        for row in make_square_grid("2km", 8)
        for revision in range(11)
    ]
    observations = make_observations_df(*revisions, *unique_rows)
    requested_tiles = SaltedJoinSide.of(
        count_tiles(observations, CATALOG, tiling), TILE_KEY
    )

    result_df = TileIndex(observations, CATALOG, tiling).bounded_rows(requested_tiles)

    assert collect_sorted_rows(result_df, *observations.columns) == sorted(unique_rows)


def test_tier_agreement_avoids_shuffling_one_row_per_cell(tmp_path):
    rows = (
        make_square_grid("500m", 40)
        + make_square_grid("2km", 70)
        + make_square_grid("6km", 10)
    )

    agreement_df = tiers.compute_tier_agreement(make_observations_df(*rows), CATALOG)

    assert 0 < count_shuffled_rows(agreement_df) < len(rows) / 10
    expected = run_sql(
        sql.load_sql("cross_tier_agreement"),
        write_data_dir(tmp_path, observations=rows),
    )
    assert_same_rows(agreement_df.toArrow(), expected)


def test_gram_products_use_bounded_memory_for_large_batch():
    num_cells, times = 4000, np.arange(500)
    values = (
        np.random.default_rng(0)
        .normal(size=(2, num_cells * len(times)))
        .astype(np.float32)
    )
    readings = pa.StructArray.from_arrays(
        [np.tile(times, num_cells), *values], ["time", "u", "v"]
    )
    records = pa.ListArray.from_arrays(np.arange(num_cells + 1) * len(times), readings)
    batch = pa.record_batch({"resolution": ["2km"] * num_cells, "record": records})
    bases = SimpleNamespace(value={"2km": (times, np.ones((len(times), 2)))})

    assert (
        measure_peak_memory_mb(
            lambda: list(projection.compute_gram_products([batch], bases))
        )
        < 30
    )


def test_advection_shuffles_cells_as_primitive_arrays(spark, monkeypatch):
    shuffled_dfs = []
    original_spread = advection.spread

    def spread_spy(df: DataFrame, *keys: str, **options) -> DataFrame:
        shuffled_dfs.append(df)
        return original_spread(df, *keys, **options)

    monkeypatch.setattr(advection, "spread", spread_spy)
    schema = (
        "seed int, tier string, steps int, start_time timestamp, lat double, lon double"
    )
    seeds_df = spark.createDataFrame([(1, None, 1, at(), *cell("2km", 8, 16))], schema)

    endpoints_df = advection.advect(
        seeds_df,
        make_observations_df(*make_square_grid("2km", 20)),
        CATALOG,
        ends_only=True,
    )

    assert collect_sorted_rows(endpoints_df, "u", "v") == [(0.125, 0.25)]
    (shuffled_df,) = shuffled_dfs
    assert not [
        dtype for _, dtype in shuffled_df.dtypes if dtype.startswith("array<struct")
    ]


def test_nearest_search_uses_bounded_memory_when_all_grid_lines_are_candidates():
    # Two columns of cells spanning 1,000 grid lines, with the probes between them and far from both.
    lat = np.repeat(np.arange(1000) / 1024, 2)
    lon = np.tile([-5.0, 6.0], 1000)
    cell_index = search.CellIndex(np.zeros(2000, int), lat, lon, lat, lon)
    lines = np.arange(2000) % 1000
    probes = np.zeros(2000, int), lines / 1024, np.zeros(2000)

    assert measure_peak_memory_mb(lambda: cell_index.nearest(*probes)) < 30
    assert cell_index.nearest(*probes).cell.tolist() == (2 * lines).tolist()


def area_requests(*bounding_boxes: tuple) -> DataFrame:
    return table(
        "area_requests",
        make_request_rows((*box, iso_timestamp(), "2km") for box in bounding_boxes),
    )


def test_area_lookup_joins_boxes_at_tile_granularity():
    lat, _ = cell("2km", 12, 0)
    validated_df = validation.check_areas(
        area_requests((lat - 1e-3, lat + 1e-3, -130.0, -115.0)), CATALOG
    )

    answers_df = areas.answer_areas(
        validated_df,
        staging.stage(table("observations", make_square_grid("2km", 80)).coalesce(1)),
        CATALOG,
    )

    # The box intersects at most 11 tiles, and each is aggregated, joined and numbered as a single row.
    assert count_shuffled_rows(answers_df) <= 3 * 11
    assert collect_sorted_rows(answers_df, "seq") == [(seq,) for seq in range(1, 81)]


def test_area_answers_are_sorted_within_each_file(output):
    requests = area_requests(*[(30.0, 50.0, -130.0, -115.0)] * 20)

    jobs.run_area_lookup(
        requests,
        table("observations", make_square_grid("2km", 20)[::-1] * 2),
        CATALOG,
        output,
    )

    rows_per_file = [
        pq.read_table(path).to_pylist()
        for path in Path(output.path("answers")).glob("*.parquet")
    ]
    assert sum(map(len, rows_per_file)) == 20 * 800
    for rows in rows_per_file:
        assert rows == sorted(rows, key=lambda row: (row["request_id"], row["seq"]))
        assert rows == sorted(
            rows, key=lambda row: (row["request_id"], row["lat"], row["lon"])
        )


def test_wide_boxes_reuse_aggregates_of_enclosed_tiles(staged, monkeypatch):
    monkeypatch.setattr(boxes, "TILING", TilingConfig(cells=2, fan_out=8))
    requests = area_requests(*[(30.0 - i / 8, 50.0, -130.0, -115.0) for i in range(50)])
    observations = make_observations_df(
        *make_square_grid("2km", 40), make_reading("2km", 0, 3, 3, 9, 9)
    )

    summary_df = areas.summarise_areas(
        validation.check_areas(requests, CATALOG), observations, CATALOG
    )

    assert (
        collect_sorted_rows(summary_df, "matched_rows", "readings", "mean_u")
        == [(1601, 1600, 19.5 / 64)] * 50
    )
    # Joining 50 boxes to 400 tiles each would produce 20,000 rows.
    assert max(df.count() for df in staged) < 1000


def test_area_documents_are_compressed_on_disk(output):
    validated_df = validation.check_areas(
        area_requests((30.0, 50.0, -130.0, -115.0)), CATALOG
    )
    answers_df = areas.answer_areas(
        validated_df, table("observations", make_square_grid("2km", 40)), CATALOG
    )

    ((text,),) = collect_sorted_rows(
        documents.export_lists(answers_df, output, "area"), "document"
    )

    compressed = b"".join(
        path.read_bytes() for path in Path(output.path("area")).glob("part-*")
    )
    assert len(compressed) < len(text) / 4
    assert json.loads(gzip.decompress(compressed))["document"] == json.loads(text)


def get_staged_steps(staged_dfs: list[DataFrame]) -> list[DataFrame]:
    return [
        df.filter("state IS NULL").select("point.*")
        for df in staged_dfs
        if "point" in df.columns
    ]


def test_tier_comparison_stages_only_final_track_positions(spark, awkward_dir, staged):
    comparison_count = drift.drift_forced_tier(spark, awkward_dir).count()

    assert (
        sum(
            steps.filter("lat IS NOT NULL").count()
            for steps in get_staged_steps(staged)
        )
        == 2 * comparison_count
        > 0
    )


def test_search_area_stages_only_key_and_position_columns(spark, awkward_dir, staged):
    drift.drift_search_area(spark, awkward_dir)

    assert {tuple(steps.columns) for steps in get_staged_steps(staged)} == {
        ("request_id", "step", "lat", "lon")
    }


def test_coverage_stats_stage_one_row_per_grid_line(spark, output, staged):
    coverage_stats = CoverageStats(spark, output.folder)

    coverage_stats.absorb(
        make_observations_df(
            *make_square_grid("2km", 20), ("2km", at(), 0.0, 0.0, 1.0, 1.0)
        )
    )
    coverage_stats.absorb(
        make_observations_df(
            *make_square_grid("2km", 30, 0.5) * 2, ("2km", at(), -0.0, -0.0, 1.0, 1.0)
        )
    )

    assert collect_sorted_rows(coverage_stats.read(), "total_rows", "cells") == [
        (2202, 901)
    ]
    assert max(df.count() for df in staged) == 31


def test_sampling_stages_deduplicated_readings_without_hash_column(staged):
    validated_df = validation.check_areas(
        area_requests((30.0, 50.0, -130.0, -115.0)), CATALOG
    )

    sample_df = areas.sample_areas(
        validated_df, table("observations", make_square_grid("2km", 20) * 3), CATALOG
    )

    assert collect_sorted_rows(sample_df, "matched_readings") == [(400,)] * 200
    (cells_df,) = [
        df.selectExpr("inline(cells)") for df in staged if "cells" in df.columns
    ]
    assert (cells_df.columns, cells_df.count()) == (["lat", "lon", "u", "v"], 400)


def test_drift_documents_are_compressed_on_disk(spark, awkward_dir, output):
    texts = collect_sorted_rows(
        drift.drift_documents(spark, awkward_dir, output.folder), "document"
    )

    bytes_on_disk = sum(
        path.stat().st_size for path in Path(output.folder).glob("*/part-*")
    )
    assert 0 < bytes_on_disk < sum(len(text) for (text,) in texts) / 3


def make_seed_df(spark, lat: float, lon: float, steps: int = 1) -> DataFrame:
    schema = (
        "seed int, tier string, steps int, start_time timestamp, lat double, lon double"
    )
    return spark.createDataFrame([(1, None, steps, at(), lat, lon)], schema)


def test_advection_limits_arrow_batch_size_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(zoning, "MAX_WHOLE_SNAPSHOT_CELLS", 1_000_000)
    original_step_partition = advection.step_partition
    original_batch_size = spark.conf.get(ARROW_BATCH_SETTING, None)

    def step_with_size_check(batches, rules):
        def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
            if batch.nbytes > 10e6:
                raise MemoryError(f"a batch has {batch.nbytes} bytes")
            return batch

        return original_step_partition(map(check_batch_size, batches), rules)

    monkeypatch.setattr(advection, "step_partition", step_with_size_check)
    observations = spark.range(1_000_000).selectExpr(
        "'2km' AS resolution",
        f"timestamp_seconds({int(at().timestamp())} + id DIV 10000 * 3600) AS obs_time",
        "float(37 + id DIV 100 % 100 / 64) AS lat",
        "float(-123 + id % 100 / 64) AS lon",
        "0F AS u",
        "0.125F AS v",
    )

    endpoints_df = advection.advect(
        make_seed_df(spark, 37.0, -123.0, steps=100),
        observations,
        CATALOG,
        ends_only=True,
    )

    assert collect_sorted_rows(endpoints_df, "lat") == [
        (pytest.approx(37 + 100 * 0.125 * 3600 / 111_000),)
    ]
    assert spark.conf.get(ARROW_BATCH_SETTING, None) == original_batch_size


def test_indexing_a_million_cells_has_low_memory_overhead():
    lat, lon = (
        values.astype(np.float32) / 64
        for values in np.divmod(np.arange(1_000_000)[::-1], 1000)
    )
    snapshot = np.zeros(len(lat), np.int32)
    cell_indexes = []

    assert (
        measure_peak_memory_mb(
            lambda: cell_indexes.append(search.CellIndex(snapshot, lat, lon, lat, lon))
        )
        < 36
    )
    assert cell_indexes[0].nearest(
        snapshot[:1], np.array([7.1 / 64]), np.array([2.9 / 64])
    ).cell.tolist() == [7003]


def test_seed_far_outside_coverage_is_assigned_only_nearest_edge_tiles(
    spark, staged, monkeypatch
):
    monkeypatch.setattr(zoning, "MAX_WHOLE_SNAPSHOT_CELLS", 0)
    monkeypatch.setattr(zoning.tile_search, "TILING", TilingConfig(cells=4, fan_out=16))
    seed_df = make_seed_df(spark, *cell("500m", -2000, 40))

    endpoints_df = advection.advect(
        seed_df,
        make_observations_df(*make_square_grid("500m", 100)),
        CATALOG,
        ends_only=True,
    )

    assert collect_sorted_rows(endpoints_df, "u", "v") == [(0, 40 / 64)]
    # The seed's zone is 51 cells wide, which spans 14 tiles of the nearest row.
    (assigned_tiles_df,) = [df for df in staged if df.columns == ["group", *TILE_KEY]]
    assert assigned_tiles_df.select("tile_row").distinct().count() == 1
    assert assigned_tiles_df.count() <= 16


def test_track_documents_shuffle_points_before_collect_list():
    validated_df = validation.validate_drifts(
        table(
            "drift_requests",
            make_request_rows([(37.0, -123.0, iso_timestamp(), 3, None)]),
        )
    )
    tracks_df = tracks.trace_requests(
        validated_df, make_observations_df(make_reading("2km", 0, 0, 0)), CATALOG
    )

    documents_df = reports.build_track_documents(validated_df, tracks_df)

    plan = get_physical_plan(documents_df)
    assert (
        "Exchange"
        not in plan[plan.index("collect_list") : plan.index("partial_collect_list")]
    )
    assert documents_df.select("document.trajectory.hour").first()[0] == [0, 1, 2, 3]
