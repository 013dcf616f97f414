"""Tests for the archive and its versioned tables: writes, partition pruning, concurrency and failure recovery."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    CATALOG,
    at,
    iso_timestamp,
    make_request_rows,
    make_observations_df,
    make_reading,
    collect_sorted_rows,
    table,
    write_data_dir,
)
from tidewright.lookups import areas, validation
from tidewright.operators.filters import filter_to_snapshots
from tidewright.plans.lookups import recent_hours
from tidewright.schemas import OBSERVATION, OBSERVATIONS
from tidewright.sources import folders, stored
from tidewright.sources.archive import Archive
from tidewright.sources.staging import stage, staging_scope
from tidewright.sources.stored import MicroBatchId, ConcurrentWriteError, VersionedTable


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def stored_rows(archive: Archive) -> list[tuple]:
    """Reopen the archive and return its committed rows, sorted."""
    return collect_sorted_rows(
        Archive(archive.table.spark, archive.table.path).scan(), *OBSERVATION
    )


def get_input_files(df) -> set[Path]:
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def corrupt_files(files: set[Path]) -> None:
    """Overwrite files with zeros, so that any job that opens one of them fails."""
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


def test_append_missing_prefers_existing_row_then_lowest_incoming(archive):
    existing = make_reading("2km", 0, 0, 0, 0.75, 0.5)
    lowest = make_reading("2km", 0, 0, 1, 0.25, 0.5)
    incoming = [
        make_reading("2km", 0, 0, 0, 0, 0),
        make_reading("2km", 0, 0, 1, 0.5, 0),
        make_reading("2km", 0, 0, 1, 0.25, 1),
        lowest,
    ]
    archive.append(table("observations", [existing]))

    assert collect_sorted_rows(
        archive.append_missing(table("observations", incoming))
    ) == [lowest]
    assert archive.append_missing(table("observations", incoming)).isEmpty()
    assert stored_rows(archive) == [existing, lowest]


def test_empty_append_writes_nothing(archive):
    assert archive.append_missing(table("observations", [])).isEmpty()
    assert not archive.table.exists()
    assert not list(Path(archive.table.path).rglob("*"))


def test_scans_and_lookups_prune_day_partitions(archive, capsys):
    archive.append(
        make_observations_df(
            *[
                make_reading(tier, 24 * day, 0, 0)
                for tier in ("2km", "6km")
                for day in range(4)
            ]
        )
    )

    scanned_df = archive.scan("2km", at(24), at(47))
    assert collect_sorted_rows(scanned_df, "resolution", "obs_time") == [
        ("2km", at(24))
    ]
    scanned_partitions = {file.parts[-3:-1] for file in get_input_files(scanned_df)}
    assert scanned_partitions == {
        ("resolution=2km", f"obs_day=2025-03-{day}") for day in (11, 12)
    }

    filter_to_snapshots(archive.scan(), scanned_df).explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    (partition_filters,) = [
        line for line in plan if line.startswith("PartitionFilters")
    ]
    assert "obs_day" in partition_filters


def test_snapshots_of_reads_only_matching_snapshots(archive):
    archive.append(
        make_observations_df(
            *[
                make_reading(tier, hour, 0, 0)
                for tier in ("2km", "6km")
                for hour in (0, 1, 2, 24)
            ]
        )
    )
    matched_df = archive.snapshots_of(
        make_observations_df(make_reading("2km", 0, 5, 5), make_reading("2km", 2, 5, 5))
    )
    assert collect_sorted_rows(matched_df, "resolution", "obs_time") == [
        ("2km", at(0)),
        ("2km", at(2)),
    ]
    assert len(get_input_files(matched_df)) == 1


def test_compaction_rewrites_only_fully_cold_partitions_once(archive):
    rows = [
        make_reading(tier, hour, 0, 0, 0.5, 0.25)
        for tier in ("2km", "500m")
        for hour in (-12, 0, 0, 11, 12)
    ]
    archive.append(table("observations", rows[::2]))
    archive.append(table("observations", rows[1::2]))
    files_before = get_input_files(archive.scan())
    now = at(12 + 30 * 24)

    assert (archive.compact(CATALOG, now), archive.compact(CATALOG, now)) == (1, 0)

    assert stored_rows(archive) == rows
    (compacted_file,) = get_input_files(archive.scan()) - files_before
    assert compacted_file.parts[-3:-1] == ("resolution=500m", "obs_day=2025-03-10")
    assert pq.read_metadata(compacted_file).row_group(0).column(0).compression == "ZSTD"
    assert pq.ParquetFile(compacted_file).read()["obs_time"].to_pylist() == [
        at(11),
        at(0),
        at(0),
        at(-12),
    ]
    superseded_folders = {
        file.parent for file in files_before - get_input_files(archive.scan())
    }
    assert set(map(Path, archive.table.unreferenced_folders())) == superseded_folders


def test_merge_rewrites_only_changed_partitions(archive):
    unchanged = make_reading("2km", 24, 0, 0, 1, 1)
    revised = make_reading("2km", 0, 0, 0, 2, 2)
    archive.append(
        table(
            "observations",
            [
                make_reading("2km", 0, 0, 0, 1, 1),
                make_reading("2km", 0, 0, 0, 3, 3),
                unchanged,
            ],
        )
    )
    unchanged_files = get_input_files(archive.scan(start=at(24)))

    changes_df = archive.merge(table("observations", [revised, unchanged]))

    assert collect_sorted_rows(changes_df, "outcome", "old_u", "u") == [
        ("updated", 1, 2)
    ]
    assert stored_rows(archive) == [revised, unchanged]
    assert get_input_files(archive.scan(start=at(24))) == unchanged_files
    assert archive.merge(table("observations", [revised, unchanged])).isEmpty()


def test_failure_before_commit_does_not_lose_or_duplicate_rows(archive, monkeypatch):
    rows = [make_reading("500m", 0, 0, col, 1, 1) for col in range(3)]
    archive.append(table("observations", rows))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders.HadoopFolder, "publish_text", raise_interrupted)
        archive.compact(CATALOG, at(9999))
    assert stored_rows(archive) == rows

    assert archive.compact(CATALOG, at(9999)) == 1
    assert stored_rows(archive) == rows


def test_concurrent_write_to_same_tier_is_rejected_and_can_be_retried(spark, archive):
    rows = [make_reading("2km", 0, 0, col, 1, 1) for col in range(3)]
    archive.append(table("observations", rows[:1]))
    second_writer = Archive(spark, archive.table.path)
    archive.append_missing(table("observations", rows[:2]))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append_missing(table("observations", rows))
    assert stored_rows(archive) == rows[:2]

    Archive(spark, archive.table.path).append_missing(table("observations", rows))
    assert stored_rows(archive) == rows


def test_writer_opened_on_empty_archive_does_not_duplicate_rows(spark, archive):
    second_writer = Archive(spark, archive.table.path)
    rows = [make_reading("2km", 0, 0, 0, 1, 1), make_reading("6km", 0, 0, 0, 1, 1)]
    archive.append_missing(table("observations", rows[:1]))
    assert (
        collect_sorted_rows(second_writer.append_missing(table("observations", rows)))
        == rows[1:]
    )
    assert stored_rows(archive) == rows


def test_writers_of_different_tiers_do_not_conflict(spark, archive):
    rows = [
        make_reading(tier, hour, 0, 0, 1, 1)
        for tier in ("2km", "6km")
        for hour in range(2)
    ]
    archive.append(table("observations", rows[::2]))
    second_writer = Archive(spark, archive.table.path)
    archive.append_missing(table("observations", rows[:2]))
    second_writer.append_missing(table("observations", rows[2:]))
    assert stored_rows(archive) == rows


def test_arbitrary_tier_names_round_trip(archive):
    rows = [(tier, at(0), 1, 1, 1, 1) for tier in ("", "007", "a b/c=%20*", "ä")]
    archive.append(table("observations", rows))
    assert stored_rows(archive) == rows
    assert collect_sorted_rows(archive.spans(), "resolution") == [
        row[:1] for row in rows
    ]


def test_unpartitioned_table_is_not_treated_as_empty_archive(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").append(spark.range(1))
    with pytest.raises(ValueError, match="undivided"):
        Archive(spark, str(tmp_path))


def test_direct_parquet_read_fails_instead_of_returning_superseded_rows(spark, archive):
    archive.append(make_observations_df(make_reading("2km", 0, 0, 0)))
    for reader in (spark.read, spark.read.schema(OBSERVATIONS)):
        with pytest.raises(Exception, match="read_with"):
            reader.parquet(archive.table.path).collect()


def test_repeated_appends_bound_live_folders_without_listing_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_LIVE_WRITES", 3)
    monkeypatch.delattr(folders.HadoopFolder, "glob")
    id_table = VersionedTable(spark, str(tmp_path), "id bigint")
    id_table.append(spark.range(-50_000, 0))
    initial_version = id_table.version
    large_write_files = get_input_files(id_table.read())
    for batch_id in range(9):
        id_table = VersionedTable(spark, str(tmp_path), "id bigint")
        id_table.append(
            spark.range(batch_id, batch_id + 1), batch=MicroBatchId("stream", batch_id)
        )
        assert len(id_table.version.folders()) <= 3

    added_df = id_table.scan_difference(
        id_table.version.folders(), initial_version.folders()
    )
    assert collect_sorted_rows(added_df) == [(batch_id,) for batch_id in range(9)]
    assert large_write_files < get_input_files(id_table.read())


def test_single_bbox_request_reads_and_indexes_only_matching_snapshots(archive):
    hours = (-24, -1, 0, 0.5, 1, 24)
    archive.append(
        make_observations_df(
            *[
                make_reading(tier, hour, 0, 0)
                for tier in ("500m", "2km", "6km")
                for hour in hours
            ]
        )
    )
    observations = archive.scan()
    corrupt_files(
        get_input_files(observations)
        - get_input_files(archive.scan("2km", at(0), at(0)))
    )

    requests = validation.check_areas(
        table(
            "area_requests",
            make_request_rows([(36.0, 38.0, -124.0, -122.0, iso_timestamp(), "2km")]),
        )
    )
    index, _ = areas.match_boxes(
        areas.get_requested_boxes(requests), "request_id", observations, CATALOG
    )

    all_snapshots = make_observations_df(
        *[make_reading("2km", hour, 0, 0) for hour in hours]
    ).select("resolution", "obs_time")
    assert collect_sorted_rows(
        index.search(all_snapshots, lambda tiles: tiles), "obs_time"
    ) == [(at(0),), (at(0.5),)]
    assert areas.answer_areas(requests, observations, CATALOG).count() == 2


def test_recent_hours_reads_only_recent_partitions(spark, archive, tmp_path):
    archive.append(
        make_observations_df(
            *[make_reading("2km", hour, 0, 0) for hour in (-240, -48, -20, 0)]
        )
    )
    corrupt_files(get_input_files(archive.scan(end=at(-48))))
    hours_df = recent_hours(spark, write_data_dir(tmp_path)).filter("total_rows > 0")
    assert collect_sorted_rows(hours_df, "slider", "hour_start") == [
        (3, at(-20)),
        (23, at(0)),
    ]


def test_micro_batch_append_is_idempotent(spark, tmp_path):
    for batch in (
        MicroBatchId("one", 0),
        MicroBatchId("one", 0),
        MicroBatchId("other", 0),
        MicroBatchId("one", 1),
    ):
        VersionedTable(spark, str(tmp_path), "id bigint").append(
            spark.range(1), batch=batch
        )
    assert VersionedTable(spark, str(tmp_path), "id bigint").read().count() == 3


def test_staged_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with staging_scope(spark):
        files = get_input_files(stage(spark.range(1)))
        assert all(
            file.exists()
            and file.is_relative_to(urlparse(folders.get_shared_root(spark)).path)
            for file in files
        )
    assert not any(file.exists() for file in files)


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(folders, "is_single_machine", lambda _: False)
    monkeypatch.setattr(folders, "SHARED_FOLDER_SETTING", "spark.tidewright.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="every executor can reach"):
        folders.get_shared_root(spark)
