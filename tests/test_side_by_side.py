"""Tests for concurrent runs on a shared archive and log, their leases, and the index that selects their input files."""

from __future__ import annotations

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.builders import (
    CATALOG,
    HEADER,
    at,
    to_csv_line,
    iso_timestamp,
    make_grid_lines,
    make_reading,
    collect_sorted_rows,
    table,
)
from tidewright.ingest.backlog import Backlog
from tidewright.ingest.bulk import import_observations
from tidewright.ingest.collector import Collector
from tidewright.ingest.ledger import TimeRangeIndex
from tidewright.sources import claims, grid_csv, split_table
from tidewright.sources.archive import Archive
from tidewright.sources.claims import acquire_leases
from tidewright.sources.ingest_log import IngestLog
from tidewright.sources.outputs import OutputStore
from tidewright.streaming import ingest
from tidewright.streaming.running import StreamConfig

BACKFILLED = make_reading("12km", -50, 0, 0, 1, 1)
HOURLY = make_reading("2km", 0, 0, 0, 2, 2)


@pytest.fixture
def collector(spark, tmp_path):
    """Return a factory for collectors whose only shared state is the stored archive and log."""
    lines = table(
        "grid_lines",
        make_grid_lines(1, "basin", 0, [BACKFILLED])
        + make_grid_lines(2, "inshore", 1, [HOURLY]),
    )

    def make_collector(dataset: str | None = None) -> Collector:
        stores = Archive(spark, f"{tmp_path}/archive"), IngestLog(
            spark, f"{tmp_path}/log"
        )
        return Collector(lines, *stores, CATALOG, at(2), dataset=dataset)

    return make_collector


def test_concurrent_backfill_and_hourly_run_load_disjoint_datasets(spark, collector):
    backfill = collector("basin")
    hourly = collector()
    stale_collector = collector("basin")
    with backfill.claim():
        backfill.store()
        report, appended = hourly.run(OutputStore(spark))
        assert collect_sorted_rows(
            collector("basin").run(OutputStore(spark)).report,
            "run_mode",
            "rows_offered",
        ) == [("skipped", 0)]
        backfill.record()

    assert collect_sorted_rows(appended) == [HOURLY]
    assert collect_sorted_rows(
        report.filter("run_mode = 'skipped'"), "dataset", "chunks"
    ) == [("basin", 0)]
    assert collect_sorted_rows(
        stale_collector.run(OutputStore(spark)).report, "run_mode", "rows_offered"
    ) == [("resume", 0)]
    assert collect_sorted_rows(stale_collector.archive.scan().drop("obs_day")) == [
        BACKFILLED,
        HOURLY,
    ]
    assert collect_sorted_rows(stale_collector.log.read(), "dataset", "last_time") == [
        ("basin", at(-50)),
        ("inshore", at(0)),
    ]


def test_lease_is_released_when_run_fails(spark, collector, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Collector, "store", raise_interrupted)
        collector("basin").run(OutputStore(spark))
    assert collect_sorted_rows(collector("basin").run(OutputStore(spark)).appended) == [
        BACKFILLED
    ]


def test_compaction_defers_locked_tier_to_next_run(collector):
    backfill = collector("basin")
    archive = collector().archive
    archive.append(table("observations", [BACKFILLED, HOURLY]))
    with backfill.claim():
        assert archive.compact(CATALOG, at(9999)) == 1
    assert archive.compact(CATALOG, at(9999)) == 1


@pytest.fixture
def is_waiting(monkeypatch) -> threading.Event:
    """Return an event that is set when a writer has to wait for a lease."""
    event = threading.Event()
    monkeypatch.setattr(split_table, "BUSY_PAUSE_SECONDS", 0.2)
    monkeypatch.setattr(split_table.logger, "info", lambda *_: event.set())
    return event


def test_import_loads_unlocked_tiers_without_failing_concurrent_backfill(
    collector, is_waiting
):
    later = make_reading("12km", 0, 0, 0, 3, 3)
    uncatalogued = ("3km", at(0), 37.0, -123.0, 1, 1)
    observations = table(
        "observations",
        [make_reading("12km", -50, 0, 0, 0, 0), later, later, HOURLY, uncatalogued],
    )
    backfill = collector("basin")

    with ThreadPoolExecutor(1) as pool, backfill.claim():
        import_future = pool.submit(
            import_observations, observations, collector().archive, CATALOG
        )
        assert is_waiting.wait(120)
        assert collect_sorted_rows(collector().archive.scan().drop("obs_day")) == [
            HOURLY,
            uncatalogued,
        ]
        backfill.store()
        backfill.record()

    assert import_future.result() == 3
    assert collect_sorted_rows(collector().archive.scan().drop("obs_day")) == [
        BACKFILLED,
        later,
        HOURLY,
        uncatalogued,
    ]


def test_stream_loads_unlocked_datasets_and_waits_for_locked_dataset(
    spark, collector, tmp_path, is_waiting
):
    revised = make_reading("12km", -50, 0, 0, 0, 0)
    later = make_reading("12km", 0, 0, 0, 3, 3)
    write_landing_file(
        tmp_path / "landing/basin/one.csv", to_csv_line(revised), to_csv_line(later)
    )
    write_landing_file(tmp_path / "landing/inshore/one.csv", to_csv_line(HOURLY))
    backfill = collector("basin")
    ingestor_args = (
        f"{tmp_path}/archive",
        f"{tmp_path}/log",
        StreamConfig(f"{tmp_path}/progress"),
    )

    with backfill.claim():
        query = ingest.LandingFileIngestor(
            spark, f"{tmp_path}/landing", CATALOG, *ingestor_args
        ).start()
        assert is_waiting.wait(300)
        assert collect_sorted_rows(collector().archive.scan().drop("obs_day")) == [
            HOURLY
        ]
        backfill.store()
        backfill.record()
    assert query.awaitTermination(300)

    assert collect_sorted_rows(collector().archive.scan().drop("obs_day")) == [
        BACKFILLED,
        later,
        HOURLY,
    ]
    assert collector().log.read().count() == 3


def test_exactly_one_concurrent_run_acquires_lease(spark, tmp_path):
    barrier = threading.Barrier(4, timeout=60)

    def try_acquire(_) -> int:
        barrier.wait()
        with acquire_leases(spark, [str(tmp_path)]) as acquired:
            barrier.wait()
            return len(acquired)

    with ThreadPoolExecutor(4) as pool:
        assert sum(pool.map(try_acquire, range(4))) == 1
    assert not list(tmp_path.iterdir())


def test_lease_of_killed_run_expires_without_being_deleted(spark, tmp_path):
    orphaned_lease = tmp_path / "run-killed/holding"
    orphaned_lease.parent.mkdir()
    orphaned_lease.touch()
    with acquire_leases(spark, [str(tmp_path)]) as acquired:
        assert not acquired

    os.utime(orphaned_lease, (time.time() - claims.LEASE_SECONDS - 5,) * 2)
    with acquire_leases(spark, [str(tmp_path)]) as acquired:
        assert acquired
    assert orphaned_lease.exists()


def test_active_run_renews_its_lease(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(claims, "LEASE_SECONDS", 2)
    with acquire_leases(spark, [str(tmp_path)]):
        time.sleep(3)
        with acquire_leases(spark, [str(tmp_path)]) as acquired:
            assert not acquired


def write_landing_file(file: Path, *lines: str) -> None:
    """Write a landing CSV file with a fixed modification time, long before the timestamps it contains."""
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("\n".join([*HEADER, *lines]))
    os.utime(file, (at(-9000).timestamp(),) * 2)


def make_csv_line(hour: int) -> str:
    return to_csv_line(make_reading("2km", hour, 0, 0))


def backlog(watermark_hour: int, current_hour: int) -> Backlog:
    return Backlog(
        CATALOG.only("inshore"),
        table("ingest_log", [("inshore", at(watermark_hour), 1, at(watermark_hour))]),
        at(current_hour),
    )


@pytest.fixture
def ledger(spark, tmp_path) -> TimeRangeIndex:
    return TimeRangeIndex(IngestLog(spark, f"{tmp_path}/log"), f"{tmp_path}/landing")


@pytest.mark.parametrize("named_files", [100, 0], ids=["by name", "by a join"])
def test_files_are_selected_by_event_time_range(
    ledger, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr(grid_csv, "MAX_NAMED_FILES", named_files)
    contents = {
        "finished": [make_csv_line(-3), make_csv_line(0)],
        "straddling": [make_csv_line(1), make_csv_line(-1)],
        "ahead": [make_csv_line(9)],
        "without values": [f"{iso_timestamp(2)},37,-123,NaN,NaN", "<html>"],
    }
    for name, lines in contents.items():
        write_landing_file(tmp_path / f"landing/inshore/{name}.csv", *lines)
    write_landing_file(tmp_path / "landing/bay/other.csv", make_csv_line(1))

    assert collect_sorted_rows(
        ledger.due_lines(backlog(0, 5)), "line_no", "line_text"
    ) == [(3, make_csv_line(1))]
    expected_ranges = [(None, None), (at(-3), at(0)), (at(-1), at(1)), (at(9), at(9))]
    assert (
        collect_sorted_rows(ledger.table.read(), "first_time", "last_time")
        == expected_ranges
    )
    assert collect_sorted_rows(ledger.due_lines(backlog(1, 12)), "line_text") == [
        (make_csv_line(9),)
    ]
    assert ledger.table.read().count() == 4


def test_ingested_file_is_not_reread_until_it_changes(ledger, tmp_path):
    file = tmp_path / "landing/inshore/one.csv"
    write_landing_file(file, make_csv_line(0))
    assert ledger.due_files(backlog(-1, 5)).count() == 1

    # The size and modification time are unchanged, so the pending line could only be found by rereading the file.
    write_landing_file(file, make_csv_line(3))
    assert ledger.due_lines(backlog(0, 5)).isEmpty()

    write_landing_file(file, make_csv_line(3), make_csv_line(4))
    assert ledger.due_lines(backlog(0, 5)).count() == 2
