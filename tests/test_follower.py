"""Tests for ingesting landing files that change after they are first discovered."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    CATALOG,
    HEADER,
    at,
    to_csv_line,
    make_reading,
    collect_sorted_rows,
)
from tidewright.ingest import receipts
from tidewright.sources.archive import Archive
from tidewright.sources.grid_csv import LISTING
from tidewright.sources.ingest_log import IngestLog
from tidewright.streaming import ingest
from tidewright.streaming.ingest import LandingFileIngestor
from tidewright.streaming.running import StreamConfig

FIRST, SECOND, THIRD = (make_reading("2km", hour, 0, 0, 1, 1) for hour in range(3))
OFFSHORE_READING = make_reading("6km", 0, 0, 0, 1, 1)


@pytest.fixture
def follower(spark, tmp_path) -> LandingFileIngestor:
    storage_args = (
        f"{tmp_path}/archive",
        f"{tmp_path}/log",
        StreamConfig(f"{tmp_path}/progress"),
    )
    return LandingFileIngestor(spark, f"{tmp_path}/landing", CATALOG, *storage_args)


def write_landing_file(
    ingestor: LandingFileIngestor,
    relative_path: str,
    *rows: tuple,
    landed_hours: float = 0,
) -> None:
    file = Path(ingestor.landing, relative_path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("\n".join([*HEADER, *map(to_csv_line, rows)]) if rows else "")
    os.utime(file, (at(landed_hours).timestamp(),) * 2)


def read_archive_rows(ingestor: LandingFileIngestor) -> list[tuple]:
    return collect_sorted_rows(
        Archive(ingestor.spark, ingestor.archive_path).scan().drop("obs_day")
    )


def test_ingests_new_readings_from_populated_appended_or_replaced_files(follower):
    replacement = make_reading("6km", 5, 0, 0, 1, 1)
    write_landing_file(follower, "inshore/empty at first.csv")
    write_landing_file(follower, "inshore/growing.csv", FIRST)
    write_landing_file(follower, "offshore/latest.csv", OFFSHORE_READING)
    follower.run()

    write_landing_file(follower, "inshore/empty at first.csv", THIRD)
    write_landing_file(
        follower, "inshore/growing.csv", make_reading("2km", 0, 0, 0, 0, 0), SECOND
    )
    write_landing_file(follower, "offshore/latest.csv", replacement, landed_hours=5)
    follower.run()

    assert read_archive_rows(follower) == [
        FIRST,
        SECOND,
        THIRD,
        OFFSHORE_READING,
        replacement,
    ]
    log_df = (
        IngestLog(follower.spark, follower.log_path)
        .read()
        .filter("dataset = 'inshore'")
    )
    assert collect_sorted_rows(log_df, "last_time", "rows_added") == [
        (at(0), 1),
        (at(1), 2),
        (at(2), 1),
    ]
    assert follower.catch_up() == 0


def test_backfills_files_after_dataset_is_added_to_catalog(follower):
    write_landing_file(follower, "offshore/early.csv", OFFSHORE_READING)
    replace(follower, catalog=CATALOG.only("inshore")).run()
    assert read_archive_rows(follower) == []
    follower.run()
    assert read_archive_rows(follower) == [OFFSHORE_READING]


def test_stream_skips_files_already_loaded_by_catch_up(follower, monkeypatch):
    write_landing_file(follower, "inshore/one.csv", FIRST)
    assert follower.catch_up() == 1
    monkeypatch.delattr(ingest, "read_grid_files")
    follower.run()
    assert read_archive_rows(follower) == [FIRST]


def test_failure_before_recording_receipts_causes_no_data_loss_or_duplicates(
    follower, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    write_landing_file(follower, "inshore/one.csv", FIRST, SECOND)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(receipts.ReceiptStore, "record", raise_interrupted)
        follower.run()
    follower.start().awaitTermination()

    assert read_archive_rows(follower) == [FIRST, SECOND]
    assert collect_sorted_rows(IngestLog(follower.spark, follower.log_path).read()) == [
        ("inshore", at(1), 2, at(0))
    ]
    assert follower.catch_up() == 0


def test_running_ingestor_detects_modified_file_without_new_arrivals(spark, follower):
    def wait_for_archive_rows(expected_rows: list[tuple]) -> None:
        deadline = time.monotonic() + 120
        while read_archive_rows(follower) != expected_rows:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.5)

    write_landing_file(follower, "inshore/one.csv", FIRST)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            replace(follower, progress=follower.progress._replace(every="1 hour")).run,
            0.5,
        )
        try:
            wait_for_archive_rows([FIRST])
            write_landing_file(follower, "inshore/one.csv", FIRST, SECOND)
            wait_for_archive_rows([FIRST, SECOND])
        finally:
            for stream in spark.streams.active:
                stream.stop()
    future.result()


def test_batches_files_by_size_and_preserves_order_within_dataset(spark):
    sizes = [("bay", 4), ("bay", 6), ("bay", 25), ("bay", 1), ("inshore", 3)]
    listing_rows = [
        (dataset, f"{hour}.csv", at(hour), size)
        for hour, (dataset, size) in enumerate(sizes)
    ]
    batches = receipts.batch_files_by_size(
        spark.createDataFrame(listing_rows, LISTING), 10
    )
    assert [collect_sorted_rows(batch_df, "size") for batch_df in batches] == [
        [(4,), (6,)],
        [(3,)],
        [(25,)],
        [(1,)],
    ]
