"""Streaming edge cases: ties across micro-batches, replayed batches and failures between writes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    CATALOG,
    at,
    cell,
    iso_timestamp,
    make_grid_lines,
    make_reading,
    collect_sorted_rows,
    table,
)
from tidewright import schemas
from tidewright.sources.archive import Archive
from tidewright.sources.grid_csv import good_lines
from tidewright.sources.ingest_log import IngestLog
from tidewright.sources.outputs import OutputStore
from tidewright.sources.stored import MicroBatchId, VersionedTable
from tidewright.streaming import monitors
from tidewright.streaming.ingest import start_ingest_stream
from tidewright.streaming.live_tables import CoverageStats, LatestCurrents
from tidewright.streaming.requests import (
    PointAnswerTable,
    SaltConfig,
    PendingAreaRequests,
)
from tidewright.streaming.running import StreamConfig, read_stream


class StreamInput:
    """A file-based streaming source for one input table that tests can append rows to."""

    def __init__(self, output: OutputStore, name: str) -> None:
        self.name, self.path = name, output.path(name)
        Path(self.path).mkdir(parents=True)
        self.stream = read_stream(
            output.spark, self.path, getattr(schemas, name.upper())
        )

    def deliver(self, rows: list[tuple]) -> None:
        table(self.name, rows).coalesce(1).write.mode("append").parquet(self.path)


@pytest.fixture
def lines(output):
    return StreamInput(output, "grid_lines")


@pytest.fixture
def progress(output):
    return StreamConfig(output.path("checkpoint"))


@pytest.fixture
def stop_after_append(monkeypatch):
    """Return a helper that runs a stream and fails it right after its first ``VersionedTable`` append commits."""

    def run_until_failure(start_query) -> None:
        original_append = VersionedTable.append

        def append_then_fail(*args, **kwargs):
            original_append(*args, **kwargs)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(VersionedTable, "append", append_then_fail)
            start_query().awaitTermination()

    return run_until_failure


def test_ingest_resumes_without_duplicates_after_failing_before_log_write(
    spark, output, lines, progress, stop_after_append
):
    def start_query():
        return start_ingest_stream(
            lines.stream, CATALOG, output.path("archive"), output.path("log"), progress
        )

    first_reading = make_reading("500m", 0, 0, 0, 2, 2)
    late_reading = make_reading("500m", -900, 0, 0, 3, 3)
    lines.deliver(make_grid_lines(1, "bay", 1, [first_reading]))
    stop_after_append(start_query)
    assert IngestLog(spark, output.path("log")).read().isEmpty()

    lines.deliver(
        make_grid_lines(
            2, "bay", 2, [make_reading("500m", 0, 0, 0, 1, 1), late_reading]
        )
    )
    start_query().awaitTermination()

    assert collect_sorted_rows(
        Archive(spark, output.path("archive")).scan().drop("obs_day")
    ) == [late_reading, first_reading]
    assert collect_sorted_rows(IngestLog(spark, output.path("log")).read()) == [
        ("bay", at(0), 2, at(1))
    ]


def test_request_is_answered_exactly_once_across_restart(
    spark, output, progress, stop_after_append
):
    requests = StreamInput(output, "point_requests")
    observations = table("observations", [make_reading("2km", 0, 0, 0)])

    def start_query():
        return PointAnswerTable(spark, output.path("answers")).follow(
            requests.stream, observations, CATALOG, progress
        )

    requests.deliver(
        [
            (1, 37.0, -123.0, iso_timestamp(), None, at()),
            (2, None, None, None, None, at()),
        ]
    )
    stop_after_append(start_query)
    start_query().awaitTermination()

    answers = PointAnswerTable(spark, output.path("answers")).read()
    assert collect_sorted_rows(answers, "request_id", "answered") == [
        (1, True),
        (2, False),
    ]


def test_coverage_stats_count_batch_once_after_partial_write(
    spark, output, monkeypatch
):
    batch_df = table(
        "observations",
        [make_reading("2km", 0, 0, 0, 1, 0), make_reading("2km", 0.5, 0, 0, 3, 0)],
    )
    interrupted_stats = CoverageStats(spark, output.folder)
    monkeypatch.setattr(interrupted_stats.seen, "append", lambda *_, **__: None)
    interrupted_stats.absorb(batch_df, MicroBatchId("board", 0))

    stats = CoverageStats(spark, output.folder)
    for batch_id in (0, 1, 1):
        stats.absorb(batch_df, MicroBatchId("board", batch_id))

    assert collect_sorted_rows(stats.read()) == [("2km", at(), 4, 1, 2.0, 3.0)]


def test_older_reading_does_not_overwrite_newer_reading(spark, output, lines, progress):
    latest = LatestCurrents(spark, output.path("latest"))
    revision = make_grid_lines(2, "bay", 6, [make_reading("500m", 5, 0, 0, 2, 2)])
    original = make_grid_lines(1, "bay", 5, [make_reading("500m", 5, 0, 0, 1, 1)])
    older = make_grid_lines(3, "bay", 7, [make_reading("500m", 4, 0, 0)])
    for batch in (revision, original + older):
        lines.deliver(batch)
        latest.follow(lines.stream, CATALOG, progress).awaitTermination()
    assert collect_sorted_rows(latest.read()) == [
        ("500m", *cell("500m", 0, 0), at(5), 2, 2, 2)
    ]


def test_latest_currents_rewrites_only_changed_tiles(spark, output):
    latest = LatestCurrents(spark, output.path("latest"))

    def upsert_and_get_folders(*rows: tuple) -> set[str]:
        latest.absorb(
            good_lines(
                table("grid_lines", make_grid_lines(1, "offshore", 9, rows)), CATALOG
            )
        )
        return latest.table.version.folders()

    before = upsert_and_get_folders(
        *[make_reading("6km", 5, row, 0) for row in (0, 64, 128)]
    )
    after = upsert_and_get_folders(
        make_reading("6km", 6, 0, 0), make_reading("6km", 4, 64, 0)
    )
    assert (len(before), len(after), len(after - before)) == (3, 3, 1)


def test_files_with_same_arrival_time_are_evaluated_independently_across_batches(
    spark, output, lines, progress
):
    def make_file_lines(file_id: int, arrival_hour: int, *hours: float) -> list[tuple]:
        return make_grid_lines(
            file_id,
            "bay",
            arrival_hour,
            [make_reading("500m", hour, 0, 0) for hour in hours],
        )

    for batch in (
        make_file_lines(1, 1, 0) + make_file_lines(2, 9, 8),
        make_file_lines(3, 9, 0.5, 1, 1) + make_file_lines(4, 10, 8),
    ):
        lines.deliver(batch)
        monitors.monitor_late_files(
            lines.stream, CATALOG, output.path("late"), progress
        ).awaitTermination()

    assert collect_sorted_rows(
        spark.read.parquet(output.path("late")).drop("dataset")
    ) == [
        (1, None, 1, 0, True),
        (2, at(0), 1, 0, True),
        (3, at(0), 3, 1, True),
        (4, at(8), 1, 1, False),
    ]


def test_feed_gap_spans_restarts_and_invalid_files(spark, output, lines, progress):
    valid_readings = [make_reading("500m", 0, 0, 0)]
    # The HTML error page is synthetic test data.
    first_batch = (
        make_grid_lines(1, "bay", 0, valid_readings)
        + make_grid_lines(2, "bay", 3, valid_readings)
        + make_grid_lines(3, "bay", 5, ["<html>"])
    )
    for batch in (
        first_batch,
        make_grid_lines(4, "inshore", 5, valid_readings)
        + make_grid_lines(5, "bay", 6.5, valid_readings),
    ):
        lines.deliver(batch)
        monitors.monitor_feed_gaps(
            lines.stream, CATALOG, output.path("silences"), progress
        ).awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(output.path("silences"))) == [
        ("bay", at(3), at(6.5), 3.5)
    ]


def test_pending_request_matches_for_twelve_hours_then_is_evicted(
    spark, output, lines, progress
):
    requests = StreamInput(output, "area_requests")
    pending = PendingAreaRequests(spark, output.path("waits"))

    def run_and_count_state_rows(
        request_times: list[tuple[int, float]], arrival_hours: list[float]
    ) -> int:
        bbox = (37.0, 37.0, -123.0, -123.0)
        readings_in_bbox = [make_reading("2km", 0, 0, 0)]
        requests.deliver(
            [
                (request_id, *bbox, iso_timestamp(), None, at(hour))
                for request_id, hour in request_times
            ]
        )
        lines.deliver(
            [
                row
                for hour in arrival_hours
                for row in make_grid_lines(
                    int(hour * 10), "inshore", hour, readings_in_bbox
                )
            ]
        )
        query = pending.follow(requests.stream, lines.stream, CATALOG, progress)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    rows_before_eviction = run_and_count_state_rows(
        [(request_id, 0) for request_id in range(20)], [0, 2]
    )
    rows_after_eviction = run_and_count_state_rows([(99, 50)], [2, 12, 12.5, 50])

    assert collect_sorted_rows(pending.read()) == [
        (request_id, 3, at(2), 120.0) for request_id in range(20)
    ]
    assert rows_after_eviction < 20 < rows_before_eviction


def test_splitting_lines_across_input_files_does_not_increase_state(
    spark, output, lines, progress
):
    requests = StreamInput(output, "area_requests")
    pending = PendingAreaRequests(spark, output.path("waits"), SaltConfig(1, 1))
    requests.deliver([(1, 37.0, 37.4, -123.0, -122.6, iso_timestamp(), "6km", at(0))])
    grid_lines = make_grid_lines(
        1,
        "offshore",
        1,
        [make_reading("6km", 0, row, col) for row in range(6) for col in range(6)],
    )
    for part in range(4):
        lines.deliver(grid_lines[part::4])

    query = pending.follow(requests.stream, lines.stream, CATALOG, progress)
    query.awaitTermination()

    assert collect_sorted_rows(pending.read(), "request_id", "matched_lines") == [
        (1, 36)
    ]
    # State holds one request row for each of the two hours it overlaps, plus one row of packed lines per grid (three).
    assert (
        max(batch.stateOperators[0].numRowsTotal for batch in query.recentProgress)
        == 2 + 3
    )


def test_state_stays_small_for_large_bbox_and_large_file(
    spark, output, lines, progress
):
    requests = StreamInput(output, "area_requests")
    pending = PendingAreaRequests(spark, output.path("waits"), SaltConfig(3, 5))
    south_west = cell("500m", 30, 30)
    north_east = cell("500m", 33, 34)
    bboxes = [
        (30.0, 50.0, -130.0, -115.0),
        (south_west[0], north_east[0], south_west[1], north_east[1]),
    ]
    requests.deliver(
        [
            (request_id, *bbox, iso_timestamp(), "500m", at(0))
            for request_id, bbox in enumerate(bboxes)
        ]
    )
    lines.deliver(
        make_grid_lines(
            1,
            "bay",
            1,
            [
                make_reading("500m", 0, row, col)
                for row in range(50)
                for col in range(50)
            ],
        )
    )

    query = pending.follow(requests.stream, lines.stream, CATALOG, progress)
    query.awaitTermination()

    assert collect_sorted_rows(pending.read(), "request_id", "matched_lines") == [
        (0, 2500),
        (1, 20),
    ]
    assert (
        max(batch.stateOperators[0].numRowsTotal for batch in query.recentProgress)
        < 150
    )
