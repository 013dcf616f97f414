"""Jobs that replay the tables in a data directory through the streaming queries.

Input is delivered in batches. The query is stopped after each batch and restarted from its checkpoint for the
next. Each job returns its persisted result once all input has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewright.plans.stores import bootstrap_stores
from tidewright.schemas import OBSERVATION
from tidewright.sources.archive import Archive
from tidewright.sources.outputs import OutputStore
from tidewright.sources.tables import InputTables, read_table
from tidewright.streaming import monitors
from tidewright.streaming.ingest import start_ingest_stream
from tidewright.streaming.live_tables import CoverageStats, LatestCurrents
from tidewright.streaming.replay import TableReplay, run_replays
from tidewright.streaming.requests import (
    PointAnswerTable,
    SaltConfig,
    PendingAreaRequests,
)
from tidewright.streaming.running import StreamConfig


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the archive and ingest log as files land, including late data. Returns the appended rows."""
    tables = InputTables(spark, data_dir)
    out = OutputStore(spark, output)
    archive, log = (store.table for store in bootstrap_stores(tables, out))
    file_replay = _create_landing_replay(tables, out)
    initial_folders = archive.folders()

    def start_query() -> StreamingQuery:
        return start_ingest_stream(
            file_replay.stream(),
            tables.catalog,
            archive.path,
            log.path,
            _create_stream_config(out),
        )

    run_replays(start_query, file_replay)
    return (
        Archive(spark, archive.path)
        .table.read_added_since(initial_folders)
        .select(OBSERVATION)
    )


def stream_latest_currents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the latest reading per cell, handling out-of-order input."""
    tables = InputTables(spark, data_dir)
    out = OutputStore(spark, output)
    latest_currents = LatestCurrents(spark, out.path("latest"))
    line_replay = TableReplay(tables.grid_lines, out.path("landing"))
    run_replays(
        lambda: latest_currents.follow(
            line_replay.stream(), tables.catalog, _create_stream_config(out)
        ),
        line_replay,
    )
    return latest_currents.read()


def stream_snapshot_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain row, cell and speed statistics per tier and hour, handling late and duplicate observations."""
    tables = InputTables(spark, data_dir)
    out = OutputStore(spark, output)
    stats = CoverageStats(spark, out.path("board"))
    observation_replay = TableReplay(tables.observations, out.path("arrivals"))
    run_replays(
        lambda: stats.follow(observation_replay.stream(), _create_stream_config(out)),
        observation_replay,
    )
    return stats.read()


def stream_late_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track a high-water mark per dataset as files land and report the amount of late data in each file."""
    tables = InputTables(spark, data_dir)
    out = OutputStore(spark, output)
    file_replay = _create_landing_replay(tables, out)
    path = out.path("late_files")
    run_replays(
        lambda: monitors.monitor_late_files(
            file_replay.stream(), tables.catalog, path, _create_stream_config(out)
        ),
        file_replay,
    )
    return read_table(spark, path, monitors.LATE_FILES_SCHEMA)


def stream_feed_silences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record feed gaps: periods in which a dataset delivered no valid data for longer than allowed."""
    tables = InputTables(spark, data_dir)
    out = OutputStore(spark, output)
    file_replay = _create_landing_replay(tables, out)
    path = out.path("silences")
    run_replays(
        lambda: monitors.monitor_feed_gaps(
            file_replay.stream(), tables.catalog, path, _create_stream_config(out)
        ),
        file_replay,
    )
    return read_table(spark, path, monitors.FEED_GAPS_SCHEMA)


def stream_point_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Answer point requests as they arrive, with exactly-once semantics."""
    tables = InputTables(spark, data_dir)
    out = OutputStore(spark, output)
    answers = PointAnswerTable(spark, out.path("answers"))
    request_replay = TableReplay(
        tables.point_requests, out.path("requests"), ordered_by="received_at"
    )

    def start_query() -> StreamingQuery:
        return answers.follow(
            request_replay.stream(),
            tables.observations,
            tables.catalog,
            _create_stream_config(out),
        )

    run_replays(start_query, request_replay)
    return answers.read()


def stream_waiting_areas(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    request_salts: int = SaltConfig().requests,
    line_salts: int = SaltConfig().lines,
) -> DataFrame:
    """Join area requests that arrived before their data to the files that land later, and report the wait time."""
    tables = InputTables(spark, data_dir)
    out = OutputStore(spark, output)
    pending_requests = PendingAreaRequests(
        spark, out.path("waits"), SaltConfig(request_salts, line_salts)
    )
    file_replay = _create_landing_replay(tables, out)
    request_replay = TableReplay(
        tables.area_requests, out.path("requests"), ordered_by="received_at"
    )

    def start_query() -> StreamingQuery:
        return pending_requests.follow(
            request_replay.stream(),
            file_replay.stream(),
            tables.catalog,
            _create_stream_config(out),
        )

    run_replays(start_query, request_replay, file_replay)
    return pending_requests.read()


def _create_landing_replay(tables: InputTables, out: OutputStore) -> TableReplay:
    return TableReplay(tables.grid_lines, out.path("landing"), ordered_by="landed_at")


def _create_stream_config(out: OutputStore) -> StreamConfig:
    return StreamConfig(out.path("checkpoint"))
