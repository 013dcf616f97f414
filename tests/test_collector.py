"""Tests for the collector's backlog, crash recovery, staleness alerts, and incrementally refreshed tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.builders import (
    CATALOG,
    at,
    cell,
    iso_timestamp,
    make_grid_lines,
    make_request_rows,
    make_observations_df,
    make_reading,
    collect_sorted_rows,
    table,
)
from tidewright.analytics.coverage import find_tier_gaps
from tidewright.analytics.daily_table import DailyMeansTable
from tidewright.ingest import late_data, staleness
from tidewright.ingest.backlog import Backlog
from tidewright.ingest.collector import Collector
from tidewright.ingest.refetch import build_refetch_plan
from tidewright.lookups.stored_answers import StoredPointAnswers
from tidewright.operators.repeats import deduplicate_readings
from tidewright.sources.archive import Archive
from tidewright.sources.grid_csv import good_lines
from tidewright.sources.ingest_log import IngestLog


def make_log_with_watermarks(**watermark_hours: float):
    return table(
        "ingest_log",
        [(dataset, at(hour), 1, at(hour)) for dataset, hour in watermark_hours.items()],
    )


@pytest.mark.parametrize(
    ("run_hour", "chunks"),
    [(13.9, [(0, 5), (6, 11), (12, 13)]), (12, [(0, 5), (6, 11)]), (0.5, []), (-7, [])],
)
def test_chunk_can_end_but_not_start_at_current_hour(run_hour, chunks):
    plan_df = Backlog(
        CATALOG.only("offshore"), make_log_with_watermarks(offshore=-1), at(run_hour)
    ).fetch_plan()
    assert collect_sorted_rows(plan_df, "chunk_start", "chunk_end") == [
        (at(start), at(end)) for start, end in chunks
    ]


def test_next_run_completes_run_interrupted_before_log_update(spark, output):
    late, first, second, current = (
        make_reading("500m", hour, 0, 0, 1, 1) for hour in range(4)
    )
    lines_df = table(
        "grid_lines",
        make_grid_lines(1, "bay", 3, [late, first, second, second, current]),
    )
    IngestLog(spark, output.path("log")).upsert(
        make_log_with_watermarks(bay=0, inshore=-1)
    )

    def make_collector() -> Collector:
        archive = Archive(spark, output.path("archive"))
        log = IngestLog(spark, output.path("log"))
        return Collector(lines_df, archive, log, CATALOG, at(3.5))

    assert collect_sorted_rows(make_collector().store()) == [first, second]
    resumed = make_collector()
    report_df, appended_df = resumed.run(output)

    assert appended_df.isEmpty()
    assert collect_sorted_rows(resumed.archive.scan().drop("obs_day")) == [
        first,
        second,
    ]
    assert collect_sorted_rows(resumed.log.read())[:3] == [
        ("bay", at(0), 1, at(0)),
        ("bay", at(1), 1, at(3.5)),
        ("bay", at(2), 2, at(3.5)),
    ]
    assert collect_sorted_rows(report_df.filter("dataset = 'bay'")) == [
        ("bay", "resume", at(1), 2, 2, 3, at(2))
    ]
    assert (
        "`inshore`"
        in spark.read.text(output.path("alert"), wholetext=True).first().value
    )


def test_log_upsert_updates_count_and_keeps_first_ingest_time(spark, tmp_path):
    log = IngestLog(spark, str(tmp_path))
    for count, hour in ((5, 1), (7, 2)):
        log.upsert(table("ingest_log", [("bay", at(), count, at(hour))]))
    assert collect_sorted_rows(log.read()) == [("bay", at(), 7, at(1))]


def test_alert_lists_stale_datasets_coarsest_first(spark, output):
    log_df = make_log_with_watermarks(
        bay=-2.1, inshore=-2, offshore=-167.9, basin=-168, retired=-5
    )
    staleness.run_staleness_check(log_df, CATALOG, at(), output)
    assert spark.read.text(
        output.path("alert"), wholetext=True
    ).first().value.splitlines() == [
        staleness.ALERT_HEADING,
        "• `offshore` — last data 2025-03-03 12:06 UTC (167.9h ago)",
        "• `bay` — last data 2025-03-10 09:54 UTC (2.1h ago)",
    ]


def test_no_alert_when_no_dataset_is_stale(output):
    assert staleness.run_staleness_check(
        make_log_with_watermarks(bay=-1), CATALOG, at(), output
    ).isEmpty()
    assert not Path(output.folder).exists()


def test_gap_repair_fills_only_missing_snapshots_in_archived_range_and_is_idempotent(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    archive.append(
        table("observations", [make_reading("2km", hour, 0, 0) for hour in (0, 2)])
    )
    late_lines = make_grid_lines(
        1, "inshore", 9, [make_reading("2km", hour, 1, 1) for hour in range(-1, 5)]
    )
    valid_df = good_lines(table("grid_lines", late_lines), CATALOG)

    assert collect_sorted_rows(
        late_data.repair_holes(
            valid_df, archive, make_log_with_watermarks(inshore=3), CATALOG
        ),
        "obs_time",
    ) == [(at(1),)]
    assert late_data.repair_holes(
        valid_df, archive, make_log_with_watermarks(inshore=3), CATALOG
    ).isEmpty()


def test_refetch_plan_clips_gaps_to_source_retention():
    gaps_df = find_tier_gaps(
        make_observations_df(
            *[make_reading("2km", hour, 0, 0) for hour in (-30, -28, -19, -18)]
        )
    )
    plan_df = build_refetch_plan(gaps_df, CATALOG, at(0.5), source_keeps_days=1)
    assert collect_sorted_rows(plan_df, "chunk_start", "chunk_end") == [
        (at(-24), at(-22)),
        (at(-21), at(-20)),
    ]


def test_daily_means_refresh_counts_new_readings_once_and_rewrites_only_affected_days(
    spark, output
):
    archive = Archive(spark, output.path("archive"))
    daily_means = DailyMeansTable(spark, output.path("means"))
    stored_df = archive.append(
        table(
            "observations",
            [make_reading("2km", hour, 0, 0, 1, 0) for hour in (0, 0, 24)],
        )
    )
    daily_means.build(deduplicate_readings(stored_df))
    files_before = set(daily_means.table.read().inputFiles())
    incoming_df = make_observations_df(
        *[
            make_reading("2km", hour, 0, 0, u, 0)
            for hour, u in ((0, -9), (1, 3), (1, 2), (24, 5))
        ]
    )

    assert collect_sorted_rows(
        daily_means.refresh(incoming_df, archive), "readings", "new_readings", "mean_u"
    ) == [(2, 1, 1.5)]
    assert daily_means.refresh(incoming_df, archive).isEmpty()
    assert collect_sorted_rows(daily_means.table.read(), "readings", "mean_u") == [
        (1, 1.0),
        (2, 1.5),
    ]
    assert len(files_before & set(daily_means.table.read().inputFiles())) == 1


def test_stored_answers_update_only_when_new_rows_are_better_matches(spark, tmp_path):
    request_times = [iso_timestamp(0), iso_timestamp(5), iso_timestamp(10), "never"]
    requests_df = table(
        "point_requests",
        make_request_rows((*cell("2km", 0, 0), time, None) for time in request_times),
    )
    old_rows = [make_reading("6km", 0, 0, 0), make_reading("2km", 10, 0, 0)]
    new_rows = [
        make_reading("2km", 0, 9, 9),
        make_reading("6km", 5, 0, 0),
        make_reading("2km", 10, 1, 1),
    ]
    answers = StoredPointAnswers(str(tmp_path), requests_df, CATALOG)
    answers.build(table("observations", old_rows))
    combined_df = table("observations", old_rows + new_rows)
    added_df = table("observations", new_rows)

    changes = collect_sorted_rows(
        answers.refresh(combined_df, added_df),
        "request_id",
        "outcome",
        "old_resolution",
        "resolution",
    )

    assert changes == [(1, "replaced", "6km", "2km"), (2, "filled", None, "6km")]
    assert answers.refresh(combined_df, added_df).isEmpty()
    assert collect_sorted_rows(answers.table.read(), "request_id", "resolution") == [
        (1, "2km"),
        (2, "6km"),
        (3, "2km"),
        (4, None),
    ]
