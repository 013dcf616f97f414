"""End-to-end CLI tests, from CSV files on disk to query results."""

from __future__ import annotations

import csv
import json
import os
from dataclasses import asdict
from pathlib import Path

import pytest

from tests.builders import (
    CATALOG,
    HEADER,
    at,
    to_csv_line,
    iso_timestamp,
    make_request_rows,
    make_reading,
    collect_sorted_rows,
    write_data_dir,
)
from tidewright.cli import main
from tidewright.sources import folders, grid_csv, staging
from tidewright.sources.archive import Archive
from tidewright.sources.ingest_log import IngestLog


@pytest.fixture
def run(tmp_path):
    """Write a CSV catalog and two landing files, and return a CLI runner that resolves path options under ``tmp_path``."""
    with (tmp_path / "catalog.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, asdict(CATALOG.feeds[0]))
        writer.writeheader()
        writer.writerows(map(asdict, CATALOG))
    write_landing_file(
        tmp_path / "landing/inshore/first file.csv",
        make_reading("2km", 0, 0, 0),
        make_reading("2km", 1, 0, 0),
    )
    write_landing_file(
        tmp_path / "landing/offshore/first.csv", make_reading("6km", 0, 0, 0)
    )

    def run_command(command: str, *path_options: str) -> None:
        paths = {
            name: tmp_path / ("catalog.csv" if name == "catalog" else name)
            for name in path_options
        }
        main([*command.split(), *[f"--{name}={path}" for name, path in paths.items()]])

    return run_command


def write_landing_file(
    path: Path, *rows: tuple, landed_hours: float | None = None
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([*HEADER, *map(to_csv_line, rows)]))
    if landed_hours is not None:
        os.utime(path, (at(landed_hours).timestamp(),) * 2)


def test_collect_compact_status_and_point_for_one_dataset(spark, run, tmp_path, capsys):
    path_options = ("catalog", "landing", "archive", "log")
    run(f"collect --run-time {iso_timestamp(2)} --dry-run", *path_options)
    assert "backfill" in capsys.readouterr().out
    assert not (tmp_path / "archive").exists()
    assert not (tmp_path / "log").exists()

    run(
        f"collect --run-time {iso_timestamp(2)} --backfill-days 1 --dataset inshore",
        *path_options,
    )
    run("compact", "catalog", "archive")
    assert capsys.readouterr().out.endswith("compacted 1 tier-days\n")

    run("status", "catalog", "archive")
    status = json.loads(capsys.readouterr().out)
    assert status["2km"] == {
        "earliest": at(0).isoformat(),
        "latest": at(1).isoformat(),
        "total_rows": 2,
    }
    assert status["6km"] == {"earliest": None, "latest": None, "total_rows": 0}

    input_dir = write_data_dir(
        tmp_path / "data",
        point_requests=make_request_rows([(37.0, -123.0, iso_timestamp(1), None)]),
    )
    run(
        f"point --requests {input_dir}/point_requests.parquet",
        "catalog",
        "archive",
        "output",
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output/answers"), "status", "obs_time"
    ) == [("ok", at(1))]


def test_second_collect_skips_processed_files_and_lines_up_to_watermark(
    spark, run, tmp_path, monkeypatch
):
    path_options = ("catalog", "landing", "archive", "log")
    run(f"collect --run-time {iso_timestamp(2)} --backfill-days 1", *path_options)
    write_landing_file(
        tmp_path / "landing/inshore/old.csv",
        make_reading("2km", -100, 0, 0),
        landed_hours=-99,
    )
    write_landing_file(
        tmp_path / "landing/inshore/second.csv",
        make_reading("2km", 1, 1, 1),
        make_reading("2km", 2, 0, 0),
    )
    staged_dfs = []
    monkeypatch.setattr(
        grid_csv,
        "stage",
        lambda df: staged_dfs.append(staging.stage(df)) or staged_dfs[-1],
    )

    run(f"collect --run-time {iso_timestamp(3)} --dataset inshore", *path_options)

    assert collect_sorted_rows(
        staged_dfs[0].dropna(subset="line_text"), "line_text"
    ) == [(to_csv_line(make_reading("2km", 2, 0, 0)),)]
    assert staged_dfs[0].select("file_id").distinct().count() == 1
    stored = collect_sorted_rows(
        Archive(spark, f"{tmp_path}/archive").scan("2km"), "obs_time"
    )
    assert stored == [(at(0),), (at(1),), (at(2),)]


def test_incremental_collect_matches_all_files_regardless_of_mtime(
    spark, run, tmp_path
):
    for i, landed_hours in enumerate((-9000, -30, 9000)):
        write_landing_file(
            tmp_path / f"landing/inshore/[{i}].csv",
            make_reading("2km", -i, 1, 1),
            landed_hours=landed_hours,
        )

    def run_collect(name: str, flags: str = "") -> list[list[tuple]]:
        archive_path = f"{tmp_path}/{name}/archive"
        log_path = f"{tmp_path}/{name}/log"
        run(
            f"collect --run-time {iso_timestamp(2)} --archive {archive_path} --log {log_path} {flags}",
            "catalog",
            "landing",
        )
        return [
            collect_sorted_rows(Archive(spark, archive_path).scan()),
            collect_sorted_rows(IngestLog(spark, log_path).read()),
        ]

    incremental_result = run_collect("by_ledger")
    assert incremental_result == run_collect("all", "--all-files")
    assert len(incremental_result[0]) == 6


def test_initial_load_interrupted_before_commit_exposes_no_rows(
    spark, run, tmp_path, monkeypatch, capsys
):
    def raise_interrupted(*_):
        raise InterruptedError

    requests = make_request_rows([(37.0, -123.0, iso_timestamp(), None)])
    input_dir = write_data_dir(
        tmp_path / "data",
        observations=[make_reading("2km", 0, 0, 0)],
        point_requests=requests,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders.HadoopFolder, "publish_text", raise_interrupted)
        run(
            f"import --observations {input_dir}/observations.parquet",
            "catalog",
            "archive",
        )
    assert list((tmp_path / "archive").rglob("*.parquet"))

    run("status", "catalog", "archive")
    assert {
        tier["total_rows"] for tier in json.loads(capsys.readouterr().out).values()
    } == {0}
    run(
        f"point --requests {input_dir}/point_requests.parquet",
        "catalog",
        "archive",
        "output",
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output/answers"), "status"
    ) == [("no_data",)]


def test_follow_loads_each_landing_file_once(spark, run, tmp_path):
    path_options = ("catalog", "landing", "archive", "log", "checkpoint")
    run("follow", *path_options)
    write_landing_file(
        tmp_path / "landing/offshore/late.csv",
        make_reading("6km", 0, 0, 0),
        make_reading("6km", -48, 0, 0),
    )
    run("follow", *path_options)
    stored = collect_sorted_rows(
        Archive(spark, f"{tmp_path}/archive").scan(), "resolution", "obs_time"
    )
    assert stored == [("2km", at(0)), ("2km", at(1)), ("6km", at(-48)), ("6km", at(0))]


def test_follow_loads_file_with_old_mtime_once_across_restarts(spark, run, tmp_path):
    path_options = ("catalog", "landing", "archive", "log", "checkpoint")
    run("follow", *path_options)
    write_landing_file(
        tmp_path / "landing/bay/{copied} *.csv",
        make_reading("500m", -9000, 0, 0),
        landed_hours=-8999,
    )
    run("follow", *path_options)
    run("follow", *path_options)

    assert collect_sorted_rows(
        Archive(spark, f"{tmp_path}/archive").scan("500m"), "obs_time"
    ) == [(at(-9000),)]
    assert collect_sorted_rows(IngestLog(spark, f"{tmp_path}/log").read())[0] == (
        "bay",
        at(-9000),
        1,
        at(-8999),
    )
    assert len(list((tmp_path / "checkpoint/commits").glob("[0-9]*"))) == 2


def test_follow_batches_by_bytes_and_keeps_first_reading_across_batches(
    spark, run, tmp_path
):
    dataset_dir = tmp_path / "by_size/bay"
    for i in range(4):
        write_landing_file(
            dataset_dir / f"small{i}.csv",
            make_reading("500m", i // 3, 0, 0, 9 - i, 0),
            landed_hours=i,
        )
    write_landing_file(
        dataset_dir / "large.csv",
        *(make_reading("500m", hour, 0, 0, 1, 0) for hour in range(30)),
        landed_hours=9,
    )
    batch_bytes = 2 * (dataset_dir / "small0.csv").stat().st_size

    run(
        f"follow --landing {dataset_dir.parent} --batch-bytes {batch_bytes}",
        "catalog",
        "archive",
        "log",
        "checkpoint",
    )

    assert len(list((tmp_path / "checkpoint/commits").glob("[0-9]*"))) == 3
    stored = collect_sorted_rows(
        Archive(spark, f"{tmp_path}/archive").scan(), "obs_time", "u"
    )
    assert stored == [(at(hour), u) for hour, u in enumerate([9, 6, *[1] * 28])]


def test_drift_accepts_plain_parquet_table_as_archive(spark, run, tmp_path):
    input_dir = write_data_dir(
        tmp_path / "data",
        observations=[make_reading("2km", 0, 0, 0, 0, 0.37)],
        drift_requests=make_request_rows([(37.0, -123.0, iso_timestamp(), 1, None)]),
    )
    input_args = f"--requests {input_dir}/drift_requests.parquet --archive {input_dir}/observations.parquet"

    run(f"drift --backward {input_args}", "catalog", "output")

    tracks_df = spark.read.parquet(f"{tmp_path}/output/tracks")
    assert collect_sorted_rows(tracks_df, "step_time", "lat") == [
        (at(-1), 36.988),
        (at(), 37.0),
    ]


def test_plan_lists_remaining_chunks_after_collect(spark, run, tmp_path):
    run(
        f"collect --run-time {iso_timestamp(2)} --backfill-days 1 --dataset inshore",
        "catalog",
        "landing",
        "archive",
        "log",
    )
    run(
        f"plan --run-time {iso_timestamp(6)} --dataset inshore",
        "catalog",
        "log",
        "output",
    )
    plan_df = spark.read.parquet(f"{tmp_path}/output/fetch_plan")
    assert collect_sorted_rows(plan_df, "chunk_start", "chunk_end") == [
        (at(2), at(4)),
        (at(5), at(6)),
    ]


def test_run_accepts_job_parameters_and_reads_stored_archive(spark, run, tmp_path):
    near = make_reading("2km", 0, 0, 0, 1, 1)
    far = make_reading("2km", 0, 64, 0, 2, 2)
    source_dir = write_data_dir(tmp_path / "source", observations=[near, far])
    input_dir = write_data_dir(tmp_path / "data")
    run(
        f"import --observations {source_dir}/observations.parquet --archive {input_dir}/archive",
        "catalog",
    )

    run("run station_history --lat 38.5 --lon -123", "data", "output")

    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/output/result"), "u", "distance_deg"
    ) == [(2, 0.5)]


def test_run_writes_result_of_builtin_job(spark, run, tmp_path):
    write_data_dir(
        tmp_path / "data",
        observations=[make_reading("2km", hour, 0, 0) for hour in (0, 3)],
    )
    run("run archive_holes", "data", "output")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/output/result")) == [
        ("2km", at(1), at(2), 2, 0)
    ]


def test_run_prefers_landing_files_over_input_table(spark, run, tmp_path):
    write_data_dir(tmp_path / "data")
    write_landing_file(
        tmp_path / "data/landing/inshore/twice.csv",
        make_reading("2km", 0, 0, 0),
        make_reading("2km", 0, 0, 0),
    )
    run("run grid_file_audit", "data", "output")
    audit_df = spark.read.parquet(f"{tmp_path}/output/result")
    assert collect_sorted_rows(
        audit_df, "dataset", "total_lines", "good_lines", "readings"
    ) == [("inshore", 4, 2, 1)]


def test_non_empty_output_dir_is_rejected_before_any_write(run, tmp_path):
    (tmp_path / "output/report").mkdir(parents=True)
    with pytest.raises(SystemExit, match="already holds results"):
        run(
            f"collect --run-time {iso_timestamp(2)}",
            "catalog",
            "landing",
            "archive",
            "log",
            "output",
        )
    assert not (tmp_path / "archive").exists()


def test_unknown_dataset_or_missing_path_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="unknown dataset 'lake'"):
        run("collect --dataset lake", "catalog", "landing", "archive", "log")
    with pytest.raises(SystemExit, match="archive does not exist"):
        run("status", "catalog", "archive")
