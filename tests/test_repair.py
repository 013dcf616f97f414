"""Tests for backfilling archive gaps from the landing folder, compared with a full scan of all lines and stored rows."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.builders import (
    CATALOG,
    HEADER,
    at,
    to_csv_line,
    iso_timestamp,
    make_observations_df,
    make_reading,
    collect_sorted_rows,
    table,
    write_data_dir,
)
from tidewright.cli import main
from tidewright.ingest import late_data, repair
from tidewright.ingest.ledger import TimestampIndex
from tidewright.sources import grid_csv
from tidewright.sources.archive import Archive
from tidewright.sources.ingest_log import IngestLog
from tidewright.sources.tile_counts import TileCounts


def inshore(hours: float, col: int = 0, u: float = 1) -> tuple:
    return make_reading("2km", hours, 0, col, u, 1)


OFFSHORE_READING = make_reading("6km", 1, 0, 0, 1, 1)
BACKFILLED_READINGS = [
    inshore(0.5),
    inshore(2),
    inshore(2, col=1),
    inshore(3),
    OFFSHORE_READING,
]
LANDED_FILES = {
    "inshore/late.csv": [inshore(2, u=5), inshore(2, col=1), inshore(4, col=1)],
    "inshore/late again.csv": [inshore(2), inshore(3), inshore(3)],
    "inshore/half past.csv": [inshore(0), inshore(0.5), inshore(1)],
    "inshore/around the hole.csv": [inshore(1, col=1), inshore(4, col=2)],
    "inshore/outside the record.csv": [inshore(-1), inshore(6), inshore(7)],
    "inshore/without values.csv": [
        f"{iso_timestamp(5)},37,-123,NaN,NaN",
        "2025-02-30T00:00:00Z,37,-123,1,1",
        "<html>",
    ],
    "offshore/late.csv": [OFFSHORE_READING],
    "basin/never logged.csv": [make_reading("12km", 2, 0, 0)],
    "lake/unknown.csv": [inshore(5)],
}


@pytest.fixture
def landing(tmp_path) -> str:
    for name, lines in LANDED_FILES.items():
        file = tmp_path / "landing" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            "\n".join(
                [
                    *HEADER,
                    *(
                        line if isinstance(line, str) else to_csv_line(line)
                        for line in lines
                    ),
                ]
            )
        )
    return f"{tmp_path}/landing"


def create_archive_and_log(spark, base_dir: Path) -> tuple[Archive, IngestLog]:
    archive = Archive(spark, f"{base_dir}/archive")
    log = IngestLog(spark, f"{base_dir}/log")
    archive.append(
        make_observations_df(
            *map(inshore, (0, 1, 4)),
            make_reading("6km", 0, 0, 0),
            make_reading("12km", 0, 0, 0),
        )
    )
    log.upsert(
        table(
            "ingest_log", [("inshore", at(6), 1, at(6)), ("offshore", at(2), 1, at(2))]
        )
    )
    return archive, log


def test_repair_loads_only_files_with_missing_snapshots_and_is_idempotent(
    spark, landing, tmp_path, monkeypatch
):
    def read_grid_files_spy(spark, landing, files):
        opened_files.append(
            [
                path.partition("/landing/")[2].replace("%20", " ")
                for (path,) in collect_sorted_rows(files)
            ]
        )
        return grid_csv.read_grid_files(spark, landing, files)

    opened_files, (archive, log) = [], create_archive_and_log(spark, tmp_path)
    initial_log_entries = collect_sorted_rows(log.read())
    TileCounts(archive, CATALOG).update()
    monkeypatch.setattr(repair, "read_grid_files", read_grid_files_spy)

    assert (
        collect_sorted_rows(
            repair.repair_from_folder(landing, archive, log, CATALOG).appended
        )
        == BACKFILLED_READINGS
    )
    monkeypatch.setattr(TimestampIndex, "survey", None)
    assert repair.repair_from_folder(landing, archive, log, CATALOG).appended.isEmpty()

    assert opened_files == [
        [
            "inshore/half past.csv",
            "inshore/late again.csv",
            "inshore/late.csv",
            "offshore/late.csv",
        ],
        [],
    ]
    assert (
        collect_sorted_rows(IngestLog(spark, log.table.path).read())
        == initial_log_entries
    )
    assert all(
        "/_tiles/" in file for file in TileCounts(archive, CATALOG).read().inputFiles()
    )


def test_full_scan_repair_backfills_same_gaps(spark, landing, tmp_path):
    archive, log = create_archive_and_log(spark, tmp_path)
    valid_df = grid_csv.good_lines(grid_csv.read_grid_files(spark, landing), CATALOG)
    assert (
        collect_sorted_rows(
            late_data.repair_holes(valid_df, archive, log.read(), CATALOG)
        )
        == BACKFILLED_READINGS
    )


def test_repair_command_skips_locked_dataset_and_works_without_tile_counts(
    spark, landing, tmp_path, capsys
):
    archive, log = create_archive_and_log(spark, tmp_path)
    catalog_path = f"{write_data_dir(tmp_path / 'data')}/feed_catalog.parquet"
    paths = {
        "catalog": catalog_path,
        "landing": landing,
        "archive": archive.table.path,
        "log": log.table.path,
    }
    with archive.table.claim(["2km"]):
        main(["repair", *(f"--{name}={path}" for name, path in paths.items())])
    assert (
        capsys.readouterr().out
        == "skipped inshore, which another run is loading\nadded 1 readings\n"
    )


def test_repair_appends_nothing_to_empty_archive(spark, landing, tmp_path):
    archive = Archive(spark, f"{tmp_path}/archive")
    log = IngestLog(spark, f"{tmp_path}/log")
    assert repair.repair_from_folder(landing, archive, log, CATALOG).appended.isEmpty()
