"""Tests for reading and validating landed grid files. All lines, including the malformed ones, are synthetic."""

from __future__ import annotations

import os

from pyspark.sql.functions import col

from tests.builders import (
    CATALOG,
    HEADER,
    at,
    iso_timestamp,
    make_grid_lines,
    collect_sorted_rows,
    table,
)
from tidewright.ingest import audits
from tidewright.schemas import OBSERVATION
from tidewright.functions import times
from tidewright.sources import grid_csv

EXPECTED_VERDICTS = {
    f"{iso_timestamp()},37.5,-122.5,0.25,-0.5": "good",
    f"{iso_timestamp()}, +37.5 ,\t-1.225E2,.25,-5.e-1\r": "good",
    f"{iso_timestamp()},37.5,-122.5,0.25,-0.5,{'extra,' * 900}": "good",
    f"{iso_timestamp()},37.5,-122.5,0.25,-0.5,NaN": "good",
    f"{iso_timestamp()},49.99,-115,0.25,-0.5": "good",
    f"{iso_timestamp()},49.990001,-115,0.25,-0.5": "out_of_bounds",
    f"{iso_timestamp()},87.5,-122.5,nAn,0.5": "no_value",
    f"{iso_timestamp()},NaN,-122.5,0.25,0.5": "bad_number",
    f"{iso_timestamp()},37.5,-122.5,-NaN,0.5": "bad_number",
    f"{iso_timestamp()},37.5,-122.5,NaN,": "bad_number",
    f"{iso_timestamp()},37.5,-122.5,1e39,0.5": "bad_number",
    f"{iso_timestamp()},37.5,-122.5,Infinity,0.5": "bad_number",
    f"{iso_timestamp()},37.5,-122.5,1.5f,0x1p3": "bad_number",
    f"{iso_timestamp()},37.5,−122.5,0.25,0.5": "bad_number",
    f"{iso_timestamp()},37.5,-122.5,0.25,{'9' * 5000}x": "bad_number",
    f" {iso_timestamp()},37.5,-122.5,0.25,0.5": "bad_time",
    f'"{iso_timestamp()}","37.5","-122.5","0.25","0.5"': "bad_time",
    "2025-02-30T00:00:00Z,37.5,-122.5,0.25,0.5": "bad_time",
    f"{iso_timestamp()},37.5,-122.5,0.25": "short",
    "": "short",
    None: "short",
}


def test_each_line_is_classified_by_first_matching_rule(spark, output):
    lines_df = table(
        "grid_lines",
        make_grid_lines(1, "basin", 0, EXPECTED_VERDICTS)
        + make_grid_lines(2, "BASIN", 0, [None]),
    )

    validated_df = audits.validate_and_quarantine_lines(lines_df, CATALOG, output)

    verdicts = [
        row[2]
        for row in collect_sorted_rows(validated_df, "file_id", "line_no", "verdict")
    ]
    assert verdicts == [
        "header",
        "header",
        *EXPECTED_VERDICTS.values(),
        "header",
        "header",
        "unknown_dataset",
    ]
    valid_rows = collect_sorted_rows(
        spark.read.parquet(output.path("good_lines")), "line_no", *OBSERVATION
    )
    assert valid_rows == collect_sorted_rows(
        grid_csv.good_lines(lines_df, CATALOG), "line_no", *OBSERVATION
    )
    assert [row[3:] for row in valid_rows[:3]] == [(37.5, -122.5, 0.25, -0.5)] * 3
    quarantined = collect_sorted_rows(
        spark.read.parquet(output.path("quarantine")).filter("file_id = 1"),
        "line_text",
        "verdict",
    )
    expected_quarantined = {
        text: verdict
        for text, verdict in EXPECTED_VERDICTS.items()
        if verdict not in ("good", "no_value")
    }
    assert dict(quarantined) == expected_quarantined


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    texts = [
        *HEADER,
        "",
        *[f"{iso_timestamp()},37.5,-122.5,{i},0\r" for i in range(300)],
    ]
    dataset_dir = tmp_path / "bay + inlet"
    dataset_dir.mkdir()
    (dataset_dir / "long.csv").write_bytes("\n".join(texts).encode() + b"\n\xff\xfe\n")
    (dataset_dir / "notes.txt").write_text("not a grid file")

    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        lines = collect_sorted_rows(
            grid_csv.read_grid_files(spark, str(tmp_path)),
            "line_no",
            "dataset",
            "line_text",
        )
        filtered_df = grid_csv.read_grid_files(
            spark, str(tmp_path), lines=col("line_text").endswith("7,0\r")
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert lines == [
        (line_no, "bay + inlet", text) for line_no, text in enumerate([*texts, None], 1)
    ]
    assert (
        collect_sorted_rows(filtered_df, "line_no", "dataset", "line_text")
        == lines[10:303:10]
    )


def test_excludes_files_landed_before_cutoff(spark, tmp_path):
    (tmp_path / "bay").mkdir()
    for hour in (0, 2):
        file = tmp_path / "bay" / f"{hour}.csv"
        file.write_text(HEADER[0])
        os.utime(file, (at(hour).timestamp(), at(hour).timestamp()))
    recent_df = grid_csv.read_grid_files(
        spark, str(tmp_path), files=col("landed_at") > times.timestamp_literal(at(1))
    )
    assert collect_sorted_rows(recent_df, "landed_at") == [(at(2),)]
