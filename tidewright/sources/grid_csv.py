"""Read grid CSV files from the landing zone as numbered lines, and parse those lines into observations.

Each file has two header lines followed by unquoted ``time,lat,lon,u,v`` records, with ``NaN`` for missing
values. Extra fields are ignored. Malformed lines never fail a job.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.functions.numbers import all_finite
from tidewright.schemas import EDGES, OBSERVATION
from tidewright.sizing import collect_if_small
from tidewright.sources.staging import stage

LANDED_FILES = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
HEADER_LINES = 2
LISTING = "dataset string, path string, landed_at timestamp, size bigint"
ORIGIN = ["file_id", "line_no", "dataset", "landed_at"]

# Maximum number of files to read by explicit path. Above this, the whole folder is scanned and filtered by a semi join.
MAX_NAMED_FILES = 100_000

# Expected validation results. These lines are either loaded or skipped, and are never quarantined.
ROUTINE_VERDICTS = ["good", "header", "no_value"]

_FIELDS = ["time", "lat", "lon", "u", "v"]
_BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"
_OF_FILE = [
    "url_decode(replace(split_part(_metadata.file_path, '/', -2), '+', '%2B')) AS dataset",
    "_metadata.file_path AS path",
    "_metadata.file_modification_time AS landed_at",
]

# Spark's cast accepts values the format does not allow (hexadecimal, "1.5f", "Infinity"), so numbers are validated
# with regexes. Possessive quantifiers keep matching linear on lines with thousands of digits.
_NUMBER = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"
_NUMBER_OR_NAN = rf"(?:{_NUMBER}|\s*+(?i:nan)\s*+)"
_LINE_WITH_NUMBERS = (
    rf"\A[^,]*+,{_NUMBER},{_NUMBER},{_NUMBER_OR_NAN},{_NUMBER_OR_NAN}(?:,|\z)"
)
_LINE_WITH_VALUE = (
    rf"\A{times.GRID_TIME_PATTERN},{_NUMBER},{_NUMBER},{_NUMBER},{_NUMBER}(?:,|\z)"
)


def list_grid_files(
    reader: DataFrameReader | DataStreamReader, landing: str
) -> DataFrame:
    """List ``dataset``, ``path``, ``landed_at`` and ``size`` for ``<landing>/<dataset>/*.csv``, opening no files."""
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILES)
        .options(**LANDED_FILES)
        .load(landing)
    )
    return files.selectExpr(*_OF_FILE, "length AS size")


def read_file_time_ranges(landing: str, files: DataFrame) -> DataFrame:
    """Return ``first_time`` and ``last_time`` per ``path`` in ``files``, considering only lines that have values."""
    grouped_by_path = _read_line_timestamps(landing, files).groupBy("path")
    return grouped_by_path.agg(
        F.min("obs_time").alias("first_time"), F.max("obs_time").alias("last_time")
    )


def read_file_obs_times(landing: str, files: DataFrame) -> DataFrame:
    """Return each distinct ``obs_time`` per ``path`` in ``files``, considering only lines that have values."""
    return _read_line_timestamps(landing, files).distinct().dropna()


def read_grid_files(
    spark: SparkSession,
    landing: str,
    files: DataFrame | Column | bool = True,
    lines: Column | None = None,
) -> DataFrame:
    """Read the lines of ``<landing>/<dataset>/*.csv`` using the schema of the ``grid_lines`` table.

    A file's landing time is its modification time, and its ID is a hash of that time and its path. ``files`` selects
    the files to read: either rows from :func:`list_grid_files` or a predicate on ``dataset`` and ``landed_at``. Lines
    that fail the ``lines`` predicate are dropped early, but still counted so that line numbers stay correct.
    """
    raw_df = _open(spark, landing, files).drop("path")
    flagged_df = (
        raw_df.selectExpr("*", "1 AS size", "true AS wanted")
        if lines is None
        else _collapse_unselected_lines(raw_df, lines)
    )
    return (
        _with_line_numbers(stage(flagged_df))
        .filter("wanted")
        .select(*ORIGIN, "line_text")
    )


def good_lines(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse valid lines into typed observations with their source metadata. Supports streaming DataFrames."""
    parsed_df = _parse_lines(
        lines.filter((col("line_no") > HEADER_LINES) & _has_value())
    )
    valid_df = parsed_df.filter(
        isnotnull("obs_time") & all_finite("u", "v") & _is_in_bounds(catalog)
    )
    return valid_df.withColumn("resolution", catalog.of_dataset("resolution")).select(
        *ORIGIN, *OBSERVATION
    )


def validate_lines(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Return every line with its validation ``verdict``. Typed values are populated only for ``good`` lines."""
    line_text = col("line_text")
    has_overflow = lit(float("inf")).isin(
        [F.abs(name) for name in ("lat", "lon", "u", "v")]
    )
    verdict = (
        when(col("line_no") <= HEADER_LINES, "header")
        .when(~col("dataset").isin(catalog.datasets), "unknown_dataset")
        .when(col("is_short"), "short")
        .when(
            isnull("obs_time") | ~line_text.rlike(rf"\A{times.GRID_TIME_PATTERN},"),
            "bad_time",
        )
        .when(~line_text.rlike(_LINE_WITH_NUMBERS) | has_overflow, "bad_number")
        .when(~all_finite("u", "v"), "no_value")
        .when(~_is_in_bounds(catalog), "out_of_bounds")
        .otherwise("good")
    )
    validated_df = _parse_lines(lines).withColumns(
        {"verdict": verdict, "resolution": catalog.of_dataset("resolution")}
    )
    value_cols = [
        when(col("verdict") == "good", col(name)).alias(name) for name in OBSERVATION
    ]
    return validated_df.select(*ORIGIN, "line_text", "verdict", *value_cols)


def _open(
    spark: SparkSession, landing: str, files: DataFrame | Column | bool
) -> DataFrame:
    """Read the lines of ``files`` with file metadata, split offset and a ``position`` that increments per split."""

    def read_lines(paths: list[str], condition: Column | bool = True) -> DataFrame:
        text_df = (
            spark.read.schema("value string")
            .options(lineSep="\n", **LANDED_FILES)
            .text(paths)
        )
        lines_df = text_df.selectExpr(
            *_OF_FILE,
            "xxhash64(_metadata.file_path, _metadata.file_modification_time) AS file_id",
            "_metadata.file_block_start AS split_start",
            "try_validate_utf8(value) AS line_text",
        )
        return lines_df.filter(lit(condition)).withColumn(
            "position", monotonically_increasing_id()
        )

    if not isinstance(files, DataFrame):
        return read_lines([landing], files)
    path_rows = collect_if_small(files.select("path"), MAX_NAMED_FILES)
    if path_rows is None:
        return read_lines([landing]).join(files, "path", "left_semi")
    return read_lines(
        [re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(row.path)) for row in path_rows]
    )


def _read_line_timestamps(landing: str, files: DataFrame) -> DataFrame:
    lines = _open(files.sparkSession, landing, files).filter(_has_value())
    return lines.select(
        "path",
        substring_index("line_text", ",", 1).try_cast("timestamp").alias("obs_time"),
    )


def _has_value() -> Column:
    """Match lines that have values. Most lines are NaN, so a cheap check of the fourth field runs before the regex."""
    has_nan = substring_index("line_text", ",", 4).endswith("NaN")
    return ~has_nan & col("line_text").rlike(_LINE_WITH_VALUE)


def _collapse_unselected_lines(lines: DataFrame, wanted: Column) -> DataFrame:
    """Keep ``wanted`` lines and collapse the rest to one row per split, with first ``position`` and total ``size``."""
    grouping_cols = {
        "wanted": wanted,
        "key": when(wanted, col("position")),
        "line_text": when(wanted, col("line_text")),
    }
    grouped = lines.withColumns(grouping_cols).groupBy(
        "file_id", "dataset", "landed_at", "split_start", *grouping_cols
    )
    return grouped.agg(
        F.min("position").alias("position"), count("*").alias("size")
    ).drop("key")


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``. Large files are read in parallel splits, so offset each split by the lines that precede it."""
    splits_df = lines.groupBy("file_id", "split_start").agg(
        F.min("position").alias("first"), F.sum("size").alias("n")
    )
    lines_before = F.sum("n").over(
        Window.partitionBy("file_id").orderBy("split_start")
    ) - col("n")
    offsets_df = splits_df.select(
        "file_id", "split_start", (lines_before - col("first") + 1).alias("offset")
    )
    return lines.join(offsets_df, ["file_id", "split_start"]).withColumn(
        "line_no", expr("int(position + offset)")
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields (null where a cast fails), double-precision coordinates and ``is_short``.

    Both steps use single-element generators as optimization barriers. Spark would inline a plain projection into
    every filter that references it, splitting and casting each line repeatedly.
    """
    time, lat, lon, u, v = (get("fields", index) for index in range(len(_FIELDS)))
    typed_fields = struct(
        time.try_cast("timestamp").alias("obs_time"),
        lat.try_cast("double").alias("written_lat"),
        lon.try_cast("double").alias("written_lon"),
        lat.try_cast("float").alias("lat"),
        lon.try_cast("float").alias("lon"),
        u.try_cast("float").alias("u"),
        v.try_cast("float").alias("v"),
        v.isNull().alias("is_short"),
    )
    fields_df = lines.withColumn(
        "fields", explode(array(split("line_text", ",", len(_FIELDS) + 1)))
    )
    return fields_df.select(*lines.columns, inline(array(typed_fields)))


def _is_in_bounds(catalog: Catalog) -> Column:
    """Check the dataset's bounds against the source coordinates, before they are rounded to floats."""
    south, north, west, east = (catalog.of_dataset(edge) for edge in EDGES)
    return col("written_lat").between(south, north) & col("written_lon").between(
        west, east
    )
