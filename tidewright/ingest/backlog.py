"""Planning of the hours that each dataset still needs to load.

A dataset resumes one hour after its high-water mark, or backfills if it has none. The pending range is split into
chunks of the dataset's ``chunk_hours``. A chunk may end at the current hour but never starts at it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    sequence,
    try_element_at,
    when,
)

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.schemas import EDGES
from tidewright.sizing import broadcast_if_small
from tidewright.sources.ingest_log import with_high_water_marks

BACKFILL_DAYS = 90

# The source's variable names, and its subset syntax for time, latitude and longitude ranges at stride 1.
SOURCE_VARIABLES = ("water_u", "water_v")
SUBSET_RANGES_TEMPLATE = "[(%s):1:(%s)][(%s):1:(%s)][(%s):1:(%s)]"


class Backlog:
    """The pending work for every catalog dataset at ``run_time``, derived from the ingest ``log``.

    ``skipped_datasets`` are handled by another run and have no pending work. ``datasets`` lists the rest.
    """

    def __init__(
        self,
        catalog: Catalog,
        log: DataFrame,
        run_time: datetime,
        backfill_days: int = BACKFILL_DAYS,
        skipped_datasets: Sequence[str] = (),
    ) -> None:
        now = floor_to_utc_hour(run_time)
        self.catalog = catalog
        self.datasets = [
            dataset for dataset in catalog.datasets if dataset not in skipped_datasets
        ]
        self._now = times.timestamp_literal(now)
        resume_at = coalesce(
            times.add_hours("mark", 1),
            times.timestamp_literal(now - timedelta(days=backfill_days)),
        )
        start_time = when(col("dataset").isin(self.datasets), resume_at)

        # Collect the feeds once (one row each) so their start times can be used as literals in scan predicates.
        spark = log.sparkSession
        feeds = with_high_water_marks(catalog.frame(spark), log, catalog).withColumn(
            "start_time", start_time
        )
        feeds_arrow = feeds.withColumn(
            "start_text", date_format("start_time", times.ISO_ZULU_FORMAT)
        ).toArrow()
        self._feeds = spark.createDataFrame(feeds_arrow)
        self._start_texts = dict(
            zip(
                feeds_arrow["dataset"].to_pylist(),
                feeds_arrow["start_text"].to_pylist(),
            )
        )

    def may_be_due(self) -> Column:
        """Return a cheap prefilter that all pending lines pass. Valid lines start with a timestamp that sorts as text."""
        if not self.datasets:
            return lit(False)
        line_text = col("line_text")
        lower_bound = min(self._start_texts[dataset] for dataset in self.datasets)
        upper_bound = date_format(
            times.add_minutes(self._now, 1), times.ISO_ZULU_FORMAT
        )
        return (
            (line_text >= lower_bound)
            & (line_text < upper_bound)
            & (line_text >= self._start_text())
        )

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Check whether the range from ``start_col`` to ``end_col`` overlaps the pending range of the row's dataset."""
        start_time = self._start_text().cast("timestamp")
        return (
            (start_time < self._now)
            & (col(start_col) <= self._now)
            & (col(end_col) >= start_time)
        )

    def resume_points(self) -> DataFrame:
        """Return each dataset's ``run_mode``, ``start_time`` and number of ``chunks`` to load."""
        run_mode = (
            when(isnull("start_time"), "skipped")
            .when(col("start_time") >= self._now, "up_to_date")
            .when(isnull("mark"), "backfill")
            .otherwise("resume")
        )
        return self._feeds.select(
            "dataset",
            run_mode.alias("run_mode"),
            "start_time",
            self._chunk_count().alias("chunks"),
        )

    def fetch_plan(self) -> DataFrame:
        """Return one row per pending chunk, with the subset expression to request it from the source."""
        chunks = (
            self._feeds.filter(self._chunk_count() > 0)
            .withColumn("chunk", explode(sequence(lit(0), self._chunk_count() - 1)))
            .withColumns(self._chunk_bounds(col("chunk")))
        )
        return to_fetch_requests(chunks)

    def in_chunks(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``dataset`` and ``obs_time`` fall in a pending chunk, and add its ``chunk_start``.

        The chunk index is computed arithmetically, so each row only needs to join to its own feed.
        """
        feeds = self._feeds.select("dataset", "start_time", "chunk_hours")
        chunk_index = floor(
            times.hours_between("start_time", "obs_time") / col("chunk_hours")
        )
        return (
            df.join(broadcast_if_small(feeds, len(self.catalog.feeds)), "dataset")
            .withColumns(self._chunk_bounds(chunk_index))
            .filter(
                expr("obs_time BETWEEN start_time AND chunk_end")
                & (col("chunk_start") < self._now)
            )
            .select(*df.columns, "chunk_start")
        )

    def _start_text(self) -> Column:
        """Look up the start time of the row's ``dataset`` in grid file format, or null if it is not being loaded."""
        datasets, start_texts = zip(*self._start_texts.items())
        start_by_dataset = map_from_arrays(
            lit(list(datasets)), lit(list(start_texts)).cast("array<string>")
        )
        return try_element_at(start_by_dataset, "dataset")

    def _chunk_count(self) -> Column:
        return greatest(
            ceil(times.hours_between("start_time", self._now) / col("chunk_hours")),
            lit(0),
        )

    def _chunk_bounds(self, chunk_index: Column) -> dict[str, Column]:
        start = times.add_hours("start_time", chunk_index * col("chunk_hours"))
        end = least(times.add_hours(start, col("chunk_hours") - 1), self._now)
        return {"chunk_start": start, "chunk_end": end}


def floor_to_utc_hour(run_time: datetime) -> datetime:
    """Convert ``run_time`` to UTC and truncate it to the hour."""
    return times.as_utc(run_time).replace(minute=0, second=0, microsecond=0)


def to_fetch_requests(chunks: DataFrame) -> DataFrame:
    """Convert feed rows with a ``chunk_start`` and ``chunk_end`` into source requests for a downloader."""
    time_bounds = [
        date_format(time_col, times.ISO_ZULU_FORMAT)
        for time_col in ("chunk_start", "chunk_end")
    ]
    formatted_edges = [
        expr(f"format_number({edge}, '0.0################')") for edge in EDGES
    ]
    ranges = format_string(SUBSET_RANGES_TEMPLATE, *time_bounds, *formatted_edges)
    subset_expr = concat_ws(
        ",", *[concat(lit(variable), ranges) for variable in SOURCE_VARIABLES]
    )
    return chunks.select(
        "dataset",
        "chunk_start",
        "chunk_end",
        "source_id",
        subset_expr.alias("subset_expr"),
    )


def aggregate_chunk_stats(chunked_rows: DataFrame) -> DataFrame:
    """Return the latest observation time and row count of each non-empty chunk, including duplicates."""
    return chunked_rows.groupBy("dataset", "chunk_start").agg(
        F.max("obs_time").alias("last_time"),
        count("*").alias("rows_added"),
    )
