"""Time and spatial filters for the archive, with predicates that are pushed down to the Parquet scan."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    unix_date,
    unix_micros,
    xxhash64,
)

from tidewright.functions import geo, times
from tidewright.functions.numbers import all_finite, to_exact_double
from tidewright.kernels.covering import compute_covering_boxes
from tidewright.schemas import EDGES, OBSERVATION
from tidewright.sizing import collect_if_small
from tidewright.sources.staging import stage_for_join

# Granularity of the time and spatial predicates pushed down to a scan. These affect only I/O, not results.
MAX_LISTED_DAYS = 5_000
MAX_TIME_RANGES = 8
SPANS_MERGED = 32
MAX_SCAN_BOXES = 16


class Box(NamedTuple):
    """Inclusive bounds in degrees."""

    south: float
    north: float
    west: float
    east: float


def with_obs_day(rows: DataFrame) -> DataFrame:
    """Add ``obs_day``, unless the rows come from a partitioned archive and have it already."""
    return (
        rows
        if "obs_day" in rows.columns
        else rows.withColumn("obs_day", times.utc_day("obs_time"))
    )


def filter_finite_positions(observations: DataFrame) -> DataFrame:
    """Select the six observation columns and keep the rows with finite coordinates."""
    return observations.select(OBSERVATION).filter(all_finite("lat", "lon"))


def filter_by_time(
    observations: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Keep the rows between ``start`` and ``end``. Both bounds are inclusive and optional."""
    if start is not None:
        observations = observations.filter(
            col("obs_time") >= times.timestamp_literal(start)
        )
    if end is not None:
        observations = observations.filter(
            col("obs_time") <= times.timestamp_literal(end)
        )
    return observations


def filter_by_box(observations: DataFrame, box: Box) -> DataFrame:
    """Keep the rows whose exact position lies in ``box``."""
    return SpatialFilter([box]).rows(observations)


class SpatialFilter(NamedTuple):
    """A scan filter made of a few ``boxes`` that cover all requested boxes.

    A single bounding box around distant requests would scan all the data between them. Several boxes skip most of it.
    """

    boxes: Sequence[Box]

    @classmethod
    def covering(cls, boxes: pa.Table) -> SpatialFilter:
        """Build a filter covering an in-memory table of boxes. As in Spark, NaN is greater than any number."""
        edges = np.column_stack([boxes[edge].to_numpy() for edge in EDGES])
        return cls(
            [
                Box(*box)
                for box in compute_covering_boxes(
                    np.where(np.isnan(edges), np.inf, edges), MAX_SCAN_BOXES
                ).tolist()
            ]
        )

    @classmethod
    def requested_by(cls, boxes: DataFrame) -> SpatialFilter:
        """Build a filter covering any number of boxes, first merged in Spark to at most one per square degree."""
        corner_keys = [
            expr("floor(least(greatest(south, -90), 90))"),
            expr("floor(least(greatest(west, -180), 180))"),
        ]
        merged = (
            boxes.filter("south <= north AND west <= east")
            .groupBy(corner_keys)
            .agg(*geo.enclosing_box_aggs())
        )
        return cls.covering(merged.toArrow())

    def rows(self, observations: DataFrame) -> DataFrame:
        """Keep the rows whose exact position lies in any of the boxes."""
        return observations.filter(
            self._overlap(
                to_exact_double("lat"),
                to_exact_double("lat"),
                to_exact_double("lon"),
                to_exact_double("lon"),
            )
        )

    def tiles(self, tiles: DataFrame) -> DataFrame:
        """Keep the tiles whose bounds overlap any of the boxes."""
        return tiles.filter(self._overlap(*map(col, EDGES)))

    def _overlap(
        self, south: Column, north: Column, west: Column, east: Column
    ) -> Column:
        boxes = [Box(*map(float, box)) for box in self.boxes]
        predicates = [
            (north >= box.south)
            & (south <= box.north)
            & (east >= box.west)
            & (west <= box.east)
            for box in boxes
        ]
        return reduce(operator.or_, predicates, lit(False))


class TimeWindowFilter:
    """A scan filter built from each request's ``tier`` (null matches any), ``window_start`` and ``window_end``.

    A partitioned archive is joined with the requested days to trigger dynamic partition pruning, which works for any
    number of days. A few time ranges covering all requests also prune row groups within files. The filter only
    reduces I/O: non-matching rows may remain.
    """

    def __init__(self, requests: DataFrame) -> None:
        self._days = _split_windows_by_day(requests)
        spans = _merge_spans_by_period(self._days, col("day"))
        while (collected_spans := collect_if_small(spans, MAX_LISTED_DAYS)) is None:
            spans = _merge_spans_by_period(spans, expr(f"day DIV {SPANS_MERGED}"))
        self._spans = sorted(collected_spans, key=lambda span: span.first)
        self._name_tiers = all(span.name_tiers for span in collected_spans)

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to a superset of those with a requested ``resolution`` and ``obs_time``."""
        if not self._spans:
            return rows.limit(0)
        rows = rows.filter(_is_within_any_span(self._spans))
        if self._name_tiers:
            min_tier = min(span.lowest for span in self._spans)
            max_tier = max(span.highest for span in self._spans)
            rows = rows.filter(col("resolution").between(min_tier, max_tier))
        if "obs_day" not in rows.columns:
            return rows
        return rows.join(
            self._partitions,
            self._key("resolution", col("obs_day")) == col("asked"),
            "left_semi",
        )

    @cached_property
    def _partitions(self) -> DataFrame:
        partition_key = self._key("lowest", date_from_unix_date("day")).alias("asked")
        # Dynamic partition pruning only applies if this side of the join has a filter of its own.
        return stage_for_join(self._days.groupBy(partition_key).count()).filter(
            "count > 0"
        )

    def _key(self, tier: str, day: Column) -> Column:
        """Build the join key. Spark prunes on each key separately, so tier and day are combined to prune as a pair."""
        return xxhash64(tier, day) if self._name_tiers else day


def filter_to_request_windows(
    observations: DataFrame, requests: DataFrame
) -> DataFrame:
    """Prefilter the archive to the requested tiers and time windows using :class:`TimeWindowFilter`."""
    return TimeWindowFilter(requests).narrow(observations)


def filter_to_snapshots(observations: DataFrame, rows: DataFrame) -> DataFrame:
    """Prefilter the archive by the ``resolution`` and ``obs_time`` values in ``rows``. Other rows may remain."""
    windows = rows.selectExpr(
        "resolution AS tier", "obs_time AS window_start", "obs_time AS window_end"
    )
    return filter_to_request_windows(observations, windows)


def _split_windows_by_day(requests: DataFrame) -> DataFrame:
    """Split each request by ``day``, with its ``first``/``last`` microsecond and ``lowest``/``highest`` tier."""
    day_micros = 24 * times.MICROS_PER_HOUR
    start = unix_micros("window_start")
    end = unix_micros("window_end")
    midnight = col("day") * day_micros
    days = sequence(
        *(unix_date(times.utc_day(bound)) for bound in ("window_start", "window_end"))
    )
    return (
        requests.filter(start <= end)
        .withColumn("day", explode(days))
        .select(
            "day",
            greatest(start, midnight).alias("first"),
            least(end, midnight + day_micros - 1).alias("last"),
            *(col("tier").alias(name) for name in ("lowest", "highest")),
            isnotnull("tier").alias("name_tiers"),
        )
    )


def _merge_spans_by_period(spans: DataFrame, period: Column) -> DataFrame:
    agg_funcs = {
        "first": F.min,
        "last": F.max,
        "lowest": F.min,
        "highest": F.max,
        "name_tiers": F.min,
    }
    return spans.groupBy(period.alias("day")).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def _is_within_any_span(spans: list[Row]) -> Column:
    """Build an ``obs_time`` predicate covering the sorted spans, excluding only the widest gaps between them."""
    gaps, max_end = [], spans[0].last
    for span in spans:
        if span.first > max_end + 1:
            gaps.append((max_end, span.first))
        max_end = max(max_end, span.last)
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_TIME_RANGES - 1]
    bounds = [
        f"timestamp_micros({bound})"
        for bound in sorted([spans[0].first, *sum(widest_gaps, ()), max_end])
    ]
    ranges = [
        f"obs_time >= {start} AND obs_time <= {end}"
        for start, end in zip(bounds[::2], bounds[1::2])
    ]
    return expr(" OR ".join(ranges))
