"""Match requests to snapshots by time and tier, before any cell data is read.

Requests have an inclusive ``window_start`` and ``window_end``, and a nullable ``tier``. A null tier matches any tier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    monotonically_increasing_id,
    rank,
    sequence,
    spark_partition_id,
    unix_seconds,
    when,
    xxhash64,
)

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.operators.filters import (
    SpatialFilter,
    TimeWindowFilter,
    filter_finite_positions,
)
from tidewright.schemas import SNAPSHOT
from tidewright.session import run_concurrently
from tidewright.sizing import broadcast_if_small
from tidewright.sources.staging import stage_with_metrics, stage_for_join

# Maximum snapshot size for a single task, in rows (about 12 MB). Larger snapshots are split across tasks.
WHOLE_SNAPSHOT_ROWS = 500_000

# Used to estimate how many scan tasks a snapshot spans when no scan is run. Tends to overestimate the task count.
ROWS_PER_SCAN_TASK = 250_000


class SnapshotList:
    """A superset of the snapshots matching ``requests``, exposed as a ``table`` with their ID and ``row_count``.

    Joins use this list to decide which snapshots to split. Row counts are summed from the precomputed ``sizes`` if
    provided, and otherwise come from scanning two run-length encoded columns of every row.
    ``observations`` holds the snapshots' stored rows, and ``most_tasks`` is the maximum scan task count per snapshot.
    """

    def __init__(
        self,
        observations: DataFrame,
        requests: DataFrame,
        sizes: DataFrame | None = None,
    ) -> None:
        time_filter = TimeWindowFilter(requests)
        filtered = time_filter.narrow(observations)
        row_counts = (
            _count_snapshot_rows(filtered)
            if sizes is None
            else _sum_snapshot_sizes(time_filter.narrow(sizes))
        )
        table, metrics = stage_with_metrics(
            row_counts.withColumn("snapshot_id", monotonically_increasing_id()),
            snapshots=count("*"),
            large_snapshots=count_if(is_large_snapshot()),
            small_rows=F.sum(when(~is_large_snapshot(), col("row_count"))),
            most_tasks=F.max("tasks"),
        )
        self.count = metrics["snapshots"]
        self.observations = filter_finite_positions(filtered)
        self.table = broadcast_if_small(table.drop("tasks"), self.count)
        self.most_tasks = metrics["most_tasks"]
        self.small_rows = metrics["small_rows"]
        self.has_large = metrics["large_snapshots"] > 0

    def rows_asked_by(self, matches: DataFrame) -> DataFrame:
        """Return the stored rows of the listed snapshots that are referenced in ``matches``."""
        snapshot_keys = broadcast_if_small(
            matches.select(SNAPSHOT).distinct(), self.count
        )
        return self.observations.join(snapshot_keys, SNAPSHOT, "left_semi")


class RequestedBoxFilter:
    """A scan filter for bounding boxes with non-null tiers that does not require listing the snapshots first.

    Times are bucketed into *slots*: one for each exact hour or half hour, and one for each interval between them. A few
    boxes covering all requests are pushed down to the scan to skip row groups and pages for other locations.
    """

    def __init__(self, boxes: DataFrame) -> None:
        slots = explode(sequence(_time_slot("window_start"), _time_slot("window_end")))
        hashed = boxes.select("tier", slots.alias("slot")).select(
            xxhash64("tier", "slot").alias("tier_slot")
        )
        self._windows, self._places, self._slots = run_concurrently(
            boxes.sparkSession,
            lambda: TimeWindowFilter(boxes),
            lambda: SpatialFilter.requested_by(boxes),
            lambda: stage_for_join(hashed.distinct()),
        )

    def rows(self, observations: DataFrame) -> DataFrame:
        """Return a superset of the stored rows needed by the boxes."""
        return self._in_slots(self._places.rows(observations))

    def tiles(self, tile_counts: DataFrame) -> DataFrame:
        """Return a superset of the tiles needed by the boxes."""
        return self._in_slots(self._places.tiles(tile_counts))

    def _in_slots(self, rows: DataFrame) -> DataFrame:
        join_condition = xxhash64("resolution", _time_slot("obs_time")) == col(
            "tier_slot"
        )
        return self._windows.narrow(rows).join(self._slots, join_condition, "left_semi")


def is_large_snapshot() -> Column:
    """Return whether a snapshot's ``row_count`` is too large for a single task."""
    return col("row_count") > WHOLE_SNAPSHOT_ROWS


def join_snapshots_in_window(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each request to the snapshots in its window and tier, running the range join as an equi-join on the hour."""
    return (
        requests.filter("window_start <= window_end")
        .withColumn(
            "hour", explode(times.epoch_hour_range("window_start", "window_end"))
        )
        .join(snapshots.withColumn("hour", times.epoch_hour("obs_time")), "hour")
        .filter(
            "obs_time BETWEEN window_start AND window_end AND (tier IS NULL OR tier = resolution)"
        )
        .drop("hour", "tier", "window_start", "window_end")
    )


def filter_to_finest_tier(
    matches: DataFrame, catalog: Catalog, keys: Sequence[str]
) -> DataFrame:
    """Keep only the rows from the finest tier available for each request."""
    tier_window = Window.partitionBy(*keys).orderBy(catalog.tier_rank(), "resolution")
    return (
        matches.withColumn("tier_place", rank().over(tier_window))
        .filter("tier_place = 1")
        .drop("tier_place")
    )


def _count_snapshot_rows(rows: DataFrame) -> DataFrame:
    task_counts = (
        rows.withColumn("task", spark_partition_id()).groupBy(*SNAPSHOT, "task").count()
    )
    return task_counts.groupBy(SNAPSHOT).agg(
        F.sum("count").alias("row_count"), count("*").alias("tasks")
    )


def _sum_snapshot_sizes(sizes: DataFrame) -> DataFrame:
    totals = sizes.groupBy(SNAPSHOT).agg(F.sum("row_count").alias("row_count"))
    return totals.withColumn("tasks", ceil(col("row_count") / ROWS_PER_SCAN_TASK))


def _time_slot(time: str) -> Column:
    half_hours = unix_seconds(time) / (times.SECONDS_PER_HOUR / 2)
    return floor(half_hours) + ceil(half_hours)
