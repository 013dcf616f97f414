"""Observation archive, partitioned by resolution tier and UTC day. Each tier is stored as a separate table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    input_file_name,
    isnull,
    unix_date,
    unix_micros,
    when,
)

from tidewright import schemas
from tidewright.catalog import Catalog, Feed
from tidewright.functions import times
from tidewright.operators.filters import (
    Box,
    with_obs_day,
    filter_by_box,
    filter_by_time,
)
from tidewright.operators.grouping import first_by
from tidewright.operators.repeats import deduplicate_readings, deduplicate_selectively
from tidewright.operators.z_order import sort_in_z_order
from tidewright.schemas import OBSERVATION, READING, TIER_DAY
from tidewright.session import run_concurrently
from tidewright.sizing import collect_if_small
from tidewright.sources.footers import read_tier_stats_from_footers
from tidewright.sources.split_table import PartitionFilter, ShardedTable
from tidewright.sources.staging import stage
from tidewright.sources.stored import Partition, VersionedTable

COLD_CODEC = "zstd"
MAX_LISTED_SNAPSHOTS = 20_000


class Archive:
    """Reads and writes the archive at ``path``. Writes touch only the affected tier and day partitions.

    Jobs that write to different tiers can run concurrently. Unattended jobs acquire leases on their tiers first.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ShardedTable(
            spark, path, f"{schemas.OBSERVATIONS}, obs_day date", TIER_DAY
        )

    def scan(
        self,
        resolution: str | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
        box: Box | None = None,
    ) -> DataFrame:
        """Read rows with their ``obs_day``, optionally filtered by tier, inclusive time range and bounding box."""
        first_day = times.as_utc(start).date() if start else date.min
        last_day = times.as_utc(end).date() if end else date.max

        def matches_partition(partition: Partition) -> bool:
            tier, day = partition
            return (
                resolution in (None, tier)
                and first_day <= date.fromisoformat(day) <= last_day
            )

        rows = filter_by_time(self.table.read(matches_partition), start, end)
        return rows if box is None else filter_by_box(rows, box)

    def last_day(self) -> DataFrame:
        """Read the latest day that has data, without listing or opening files for any other day."""
        latest_day = max((day for _, day in self.table.codecs()), default=None)
        return self.table.read(lambda partition: partition[1] == latest_day)

    def spans(self) -> DataFrame:
        """Return ``earliest``, ``latest`` and ``total_rows`` per non-empty tier, reading only Parquet footers."""
        tier_stats = (
            read_tier_stats_from_footers(self.table).toArrow()
            if self.table.exists()
            else []
        )
        schema = (
            "resolution string, earliest timestamp, latest timestamp, total_rows bigint"
        )
        return self.table.spark.createDataFrame(tier_stats, schema)

    def days_of(self, rows: DataFrame) -> DataFrame:
        """Read the tier and day partitions that ``rows`` belong to."""
        return self.table.read_touched_by(with_obs_day(rows))

    def snapshots_of(self, rows: DataFrame) -> DataFrame:
        """Read the stored snapshots that ``rows`` belong to, or a superset. A new hour has no stored rows."""
        return _read_matching_snapshots(self.table, rows, _list_snapshots(rows))

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` without deduplicating them, and return them as read back from storage."""
        return self.table.append(
            with_obs_day(rows.select(OBSERVATION)), _z_order_time_asc
        ).select(OBSERVATION)

    def missing(
        self, incoming_df: DataFrame, precedence: Sequence[str] = ()
    ) -> DataFrame:
        """Return the incoming readings not yet stored, deduplicated by ``precedence`` and then by lowest values."""
        return _exclude_existing_readings(
            _deduplicate_readings(incoming_df, precedence),
            self.snapshots_of(incoming_df),
        )

    def append_missing(
        self, incoming_df: DataFrame, precedence: Sequence[str] = ()
    ) -> DataFrame:
        """Append the :meth:`missing` readings and return them. This operation is idempotent."""
        return self._append_new(
            incoming_df, lambda tier_df: _deduplicate_readings(tier_df, precedence)
        )

    def load(self, observations: DataFrame, catalog: Catalog) -> DataFrame:
        """Bulk-load like :meth:`append_missing`, checking for duplicates first to avoid shuffling every row."""
        return self._append_new(
            observations, lambda tier_df: deduplicate_selectively(tier_df, catalog)
        )

    def merge(self, readings: DataFrame) -> DataFrame:
        """Upsert ``readings``, which must already be deduplicated, rewriting only the days that change.

        Returns the changed rows as read back, marked ``inserted`` or ``updated``, with their previous values.
        """
        incoming_df = stage(readings.select(OBSERVATION))
        existing_df = deduplicate_readings(
            self.snapshots_of(incoming_df)
        ).withColumnsRenamed({"u": "old_u", "v": "old_v"})
        changes_df = stage(
            incoming_df.join(existing_df, READING, "left").filter(
                "NOT (u <=> old_u AND v <=> old_v)"
            )
        )

        def upsert_tier(tier_table: VersionedTable, tier_df: DataFrame) -> DataFrame:
            unchanged_df = tier_table.read_touched_by(tier_df).join(
                tier_df, READING, "left_anti"
            )
            return tier_table.replace(
                unchanged_df.unionByName(tier_df), _z_order_time_asc
            )

        merged_df = self.table.change(
            with_obs_day(changes_df.select(OBSERVATION)), upsert_tier
        )
        outcome = when(isnull("old_u"), "inserted").otherwise("updated")
        written_changes_df = merged_df.join(changes_df.drop("u", "v"), READING)
        return written_changes_df.select(
            *READING, outcome.alias("outcome"), "old_u", "old_v", "u", "v"
        )

    def compact(self, catalog: Catalog, now: datetime) -> int:
        """Rewrite uncompacted cold partitions, compressed and sorted newest first, and return the partition count.

        Tiers leased by another job are skipped until the next run.
        """
        today = times.as_utc(now).date()

        def get_pending_partitions(feed: Feed) -> set[Partition]:
            first_warm_day = today - timedelta(days=feed.cold_after_days)
            return {
                (tier, day)
                for (tier, day), codecs in self.table.codecs().items()
                if tier == feed.resolution
                and date.fromisoformat(day) < first_warm_day
                and codecs != [COLD_CODEC]
            }

        def compact_tier(tier_table: VersionedTable, partitions: set[Partition]) -> int:
            tier_table.replace(
                tier_table.read(lambda partition: partition in partitions),
                _z_order_time_desc,
                codec=COLD_CODEC,
            )
            return len(partitions)

        feeds = {
            feed.resolution: feed for feed in catalog if get_pending_partitions(feed)
        }
        with self.table.claim(feeds) as locked_tiers:
            tasks = [
                partial(
                    compact_tier,
                    self.table.parts[tier],
                    get_pending_partitions(feeds[tier]),
                )
                for tier in feeds.keys() - locked_tiers
            ]
            return sum(run_concurrently(self.table.spark, *tasks))

    def inventory(self) -> DataFrame:
        """Return the row count, snapshot count, time range, mean velocity and file count per tier and day."""
        per_file_and_time = (
            self.scan()
            .withColumn("file", input_file_name())
            .groupBy(*TIER_DAY, "obs_time", "file")
            .agg(
                count("*").alias("row_count"),
                F.sum("u").alias("sum_u"),
                F.sum("v").alias("sum_v"),
            )
        )
        return per_file_and_time.groupBy(TIER_DAY).agg(
            F.sum("row_count").alias("total_rows"),
            count_distinct("obs_time").alias("snapshots"),
            F.min("obs_time").alias("earliest"),
            F.max("obs_time").alias("latest"),
            (F.sum("sum_u") / F.sum("row_count")).alias("mean_u"),
            (F.sum("sum_v") / F.sum("row_count")).alias("mean_v"),
            count_distinct("file").alias("data_files"),
        )

    def _append_new(
        self, incoming_df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        snapshots = _list_snapshots(incoming_df)

        def append_to_tier(tier_table: VersionedTable, tier_df: DataFrame) -> DataFrame:
            return tier_table.append(
                with_obs_day(
                    _exclude_existing_readings(
                        deduplicate(tier_df),
                        _read_matching_snapshots(tier_table, tier_df, snapshots),
                    )
                ),
                _z_order_time_asc,
            )

        tiers = (
            None
            if snapshots is None
            else {snapshot.resolution for snapshot in snapshots}
        )
        return self.table.change(incoming_df, append_to_tier, tiers).select(OBSERVATION)


# Data source for serving requests: a stored archive or a plain DataFrame of observations.
ArchiveSource = Archive | DataFrame


def read_request_window(
    source: ArchiveSource, requests: DataFrame, margin_minutes: int
) -> DataFrame:
    """Read at least the days that ``requests`` span. An archive is pruned with :func:`build_date_partition_filter`."""
    return (
        source.table.read(build_date_partition_filter(requests, margin_minutes))
        if isinstance(source, Archive)
        else source
    )


def build_date_partition_filter(
    requests: DataFrame, margin_minutes: int
) -> PartitionFilter:
    """Build a partition filter from the earliest ``start_time`` to the latest ``end_time``, padded on both sides."""
    start = times.add_minutes(F.min("start_time"), -margin_minutes)
    end = times.add_minutes(F.max("end_time"), margin_minutes)
    first_day, last_day = requests.agg(
        *(unix_date(times.utc_day(bound)) for bound in (start, end))
    ).first()
    epoch_days = range(0) if first_day is None else range(first_day, last_day + 1)
    return (
        lambda partition: (date.fromisoformat(partition[1]) - date(1970, 1, 1)).days
        in epoch_days
    )


def _deduplicate_readings(
    incoming_df: DataFrame, precedence: Sequence[str]
) -> DataFrame:
    return first_by(incoming_df, READING, [*precedence, "u", "v"]).select(OBSERVATION)


def _exclude_existing_readings(
    readings: DataFrame, existing_df: DataFrame
) -> DataFrame:
    return readings.join(existing_df.select(READING).distinct(), READING, "left_anti")


def _list_snapshots(rows: DataFrame) -> list[Row] | None:
    snapshots_df = (
        with_obs_day(rows)
        .select(*TIER_DAY, unix_micros("obs_time").alias("micros"))
        .distinct()
    )
    return collect_if_small(snapshots_df, MAX_LISTED_SNAPSHOTS)


def _read_matching_snapshots(
    table: ShardedTable | VersionedTable, rows: DataFrame, snapshots: list[Row] | None
) -> DataFrame:
    if snapshots is None:
        return table.read_touched_by(with_obs_day(rows))
    partitions = {
        (snapshot.resolution, snapshot.obs_day.isoformat()) for snapshot in snapshots
    }
    pruned_df = table.read(lambda partition: partition in partitions)
    return pruned_df.filter(
        times.is_in_timestamps("obs_time", {snapshot.micros for snapshot in snapshots})
    )


def _z_order_time_asc(rows: DataFrame) -> DataFrame:
    """Sort by time and Z-order so that Parquet statistics enable data skipping on time and location."""
    return sort_in_z_order(rows, *TIER_DAY, "obs_time")


def _z_order_time_desc(rows: DataFrame) -> DataFrame:
    return sort_in_z_order(rows, *TIER_DAY, desc("obs_time"))
