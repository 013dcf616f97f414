"""Partitioned Parquet tables with atomic appends and partition overwrites.

Spark's overwrite deletes the old files before the new ones are in place, and its append can leave a partial batch
visible. Here each write goes to its own folder, which becomes visible only once a small version file commits it::

    <table>/write=<id>.<codec>/resolution=2km/obs_day=2025-03-18/part-*.parquet
    <table>/_versions/0000000007.json

Data files are never modified or deleted, so a job can safely read the partitions it is overwriting. A table
supports one writer at a time.
"""

from __future__ import annotations

import bisect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tidewright.sizing import collect_if_small
from tidewright.sources.folders import HadoopFolder, ManagedFolder

logger = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 20_000_000
MAX_NAMED_PARTITIONS = 100_000
MAX_LIVE_WRITES = 16
DEFAULT_CODEC = "snappy"

# Predicate pushdown can skip a whole row group without reading its columns. This size is about a million observations.
ROW_GROUP_BYTES = 8 << 20

# Reading the folder as plain Parquet would also return superseded and uncommitted rows. This file makes such a read
# fail instead, because its folder name conflicts with the partition columns.
_WARNING_FILE = "read_with=tidewright/README.txt"
_WARNING = "Not every Parquet file here is live. The newest file in _versions lists the folders that are.\n"

# The folder name Spark uses for an empty partition value. Partition values here are never null.
_EMPTY_VALUE = "__HIVE_DEFAULT_PARTITION__"

Partition = tuple[str, ...]

# The sort columns within a partition, or a function that sorts each task's rows with the partition columns first.
SortSpec = Sequence[Column | str] | Callable[[DataFrame], DataFrame]


class MicroBatchId(NamedTuple):
    """Identifies a stream's micro-batch for idempotent writes. A table applies each batch at most once."""

    stream: str
    number: int


class ConcurrentWriteError(RuntimeError):
    """Another job modified the table after this one opened it. Nothing was committed; rerun the job."""


@dataclass
class TableVersion:
    """A table snapshot: the live writes per partition folder and the last committed batch per stream."""

    number: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def folders(self, predicate: Callable[[Partition], bool] | None = None) -> set[str]:
        """Return the live data folders of the partitions matching ``predicate``, relative to the table root."""
        selected = [
            folder
            for folder in self.writes
            if predicate is None or predicate(_parse_partition_values(folder))
        ]
        return {
            f"{write}/{folder}".rstrip("/")
            for folder in selected
            for write in self.writes[folder]
        }


class VersionedTable:
    """A snapshot of the table at ``path``, taken when it is opened and advanced by this instance's own writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self._folder = HadoopFolder(spark, self.path)
        self._versions = HadoopFolder(spark, f"{self.path}/_versions")
        self.version = self._latest_version()

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return self.version.number > 0

    def is_begun(self) -> bool:
        """Return whether the path holds a versioned table, even if only the files of an interrupted first write."""
        return self.exists() or bool(self._folder.glob("write=*"))

    def read(self, predicate: Callable[[Partition], bool] | None = None) -> DataFrame:
        """Read the table, pruning partitions before file listing if given a ``predicate`` on their string values."""
        return self.scan(self.version.folders(predicate))

    def read_touched_by(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions that writing ``rows`` would affect."""
        if not self.exists() or not self.partition_by:
            return self.read()
        return read_affected_partitions(self.read, rows, self.partition_by)

    def scan_difference(self, after: set[str], before: set[str]) -> DataFrame:
        """Return the rows in the ``after`` folders that are not in the ``before`` folders."""
        added_df = self.scan(after - before)
        return (
            added_df
            if before <= after
            else added_df.exceptAll(self.scan(before - after))
        )

    def scan(self, folders: Iterable[str]) -> DataFrame:
        """Read the given folders, which are relative to the table root."""
        paths = [f"{self.path}/{folder}" for folder in sorted(folders)]
        if not paths:
            # limit(0) tells the optimiser that the relation is empty, so it can eliminate joins with this table.
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if any(_EMPTY_VALUE in path for path in paths):
            df = df.fillna("", self.partition_by)
        return df.select(self.schema.names)

    def append(
        self, rows: DataFrame, order: SortSpec = (), batch: MicroBatchId | None = None
    ) -> DataFrame:
        """Append ``rows``, sorted by ``order`` within each file, and return them read back from storage.

        If a partition exceeds ``MAX_LIVE_WRITES``, its most recent small writes are compacted.
        """
        appended_df = self._write(
            rows, order, batch, DEFAULT_CODEC, supersedes=lambda _: False
        )
        fragmented = [
            folder
            for folder, writes in self.version.writes.items()
            if len(writes) > MAX_LIVE_WRITES
        ]
        if to_compact := {
            path for folder in fragmented for path in self._latest_small_writes(folder)
        }:
            self._write(
                self.scan(to_compact),
                order,
                None,
                DEFAULT_CODEC,
                supersedes=lambda path: path in to_compact,
            )
        return appended_df

    def replace(
        self,
        rows: DataFrame,
        order: SortSpec = (),
        batch: MicroBatchId | None = None,
        codec: str = DEFAULT_CODEC,
    ) -> DataFrame:
        """Overwrite the partitions present in ``rows`` and return the written rows read back from storage."""
        return self._write(rows, order, batch, codec, supersedes=lambda _: True)

    def codecs(self) -> dict[Partition, list[str]]:
        """Return the compression codec of each live write, by partition."""
        return {
            _parse_partition_values(folder): [
                write.rpartition(".")[2] for write in writes
            ]
            for folder, writes in self.version.writes.items()
        }

    def unreferenced_folders(self) -> list[str]:
        """List the folders this version does not reference: superseded, orphaned by a failed job, or in progress."""
        existing = self._folder.glob(
            _build_partition_glob(["write", *self.partition_by])
        )
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(existing) - self.version.folders())
        ]

    def _latest_small_writes(self, folder: str) -> list[str]:
        """Select the last two writes for compaction, then each earlier one while it is no larger than those combined.

        Comparing against the total size selected so far limits write amplification.
        """
        paths = [f"{write}/{folder}" for write in self.version.writes[folder]]
        sizes = list(map(self._folder.size_of, paths))
        start = len(paths) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return paths[start:]

    def _write(
        self,
        rows: DataFrame,
        order: SortSpec,
        batch: MicroBatchId | None,
        codec: str,
        supersedes: Callable[[str], bool],
    ) -> DataFrame:
        if (
            batch is not None
            and self.version.batches.get(batch.stream, -1) >= batch.number
        ):
            return self.scan([])

        # Rebalancing writes one file per small partition and splits a skewed one, such as a storm day, across tasks.
        output_df = rows.select(self.schema.names).hint("rebalance", *self.partition_by)
        if callable(order):
            output_df = order(output_df)
        elif order:
            output_df = output_df.sortWithinPartitions(*self.partition_by, *order)
        write_folder = ManagedFolder(self.spark, self.path, "write=", f".{codec}")
        writer = output_df.write.partitionBy(self.partition_by).option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            write_folder.path, compression=codec
        )

        folders = (
            write_folder.glob(_build_partition_glob(self.partition_by))
            if self.partition_by
            else [""]
        )
        if folders:
            self._publish(write_folder.name, folders, batch, supersedes)
        else:
            write_folder.remove()
        return self.scan(f"{write_folder.name}/{folder}" for folder in folders)

    def _publish(
        self,
        write: str,
        folders: list[str],
        batch: MicroBatchId | None,
        supersedes: Callable[[str], bool],
    ) -> None:
        """Commit a completed write as the next table version."""
        version = TableVersion(
            self.version.number + 1,
            dict(self.version.writes),
            dict(self.version.batches),
        )
        for folder in folders:
            retained = [
                previous
                for previous in version.writes.get(folder, [])
                if not supersedes(f"{previous}/{folder}")
            ]
            version.writes[folder] = [*retained, write]
        if batch is not None:
            version.batches[batch.stream] = batch.number
        try:
            if not self._folder.exists(_WARNING_FILE):
                self._folder.publish_text(_WARNING_FILE, _WARNING)
            self._versions.publish_text(
                _version_filename(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(self.path) from error
        self.version = version
        logger.info(
            "%s: version %d changed %d partitions",
            self.path,
            version.number,
            len(folders),
        )

    def _latest_version(self) -> TableVersion:
        """Load the latest version. Version numbers are contiguous, so exponential search avoids a directory listing."""

        def is_missing(number: int) -> bool:
            return not self._versions.exists(_version_filename(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            TableVersion(
                **json.loads(self._versions.read_text(_version_filename(number)))
            )
            if number
            else TableVersion()
        )


def read_affected_partitions(
    read_fn: Callable[..., DataFrame], rows: DataFrame, partition_by: list[str]
) -> DataFrame:
    """Use ``read_fn`` to read the table partitions that writing ``rows`` would affect."""
    affected_df = rows.select(partition_by).distinct()
    string_values_df = affected_df.select(
        [col(name).cast("string") for name in partition_by]
    )
    partition_rows = collect_if_small(string_values_df, MAX_NAMED_PARTITIONS)
    if partition_rows is None:
        table_df = read_fn()
        return table_df.join(affected_df, partition_by, "left_semi").select(
            table_df.columns
        )
    partitions = set(map(tuple, partition_rows))
    return read_fn(lambda partition: partition in partitions)


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"


def _build_partition_glob(columns: Sequence[str]) -> str:
    return "/".join(f"{name}=*" for name in columns)


def _parse_partition_values(folder: str) -> Partition:
    values = [segment.partition("=")[2] for segment in folder.split("/") if segment]
    return tuple("" if value == _EMPTY_VALUE else unquote(value) for value in values)
