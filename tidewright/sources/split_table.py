"""A table sharded into one versioned table per tier or dataset, so that jobs on different shards never conflict.

Shards share only a parent folder and are read together in a single scan::

    <path>/table=of-2km/<versioned table of all rows whose first partition column is 2km>
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewright.session import run_concurrently
from tidewright.sources.claims import acquire_leases
from tidewright.sources.folders import HadoopFolder
from tidewright.sources.stored import (
    SortSpec,
    Partition,
    VersionedTable,
    read_affected_partitions,
)

logger = logging.getLogger(__name__)

PART_COLUMN = "table"
CLAIMS_FOLDER = "_claims"
BUSY_PAUSE_SECONDS = 10

_PART_PREFIX = f"{PART_COLUMN}=of-"

PartitionFilter = Callable[[Partition], bool]


class ShardedTable:
    """A table at ``path`` with one single-writer shard in ``parts`` per value of the first ``partition_by`` column.

    Writes are atomic within each shard. Reads see the shards as of when they were opened or last refreshed.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ) -> None:
        self._open = partial(
            VersionedTable, spark, schema=schema, partition_by=partition_by
        )
        self._whole = self._open(path)
        if self._whole.exists():
            raise ValueError(
                f"{path} holds one undivided table; read it as a StoredTable and copy it to a new path"
            )
        self.spark, self.path, self.key = spark, self._whole.path, partition_by[0]
        self.refresh()

    def refresh(self) -> None:
        """Reload the shards to pick up commits from other jobs."""
        names = HadoopFolder(self.spark, self.path).glob(f"{_PART_PREFIX}*")
        self.parts = {
            unquote(name.removeprefix(_PART_PREFIX)): self._open(f"{self.path}/{name}")
            for name in names
        }

    @contextmanager
    def claim(self, values: Collection[str]) -> Iterator[list[str]]:
        """Hold exclusive write leases on these shards for the block, and yield the values locked by other jobs.

        The table is refreshed on entry, so reads of the leased shards stay current throughout the block.
        """
        lease_folders = {
            value: f"{self.path}/{CLAIMS_FOLDER}/{_name(value)}" for value in values
        }
        with acquire_leases(self.spark, lease_folders.values()) as acquired:
            self.refresh()
            yield [value for value in values if lease_folders[value] not in acquired]

    def in_turn[T](
        self, values: Collection[str], process_fn: Callable[[set[str]], T]
    ) -> list[T]:
        """Call ``process_fn`` on the available shards under :meth:`claim`, then on the rest as they are released."""
        results, pending = [], values
        while pending:
            with self.claim(pending) as locked:
                if acquired := set(pending) - set(locked):
                    results.append(process_fn(acquired))
            if pending := locked:
                logger.info(
                    "waiting for another run to finish with %s", ", ".join(pending)
                )
                time.sleep(BUSY_PAUSE_SECONDS)
        return results

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(shard.exists() for shard in self.parts.values())

    def is_begun(self) -> bool:
        """Return whether any shard is present, even if it holds only files from an interrupted first write."""
        return bool(self.parts)

    def folders(self, partition_filter: PartitionFilter | None = None) -> set[str]:
        """Return the live data folders, relative to ``path``, of the partitions matching ``partition_filter``."""
        return {
            f"{_name(value)}/{folder}"
            for value, shard in self.parts.items()
            for folder in shard.version.folders(partition_filter)
        }

    def scan(self, folders: set[str]) -> DataFrame:
        """Read a subset of the table's :meth:`folders`."""
        return self._whole.scan(folders)

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Read all shards, listing only partitions whose string values match ``partition_filter``, if given."""
        return self.scan(self.folders(partition_filter))

    def read_touched_by(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions that ``rows`` would be written to."""
        return (
            read_affected_partitions(self.read, rows, self._whole.partition_by)
            if self.exists()
            else self.read()
        )

    def read_added_since(self, previous_folders: set[str]) -> DataFrame:
        """Read the rows added since :meth:`folders` returned ``previous_folders``."""
        return self._whole.scan_difference(self.folders(), previous_folders)

    def change(
        self,
        rows: DataFrame,
        write_fn: Callable[[VersionedTable, DataFrame], DataFrame],
        values: Collection[str] | None = None,
    ) -> DataFrame:
        """Call ``write_fn`` concurrently with each affected shard and its subset of ``rows``, and union the results.

        Pass the shard key ``values``, if known, to avoid an extra scan of ``rows``.
        """
        if values is None:
            values = [value for (value,) in rows.select(self.key).distinct().collect()]
        for value in set(values) - set(self.parts):
            self.parts[value] = self._open(f"{self.path}/{_name(value)}")
        tasks = [
            partial(write_fn, self.parts[value], rows.filter(col(self.key) == value))
            for value in values
        ]
        return reduce(
            DataFrame.union, run_concurrently(self.spark, *tasks) or [self.scan(set())]
        )

    def append(self, rows: DataFrame, order: SortSpec = ()) -> DataFrame:
        """Append ``rows`` to their shards, and return them as read back from storage."""
        return self.change(rows, lambda shard, shard_df: shard.append(shard_df, order))

    def codecs(self) -> dict[Partition, list[str]]:
        """Return the compression codec of each live write, per partition."""
        return {
            partition: codecs
            for shard in self.parts.values()
            for partition, codecs in shard.codecs().items()
        }

    def unreferenced_folders(self) -> list[str]:
        """Return folders that no shard references: superseded, orphaned by an interrupted job, or being written."""
        return [
            folder
            for shard in self.parts.values()
            for folder in shard.unreferenced_folders()
        ]


def _name(value: str) -> str:
    return _PART_PREFIX + quote(value, safe="")
