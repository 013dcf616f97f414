"""Per-tile row counts and bounding boxes for the archive, precomputed at load time so lookups can reuse them.

Archive writes are immutable, so each write's counts are stored as a plain Parquet table that never goes stale. If a
write has no counts, for example after an interrupted job or a grid change, they are computed on read. Query results
therefore do not depend on which counts are stored.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidewright.catalog import Catalog
from tidewright.operators import boxes
from tidewright.operators.filters import with_obs_day
from tidewright.operators.tile_index import count_tiles
from tidewright.schemas import TIER_DAY
from tidewright.session import run_concurrently
from tidewright.sources.archive import Archive
from tidewright.sources.folders import HadoopFolder, ManagedFolder
from tidewright.sources.split_table import PartitionFilter

TILES_FOLDER = "_tiles"

# Manifest of the table's partition folders. It is written last, so it also serves as a completion marker.
_PARTITION_LISTING = "_partitions"


class TileCounts:
    """Tile counts for ``archive``, using the grids defined in ``catalog``."""

    def __init__(self, archive: Archive, catalog: Catalog) -> None:
        self._rows, self._catalog = archive.table, catalog
        self._folder = HadoopFolder(
            archive.table.spark, f"{archive.table.path}/{TILES_FOLDER}"
        )

    def update(self, excluded_folders: set[str] = frozenset()) -> None:
        """Compute and store counts for the writes that have none, skipping the archive's ``excluded_folders``."""
        writes = self._by_write(self._rows.folders() - excluded_folders)
        run_concurrently(
            self._rows.spark,
            *(partial(self._count, *write) for write in writes.items()),
        )

    def read(self, predicate: PartitionFilter | None = None) -> DataFrame:
        """Return the bounding box and ``row_count`` per tile and write, for the partitions matching ``predicate``."""
        stored_df, uncounted_folders = self._stored(predicate)
        computed_df = self._counts_of(uncounted_folders)
        return computed_df if stored_df is None else stored_df.union(computed_df)

    def sizes(self, predicate: PartitionFilter | None = None) -> DataFrame | None:
        """Return partial counts that sum to each snapshot's ``row_count`` in any tier, or None if none are stored."""
        stored_df, uncounted_folders = self._stored(predicate)
        if stored_df is None:
            return None
        snapshot_keys = [*TIER_DAY, "obs_time"]
        return stored_df.select(*snapshot_keys, "row_count").union(
            self._rows.scan(uncounted_folders).select(*snapshot_keys, lit(1))
        )

    def _stored(
        self, predicate: PartitionFilter | None
    ) -> tuple[DataFrame | None, set[str]]:
        """Return the stored counts, if any, and the archive folders they do not cover."""
        uncounted_folders = self._rows.folders(predicate)
        paths = []
        writes = self._by_write(uncounted_folders)
        manifests = run_concurrently(
            self._rows.spark, *(partial(self._partitions, prefix) for prefix in writes)
        )
        for folders, partitions in zip(writes.values(), manifests):
            if partitions is not None:
                uncounted_folders -= folders
                paths += [
                    partitions[partition]
                    for partition in map(_get_partition_path, folders)
                    if partition in partitions
                ]
        if not paths:
            return None, uncounted_folders
        schema = self._counts_of(set()).schema
        reader = self._rows.spark.read.schema(schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(schema.names), uncounted_folders

    def _by_write(self, folders: set[str]) -> dict[str, set[str]]:
        """Group ``folders`` by the path prefix of their counts, dropping those whose tier is not in the catalog."""
        writes = defaultdict(set)
        for feed in self._catalog:
            grid = f"{feed.lat_step}x{feed.lon_step}x{boxes.TILING.cells}"
            for folder in folders & self._rows.folders(
                lambda partition, tier=feed.resolution: partition[0] == tier
            ):
                writes[f"{_get_write_folder(folder)}/counts={grid}-"].add(folder)
        return writes

    def _partitions(self, prefix: str) -> dict[str, str] | None:
        """Map each partition of a write's counts to its path, or return None if the counts were never completed."""
        for manifest in self._folder.glob(f"{prefix}*/{_PARTITION_LISTING}"):
            table_path = (
                f"{self._folder.path}/{manifest.removesuffix(_PARTITION_LISTING)}"
            )
            return {
                partition: table_path + partition
                for partition in self._folder.read_text(manifest).splitlines()
            }
        return None

    def _count(self, prefix: str, folders: set[str]) -> None:
        if self._partitions(prefix) is None:
            parent, _, name = f"{self._folder.path}/{prefix}".rpartition("/")
            output_folder = ManagedFolder(self._rows.spark, parent, name)
            counts_df = (
                self._counts_of(folders)
                .hint("rebalance", *TIER_DAY)
                .sortWithinPartitions(*TIER_DAY, "obs_time")
            )
            counts_df.write.partitionBy(TIER_DAY).parquet(output_folder.path)
            output_folder.publish_text(
                _PARTITION_LISTING, "\n".join(output_folder.glob("*=*/*=*"))
            )

    def _counts_of(self, folders: set[str]) -> DataFrame:
        return with_obs_day(
            count_tiles(self._rows.scan(folders), self._catalog, boxes.TILING)
        )


def list_orphaned_count_folders(archive: Archive) -> list[str]:
    """List the count folders of writes that the archive no longer references."""
    folder = HadoopFolder(archive.table.spark, f"{archive.table.path}/{TILES_FOLDER}")
    orphaned = set(folder.glob("*/*")) - set(
        map(_get_write_folder, archive.table.folders())
    )
    return [f"{folder.path}/{write}" for write in sorted(orphaned)]


def _get_write_folder(folder: str) -> str:
    return folder.rsplit("/", len(TIER_DAY))[0]


def _get_partition_path(folder: str) -> str:
    return folder.removeprefix(f"{_get_write_folder(folder)}/")
