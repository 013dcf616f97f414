"""Bulk import of observations into an archive that other jobs may be writing to concurrently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidewright.catalog import Catalog
from tidewright.sources.archive import Archive
from tidewright.sources.tile_counts import TileCounts


def import_observations(
    observations: DataFrame, archive: Archive, catalog: Catalog
) -> int:
    """Append readings missing from the archive, update the tile counts and return the number of rows added.

    Unlocked tiers are loaded immediately, and the rest once other runs release them. The ingest log is not modified.
    """

    def load_tiers(tiers: set[str]) -> int:
        folders_before = archive.table.folders()
        appended = archive.load(
            observations.filter(col("resolution").isin(tiers)), catalog
        )
        TileCounts(archive, catalog).update(folders_before)
        return appended.count()

    tiers = [tier for (tier,) in observations.select("resolution").distinct().collect()]
    return sum(archive.table.in_turn(tiers, load_tiers))
