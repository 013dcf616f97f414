"""A materialized table of daily cell means, refreshed incrementally as new and late files reach the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tidewright.analytics.statistics import count_and_mean_aggs
from tidewright.operators.filters import with_obs_day
from tidewright.operators.repeats import deduplicate_readings
from tidewright.schemas import CELL, OBSERVATION, TIER_DAY
from tidewright.sources.archive import Archive
from tidewright.sources.staging import stage
from tidewright.sources.stored import VersionedTable

_CELL_DAY_KEYS = [*CELL, "obs_day"]


class DailyMeansTable:
    """Reading count and mean current per cell and day, partitioned by tier and day like the archive."""

    SCHEMA = "resolution string, lat float, lon float, obs_day date, readings bigint, mean_u double, mean_v double"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, self.SCHEMA, TIER_DAY)

    def build(self, readings: DataFrame) -> DataFrame:
        """Compute daily means from deduplicated readings, overwrite their partitions and return the rows read back."""
        means = (
            with_obs_day(readings).groupBy(_CELL_DAY_KEYS).agg(*count_and_mean_aggs())
        )
        return self.table.replace(means, ["lat", "lon"])

    def refresh(self, incoming: DataFrame, archive: Archive) -> DataFrame:
        """Add the incoming readings missing from ``archive`` to both tables, rewriting only the affected partitions.

        Partitions are fully recomputed and the archive is written last, so a failed refresh can be retried
        without double counting. Returns the rows for the cells and days that received new readings.
        """
        new_readings = stage(archive.missing(stage(incoming.select(OBSERVATION))))
        refreshed = self.build(
            deduplicate_readings(archive.days_of(new_readings)).unionByName(
                new_readings
            )
        )
        archive.append(new_readings)

        new_counts = (
            with_obs_day(new_readings)
            .groupBy(_CELL_DAY_KEYS)
            .agg(count("*").alias("new_readings"))
        )
        return refreshed.join(new_counts, _CELL_DAY_KEYS).select(
            *_CELL_DAY_KEYS, "readings", "new_readings", "mean_u", "mean_v"
        )
