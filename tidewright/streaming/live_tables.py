"""Summary tables maintained incrementally by streams. Results stay exact with late and out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_list,
    count,
    explode,
    flatten,
    isnull,
    lit,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tidewright.catalog import Catalog
from tidewright.functions import currents, geo, times
from tidewright.ingest.late_data import DELIVERY_ORDER
from tidewright.operators.filters import with_obs_day
from tidewright.operators.grouping import last_by, pack_within_partitions
from tidewright.schemas import CELL
from tidewright.sources.grid_csv import good_lines
from tidewright.sources.staging import stage
from tidewright.sources.stored import MicroBatchId, VersionedTable
from tidewright.streaming.running import StreamConfig, for_each_batch

LATEST_TILES_PER_DEGREE = 0.5

_RECENCY_ORDER = ["obs_time", *DELIVERY_ORDER, "u", "v"]


class LatestCurrents:
    """A table of the latest delivered reading for each cell.

    It is partitioned by tier and map tile, and each batch rewrites only the partitions it changes.
    """

    SCHEMA = """
        resolution string, lat float, lon float, obs_time timestamp, u float, v float, file_id bigint,
        landed_at timestamp, line_no int, tile_row int, tile_col int"""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(
            spark, path, self.SCHEMA, ["resolution", "tile_row", "tile_col"]
        )

    def follow(
        self, lines: DataFrame, catalog: Catalog, config: StreamConfig
    ) -> StreamingQuery:
        """Start a query that updates the table from a stream of landed lines."""
        return for_each_batch(good_lines(lines, catalog), config, self.absorb)

    def absorb(self, valid_df: DataFrame, batch: MicroBatchId | None = None) -> None:
        """Upsert valid lines, keeping the latest per cell. This is idempotent and independent of arrival order."""
        incoming_df = stage(_get_latest_per_cell(valid_df))
        existing_df = self.table.read_touched_by(incoming_df).select(
            *CELL, struct(*_RECENCY_ORDER).alias("held")
        )
        is_newer = isnull("held") | (struct(*_RECENCY_ORDER) > col("held"))
        updates_df = stage(
            incoming_df.join(existing_df, CELL, "left").filter(is_newer).drop("held")
        )
        merged_df = (
            self.table.read_touched_by(updates_df)
            .join(updates_df, CELL, "left_anti")
            .unionByName(updates_df)
        )
        self.table.replace(merged_df, ["lat", "lon"], batch)

    def read(self) -> DataFrame:
        """Return the latest reading for each cell, with its source file ID."""
        return self.table.read().drop("landed_at", "line_no", "tile_row", "tile_col")


class CoverageStats:
    """Row counts, distinct cell counts and speed statistics per tier and clock hour.

    The totals are additive. For exact distinct counts, a second table tracks the cells seen in each hour; a batch
    reads only the day partitions it affects.
    """

    TOTALS = """
        resolution string, hour_start timestamp, total_rows bigint, cells bigint, sum_speed double, max_speed double"""
    SEEN = "hour_start timestamp, resolution string, lat float, lon float, obs_day date"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.totals = VersionedTable(
            spark, f"{path}/totals", self.TOTALS, ["resolution"]
        )
        self.seen = VersionedTable(spark, f"{path}/seen", self.SEEN, ["obs_day"])

    def follow(self, observations: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start a query that updates the statistics from a stream of observations."""
        return for_each_batch(observations, config, self.absorb)

    def absorb(
        self, observations: DataFrame, batch: MicroBatchId | None = None
    ) -> None:
        """Merge one batch. Totals are committed before ``seen`` so that a retry still counts the batch's new cells."""
        hourly_df = with_obs_day(observations).withColumn(
            "hour_start", times.hour_start("obs_time")
        )
        increments_df = stage(
            hourly_df.groupBy("resolution", "hour_start", "obs_day").agg(
                count("*").alias("total_rows"),
                lit(0).alias("cells"),
                F.sum(currents.speed()).alias("sum_speed"),
                F.max(currents.speed()).alias("max_speed"),
            )
        )
        new_cells_df = stage(
            _find_new_cells(hourly_df, self.seen.read_touched_by(increments_df))
        )
        cell_counts_df = new_cells_df.select(
            "resolution", "hour_start", size("lons").alias("cells")
        )
        combined_df = (
            self.totals.read_touched_by(increments_df)
            .unionByName(increments_df.drop("obs_day"))
            .unionByName(cell_counts_df, allowMissingColumns=True)
        )
        totals_df = combined_df.groupBy("resolution", "hour_start").agg(
            F.sum("total_rows").alias("total_rows"),
            F.sum("cells").alias("cells"),
            F.sum("sum_speed").alias("sum_speed"),
            F.max("max_speed").alias("max_speed"),
        )
        self.totals.replace(totals_df, ["hour_start"], batch)
        self.seen.append(new_cells_df.withColumn("lon", explode("lons")), batch=batch)

    def read(self) -> DataFrame:
        """Return the statistics as of the last committed batch."""
        mean_speed = (col("sum_speed") / col("total_rows")).alias("mean_speed")
        return self.totals.read().select(
            "resolution", "hour_start", "total_rows", "cells", mean_speed, "max_speed"
        )


def _find_new_cells(incoming_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the distinct ``lons`` in ``incoming_df`` but not in ``seen_df``, per tier, hour and latitude.

    Cells are shuffled as longitude arrays, whose size is bounded by the width of the tier's grid.
    """
    group_keys = [name for name in seen_df.columns if name != "lon"]

    def collect_lons(cells_df: DataFrame, name: str) -> DataFrame:
        without_negative_zero = cells_df.withColumn(
            "lon", col("lon") + lit(0).cast("float")
        )
        return pack_within_partitions(
            without_negative_zero, group_keys, ["lon"]
        ).select(*group_keys, array_distinct("lon_list").alias(name))

    combined_df = collect_lons(incoming_df, "offered").unionByName(
        collect_lons(seen_df, "known"), allowMissingColumns=True
    )
    new_lons = array_except(
        *[flatten(collect_list(name)) for name in ("offered", "known")]
    )
    return combined_df.groupBy(group_keys).agg(new_lons.alias("lons"))


def _get_latest_per_cell(df: DataFrame) -> DataFrame:
    return last_by(df, CELL, _RECENCY_ORDER).withColumns(
        geo.tile_columns(LATEST_TILES_PER_DEGREE, "int")
    )
