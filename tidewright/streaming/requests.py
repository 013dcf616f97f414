"""Streaming request jobs: answer point requests on arrival, and join pending area requests with later files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    rint,
    sequence,
    size,
    when,
    zip_with,
)
from pyspark.sql.streaming import StreamingQuery

from tidewright import schemas
from tidewright.catalog import Catalog
from tidewright.functions import geo, times
from tidewright.lookups import areas, points, validation
from tidewright.operators import containment
from tidewright.operators.grouping import pack_within_partitions
from tidewright.sizing import spread
from tidewright.sources.grid_csv import good_lines
from tidewright.sources.staging import stage
from tidewright.sources.stored import MicroBatchId, VersionedTable
from tidewright.streaming.running import StreamConfig, for_each_batch

MAX_WAIT_HOURS = 12

# Both inputs arrive in order. The delay only prevents dropping rows that tie with an earlier batch's latest event time.
WATERMARK_SLACK = "1 minute"

# A valid line is within its tier's bounds as written in the file. This margin comfortably covers float rounding.
BOUNDS_MARGIN_DEGREES = 0.001

# Approximate height of a tier's smallest tiles, in cells. Like the salt counts, this and the catalog's ``lat_step``
# are part of the join state: changing them requires a new checkpoint.
CELLS_PER_CHUNK = 32

_JOIN_KEYS = [
    "tier",
    "hour",
    "scale",
    *containment.TILE_JOIN_KEYS,
    "request_salt",
    "line_salt",
]
_CHUNK_KEYS = ["tier", "obs_time", "landed_at", "tile_row", "tile_col"]


class SaltConfig(NamedTuple):
    """The number of salt buckets per tile and hour on each side of the join.

    A stream cannot detect hot keys in advance, so every key is salted and each side is replicated once per bucket of
    the other. The bucket counts are part of the join state: changing them requires a new checkpoint.
    """

    requests: int = 2
    lines: int = 4


class PointAnswerTable:
    """A table with exactly one row per point request received, whether valid or not."""

    SCHEMA = f"request_id bigint, received_at timestamp, answered boolean, {schemas.OBSERVATIONS}"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, self.SCHEMA)

    def follow(
        self,
        requests: DataFrame,
        observations: DataFrame,
        catalog: Catalog,
        config: StreamConfig,
    ) -> StreamingQuery:
        """Answer each micro-batch with the batch lookup, which reads only the requested days of the archive."""

        def answer_batch(batch_df: DataFrame, batch: MicroBatchId) -> None:
            checked_df = stage(batch_df)
            readings_df = points.find_best_readings(checked_df, observations, catalog)
            answers_df = checked_df.select("request_id", "received_at").join(
                readings_df, "request_id", "left"
            )
            self.table.append(
                answers_df.withColumn("answered", isnotnull("obs_time")), batch=batch
            )

        return for_each_batch(validation.check_points(requests), config, answer_batch)

    def read(self) -> DataFrame:
        """Return the answers committed so far."""
        return self.table.read()


class PendingAreaRequests:
    """Tracks area requests that arrived before their data, and how long they waited for it."""

    SCHEMA = "request_id bigint, received_at timestamp, matched_lines bigint, first_landed_at timestamp"

    def __init__(
        self, spark: SparkSession, path: str, salts: SaltConfig | None = None
    ) -> None:
        self.table = VersionedTable(spark, path, self.SCHEMA)
        self.salts = salts or SaltConfig()

    def follow(
        self,
        requests: DataFrame,
        lines: DataFrame,
        catalog: Catalog,
        config: StreamConfig,
    ) -> StreamingQuery:
        """Join the two streams on tier, hour and nested map tiles, and store each batch's matches per request.

        A bounding box of any size covers only a few tiles at its grid level. Lines are grouped into chunks, one per
        small tile, and a chunk fully contained in a box is counted without checking its points. The join's time
        constraint lets Spark evict a request from state after 12 hours, and a chunk once every request that could
        match it has arrived.
        """
        is_contained = geo.is_inside_box() & geo.is_inside_box("last_lat", "last_lon")
        points_in_box = F.filter(
            zip_with("lat_list", "lon_list", geo.is_inside_box),
            lambda is_inside: is_inside,
        )
        matches_df = (
            _key_requests_for_join(requests, catalog, self.salts)
            .join(_key_line_chunks_for_join(lines, catalog, self.salts), _JOIN_KEYS)
            .filter(
                f"landed_at > received_at AND landed_at <= received_at + INTERVAL {MAX_WAIT_HOURS} HOURS"
            )
            .filter("obs_time BETWEEN window_start AND window_end")
            .filter(
                "lat <= north AND last_lat >= south AND lon <= east AND last_lon >= west"
            )
            .withColumn(
                "matched_lines",
                when(is_contained, size("lat_list")).otherwise(size(points_in_box)),
            )
            .selectExpr(
                "request_id",
                "received_at",
                "matched_lines",
                "landed_at AS first_landed_at",
            )
        )
        return for_each_batch(matches_df, config, self._record)

    def read(self) -> DataFrame:
        """Return the match count, first landing time and wait in minutes for each request matched so far."""
        wait_minutes = times.minutes_between("received_at", "first_landed_at")
        return (
            _aggregate_matches_by_request(self.table.read())
            .withColumn("wait_minutes", wait_minutes)
            .drop("received_at")
        )

    def _record(self, matches_df: DataFrame, batch: MicroBatchId) -> None:
        self.table.append(
            _aggregate_matches_by_request(matches_df.filter("matched_lines > 0")),
            batch=batch,
        )


def _key_requests_for_join(
    requests: DataFrame, catalog: Catalog, salts: SaltConfig
) -> DataFrame:
    """Explode valid requests by hour, tile and salt, clipped to the tier's bounds, which contain all valid lines."""
    checked_df = validation.check_areas(
        requests.withWatermark("received_at", WATERMARK_SLACK), catalog
    )
    clipped_bounds = {
        **{
            edge: greatest(edge, catalog.of_tier(edge, "tier") - BOUNDS_MARGIN_DEGREES)
            for edge in ("south", "west")
        },
        **{
            edge: least(edge, catalog.of_tier(edge, "tier") + BOUNDS_MARGIN_DEGREES)
            for edge in ("north", "east")
        },
    }
    boxes_df = areas.get_requested_boxes(checked_df, "received_at").withColumns(
        clipped_bounds | {"scale": _tile_scale(catalog)}
    )
    return (
        containment.explode_boxes_to_tiles(boxes_df, col("scale"))
        .withColumn(
            "hour", explode(times.epoch_hour_range("window_start", "window_end"))
        )
        .withColumn("request_salt", pmod(F.hash("request_id"), salts.requests))
        .withColumn("line_salt", _explode_salts(salts.lines))
    )


def _key_line_chunks_for_join(
    lines: DataFrame, catalog: Catalog, salts: SaltConfig
) -> DataFrame:
    """Group valid lines into chunks and explode them by grid level and salt.

    Each chunk's bounding box runs from (``lat``, ``lon``) to (``last_lat``, ``last_lon``). Lines are first
    repartitioned by chunk key so that the join state does not depend on input order.
    """
    positions_df = good_lines(lines, catalog).selectExpr(
        "resolution AS tier", "obs_time", "landed_at", "lat", "lon"
    )
    tiled_df = positions_df.withColumns(
        geo.tile_columns(1 / (min(containment.TILE_DEGREES) * _tile_scale(catalog)))
    )
    chunks_df = (
        pack_within_partitions(
            spread(tiled_df, *_CHUNK_KEYS), _CHUNK_KEYS, ["lat", "lon"]
        )
        .withWatermark("landed_at", WATERMARK_SLACK)
        .withColumns({name: array_min(f"{name}_list") for name in ("lat", "lon")})
        .withColumns(
            {f"last_{name}": array_max(f"{name}_list") for name in ("lat", "lon")}
        )
    )
    return (
        containment.explode_points_to_tiles(
            chunks_df.withColumn("scale", _tile_scale(catalog)), col("scale")
        )
        .withColumn("hour", times.epoch_hour("obs_time"))
        .withColumn("line_salt", pmod(F.hash("landed_at", "lat", "lon"), salts.lines))
        .withColumn("request_salt", _explode_salts(salts.requests))
    )


def _tile_scale(catalog: Catalog) -> Column:
    """Return the tile scale for each ``tier``, rounded to a power of two so that its grids still nest exactly."""
    target_scale = (
        CELLS_PER_CHUNK
        * catalog.cell_size("lat_step", "tier")
        / min(containment.TILE_DEGREES)
    )
    return F.pow(2.0, greatest(rint(log2(target_scale)), lit(0.0)))


def _explode_salts(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _aggregate_matches_by_request(matches_df: DataFrame) -> DataFrame:
    return matches_df.groupBy("request_id", "received_at").agg(
        F.sum("matched_lines").alias("matched_lines"),
        F.min("first_landed_at").alias("first_landed_at"),
    )
