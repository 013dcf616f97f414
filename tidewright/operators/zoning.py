"""Partition drifting objects into groups and assign each group the cells it may need, up to a size limit.

Objects are grouped by tier, start time and sea region. For each snapshot a group has a *zone*, the bounding box of its
objects' expected positions, and it receives every tile that may contain the nearest reading to any point in that zone.

A group's *load*, the total cell count of its tiles, is computed before any cells are shuffled. A group over the limit
is split into shorter periods and smaller regions. If a subgroup still exceeds the limit, its later snapshots get an
empty zone and no cells, which pauses its objects until the next pass. The tile search is skipped only when whole
snapshots are a small enough load for every period.

An object's ``clock`` is its time in microseconds, negated when tracing backward so that it always increases.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    floor,
    isnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tidewright.catalog import Catalog
from tidewright.functions import geo, times
from tidewright.kernels.stepping import CELL_VALUES, SteppingConfig
from tidewright.operators import snapshots, tile_index, tile_search
from tidewright.operators.grouping import pack_within_partitions
from tidewright.operators.salting import SaltedJoinSide
from tidewright.operators.tile_index import TILE_KEY, TileIndex, tile_position
from tidewright.schemas import EDGES, SNAPSHOT
from tidewright.sizing import spread
from tidewright.sources.staging import stage, stage_with_metrics, stage_for_join

# These settings affect performance only, never results. A cell takes 16 bytes. Cells are replicated to every salt
# bucket, so a large group is salted only when the cost of stepping its objects outweighs the replication.
OBJECTS_PER_GROUP = 400_000
MAX_WHOLE_SNAPSHOT_CELLS = 500_000

# Cells are streamed through a task, so the load bounds its run time rather than its memory. The subgroups of a split
# group need mostly the same cells, so the limit is roughly ten days of data for a fully covered region and its zones.
MAX_GROUP_CELLS = 128_000_000
MAX_SPLIT = 4

# The zone margin allows for one hour of very fast drift, then grows at about one knot, up to about a fifth of a region.
ZONE_MIN_DEGREES = 0.1
ZONE_DEGREES_PER_HOUR = 0.02
ZONE_MAX_DEGREES = 0.5
ZONE_SIDE_PIECES = 8

_ZONE = ["group", *SNAPSHOT]
_NOWHERE = [math.inf, -math.inf, math.inf, -math.inf]


class ActiveObjects(NamedTuple):
    """The staged ``state`` of unfinished objects, their ``count``, and the maximum steps remaining (``most_steps``)."""

    state: DataFrame
    count: int
    most_steps: int


class ObjectGroups(NamedTuple):
    """The ``objects`` with their ``group``, and the ``field`` rows holding each snapshot's ``zone`` or ``cells``.

    ``cut_short`` is true if the load limit will pause some objects.
    """

    objects: DataFrame
    field: DataFrame
    cut_short: bool = False


class _TileDemand(NamedTuple):
    """The ``tiles`` each group needs, its ``zones`` with their cumulative load, and the maximum load (``heaviest``)."""

    tiles: DataFrame
    zones: DataFrame
    heaviest: int


def time_after_steps(steps: Column, rules: SteppingConfig) -> Column:
    """Return an object's timestamp after ``steps`` more steps."""
    return timestamp_micros((col("clock") + steps * times.MICROS_PER_HOUR) * rules.sign)


class ZonePartitioner:
    """Partitions objects into groups for each pass over the snapshots in ``snapshot_list``.

    When a large group is salted, objects with equal ``colocate_by`` column values stay in the same salt bucket.
    """

    def __init__(
        self,
        snapshot_list: snapshots.SnapshotList,
        catalog: Catalog,
        rules: SteppingConfig,
        colocate_by: Sequence[str] = (),
    ) -> None:
        self.listed = snapshot_list
        self.catalog = catalog
        self.rules = rules
        self.together = colocate_by
        self.index: TileIndex | None = None

    def groups(self, objects: ActiveObjects, margin_factor: int = 1) -> ObjectGroups:
        """Build the groups for one pass, scaling the zone margins by ``margin_factor``."""
        if (
            self.index is None
            and not self.listed.has_large
            and (snapshot_groups := self._with_whole_snapshots(objects))
        ):
            return snapshot_groups

        keyed = objects.state.withColumn(
            "group", self._name(objects, lit(1), by_region=True)
        )
        grouped = _salt_groups(keyed, objects.count, self.together)
        demand = self._demand(grouped, margin_factor)
        if demand.heaviest > MAX_GROUP_CELLS:
            num_splits = least(
                ceil(F.max("load") / MAX_GROUP_CELLS), lit(MAX_SPLIT)
            ).alias("parts")
            unsalted_key = substring_index("group", "#", 1).alias("group")
            oversized = (
                demand.zones.groupBy(unsalted_key).agg(num_splits).filter("parts > 1")
            )
            split_key = concat_ws(
                "/",
                "group",
                self._name(objects, coalesce("parts", lit(1)), by_region=True),
            )
            rekeyed = (
                keyed.join(stage_for_join(oversized), "group", "left")
                .withColumn("group", split_key)
                .drop("parts")
            )
            grouped = _salt_groups(rekeyed, objects.count, self.together)
            demand = self._demand(grouped, margin_factor)
        return ObjectGroups(
            grouped, self._supply(demand), cut_short=demand.heaviest > MAX_GROUP_CELLS
        )

    def _name(
        self, objects: ActiveObjects, num_splits: Column, *, by_region: bool
    ) -> Column:
        """Build an object's group key from its tier, period and region, splitting each axis into ``num_splits`` parts.

        An unsplit period is as long as the longest trace, so a snapshot is sent to at most two periods per region.
        """
        period = floor(
            col("clock") / (objects.most_steps * times.MICROS_PER_HOUR) * num_splits
        )
        key_parts = [period, isnull("tier"), col("tier")]
        if by_region:
            key_parts += tile_position(
                self.catalog, tile_index.REGION_CELLS / num_splits, tier="tier"
            ).values()
        return concat_ws("/", *[part.cast("string") for part in key_parts])

    def _zones(self, grouped: DataFrame, margin_factor: int) -> DataFrame:
        """Return one bounding box per group and snapshot that its objects read, with the snapshot's ``row_count``."""
        start_boxes = grouped.groupBy("group", "tier", "clock").agg(
            *geo.bounding_box_aggs(),
            expr("max(steps - step) AS steps_left"),
        )
        margin = margin_factor * least(
            ZONE_MIN_DEGREES + col("ahead") * ZONE_DEGREES_PER_HOUR,
            lit(ZONE_MAX_DEGREES),
        )
        samples = (
            spread(start_boxes, "group")
            .withColumn("ahead", expr("explode(sequence(0, steps_left - 1))"))
            .withColumns(geo.expand_box(margin, margin))
            .withColumn("sample_time", time_after_steps(col("ahead"), self.rules))
            .withColumns(
                times.window_around(
                    "sample_time",
                    self.rules.tolerance_micros // times.MICROS_PER_MINUTE,
                )
            )
        )
        matches = snapshots.join_snapshots_in_window(samples, self.listed.table)
        if self.rules.radius is None:
            matches = snapshots.filter_to_finest_tier(
                matches, self.catalog, ["group", "sample_time"]
            )
        return matches.groupBy(*_ZONE, "row_count").agg(*geo.enclosing_box_aggs())

    def _with_whole_snapshots(self, objects: ActiveObjects) -> ObjectGroups | None:
        """Build groups without regions or zones, sending whole snapshots packed as one band of tiles per row.

        Return ``None`` if any group's load would exceed ``MAX_WHOLE_SNAPSHOT_CELLS``.
        """
        keyed = objects.state.withColumn(
            "group", self._name(objects, lit(1), by_region=False)
        )
        grouped = _salt_groups(keyed, objects.count, self.together)
        load = F.sum("row_count").over(Window.partitionBy("group")).alias("load")
        matches, metrics = stage_with_metrics(
            self._zones(grouped, 1).select(*_ZONE, load),
            rows=F.count("*"),
            heaviest=F.max("load"),
        )
        if metrics["heaviest"] > MAX_WHOLE_SNAPSHOT_CELLS:
            return None
        requested_snapshots = SaltedJoinSide(
            matches.select(_ZONE), metrics["rows"], SNAPSHOT
        )
        tile_cols = tile_position(self.catalog, tile_search.TILING.cells)
        rows = requested_snapshots.prefilter(self.listed.observations).withColumns(
            tile_cols
        )
        bands = requested_snapshots.join(
            _pack_cells(rows, ["obs_time", "resolution", "tile_row"])
        )
        return ObjectGroups(
            grouped,
            bands.select(
                *_ZONE, "cells", lit(None).cast("array<double>").alias("zone")
            ),
        )

    def _demand(self, grouped: DataFrame, margin_factor: int) -> _TileDemand:
        zones = stage(self._zones(grouped, margin_factor).drop("row_count"))
        if self.index is None:
            # The snapshots an object reads depend only on its timestamps, so the first pass references all of them.
            self.index = TileIndex(
                self.listed.rows_asked_by(zones), self.catalog, tile_search.TILING
            )

        probes = zones.withColumns(
            {
                "piece": lit(-1),
                "bound": tile_search.squared_search_bound(self.rules.radius or 0.0),
            }
        )
        if self.rules.radius is None:
            probes = probes.unionByName(_split_borders_into_probes(zones))
        candidates = tile_search.find_candidate_tiles(
            self.index, spread(probes, *_ZONE), [*_ZONE, "piece"]
        )
        if self.rules.radius is None:
            candidates = tile_search.prune_dominated_tiles(
                candidates, [*_ZONE, "piece"]
            )
        tiles = stage(
            candidates.select(
                "group",
                *TILE_KEY,
                self.index.bounded_size("tile.row_count").alias("size"),
            ).distinct()
        )

        # Always send the snapshots for a group's first step, so that every pass makes progress.
        clock = unix_micros("obs_time") * self.rules.sign
        running_window = Window.partitionBy("group").orderBy(clock)
        is_first_step = (
            clock <= F.min(clock).over(running_window) + 2 * self.rules.tolerance_micros
        )
        zones_with_load, metrics = stage_with_metrics(
            zones.join(
                tiles.groupBy(_ZONE).agg(F.sum("size").alias("size")), _ZONE, "left"
            )
            .withColumn("load", F.sum(zeroifnull("size")).over(running_window))
            .withColumn("is_sent", (col("load") <= MAX_GROUP_CELLS) | is_first_step),
            heaviest=F.max("load"),
        )
        return _TileDemand(tiles, zones_with_load, metrics["heaviest"])

    def _supply(self, demand: _TileDemand) -> DataFrame:
        """Return one row with the edges of each ``zone``, plus one row with the ``cells`` of each tile sent for it."""
        tiles_to_send = demand.tiles.join(
            demand.zones.filter("is_sent"), _ZONE, "left_semi"
        )
        requested_tiles = SaltedJoinSide.of(
            tiles_to_send.select("group", *TILE_KEY), TILE_KEY
        )
        tiles = requested_tiles.join(
            _pack_cells(self.index.bounded_rows(requested_tiles), TILE_KEY)
        ).select(*_ZONE, "cells")
        edges = when(col("is_sent"), array(*EDGES)).otherwise(lit(_NOWHERE))
        return tiles.unionByName(
            demand.zones.select(*_ZONE, edges.alias("zone")), allowMissingColumns=True
        )


def _salt_groups(df: DataFrame, count: int, colocate_by: Sequence[str]) -> DataFrame:
    salted = SaltedJoinSide(df, count, ["group"], OBJECTS_PER_GROUP).with_salt(
        *colocate_by
    )
    return salted.withColumn("group", expr("concat(group, '#', salt)")).drop("salt")


def _pack_cells(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Pack rows into arrays so that replication and sorting costs scale with tiles rather than cells."""
    pack = struct(*[f"{name}_list" for name in CELL_VALUES])
    collected = (
        pack_within_partitions(rows, keys, CELL_VALUES)
        .repartition(*keys)
        .groupBy(keys)
        .agg(collect_list(pack).alias("packs"))
    )
    flattened = collected.select(
        *keys, *[flatten(f"packs.{name}_list").alias(name) for name in CELL_VALUES]
    )
    return flattened.select(*keys, sort_array(arrays_zip(*CELL_VALUES)).alias("cells"))


def _split_borders_into_probes(zones: DataFrame) -> DataFrame:
    """Split the border of each zone into short segments to use as probes.

    If a reading outside a zone is nearest to a point inside it, it is also nearest to the point where the line between
    them crosses the border. Searching from the border therefore finds every required reading outside the zone.
    """
    south, north, west, east = map(col, EDGES)

    def split_point(low: Column, high: Column, index: Column) -> Column:
        return when(index == ZONE_SIDE_PIECES, high).otherwise(
            low + (high - low) * index / ZONE_SIDE_PIECES
        )

    def segment_bounds(low: Column, high: Column) -> list[Column]:
        return [
            split_point(low, high, col("part")),
            split_point(low, high, col("part") + 1),
        ]

    lats = segment_bounds(south, north)
    lons = segment_bounds(west, east)
    sides = [
        [south, south, *lons],
        [north, north, *lons],
        [*lats, west, west],
        [*lats, east, east],
    ]
    boxes = array(
        [
            struct([edge.alias(name) for edge, name in zip(side, EDGES)])
            for side in sides
        ]
    )
    return (
        zones.withColumn("part", expr(f"explode(sequence(0, {ZONE_SIDE_PIECES - 1}))"))
        .select(*_ZONE, "part", posexplode(boxes).alias("side", "box"))
        .selectExpr(*_ZONE, "box.*", f"part * {len(sides)} + side AS piece")
        .withColumn("bound", tile_search.squared_search_bound(None))
    )
