"""Exact nearest-neighbour join between probes and snapshots, with no limit on distance.

If the probe count is small enough, the probes are broadcast: see :mod:`.scan_search`. Otherwise probes and readings
are co-partitioned in one shuffle:

1. Probes are grouped into *units* of bounded work. A snapshot known to be small is one unit, a large one is split
   into regions, and a unit with too many probes is salted.
2. Each unit is joined to its candidate rows: all rows of a small snapshot, or for a large one the tiles that the
   tile index cannot prune, in any region. An approximate search uses tiles regardless of snapshot size.
3. The candidate rows are counted, and units are hashed into *bundles* (buckets) of about a million rows each.
4. Probes and packed rows are cogrouped by bundle, and each task runs a binary search over its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    pmod,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidewright.catalog import Catalog
from tidewright.functions import geo
from tidewright.kernels.search import FOUND, find_nearest_in_packs
from tidewright.operators import snapshots, tile_search
from tidewright.operators.grouping import realias_columns, pack_within_partitions
from tidewright.operators.salting import SaltedJoinSide
from tidewright.operators.scan_search import find_candidates_by_scan
from tidewright.operators.snapshots import SnapshotList, is_large_snapshot
from tidewright.operators.tile_index import (
    TILE_KEY,
    TILE_POSITION,
    TileIndex,
    TilingConfig,
    region_position,
    tile_position,
)
from tidewright.schemas import SNAPSHOT
from tidewright.sizing import fits_broadcast, spread
from tidewright.sources.staging import stage_with_metrics

PROBES_PER_SALT = 200_000
ROWS_PER_BUNDLE = 1_000_000
MIN_BUNDLES_PER_CORE = 8

# Every task that reads part of a snapshot searches for each of its broadcast probes. This caps the total searches.
MAX_SCAN_SEARCHES = 4_000_000

_REGION = ["snapshot_id", "region_row", "region_col"]
_UNIT = [*SNAPSHOT, "snapshot_id", "unit"]
_SUPPLIED = ["unit", "snapshot_id", "lat", "lon", "u", "v"]


class SearchParams(NamedTuple):
    """Parameters of a search for the ``count`` nearest readings, strictly within ``radius`` degrees if set.

    An approximate search accepts a reading at up to ``1 + excess`` times the nearest one's distance, plus
    ``slack_cells`` times the tier's ``lon_step``. It visits only the tiles and cells that could improve on that.
    """

    count: int = 1
    radius: float | None = None
    excess: float = 0.0
    slack_cells: float = 0.0


NEAREST = SearchParams()


class _CandidateRows(NamedTuple):
    """Candidate rows tagged with the ``unit`` that needs them, and an upper bound on the row count."""

    rows: DataFrame
    max_rows: int


def find_nearest_readings(
    probes: DataFrame,
    keys: Sequence[str],
    snapshot_list: SnapshotList,
    catalog: Catalog,
    search: SearchParams = NEAREST,
    ties: Sequence[Column] = (),
) -> DataFrame:
    """Return the readings nearest to ``probe_lat`` and ``probe_lon`` for each value of ``keys``.

    ``probes`` has one row of ``snapshot_list.table`` per snapshot that a key may search. Distance is Euclidean in
    degrees. Ties are broken by ``ties``, then by the lowest time, position and value. The result adds
    ``lat``, ``lon``, ``u``, ``v`` and ``distance_deg`` to the probes.
    """
    staged_probes, metrics = stage_with_metrics(probes, rows=F.count("*"))
    can_broadcast = (
        fits_broadcast(metrics["rows"])
        and metrics["rows"] * snapshot_list.most_tasks <= MAX_SCAN_SEARCHES
    )
    if can_broadcast:
        candidates = find_candidates_by_scan(
            _with_slack(staged_probes, catalog, search),
            snapshot_list,
            catalog,
            search.count,
            search.radius,
        )
    else:
        candidates = _find_candidates_by_shuffle(
            staged_probes, metrics["rows"], snapshot_list, catalog, search
        )

    candidates = candidates.withColumn("distance_deg", sqrt("squared"))
    if search.radius is not None:
        candidates = candidates.filter(col("distance_deg") < search.radius)
    distance_window = Window.partitionBy(*keys).orderBy(
        "squared", *ties, "obs_time", "lat", "lon", "u", "v"
    )
    if search.count > 1:
        # Deduplicate, since different tasks may have returned the same reading.
        reading_key = struct("obs_time", "lat", "lon")
        candidates = candidates.withColumn(
            "is_copy", lag(reading_key).over(distance_window).eqNullSafe(reading_key)
        ).filter("NOT is_copy")
    return (
        candidates.withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= search.count)
        .drop("snapshot_id", "squared", "place", "is_copy")
    )


def _find_candidates_by_shuffle(
    probes: DataFrame,
    num_probes: int,
    snapshot_list: SnapshotList,
    catalog: Catalog,
    search: SearchParams,
) -> DataFrame:
    salted_probes = SaltedJoinSide(
        _with_region(probes, catalog), num_probes, _REGION, PROBES_PER_SALT
    )
    unit_probes = salted_probes.with_salt().select(
        *probes.columns, xxhash64(*_REGION, "salt").alias("unit")
    )

    if search.excess:
        candidate_sets = [
            _load_nearby_tiles(
                unit_probes, snapshot_list, catalog, search, tile_search.FINE_TILING
            )
        ]
    else:
        large_snapshot_probes = unit_probes.filter(is_large_snapshot())
        candidate_sets = (
            [
                _load_nearby_tiles(
                    large_snapshot_probes,
                    snapshot_list,
                    catalog,
                    search,
                    tile_search.TILING,
                )
            ]
            if snapshot_list.has_large
            else []
        )
        if snapshot_list.small_rows or not candidate_sets:
            candidate_sets.append(
                _load_small_snapshots(
                    unit_probes.filter(~is_large_snapshot()),
                    snapshot_list,
                    salted_probes.extra_groups,
                )
            )
    rows = reduce(
        DataFrame.unionByName, [candidates.rows for candidates in candidate_sets]
    )

    estimated_rows = salted_probes.row_count + sum(
        candidates.max_rows for candidates in candidate_sets
    )
    num_cores = probes.sparkSession.sparkContext.defaultParallelism
    num_bundles = max(
        MIN_BUNDLES_PER_CORE * num_cores, math.ceil(estimated_rows / ROWS_PER_BUNDLE)
    )
    return _search_bundles(unit_probes, rows, num_bundles, catalog, search)


def _with_slack(probes: DataFrame, catalog: Catalog, search: SearchParams) -> DataFrame:
    return probes.drop("row_count").withColumn(
        "slack", catalog.cell_size("lon_step") * search.slack_cells
    )


def _with_region(probes: DataFrame, catalog: Catalog) -> DataFrame:
    region_cols = region_position(catalog, "probe_lat", "probe_lon")
    return probes.withColumns(
        {
            name: when(is_large_snapshot(), index).otherwise(0)
            for name, index in region_cols.items()
        }
    )


def _load_small_snapshots(
    probes: DataFrame, snapshot_list: SnapshotList, extra_salts: int
) -> _CandidateRows:
    """Load all rows of the requested small snapshots, replicated once per salt.

    Without a broadcast the join shuffles by snapshot, so large snapshots must be filtered out first.
    """
    units = probes.select(_UNIT).distinct()
    if fits_broadcast(snapshot_list.count + extra_salts):
        rows = snapshot_list.observations.join(broadcast(units), SNAPSHOT)
    else:
        rows = snapshot_list.rows_asked_by(probes).join(units, SNAPSHOT)
    return _CandidateRows(
        rows.select(_SUPPLIED),
        snapshot_list.small_rows + extra_salts * snapshots.WHOLE_SNAPSHOT_ROWS,
    )


def _load_nearby_tiles(
    probes: DataFrame,
    snapshot_list: SnapshotList,
    catalog: Catalog,
    search: SearchParams,
    tiling: TilingConfig,
) -> _CandidateRows:
    """Load the rows of each unit's candidate tiles. Probes in the same tile query the index as one bounding box."""
    probe_tile = struct(
        *tile_position(catalog, tiling.cells, "probe_lat", "probe_lon").values()
    )
    box_key = ["snapshot_id", "unit", "home"]
    boxes = (
        probes.groupBy(*_UNIT, probe_tile.alias("home"))
        .agg(*geo.bounding_box_aggs("probe_lat", "probe_lon"))
        .withColumn("bound", tile_search.squared_search_bound(search.radius))
    )
    index = TileIndex(snapshot_list.rows_asked_by(probes), catalog, tiling)
    candidate_tiles = tile_search.find_candidate_tiles(
        index, spread(boxes, *box_key), box_key, search.count, search.excess
    )
    unit_tiles = candidate_tiles.select(
        *_UNIT, *TILE_POSITION, "tile.row_count"
    ).distinct()
    staged_tiles, metrics = stage_with_metrics(
        unit_tiles, tiles=F.count("*"), rows=F.sum("row_count")
    )
    salted_tiles = SaltedJoinSide(staged_tiles, metrics["tiles"], TILE_KEY)
    return _CandidateRows(
        salted_tiles.join(index.bounded_rows(salted_tiles)).select(_SUPPLIED),
        metrics["rows"],
    )


def _search_bundles(
    probes: DataFrame,
    rows: DataFrame,
    bundles: int,
    catalog: Catalog,
    search: SearchParams,
) -> DataFrame:
    """Match each probe with the nearest rows in its own snapshot."""
    count = search.count

    def search_bundle(bundle_probes: pa.Table, bundle_rows: pa.Table) -> pa.Table:
        return find_nearest_in_packs(bundle_probes, bundle_rows, count)

    def assign_bundles(df: DataFrame) -> DataFrame:
        return df.withColumn("bundle", pmod("unit", bundles)).drop("unit")

    bundled_probes = assign_bundles(_with_slack(probes, catalog, search))
    packed_rows = pack_within_partitions(
        rows, ["unit", "snapshot_id"], ["lat", "lon", "u", "v"]
    )
    bundled_rows = assign_bundles(realias_columns(packed_rows, *packed_rows.columns))
    schema = StructType(
        bundled_probes.schema.toNullable().fields + StructType.fromDDL(FOUND).fields
    )
    cogrouped = bundled_probes.groupBy("bundle").cogroup(bundled_rows.groupBy("bundle"))
    return cogrouped.applyInArrow(search_bundle, schema).drop("bundle", "slack")
