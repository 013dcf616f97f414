"""Nearest-neighbour search for probe sets small enough to broadcast: each scan task searches the rows it reads.

Only each task's best candidates are shuffled. Large snapshots are first searched near the probes, where Z-ordering
lets Parquet skip the remaining data. A full scan is needed only for probes with too few nearby matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_distinct, lit
from pyspark.sql.types import StructType

from tidewright.catalog import Catalog
from tidewright.functions import geo
from tidewright.kernels.search import FOUND, find_nearest_in_scan
from tidewright.operators.filters import SpatialFilter, filter_by_time
from tidewright.operators.snapshots import SnapshotList
from tidewright.schemas import SNAPSHOT
from tidewright.sources.staging import stage

# Initial search radius for large snapshots, in grid cells.
NEARBY_CELLS = 32

_PLACE = ["snapshot_id", "probe_lat", "probe_lon"]
_OUTERMOST = {"south": "min", "north": "max", "west": "min", "east": "max"}

# Boxes are padded by this many degrees, which is far more than the rounding error of their edges.
_EDGE_SLACK = 1e-9


def find_candidates_by_scan(
    probes: DataFrame,
    snapshot_list: SnapshotList,
    catalog: Catalog,
    count: int,
    radius: float | None,
) -> DataFrame:
    """Return at least each probe's ``count`` nearest readings, within ``radius`` if set. Duplicates are possible.

    A reading may be returned in place of a nearer one if it is farther by at most the probe's ``slack``.
    """
    if radius is not None or not snapshot_list.has_large:
        return _search_partitions(
            probes, snapshot_list, count, lit(math.inf if radius is None else radius)
        )
    initial_radius = NEARBY_CELLS * catalog.cell_size("lon_step")
    nearby_matches = stage(
        _search_partitions(probes, snapshot_list, count, initial_radius).filter(
            col("squared") < initial_radius * initial_radius
        )
    )
    resolved_probes = (
        nearby_matches.groupBy(_PLACE)
        .agg(count_distinct("lat", "lon").alias("found"))
        .filter(col("found") >= count)
    )
    return nearby_matches.unionByName(
        _search_partitions(
            probes.join(resolved_probes, _PLACE, "left_anti"),
            snapshot_list,
            count,
            lit(math.inf),
        )
    )


def _search_partitions(
    probes: DataFrame, snapshot_list: SnapshotList, count: int, reach: Column
) -> DataFrame:
    """Find each partition's nearest rows within the bounding box of their snapshot's probes, padded by ``reach``."""
    spark = probes.sparkSession
    point_boxes = probes.withColumns(
        dict(
            zip(
                _OUTERMOST,
                map(col, ["probe_lat", "probe_lat", "probe_lon", "probe_lon"]),
            )
        )
    )
    search_boxes = point_boxes.withColumns(
        geo.expand_box(reach + _EDGE_SLACK, reach + _EDGE_SLACK)
    ).toArrow()
    broadcast_probes = spark.sparkContext.broadcast(
        search_boxes.select(probes.columns).sort_by("snapshot_id").combine_chunks()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_nearest_in_scan(broadcast_probes.value, batches, count)

    schema = StructType(
        probes.schema.toNullable().fields + StructType.fromDDL(FOUND).fields
    )
    return (
        _rows_in_boxes(snapshot_list.observations, search_boxes)
        .mapInArrow(search_partition, schema)
        .drop("slack")
    )


def _rows_in_boxes(observations: DataFrame, boxes: pa.Table) -> DataFrame:
    """Return the rows within the bounds of each snapshot's ``boxes``, pushing down spatial, tier and time filters."""
    keys = [*SNAPSHOT, "snapshot_id"]
    snapshot_bounds = (
        boxes.group_by(keys)
        .aggregate(list(_OUTERMOST.items()))
        .rename_columns([*keys, *_OUTERMOST])
    )
    if len(snapshot_bounds):
        in_boxes_df = SpatialFilter.covering(boxes).rows(observations)
        in_time_range_df = filter_by_time(
            in_boxes_df, *pc.min_max(snapshot_bounds["obs_time"]).as_py().values()
        )
        filtered_df = in_time_range_df.filter(
            col("resolution").isin(snapshot_bounds["resolution"].unique().to_pylist())
        )
    else:
        filtered_df = observations.limit(0)
    joined_df = filtered_df.join(
        broadcast(observations.sparkSession.createDataFrame(snapshot_bounds)), SNAPSHOT
    )
    return joined_df.filter(geo.is_inside_box()).select(
        "snapshot_id", "lat", "lon", "u", "v"
    )
