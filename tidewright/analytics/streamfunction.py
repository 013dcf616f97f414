"""Stream function of each snapshot. Its contours are streamlines, and its differences are transports in m^2/s.

A *node* is a grid position with a reading, linked to the adjacent nodes to its east and north. Along a link, ``psi``
should change by the flow across it: the mean velocity of its two nodes times its length. Real currents are not
divergence-free, so ``psi`` is a least-squares fit with zero mean in each *patch* (connected component of nodes).

Snapshots are sized first. Small ones are solved whole, batched many per task. Large ones use domain decomposition: they
are split into blocks that are solved independently and converge over a few dozen iterations. Only the *seam* links,
which cross a block boundary and make up under 1% of all links, are gathered into a single task per snapshot. Both
strategies solve the same problem to the same accuracy.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    floor,
    least,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tidewright.catalog import Catalog
from tidewright.functions import geo
from tidewright.functions.numbers import to_exact_double
from tidewright.kernels.labelling import ROW_BITS, ROW_STRIDE
from tidewright.kernels.seams import GridNodes, init_seam_links, update_seam_links
from tidewright.operators.filters import filter_finite_positions
from tidewright.operators.grouping import first_by, realias_columns
from tidewright.schemas import GRID_POSITION, SNAPSHOT
from tidewright.sizing import broadcast_if_small, spread
from tidewright.sources.staging import stage, stage_with_metrics, stage_with_cleanup

# Maximum error of psi, as a fraction of its range within the patch.
ACCURACY = 2e-4

WHOLE_SNAPSHOT_ROWS = 500_000
NODES_PER_BUNDLE = 50_000
BLOCK_CELLS = 256

_NODE = ["snapshot_id", "row", "col"]
_BLOCK = ["snapshot_id", "block"]
_SOLVED = "snapshot_id long, row long, col long, patch_nodes long, psi double"
_BORDER = """
    snapshot_id long, row long, col long, east double, north double, node long, piece long, size long, level double"""
_SEAM = """
    snapshot_id long, patch_nodes long, is_open boolean,
    tail long, tail_piece long, tail_size long, tail_offset double,
    head long, head_piece long, head_size long, head_offset double,
    level double, gap double, miss double, direction double, energy double"""


def compute_stream_function(
    observations: DataFrame, catalog: Catalog, accuracy: float = ACCURACY
) -> DataFrame:
    """Compute ``patch_nodes`` and ``psi`` per node. Duplicate rows resolve to the lowest ``u``, then ``v``."""
    rows = (
        filter_finite_positions(observations)
        .withColumns(catalog.grid_position())
        .dropna(subset=GRID_POSITION)
    )
    bbox_cells = (F.max("grid_row") - F.min("grid_row") + 1.0) * (
        F.max("grid_col") - F.min("grid_col") + 1.0
    )
    snapshot_stats = rows.groupBy(SNAPSHOT).agg(
        count("*").alias("row_count"),
        least(count("*"), bbox_cells).alias("most_nodes"),
        F.min("grid_row").alias("first_row"),
        F.min("grid_col").alias("first_col"),
    )
    # A snapshot that exceeds the row limit only because of repeated loads is small once Spark has deduplicated it.
    is_large = F.col("most_nodes") > WHOLE_SNAPSHOT_ROWS
    is_replayed = ~is_large & (F.col("row_count") > WHOLE_SNAPSHOT_ROWS)
    staged_snapshots, metrics = stage_with_metrics(
        snapshot_stats.withColumn("snapshot_id", monotonically_increasing_id()),
        snapshots=count("*"),
        large=count_if(is_large),
        replayed=count_if(is_replayed),
        small_nodes=F.sum(when(~is_large, F.col("most_nodes"))),
    )
    snapshots = broadcast_if_small(staged_snapshots, metrics["snapshots"])

    small_nodes = _build_nodes(
        rows, snapshots.filter(~is_large & ~is_replayed), catalog
    )
    if metrics["replayed"]:
        small_nodes = small_nodes.unionByName(
            _deduplicate_nodes(
                _build_nodes(rows, snapshots.filter(is_replayed), catalog)
            )
        )
    solved = _solve_per_snapshot(small_nodes, metrics["small_nodes"], accuracy)
    if metrics["large"]:
        solved = solved.union(
            _solve_in_blocks(
                _build_nodes(rows, snapshots.filter(is_large), catalog), accuracy
            )
        )
    return solved.join(snapshots, "snapshot_id").selectExpr(
        *SNAPSHOT,
        "int(first_row + row) AS grid_row",
        "int(first_col + col) AS grid_col",
        "patch_nodes",
        "psi",
    )


def _build_nodes(rows: DataFrame, snapshots: DataFrame, catalog: Catalog) -> DataFrame:
    lat_step = catalog.of_tier("lat_step")
    row_lat = catalog.of_tier("south") + F.col("grid_row") * lat_step
    dx = catalog.of_tier("lon_step") * geo.metres_per_degree_east(row_lat)
    return rows.join(snapshots, SNAPSHOT).select(
        "snapshot_id",
        expr("bigint(grid_row) - first_row AS row"),
        expr("bigint(grid_col) - first_col AS col"),
        "u",
        "v",
        (dx * to_exact_double("v") / 2).alias("east"),
        (-lat_step * geo.METRES_PER_DEGREE * to_exact_double("u") / 2).alias("north"),
    )


def _deduplicate_nodes(nodes: DataFrame) -> DataFrame:
    return first_by(nodes, _NODE, ["u", "v", "east", "north"])


def _solve_per_snapshot(nodes: DataFrame, n_nodes: float, accuracy: float) -> DataFrame:
    def solve_bundle(bundle: pa.Table) -> pa.Table:
        return GridNodes(bundle).fit(accuracy)

    bundle_id = pmod(
        xxhash64("snapshot_id"), math.ceil((n_nodes + 1) / NODES_PER_BUNDLE)
    )
    return (
        spread(nodes.withColumn("bundle", bundle_id), "bundle", waves=2)
        .groupBy("bundle")
        .applyInArrow(solve_bundle, _SOLVED)
    )


def _solve_in_blocks(nodes: DataFrame, accuracy: float) -> DataFrame:
    """Solve large snapshots in blocks, shuffled once and persisted. Lost partitions are re-read from a staged table."""
    staged = stage(
        _deduplicate_nodes(nodes).withColumn(
            "block", _block_id(F.col("row"), F.col("col"))
        )
    )
    blocks = (
        spread(staged, *_BLOCK)
        .sortWithinPartitions(*_BLOCK, "row", "col")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        return stage_with_cleanup(
            nodes.sparkSession, partial(_solve_across_blocks, blocks, accuracy)
        )
    finally:
        blocks.unpersist()


def _solve_across_blocks(blocks: DataFrame, accuracy: float) -> DataFrame:
    block_cells = BLOCK_CELLS

    def extract_border(block: pa.Table) -> pa.Table:
        return GridNodes(block).border(block_cells)

    def init_seams(borders: pa.Table) -> pa.Table:
        return init_seam_links(borders, block_cells, accuracy)

    def compute_responses(block: pa.Table, endpoints: pa.Table) -> pa.Table:
        return GridNodes(block).respond(endpoints)

    def update_seams(links: pa.Table, responses: pa.Table) -> pa.Table:
        return update_seam_links(links, responses, block_cells, accuracy)

    def finalise_block(block: pa.Table, endpoints: pa.Table) -> pa.Table:
        return GridNodes(block).finish(endpoints)

    borders = blocks.groupBy(_BLOCK).applyInArrow(extract_border, _BORDER)
    seams = borders.groupBy("snapshot_id").applyInArrow(init_seams, _SEAM)
    while True:
        seams, metrics = stage_with_metrics(seams, open_links=count_if("is_open"))
        if not metrics["open_links"]:
            return _apply_per_block(
                blocks, _get_seam_endpoints(seams), finalise_block, _SOLVED
            )
        endpoints = _get_seam_endpoints(seams.filter("is_open"))
        unconverged_blocks = blocks.join(
            endpoints.select(_BLOCK).distinct(), _BLOCK, "left_semi"
        )
        responses = _apply_per_block(
            unconverged_blocks,
            endpoints,
            compute_responses,
            "snapshot_id long, node long, level double",
        )
        seams = (
            seams.groupBy("snapshot_id")
            .cogroup(responses.groupBy("snapshot_id"))
            .applyInArrow(update_seams, _SEAM)
        )


def _get_seam_endpoints(seams: DataFrame) -> DataFrame:
    """Return both endpoints of each seam link with their ``block``, negating ``miss`` and ``direction`` for the tail."""
    stack_expr = "stack(2, head, head_offset, miss, direction, tail, tail_offset, -miss, -direction)"
    endpoints = seams.selectExpr(
        "snapshot_id", "patch_nodes", f"{stack_expr} AS (node, offset, miss, direction)"
    )
    return endpoints.withColumn(
        "block", _block_id(shiftright("node", ROW_BITS), F.col("node") % ROW_STRIDE)
    )


def _apply_per_block(
    blocks: DataFrame,
    endpoints: DataFrame,
    kernel: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    partitioned_endpoints = spread(
        realias_columns(endpoints, *endpoints.columns), *_BLOCK
    )
    return (
        blocks.groupBy(_BLOCK)
        .cogroup(partitioned_endpoints.groupBy(_BLOCK))
        .applyInArrow(kernel, schema)
    )


def _block_id(row: Column, col: Column) -> Column:
    return floor(row / BLOCK_CELLS) * ROW_STRIDE + floor(col / BLOCK_CELLS)
