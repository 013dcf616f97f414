"""Look up all currents in a bounding box at a given time. ``checked`` is the output of ``validation.check_areas``.

Each box reads from exactly one tier, with no fallback, and from every snapshot within 30 minutes of its time.
``tile_counts`` are a stored archive's precomputed counts. With them the observations are scanned once instead of twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.lookups import validation
from tidewright.operators import boxes, presentation
from tidewright.operators.box_sampling import sample_readings_in_boxes
from tidewright.operators.snapshots import RequestedBoxFilter, join_snapshots_in_window
from tidewright.operators.tile_index import TileIndex
from tidewright.schemas import EDGES
from tidewright.sizing import spread

TOLERANCE_MINUTES = 30
DEFAULT_TIER = "2km"
MAX_ROWS = 10_000
SAMPLE_SIZE = 200


def answer_areas(
    checked: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    max_rows: int = MAX_ROWS,
    tile_counts: DataFrame | None = None,
) -> DataFrame:
    """Return each request's first ``max_rows`` stored rows by time and position, formatted for display."""
    index, matches = match_boxes(
        get_requested_boxes(checked), "request_id", observations, catalog, tile_counts
    )
    rows = boxes.get_first_rows_in_boxes(index, matches, "request_id", max_rows)
    return presentation.with_display_reading(rows).select(
        "request_id", "seq", *presentation.READING_FIELDS
    )


def summarise_areas(
    checked: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    max_rows: int = MAX_ROWS,
    tile_counts: DataFrame | None = None,
) -> DataFrame:
    """Return statistics over all rows in each valid request's box, and whether its result would be truncated."""
    requested_boxes = get_requested_boxes(checked)
    index, matches = match_boxes(
        requested_boxes, "request_id", observations, catalog, tile_counts
    )
    totals = requested_boxes.join(
        boxes.aggregate_readings_in_boxes(index, matches, "request_id"),
        "request_id",
        "left",
    )
    return totals.fillna(0, ["matched_rows", "readings"]).selectExpr(
        "request_id",
        "matched_rows",
        f"matched_rows > {max_rows} AS truncated",
        "readings",
        "sum_u / readings AS mean_u",
        "sum_v / readings AS mean_v",
        "sum_speed / readings AS mean_speed",
        "max_speed",
    )


def sample_areas(
    checked: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    size: int = SAMPLE_SIZE,
    tile_counts: DataFrame | None = None,
) -> DataFrame:
    """Return a uniform, deterministic sample of each request's readings, covering the whole box with fewer rows."""
    index, matches = match_boxes(
        get_requested_boxes(checked), "request_id", observations, catalog, tile_counts
    )
    return sample_readings_in_boxes(index, matches, "request_id", size)


def get_requested_boxes(checked: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid requests as bounding boxes with a tier and a time window."""
    return build_timed_boxes(
        validation.filter_valid(checked), "start_time", "request_id", *passthrough_cols
    )


def build_timed_boxes(rows: DataFrame, time: str, *passthrough_cols: str) -> DataFrame:
    """Select the box edges and ``passthrough_cols`` from ``rows``, adding the area lookup's tier and time window."""
    new_cols = {
        "tier": coalesce("resolution", lit(DEFAULT_TIER))
    } | times.window_around(time, TOLERANCE_MINUTES)
    return rows.withColumns(new_cols).select(*passthrough_cols, *EDGES, *new_cols)


def match_boxes(
    timed_boxes: DataFrame,
    key: str,
    observations: DataFrame,
    catalog: Catalog,
    tile_counts: DataFrame | None = None,
) -> tuple[TileIndex, DataFrame]:
    """Return a tile index of only the snapshots the boxes need, and one row per matching box and snapshot."""
    box_filter = RequestedBoxFilter(timed_boxes)
    filtered_counts = None if tile_counts is None else box_filter.tiles(tile_counts)
    index = TileIndex(
        box_filter.rows(observations), catalog, boxes.TILING, filtered_counts
    )
    return index, join_snapshots_in_window(spread(timed_boxes, key), index.snapshots)
