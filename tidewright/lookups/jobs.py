"""Lookup jobs: validate the requests, run the lookup, and write both the answers and the rejected requests.

``source`` is a DataFrame of observations or a stored archive. For an archive, only the date partitions around the
request times are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewright.catalog import Catalog
from tidewright.lookups import areas, points, series, validation
from tidewright.session import run_concurrently
from tidewright.sources.archive import (
    Archive,
    ArchiveSource,
    build_date_partition_filter,
)
from tidewright.sources.outputs import OutputStore
from tidewright.sources.staging import stage
from tidewright.sources.tile_counts import TileCounts

_MARGIN_MINUTES = max(points.TOLERANCE_MINUTES, areas.TOLERANCE_MINUTES)


def run_point_lookup(
    requests: DataFrame, source: ArchiveSource, catalog: Catalog, output: OutputStore
) -> DataFrame:
    """Write ``answers``, one row per request, and the ``rejected`` requests. Return the answers."""
    checked = stage(validation.check_points(requests, catalog))
    observations, sizes = _load_observations_and_sizes(source, checked, catalog)
    answers, _ = run_concurrently(
        output.spark,
        lambda: output.table(
            "answers", points.answer_points(checked, observations, catalog, sizes=sizes)
        ),
        lambda: output.table("rejected", validation.rejected(checked)),
    )
    return answers


def run_series_lookup(
    requests: DataFrame, source: ArchiveSource, catalog: Catalog, output: OutputStore
) -> DataFrame:
    """Write ``answers``, each series in time order, and the invalid or unanswered requests as ``rejected``."""
    checked = stage(validation.validate_series(requests))
    observations, sizes = _load_observations_and_sizes(source, checked, catalog)
    answers = series.answer_series(checked, observations, catalog, sizes=sizes)
    return _write_list_answers(
        checked, answers.sortWithinPartitions("request_id", "seq"), output
    )


def run_area_lookup(
    requests: DataFrame, source: ArchiveSource, catalog: Catalog, output: OutputStore
) -> DataFrame:
    """Write ``answers``, each area in ``seq`` order, and the invalid or unanswered requests as ``rejected``."""
    checked = stage(validation.check_areas(requests, catalog))
    tile_counts = None
    if isinstance(source, Archive):
        date_filter = build_date_partition_filter(checked, _MARGIN_MINUTES)
        source, tile_counts = source.table.read(date_filter), TileCounts(
            source, catalog
        ).read(date_filter)
    return _write_list_answers(
        checked,
        areas.answer_areas(checked, source, catalog, tile_counts=tile_counts),
        output,
    )


def _load_observations_and_sizes(
    source: ArchiveSource, checked: DataFrame, catalog: Catalog
) -> tuple[DataFrame, DataFrame | None]:
    """Return observations covering at least the request times and, for a stored archive, their snapshot sizes."""
    if not isinstance(source, Archive):
        return source, None
    date_filter = build_date_partition_filter(checked, _MARGIN_MINUTES)
    return source.table.read(date_filter), TileCounts(source, catalog).sizes(
        date_filter
    )


def _write_list_answers(
    checked: DataFrame, answers: DataFrame, output: OutputStore
) -> DataFrame:
    """Write ``answers`` and the rejected requests. Partitions must already be sorted by ``request_id`` and ``seq``."""
    written_answers = output.table("answers", answers)
    output.table(
        "rejected",
        validation.get_unanswered_requests(checked, written_answers.filter("seq = 1")),
    )
    return written_answers
