"""Handling of late-arriving data, which lands behind its dataset's high-water mark and is ignored by the collector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.operators.filters import filter_to_snapshots
from tidewright.operators.grouping import last_by
from tidewright.operators.salting import SaltedJoinSide
from tidewright.schemas import OBSERVATION, READING, SNAPSHOT
from tidewright.sources.archive import Archive
from tidewright.sources.ingest_log import with_high_water_marks
from tidewright.sources.staging import stage, stage_for_join

DELIVERY_ORDER = ["landed_at", "file_id", "line_no"]


def flag_late_lines(
    valid_lines: DataFrame, log: DataFrame, observations: DataFrame, catalog: Catalog
) -> DataFrame:
    """Add ``is_late`` (earlier than the dataset's resume time) and ``is_archived`` flags to each valid line.

    A line that is late and not archived indicates potential data loss.
    """
    flagged = (
        with_high_water_marks(valid_lines, log, catalog)
        .withColumn("is_late", _is_late())
        .drop("mark")
    )
    salted_lines = SaltedJoinSide.of(flagged, READING)
    archived_keys = (
        salted_lines.prefilter(filter_to_snapshots(observations, salted_lines.rows))
        .select(READING)
        .distinct()
    )
    return salted_lines.join(
        archived_keys.withColumn("is_archived", lit(True)), "left"
    ).fillna(False, ["is_archived"])


def repair_holes(
    valid_lines: DataFrame, archive: Archive, log: DataFrame, catalog: Catalog
) -> DataFrame:
    """Backfill snapshots missing between a tier's first reading and its high-water mark, and return the appended rows.

    Existing rows and the ingest log are not modified. Partially loaded snapshots are skipped.
    """
    late_rows = stage(
        _filter_before_watermark(valid_lines, log, catalog).select(
            "dataset", *OBSERVATION
        )
    )
    missing_snapshots = stage_for_join(
        find_missing_snapshots(late_rows, archive.scan(), log, catalog)
    )
    return archive.append_missing(
        late_rows.join(missing_snapshots, SNAPSHOT, "left_semi")
    )


def find_missing_snapshots(
    incoming: DataFrame, stored: DataFrame, log: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return ``incoming`` snapshots absent from ``stored``, between the tier's first snapshot and high-water mark."""
    stored_snapshots = stage(stored.select(SNAPSHOT).distinct())
    return (
        _filter_before_watermark(incoming, log, catalog)
        .select(SNAPSHOT)
        .distinct()
        .join(stored_snapshots, SNAPSHOT, "left_anti")
        .join(
            stored_snapshots.groupBy("resolution").agg(
                F.min("obs_time").alias("earliest")
            ),
            "resolution",
        )
        .filter("obs_time > earliest")
        .select(SNAPSHOT)
    )


def upsert_revisions(valid_lines: DataFrame, archive: Archive) -> DataFrame:
    """Upsert the latest delivery of each reading, regardless of its observation time, and return the changes."""
    return archive.merge(last_by(valid_lines, READING, [*DELIVERY_ORDER, "u", "v"]))


def _filter_before_watermark(
    df: DataFrame, log: DataFrame, catalog: Catalog
) -> DataFrame:
    return (
        with_high_water_marks(df, log, catalog).filter("obs_time < mark").drop("mark")
    )


def _is_late() -> Column:
    """Check whether a line precedes its dataset's resume time. Always false for a dataset with no high-water mark."""
    return coalesce(col("obs_time") < times.add_hours("mark", 1), lit(False))
