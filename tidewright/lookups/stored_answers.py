"""A materialised table of point answers, refreshed incrementally as the archive grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, unix_date

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.lookups import points, validation
from tidewright.operators.presentation import READING_FIELDS
from tidewright.sources.staging import stage
from tidewright.sources.stored import VersionedTable

DAY_BUCKETS = 32

_INVALID_BUCKET = -1


class StoredPointAnswers:
    """Materialised answers to all ``requests``, stored at ``path``.

    The table is partitioned by requested day, so new data rewrites only the affected partitions. Callers may request
    any date, so days are mapped to a fixed number of buckets to bound the partition count.
    """

    SCHEMA = """
        request_id bigint, status string, obs_time timestamp, lat double, lon double, u_ms double, v_ms double,
        speed_ms double, direction_deg double, resolution string, day_bucket int"""

    def __init__(self, path: str, requests: DataFrame, catalog: Catalog) -> None:
        self.table = VersionedTable(
            requests.sparkSession, path, self.SCHEMA, ["day_bucket"]
        )
        self.catalog = catalog
        bucket = coalesce(
            pmod(unix_date(times.utc_day("start_time")), DAY_BUCKETS),
            lit(_INVALID_BUCKET),
        )
        self._checked = stage(
            validation.check_points(requests, catalog).withColumn("day_bucket", bucket)
        )

    def build(self, observations: DataFrame) -> None:
        """Answer every request and store the answers."""
        self.table.replace(
            points.answer_points(
                self._checked, observations, self.catalog, "day_bucket"
            )
        )

    def refresh(self, observations: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Recompute the requests affected by the ``new_rows`` of ``observations`` and upsert the changed answers.

        Returns the changed answers as read back from the table, each marked ``filled`` or ``replaced``, with the tier
        of the previous answer.
        """
        affected = stage(points.find_affected_requests(self._checked, new_rows))
        recomputed = points.answer_points(
            affected, observations, self.catalog, "day_bucket"
        )

        answer = struct("status", *READING_FIELDS)
        previous = self.table.read_touched_by(affected).select(
            "request_id", answer.alias("before")
        )
        changed = stage(
            recomputed.join(previous, "request_id", "left").filter(
                ~answer.eqNullSafe(col("before"))
            )
        )

        unchanged = self.table.read_touched_by(changed).join(
            changed, "request_id", "left_anti"
        )
        stored = self.table.replace(unchanged.unionByName(changed.drop("before")))
        return stored.join(
            changed.select("request_id", "before"), "request_id"
        ).selectExpr(
            "request_id",
            "IF(before.status = 'ok', 'replaced', 'filled') AS outcome",
            "before.resolution AS old_resolution",
            *READING_FIELDS,
        )
