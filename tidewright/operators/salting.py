"""Salted equi-joins that keep partitions balanced when the join keys on one side are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tidewright import sizing
from tidewright.sources.staging import stage_with_metrics

ROWS_PER_SALT = 50_000

_WORD_BITS = 64


class SaltedJoinSide:
    """The side of a join whose ``keys`` may be skewed, such as requests for the location and hour of an incident.

    Each key gets one salt value per ``rows_per_salt`` rows, so only hot keys get more than one. The salt is a hash
    of the row's content, which keeps it deterministic across task retries. On the other side of the join, only rows
    with hot keys are replicated.

    ``max_groups`` is an upper bound on the number of distinct (key, salt) pairs, and ``extra_groups`` is the number
    added by salting.
    """

    def __init__(
        self,
        staged_df: DataFrame,
        row_count: int,
        keys: Sequence[str],
        rows_per_salt: int | None = None,
    ) -> None:
        rows_per_salt = rows_per_salt or ROWS_PER_SALT
        self.rows = staged_df
        self.row_count = row_count
        self.keys = list(keys)
        self._salts = staged_df.groupBy(self.keys).agg(
            ceil(count("*") / rows_per_salt).alias("salts")
        )

        # Skip the per-key counts when there are too few rows for any key to be hot.
        self.max_groups = row_count
        self.extra_groups = 0
        self._hot_key_count = 0
        if row_count > rows_per_salt:
            salt_stats = self._salts.selectExpr(
                "sum(salts)", "sum(salts - 1)", "count_if(salts > 1)"
            )
            self.max_groups, self.extra_groups, self._hot_key_count = salt_stats.first()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], rows_per_salt: int | None = None
    ) -> SaltedJoinSide:
        """Build a join side from ``df``, staging and counting it so that it is computed only once."""
        staged_df, metrics = stage_with_metrics(df, rows=count("*"))
        return cls(staged_df, metrics["rows"], keys, rows_per_salt)

    def prefilter(self, other: DataFrame) -> DataFrame:
        """Drop unmatched rows of ``other`` before the shuffle, using a best-effort broadcast filter.

        Keys within the broadcast limit are sent as 64-bit hashes, which Spark looks up faster than multiple columns.
        Up to 64 times as many are broadcast as a bitmap with one hashed bit per key, which allows false positives.
        Beyond that, ``other`` is returned unchanged and filtering is left to the join.
        """
        if sizing.fits_broadcast(self.max_groups):
            keys_df = self.rows if self.max_groups == self.row_count else self._salts
            key_hashes = broadcast(
                keys_df.select(xxhash64(*self.keys).alias("wanted_hash"))
            )
            return other.join(
                key_hashes, xxhash64(*self.keys) == col("wanted_hash"), "left_semi"
            )
        if sizing.fits_broadcast(self.max_groups // _WORD_BITS):
            return self._filter_by_bitmap(other, words=sizing.MAX_BROADCAST_ROWS)
        return other

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``other`` with an ``inner`` or ``left`` join, splitting hot keys across their salts."""
        if not self.extra_groups:
            return self.rows.join(other, self.keys, how)
        return (
            self.with_salt()
            .join(self._for_every_salt(other), [*self.keys, "salt"], how)
            .drop("salt")
        )

    def multiply(self, other: DataFrame) -> DataFrame:
        """Run a many-to-many inner join whose output is far larger than its inputs.

        Both sides are repartitioned across all tasks, as Spark would otherwise coalesce the small input partitions.
        """
        join_keys = [*self.keys, "salt"]
        salted_df, replicated_df = (
            sizing.spread(side, *join_keys)
            for side in (self.with_salt(), self._for_every_salt(other))
        )
        return salted_df.join(replicated_df, join_keys).drop("salt")

    def with_salt(self, *hash_cols: str) -> DataFrame:
        """Add ``salt``, which is 0 unless the key is hot. Within a key, rows with equal ``hash_cols`` share a salt."""
        if not self.extra_groups:
            return self.rows.withColumn("salt", lit(0))
        salt = pmod(xxhash64(*(hash_cols or self.rows.columns)), "salts")
        return self._with_salt_count(self.rows).withColumn("salt", salt).drop("salts")

    def _for_every_salt(self, other: DataFrame) -> DataFrame:
        if not self.extra_groups:
            return other.withColumn("salt", lit(0))
        return (
            self._with_salt_count(other)
            .withColumn("salt", expr("explode(sequence(0L, salts - 1))"))
            .drop("salts")
        )

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        hot_keys = sizing.broadcast_if_small(
            self._salts.filter("salts > 1"), self._hot_key_count
        )
        return df.join(hot_keys, self.keys, "left").fillna(1, ["salts"])

    def _filter_by_bitmap(self, other: DataFrame, words: int) -> DataFrame:
        bit_position = {
            "word": pmod(xxhash64(*self.keys), words),
            "bit": pmod(F.hash(*self.keys), _WORD_BITS),
        }
        bitmap = (
            self.rows.withColumns(bit_position)
            .groupBy("word")
            .agg(expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        )
        return (
            other.withColumns(bit_position)
            .join(sizing.broadcast_if_small(bitmap, words), "word")
            .filter(bit_get("bits", "bit") == 1)
            .select(other.columns)
        )
