"""Size checks that determine whether a DataFrame can be collected or broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 500_000


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``df`` to the driver, or return ``None`` if it exceeds ``max_rows`` so the caller can fall back."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the limit. Larger ones are shuffled."""
    return broadcast(df) if fits_broadcast(row_count) else df


def spread(rows: DataFrame, *keys: str, waves: int = 1) -> DataFrame:
    """Repartition by ``keys`` into at least ``waves`` partitions per core.

    Use this for rows that are small but expensive to process, such as requests, which Spark would otherwise
    coalesce into a few partitions based on their size in bytes.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(waves * spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )
