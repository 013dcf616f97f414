"""Compute time ranges and row counts from Parquet footer statistics, without scanning any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, timestamp_micros

from tidewright.schemas import TIER_DAY
from tidewright.sources.split_table import PART_COLUMN, ShardedTable

# Only the DataSource V2 Parquet reader supports aggregate pushdown.
PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}


def read_tier_stats_from_footers(table: ShardedTable) -> DataFrame:
    """Return the ``earliest`` and ``latest`` time and ``total_rows`` per tier of a non-empty archive ``table``.

    The result uses an isolated session so that the pushdown settings do not affect other jobs' scans.

    Spark pushes down an aggregate only when it is grouped by every partition column, and never for timestamps, whose
    legacy INT96 encoding has no statistics. The archive stores microseconds, so ``obs_time`` is read as a bigint.
    """
    reader = _create_pushdown_session(table.spark).read.schema(
        "obs_time bigint, resolution string, obs_day date"
    )
    df = reader.option("basePath", table.path).parquet(
        *(f"{table.path}/{folder}" for folder in table.folders())
    )
    folder_stats_df = df.groupBy(PART_COLUMN, "write", *TIER_DAY).agg(
        F.min("obs_time").alias("earliest"),
        F.max("obs_time").alias("latest"),
        count("*").alias("total_rows"),
    )
    return (
        folder_stats_df.fillna("", ["resolution"])
        .groupBy("resolution")
        .agg(
            timestamp_micros(F.min("earliest")).alias("earliest"),
            timestamp_micros(F.max("latest")).alias("latest"),
            F.sum("total_rows").alias("total_rows"),
        )
    )


def _create_pushdown_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | PUSHDOWN_SETTINGS).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session
