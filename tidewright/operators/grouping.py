"""Helpers for selecting one row per group and for other grouped operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten, struct, xxhash64
from pyspark.sql.types import ArrayType, StructField, StructType

from tidewright.kernels.packing import pack_rows


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the ``order_by`` columns of the row that sorts first for each key, plus any ``extra_aggs``.

    This uses an aggregate rather than a window, so rows are combined map-side before the shuffle and a heavily
    skewed key costs no more than any other.
    """
    return _pick_row_per_key(df, keys, F.min(struct(*order_by)), extra_aggs)


def last_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extra_aggs: Column,
) -> DataFrame:
    """Like :func:`first_by`, but return the row that sorts last."""
    return _pick_row_per_key(df, keys, F.max(struct(*order_by)), extra_aggs)


def earliest_time_of_peak(value_col: str) -> Column:
    """Return an aggregate for the earliest ``obs_time`` at which ``value_col`` reaches its maximum."""
    return F.min(struct(-col(value_col), "obs_time"))["obs_time"]


def share_of_group_total(value_col: str, *keys: str) -> Column:
    """Divide ``value_col`` by its total over rows with the same ``keys``. Intended for already aggregated rows."""
    return col(value_col) / F.sum(value_col).over(Window.partitionBy(*keys))


def hashed_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys``. Their hash comes first, as Spark compares the first sort key fastest."""
    return Window.partitionBy(xxhash64(*keys), *keys)


def realias_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns with new expression IDs, as a cogroup requires when both sides share a source."""
    return df.select([col(name).alias(name) for name in names])


def pack_within_partitions(
    df: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Pack each partition's rows by ``keys`` into parallel ``<name>_list`` arrays, one for each of ``names``.

    There is no sort or shuffle, so a key may have several packed rows. Arrays store numbers without per-row overhead.
    """
    projected_df = df.select(*keys, *names)
    fields = projected_df.schema.toNullable().fields
    list_fields = [
        StructField(f"{field.name}_list", ArrayType(field.dataType))
        for field in fields[len(keys) :]
    ]
    return projected_df.mapInArrow(
        partial(pack_rows, keys=keys, names=names),
        StructType(fields[: len(keys)] + list_fields),
    )


def pack_by_key(df: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Like :func:`pack_within_partitions`, but shuffle to one row per key. Use only when rows per key are bounded."""
    list_cols = [f"{name}_list" for name in names]
    grouped = pack_within_partitions(df, keys, names).repartition(*keys).groupBy(*keys)
    packed_df = grouped.agg(collect_list(struct(*list_cols)).alias("packs"))
    return packed_df.select(
        *keys, *[flatten(f"packs.{name}").alias(name) for name in list_cols]
    )


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column, extra_aggs: Sequence[Column]
) -> DataFrame:
    aggregated_df = df.groupBy(*keys).agg(row_agg.alias("picked"), *extra_aggs)
    extra_cols = aggregated_df.columns[len(keys) + 1 :]
    return aggregated_df.select(*keys, "picked.*", *extra_cols)
