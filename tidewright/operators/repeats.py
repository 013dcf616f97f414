"""Deduplication of readings stored more than once by replayed loads. When duplicates conflict, the row with the
lowest ``u``, then the lowest ``v``, is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, shiftright, unix_micros

from tidewright.catalog import Catalog
from tidewright.functions import times
from tidewright.operators.grouping import first_by
from tidewright.schemas import OBSERVATION, READING, SNAPSHOT
from tidewright.sizing import collect_if_small

MAX_CANDIDATE_TIMES = 20_000


def deduplicate_readings(observations: DataFrame) -> DataFrame:
    """Return one row per reading, using a full shuffle."""
    return first_by(observations, READING, ["u", "v"])


def deduplicate_selectively(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the same rows as :func:`deduplicate_readings`, shuffling only timestamps that may have duplicates.

    All other rows stay in file order, which also lets a downstream aggregation combine them map-side.
    """
    unique_df, candidates_df = split_duplicate_candidates(observations, catalog)
    return unique_df.unionByName(deduplicate_readings(candidates_df))


def split_duplicate_candidates(
    observations: DataFrame, catalog: Catalog
) -> tuple[DataFrame, DataFrame]:
    """Split the rows by timestamp into those known to be duplicate-free and those that may contain duplicates.

    A single pass with map-side aggregation builds a bitmap of occupied grid positions per block of 8 by 8 cells. A
    block with as many set bits as rows has no duplicates. If too many timestamps fail this check to be collected,
    every row is treated as a candidate.
    """
    df = observations.select(OBSERVATION)
    distinct_position_count = expr(
        "bit_count(bit_or(shiftleft(1L, (grid_row & 7) * 8 + (grid_col & 7))))"
    )
    candidate_times = (
        df.withColumns(catalog.grid_position())
        .groupBy(*SNAPSHOT, shiftright("grid_row", 3), shiftright("grid_col", 3))
        .agg(count("*").eqNullSafe(distinct_position_count).alias("is_clean"))
        .filter("NOT is_clean")
        .select(unix_micros("obs_time").alias("micros"))
        .distinct()
    )
    collected_times = collect_if_small(candidate_times, MAX_CANDIDATE_TIMES)
    is_candidate = (
        lit(True)
        if collected_times is None
        else times.is_in_timestamps("obs_time", [row.micros for row in collected_times])
    )
    return df.filter(~is_candidate), df.filter(is_candidate)
