"""Simulate accumulation and flushing of floating matter over weeks, using average daily transitions between tiles.

Each tier's connectivity is a Markov chain. A tile is *covered* if objects are released there; all other tiles are
absorbing states. Amounts propagate forward along the links. The retained share (the fraction of a tile's initial matter
still in covered tiles) propagates backward, which avoids tracking each source tile separately. Both are updated in one
join and shuffle per day, so the cost scales with the number of links and no matrix-matrix multiplication is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tidewright.sources.staging import stage, stage_for_join

SIMULATION_DAYS = 30

# Batching days into one query is faster than staging each day. Keep batches small so query planning stays fast.
DAYS_PER_QUERY = 6

_TILE_KEYS = ["resolution", "tile_row", "tile_col"]
_STATE_COLUMNS = ["amount", "retained"]


def simulate_accumulation(
    connectivity: DataFrame, days: int = SIMULATION_DAYS
) -> DataFrame:
    """Simulate accumulation from ``transport.compute_connectivity`` output, with one unit per covered tile on day 0.

    Returns one row per tier, ``day_no`` and tile. ``amount`` is the quantity in the tile. ``retained`` is the share of
    the tile's initial unit that is still in any covered tile, and is null for uncovered tiles.
    """
    if days < 1:
        raise ValueError("at least one day is needed")
    transitions = stage(connectivity)
    endpoints = transitions.selectExpr(
        "resolution", "stack(2, from_row, from_col, true, to_row, to_col, false)"
    )
    tiles = stage(
        endpoints.toDF(*_TILE_KEYS, "covered")
        .groupBy(_TILE_KEYS)
        .agg(F.max("covered").alias("covered"))
    )
    links = stage_for_join(_build_transition_matrix(transitions, tiles))

    state = tiles.selectExpr(
        *_TILE_KEYS,
        "0 AS age",
        *(f"double(covered) AS {name}" for name in _STATE_COLUMNS),
    )
    batch_results = []
    for completed_days in range(0, days, DAYS_PER_QUERY):
        last_day = min(completed_days + DAYS_PER_QUERY, days)
        state = stage(
            reduce(
                _advance_one_day,
                [links] * (last_day - completed_days),
                state.filter("age = 0"),
            )
        )
        batch_results.append(
            state.withColumn("day_no", last_day - col("age")).filter(
                col("day_no") > completed_days
            )
        )
    return (
        reduce(DataFrame.union, batch_results)
        .join(tiles, _TILE_KEYS)
        .withColumn("retained", when(col("covered"), col("retained")))
        .select(
            "resolution", "day_no", "tile_row", "tile_col", "covered", *_STATE_COLUMNS
        )
    )


def _build_transition_matrix(transitions: DataFrame, tiles: DataFrame) -> DataFrame:
    """Build daily tile-to-tile weights for each state column. Self-loops flagged ``remembers`` preserve history."""
    link_sets = [
        transitions.selectExpr(
            "resolution",
            "from_row",
            "from_col",
            "to_row",
            "to_col",
            "share",
            "0D",
            "false",
        ),
        transitions.selectExpr(
            "resolution",
            "to_row",
            "to_col",
            "from_row",
            "from_col",
            "0D",
            "share",
            "false",
        ),
        tiles.selectExpr(
            *_TILE_KEYS, "tile_row", "tile_col", "double(NOT covered)", "0D", "false"
        ),
        tiles.selectExpr(*_TILE_KEYS, "tile_row", "tile_col", "1D", "1D", "true"),
    ]
    return reduce(DataFrame.union, link_sets).toDF(
        *_TILE_KEYS, "next_row", "next_col", "of_amount", "of_retained", "remembers"
    )


def _advance_one_day(state: DataFrame, links: DataFrame) -> DataFrame:
    """Return the next day's state with ``age`` 0, plus the earlier states with ``age`` incremented."""
    joined = state.join(links, _TILE_KEYS).filter("remembers OR age = 0")
    contributions = joined.selectExpr(
        "resolution",
        "next_row AS tile_row",
        "next_col AS tile_col",
        "age + int(remembers) AS age",
        *(f"{name} * of_{name} AS {name}" for name in _STATE_COLUMNS),
    )
    return contributions.groupBy(*_TILE_KEYS, "age").agg(
        *(F.sum(name).alias(name) for name in _STATE_COLUMNS)
    )
