"""Tests for hot key skew mitigation and for the size limits on broadcasting and collecting tables."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    CATALOG,
    at,
    cell,
    make_observations_df,
    make_reading,
    collect_sorted_rows,
)
from tests.comparison import get_physical_plan
from tidewright import sizing
from tidewright.operators.repeats import (
    deduplicate_readings,
    deduplicate_selectively,
    split_duplicate_candidates,
)
from tidewright.operators.salting import SaltedJoinSide
from tidewright.operators.tile_index import TileIndex, TilingConfig
from tidewright.operators.tile_search import squared_search_bound, find_candidate_tiles
from tidewright.sources.staging import stage_for_join


@pytest.fixture
def requests(spark) -> DataFrame:
    """Return 3,000 skewed rows: a third have key 0, and no other key has more than 20."""
    return spark.range(3000).selectExpr("id", "IF(id < 1000, 0, id % 100 + 1) AS key")


@pytest.fixture
def only_hinted_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salts_only_hot_key_and_distributes_it_evenly(requests):
    groups = collect_sorted_rows(
        SaltedJoinSide.of(requests, ["key"], rows_per_salt=100)
        .with_salt()
        .groupBy("key", "salt")
        .count()
    )
    assert [salt for key, salt, _ in groups if key == 0] == list(range(10))
    assert {salt for key, salt, _ in groups if key != 0} == {0}
    assert max(size for *_, size in groups) < 150


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, requests, how):
    right_df = spark.range(120).selectExpr("id % 60 AS key", "id AS value")
    joined_df = SaltedJoinSide.of(requests, ["key"], rows_per_salt=100).join(
        right_df, how
    )
    assert collect_sorted_rows(joined_df, "id", "value") == collect_sorted_rows(
        requests.join(right_df, "key", how), "id", "value"
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "fewest", "most"),
    [(200, 101, 101), (20, 101, 600), (0, 5000, 5000)],
    ids=["by keys", "by bitmap", "not at all"],
)
def test_prefilter_retains_all_matching_join_keys(
    spark, requests, monkeypatch, broadcast_limit, fewest, most
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", broadcast_limit)
    right_df = spark.range(5000).selectExpr("id AS key")
    filtered_rows = collect_sorted_rows(
        SaltedJoinSide.of(requests, ["key"], rows_per_salt=100).prefilter(right_df)
    )
    assert filtered_rows[:101] == [(key,) for key in range(101)]
    assert fewest <= len(filtered_rows) <= most


@pytest.mark.usefixtures("only_hinted_broadcasts")
@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_table_is_broadcast_only_within_row_limit(
    spark, requests, monkeypatch, rows, is_broadcast
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 10)
    joined_df = requests.join(stage_for_join(spark.range(rows)), "id")
    assert ("BroadcastExchange" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == rows


def test_collect_if_small_returns_all_rows_or_none(spark):
    assert len(sizing.collect_if_small(spark.range(10), 10)) == 10
    assert sizing.collect_if_small(spark.range(11), 10) is None


def test_only_timestamps_with_duplicates_are_shuffled():
    grid = [
        make_reading("2km", hour, row, col)
        for hour, row, col in product(range(3), range(12), range(12))
    ]
    exact_duplicate = grid[0]
    revision = make_reading("2km", 1, 9, 9, -1, 0)
    observations = make_observations_df(*grid, exact_duplicate, revision)

    _, candidates_df = split_duplicate_candidates(observations, CATALOG)

    assert set(collect_sorted_rows(candidates_df, "obs_time")) == {(at(0),), (at(1),)}
    assert collect_sorted_rows(
        deduplicate_selectively(observations, CATALOG)
    ) == collect_sorted_rows(deduplicate_readings(observations))


def test_probe_has_few_candidate_tiles_at_any_distance(spark):
    grid = make_observations_df(
        *[make_reading("2km", 0, row, col) for row, col in product(range(64), repeat=2)]
    )
    index = TileIndex(grid, CATALOG, TilingConfig(cells=2, fan_out=2))
    locations = {
        "inside": cell("2km", 30.3, 20.6),
        "across an ocean": (0.0, 0.0),
        "off the globe": (1e300, -1e300),
    }
    probes = spark.createDataFrame(
        [
            (name, "2km", at(), lat, lat, lon, lon)
            for name, (lat, lon) in locations.items()
        ],
        "name string, resolution string, obs_time timestamp, south double, north double, west double, east double",
    )

    candidates_df = find_candidate_tiles(
        index, probes.withColumn("bound", squared_search_bound(None)), ["name"]
    )

    # There are 1,024 tiles. All are equidistant from the out-of-range probe, so the 32 southernmost can win the tie-break.
    tile_counts = dict(collect_sorted_rows(candidates_df.groupBy("name").count()))
    assert tile_counts["inside"] <= 4
    assert tile_counts["across an ocean"] <= 4
    assert tile_counts["off the globe"] == 32
