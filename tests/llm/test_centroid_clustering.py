"""Tests for integer k-means with bisector-based nearest-centroid search, against a brute-force reference."""

from __future__ import annotations

import hashlib
import math
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpora import sort_rows, run_sql, table
from tidewright.llm import jobs, statements
from tidewright.llm.centroid_clustering import KMeansConfig, cluster_vectors
from tidewright.llm.kernels.bisectors import NearestCentroidSearch


def vectors(spark, rows):
    df = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return df.selectExpr(
        "*",
        *(
            f"'x' AS {name}"
            for name in ("point", "cluster", "distance", "lot", "nearest")
        ),
    )


def nearest(point, centroids) -> tuple[int, int]:
    distances = [
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
    ]
    return min(distances), distances.index(min(distances))


def reference_clustering(rows, config: KMeansConfig):
    points = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    keyed_points = [
        (
            (
                "z"
                if i is None
                else hashlib.sha256(f"{config.seed}:{i}".encode()).hexdigest()
            ),
            p,
        )
        for i, p in points
    ]
    centroids = [point for _, point in sorted(keyed_points)[: config.n_clusters]]
    for _ in range(config.passes):
        groups = [
            [p for _, p in points if nearest(p, centroids)[1] == cluster_id]
            for cluster_id in range(len(centroids))
        ]
        centroids = [
            [sum(axis) // len(group) for axis in zip(*group)] or old
            for group, old in zip(groups, centroids)
        ]
    return [
        (vec_id, *reversed(nearest(point, centroids))) for vec_id, point in points
    ], centroids


def centroids_and_points(reach: int):
    points = st.lists(
        st.lists(st.integers(-reach, reach), min_size=3, max_size=3),
        min_size=1,
        max_size=9,
    )
    return st.tuples(points, points)


@given(
    st.sampled_from([2, 600_000_000]).flatmap(centroids_and_points), st.integers(1, 9)
)
@settings(deadline=None)
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    case, block_size
):
    centroids, points = case
    actual = (
        NearestCentroidSearch(np.array(centroids), block_size)
        .assign(pa.array(points))
        .to_pylist()
    )
    assert [(row["distance"], row["cluster"]) for row in actual] == [
        nearest(point, centroids) for point in points
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_clusters_match_brute_force_on_edge_case_rows(spark, partitions):
    rng = random.Random(5)
    rows = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(3)]) for vec_id in range(-20, 150)
    ]
    rows += [(vec_id, [0.25, -0.3, 0.0]) for vec_id in range(200, 290)]
    rows += [
        rows[0],
        (3, [0.5, 0.5, 0.5]),
        (None, [-0.0, 1e-30, -1e-30]),
        (None, [1e6, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [0.0] * 4,
        [None, 0.0, 0.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
    ]
    rows += enumerate(invalid_vectors, 300)
    config = KMeansConfig(dimensions=3, n_clusters=9, scale=4)

    assignments_df, clusters_df = cluster_vectors(
        vectors(spark, rows).repartition(partitions), config
    )

    expected, centroids = reference_clustering(rows, config)
    assert sort_rows(assignments_df.collect()) == sort_rows(expected)
    distances = [
        [distance for _, assigned_id, distance in expected if assigned_id == cluster_id]
        for cluster_id in range(9)
    ]
    assert sorted(clusters_df.collect()) == [
        (i, centroids[i], len(dists), sum(dists)) for i, dists in enumerate(distances)
    ]


def test_search_has_low_memory_overhead_with_thousands_of_centroids():
    centroids, points = np.split(
        np.random.default_rng(0).integers(-2, 3, (5040, 64)), [5000]
    )
    search = NearestCentroidSearch(centroids)
    assert len(pickle.dumps(search)) < 1.5 * centroids.nbytes
    assert search.winners(points).tolist() == [
        ((centroids - point) ** 2).sum(1).argmin() for point in points
    ]


@pytest.mark.parametrize(("n_named", "n_clusters"), [(900, 70), (60, 5), (3, 5)])
def test_clusters_match_brute_force_with_multiple_blocks_or_widened_initial_sample(
    spark, n_named, n_clusters
):
    rng = random.Random(n_named)
    rows = [
        (i if i < n_named else None, [rng.gauss(0, 1), rng.gauss(0, 1)])
        for i in range(900)
    ]
    config = KMeansConfig(dimensions=2, n_clusters=n_clusters, passes=1, scale=8)

    assignments_df, clusters_df = cluster_vectors(vectors(spark, rows), config)

    expected, centroids = reference_clustering(rows, config)
    assert sort_rows(assignments_df.collect()) == sort_rows(expected)
    assert [row.centroid for row in sorted(clusters_df.collect())] == centroids


def test_identical_vectors_go_to_first_cluster_and_empty_clusters_are_kept(spark):
    assignments_df, clusters_df = cluster_vectors(
        vectors(spark, [(vec_id, [-0.01]) for vec_id in range(3)]), KMeansConfig(1)
    )
    assert sorted(assignments_df.collect()) == [(vec_id, 0, 0) for vec_id in range(3)]
    assert sorted(clusters_df.collect()) == [
        (0, [-1], 3, 0),
        (1, [-1], 0, 0),
        (2, [-1], 0, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    vectors(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.cluster_embeddings(spark, str(tmp_path)).collect() == []


def test_rejects_too_many_centroids_and_int64_overflow(spark):
    with pytest.raises(ValueError, match="centroids"):
        KMeansConfig(dimensions=64, n_clusters=200_000)
    with pytest.raises(PythonException, match="64 bits"):
        cluster_vectors(vectors(spark, [(1, [1e30])]), KMeansConfig(1))


def test_job_matches_reference_sql(spark, data_dir):
    actual = sort_rows(jobs.cluster_embeddings(spark, data_dir).collect())
    assert actual == run_sql(statements.EMBEDDING_CLUSTERS_SQL, data_dir)
    assert len({row[1] for row in actual}) == 16
