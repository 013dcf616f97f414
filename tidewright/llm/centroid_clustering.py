"""k-means over embeddings using exact integer arithmetic, so results are independent of partitioning and hardware.

Vectors are quantised to integer *points* by scaling and flooring. The nearest centroid is found without computing the
distance to each one: every pair of centroids has a bisecting hyperplane with a precomputed integer normal and
threshold, and one sign test against it eliminates the farther of the two. After ``k - 1`` tests one centroid remains.
For large ``k`` the centroids are compared in blocks, so a task holds the bisectors of only a few at a time.

Each iteration scans the staged points once and shuffles only ``k * dimensions`` partial sums per task, so skewed
cluster sizes do not affect performance. Only the centroids are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    floor,
    forall,
    lit,
    sha2,
    size,
    transform,
)

from tidewright.llm.kernels.arrays import (
    from_list_array,
    lengths_to_offsets,
    to_list_array,
)
from tidewright.llm.kernels.bisectors import NearestCentroidSearch
from tidewright.llm.runtime import broadcast_kernel
from tidewright.sources.staging import stage, stage_with_cleanup

# The centroids are broadcast, so configurations that exceed this size are rejected.
MAX_CENTROID_BYTES = 64 << 20

# Initialisation samples about this many candidates per centroid. If there are too few, the sample grows by this factor.
INIT_OVERSAMPLING_FACTOR = 8


@dataclass(frozen=True)
class KMeansConfig:
    """Settings for ``passes`` iterations over ``n_clusters`` centroids, on vectors quantised to ``floor(scale * x)``.

    The initial centroids are the points with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order.
    """

    dimensions: int
    n_clusters: int = 16
    passes: int = 3
    scale: float = 64.0
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.dimensions, self.n_clusters, self.scale) <= 0 or self.passes < 0:
            raise ValueError(
                "dimensions, n_clusters and scale must be positive, and passes not negative"
            )
        if self.n_clusters * self.dimensions * 8 > MAX_CENTROID_BYTES:
            raise ValueError(
                f"the centroids of {self.n_clusters} clusters exceed {MAX_CENTROID_BYTES >> 20} MiB"
            )


class ClusteringResult(NamedTuple):
    """Cluster assignments and per-cluster statistics.

    ``members`` has ``vec_id``, ``cluster`` and the squared ``distance``. ``clusters`` has ``cluster``, ``centroid``,
    ``size`` and ``inertia``, the sum of its members' squared distances.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(vectors: DataFrame, config: KMeansConfig) -> ClusteringResult:
    """Run k-means on a DataFrame of ``vec_id`` and ``embedding``. Other columns are ignored, regardless of their names.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped. Every other row
    is assigned a cluster, including duplicates and rows with a null id; the latter are chosen last as initial
    centroids. Ties go to the lowest cluster id, and an empty cluster keeps its centroid. With fewer vectors than
    ``n_clusters`` there is one centroid per vector, so empty input produces empty output. A point large enough to
    overflow 64-bit squared distances (beyond about a billion) fails the job instead of being misassigned.
    """
    spark = vectors.sparkSession
    centroids = np.zeros((0, config.dimensions), np.int64)

    def fit_and_assign() -> DataFrame:
        nonlocal centroids
        points = stage(quantise_vectors(vectors, config))
        centroids = fit_centroids(points, config)
        return assign_points(points, centroids)

    members_df = stage_with_cleanup(spark, fit_and_assign)
    centroid_array = to_list_array(
        centroids.ravel(), lengths_to_offsets([config.dimensions] * len(centroids))
    )
    centroids_df = spark.createDataFrame(
        pa.table(
            {
                "cluster": np.arange(len(centroids), dtype=np.int32),
                "centroid": centroid_array,
            }
        )
    )
    stats_df = members_df.groupBy("cluster").agg(
        count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    return ClusteringResult(
        members_df,
        stage(centroids_df.coalesce(1).join(stats_df, "cluster", "left").fillna(0)),
    )


def quantise_vectors(vectors: DataFrame, config: KMeansConfig) -> DataFrame:
    """Return the ``vec_id`` and quantised integer ``point`` of each valid vector."""
    components = col("embedding").cast("array<double>")
    is_valid = (size(components) == config.dimensions) & forall(
        components, lambda x: F.abs(x) < float("inf")
    )
    point = transform(components, lambda x: floor(x * config.scale))
    return vectors.filter(is_valid).select("vec_id", point.alias("point"))


def fit_centroids(points: DataFrame, config: KMeansConfig) -> np.ndarray:
    """Return the fitted centroids, one per row. Each iteration sets a centroid to the floor of its points' mean."""
    centroids = _init_centroids(points, config)
    for _ in range(config.passes):
        previous = centroids
        centroids = _update_centroids(points, centroids)
        if np.array_equal(previous, centroids):
            break
    return centroids


def assign_points(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each point's ``vec_id``, nearest ``cluster`` and squared ``distance``, without a shuffle."""
    broadcast_search = broadcast_kernel(
        points.sparkSession, NearestCentroidSearch(centroids)
    )

    def assign(point_batch: pa.Array) -> pa.Array:
        return broadcast_search.value.assign(point_batch)

    nearest = arrow_udf(assign, "cluster int, distance long")("point")
    return points.select("vec_id", nearest.alias("nearest")).select(
        "vec_id", "nearest.*"
    )


def _init_centroids(points: DataFrame, config: KMeansConfig) -> np.ndarray:
    """Return the points with the lowest seeded hashes.

    Hashes are uniformly distributed, so filtering by a threshold first means that most tasks emit no candidates.
    """
    id_hash = sha2(concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256)
    fraction = config.n_clusters / max(points.count(), 1)
    while True:
        fraction *= INIT_OVERSAMPLING_FACTOR
        candidates_df = (
            points
            if fraction >= 1
            else points.filter(id_hash < f"{int(fraction * 16**16):016x}")
        )
        sample = (
            candidates_df.orderBy(id_hash.asc_nulls_last(), "point")
            .limit(config.n_clusters)
            .toArrow()
        )
        if fraction >= 1 or len(sample) == config.n_clusters:
            return from_list_array(sample["point"].combine_chunks())[0].reshape(
                -1, config.dimensions
            )


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    broadcast_search = broadcast_kernel(
        points.sparkSession, NearestCentroidSearch(centroids)
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield broadcast_search.value.subtotals(batches)

    subtotals_df = points.select("point").mapInArrow(
        sum_partition, "cluster long, axis long, total long, count long"
    )
    agg_exprs = F.sum(col("total").cast("decimal(28)")).alias("total"), F.sum(
        "count"
    ).alias("count")
    totals_df = subtotals_df.groupBy("cluster", "axis").agg(*agg_exprs)
    means = totals_df.selectExpr(
        "cluster", "axis", "(total - pmod(total, count)) DIV count AS floored"
    ).toArrow()
    updated = centroids.copy()
    updated[means["cluster"].to_numpy(), means["axis"].to_numpy()] = means[
        "floored"
    ].to_numpy()
    broadcast_search.destroy()
    return updated
