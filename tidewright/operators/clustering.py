"""K-means over DataFrame columns, with clusters numbered by size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit

MAX_ATTEMPTS = 10


def assign_clusters(
    rows: DataFrame, feature_cols: Sequence[str], num_clusters: int, name: str
) -> DataFrame:
    """Add cluster labels as column ``name``, with 0 for the largest. Stage ``rows`` first, as it is read repeatedly.

    Fewer than ``num_clusters`` clusters are produced only if there are fewer distinct feature vectors. A fit that
    leaves a cluster empty is retried with a new seed, and ``RuntimeError`` is raised if every attempt does so.
    """
    k = rows.select(*feature_cols).distinct().limit(num_clusters).count()
    if k < 2:
        return rows.withColumn(name, lit(0))

    features_df = rows.withColumn("features", array_to_vector(array(*feature_cols)))
    for seed in range(MAX_ATTEMPTS):
        model = KMeans(k=k, seed=seed, maxIter=100, predictionCol=name).fit(features_df)
        sizes = model.summary.clusterSizes
        if len(sizes) == k and all(sizes):
            break
    else:
        raise RuntimeError(
            f"all {MAX_ATTEMPTS} starts left one of {k} clusters empty; ask for fewer"
        )
    clusters_by_size = sorted(range(k), key=lambda cluster: -sizes[cluster])
    size_ranks = lit([clusters_by_size.index(cluster) for cluster in range(k)])
    return (
        model.transform(features_df)
        .withColumn(name, get(size_ranks, col(name)))
        .drop("features")
    )
