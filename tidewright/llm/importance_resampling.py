"""Importance resampling of a corpus towards a target distribution (DSIR: Xie, Santurkar, Ma and Liang, 2023).

Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. Word n-grams are hashed into a
fixed number of buckets. A bucket's *log ratio* is the log of its relative frequency in the target over that in the
corpus. A document's *weight*, its log importance, is the sum of its features' log ratios. Adding Gumbel noise and
taking the top *scores* samples documents without replacement in proportion to their importance. All three are
fixed-point integers, in thousandths, and the noise is a hash of the id, so sampling is exactly reproducible.

Each text is tokenized once, and its histogram is staged. Tasks pre-aggregate their histograms before the shuffle, so
frequent words cause no skew. The distributed sort handles only a few numbers per document.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    conv,
    count,
    desc,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    substring,
    when,
)

from tidewright.llm.kernels.features import (
    HashedNgramFeatures,
    compute_log_ratios,
    sum_log_ratios,
)
from tidewright.llm.runtime import (
    doc_id_of,
    document_key,
    restore_passthrough_columns,
    alias_passthrough_columns,
    make_text_udf,
)
from tidewright.sizing import broadcast_if_small
from tidewright.sources.staging import (
    stage,
    stage_with_metrics,
    stage_for_join,
    stage_with_cleanup,
)

FIXED_POINT_SCALE = 1000

# Bounds memory use: the driver and every executor hold a few numbers per bucket.
MAX_BUCKETS = 1 << 22


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling ``percent`` percent, rounded down, of the documents with at least ``min_words`` words."""

    features: HashedNgramFeatures = HashedNgramFeatures()
    percent: float = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if (
            self.features.max_words < 1
            or not 0 < self.features.n_buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"features have at least one word, and 1 to {MAX_BUCKETS} buckets"
            )
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must be 0 to 100")


def resample_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank``.

    Ranks start at 1 in descending score order, with ties broken by the smaller ``doc_id``. Null or empty text has no
    features and weight 0, and text is never truncated. Duplicate rows each count and are ranked consecutively.
    Rows with a null id share the same noise value and sort last in ties. An empty corpus returns no rows. Only ``text``
    is read from ``target``, and an empty target is treated as a uniform distribution over the buckets. Other columns
    are ignored, regardless of their names.
    """
    doc_id = doc_id_of(col("document")).alias("doc_id")
    return _rank_documents(docs, target, config).select(
        doc_id, "n_words", "n_features", "weight", "score", "rank"
    )


def filter_sampled_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows of ``docs`` sampled by :func:`resample_documents`, and their duplicates, with all columns."""
    sampled_keys = stage_for_join(
        _rank_documents(docs, target, config)
        .dropna(subset="rank")
        .select("document")
        .distinct()
    )
    return restore_passthrough_columns(
        alias_passthrough_columns(docs)
        .withColumn("document", document_key())
        .join(sampled_keys, "document", "left_semi"),
        docs,
    )


def _rank_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig
) -> DataFrame:
    scored_df = stage_with_cleanup(
        docs.sparkSession, lambda: _score_documents(docs, target, config)
    )
    is_eligible = col("n_words") >= config.min_words
    sort_keys = [
        desc("score"),
        "document.unnamed",
        "document.id",
        "n_words",
        "document.version",
        "row",
    ]
    numbered_df, n_candidates = _with_global_row_number(
        scored_df.filter(is_eligible), sort_keys
    )
    rank = when(col("place") <= int(config.percent * n_candidates // 100), col("place"))
    return numbered_df.withColumn("rank", rank).unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )


def _score_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig
) -> DataFrame:
    """Score each document, adding a unique ``row`` id so a sort can spread identical rows across partitions."""
    features = config.features
    histogram = make_text_udf(
        features.histograms, "n_words long, buckets array<int>, counts array<long>"
    )("text")
    featurised_df = docs.select(
        document_key().alias("document"), histogram.alias("found")
    )
    corpus_histograms = stage(featurised_df.select("document", "found.*"))
    target_histograms = target.select(histogram.alias("found")).select("found.*")
    log_ratios = compute_log_ratios(
        _sum_histograms(corpus_histograms, features),
        _sum_histograms(target_histograms, features),
        FIXED_POINT_SCALE,
    )
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        return sum_log_ratios(broadcast_log_ratios.value, buckets, counts)

    sums = arrow_udf(compute_weights, "n_features long, weight long")(
        "buckets", "counts"
    )
    weighted_df = corpus_histograms.withColumn("sums", sums).select(
        "document", "n_words", "sums.*"
    )
    score = col("weight") + _gumbel_noise(config.seed)
    return weighted_df.withColumns(
        {"score": score, "row": monotonically_increasing_id()}
    )


def _sum_histograms(histograms: DataFrame, features: HashedNgramFeatures) -> np.ndarray:
    subtotals = histograms.select("buckets", "counts").mapInArrow(
        features.subtotals, "bucket long, count long"
    )
    bucket_counts = (
        subtotals.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(features.n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return totals


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(
        concat_ws("", lit(f"{seed}:"), doc_id_of(col("document")).cast("string")), 256
    )
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return floor(-FIXED_POINT_SCALE * log(-log(uniform)))


def _with_global_row_number(
    df: DataFrame, sort_keys: list[Column | str]
) -> tuple[DataFrame, int]:
    """Return ``df`` with a one-based row number, ``place``, ordered by ``sort_keys``, and the total row count.

    Collects one row per sorted partition to the driver.
    """
    position_columns = {
        "task": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    sorted_df, metrics = stage_with_metrics(
        df.orderBy(*sort_keys).withColumns(position_columns), rows=count("*")
    )
    partitions = sorted(
        sorted_df.groupBy("task")
        .agg(F.min("position").alias("first"), count("*").alias("n"))
        .collect()
    )
    preceding_counts = itertools.accumulate(
        (partition.n for partition in partitions), initial=0
    )
    offsets = {
        "task": [partition.task for partition in partitions],
        "shift": [
            n + 1 - partition.first
            for partition, n in zip(partitions, preceding_counts)
        ],
    }
    offsets_df = df.sparkSession.createDataFrame(
        pa.table(offsets, pa.schema({"task": pa.int32(), "shift": pa.int64()}))
    )
    joined_df = sorted_df.join(broadcast_if_small(offsets_df, len(partitions)), "task")
    return (
        joined_df.withColumn("place", col("position") + col("shift")),
        metrics["rows"],
    )
