"""Quality classifier: a calibrated two-layer network over random-indexing word vectors pooled per document.

Word vectors are accumulated over all documents. The network is trained on a bounded sample of the labelled documents.
Scores depend only on the text; every text without words, including null, gets the score of the zero vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, floor, spark_partition_id, xxhash64

from tidewright.llm.kernels.arrays import from_list_array, to_list_array
from tidewright.llm.kernels.network import MLPClassifier, TrainingConfig
from tidewright.llm.kernels.random_indexing import RandomIndexingConfig
from tidewright.llm.kernels.tallies import pack_signed, unpack_signed
from tidewright.llm.kernels.text import iter_text_slices
from tidewright.llm.labels import resolve_labels
from tidewright.llm.runtime import make_text_udf

MAX_EXAMPLES = 20_000
CALIBRATION_FOLDS = 5

# Tree aggregation: each task's partial sums are split into slices, which are summed per group of tasks, then globally.
TABLE_SLICES = 64
TASKS_PER_GROUP = 1024


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier. Model size depends on ``space`` (16 MB by default), not on the corpus size."""

    space: RandomIndexingConfig
    vectors: np.ndarray
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        space: RandomIndexingConfig = RandomIndexingConfig(),
        training: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Learn word vectors from all ``docs`` and train the network on ``labels`` (``doc_id``, ``quality``).

        At most ``max_examples`` labelled documents are sampled by id hash. One fifth of them are held out for
        temperature calibration, split by text hash so that duplicates land in the same fold. Without labels, all
        scores are 0.5.
        """
        vectors = space.word_vectors(_compute_context_sums(docs, space))
        examples = _collect_training_examples(
            docs, labels, max_examples, space, vectors
        )
        features = from_list_array(examples["features"])[0].reshape(
            -1, space.n_features
        )
        quality = examples["quality"].to_numpy()
        is_holdout = examples["version"].to_numpy() % CALIBRATION_FOLDS == 0
        network = MLPClassifier.train(
            features[~is_holdout], quality[~is_holdout], training
        )
        return cls(
            space,
            vectors,
            network.calibrated(features[is_holdout], quality[is_holdout]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and ``score``, the probability that it would be labelled good.

        Null text is treated as empty, and long texts are never truncated. Each input row produces one output row,
        including duplicates and rows with a null id, so empty input gives empty output. Other columns are ignored,
        regardless of name.
        """
        space = self.space
        vectors = self.vectors
        network = self.network

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(network.probabilities(space.pool(vectors, texts)))

        return docs.select(
            "doc_id",
            make_text_udf(predict_probabilities, "double")("text").alias("score"),
        )


def _compute_context_sums(docs: DataFrame, space: RandomIndexingConfig) -> np.ndarray:
    table_size = space.rows * space.dimensions

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(table_size, np.int32)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                space.add_contexts(sums, batch["text"][text_slice])
        if sums.any():
            slices = [
                pack_signed(values) for values in np.array_split(sums, TABLE_SLICES)
            ]
            yield pa.record_batch({"slice": np.arange(TABLE_SLICES), "sums": slices})

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        total = sum(unpack_signed(packed.as_py()) for packed in partial_sums["sums"])
        return pa.table(
            {"slice": partial_sums["slice"][:1], "sums": [pack_signed(total)]}
        )

    schema = "slice long, sums binary"
    partition_sums = docs.select("text").mapInArrow(sum_partition, schema)
    grouped = partition_sums.withColumn(
        "group", floor(spark_partition_id() / TASKS_PER_GROUP)
    )
    group_sums = grouped.groupBy("slice", "group").applyInArrow(
        merge_partial_sums, schema
    )
    slices = sorted(
        group_sums.groupBy("slice").applyInArrow(merge_partial_sums, schema).collect()
    )
    return (
        np.concatenate([unpack_signed(bytes(row.sums)) for row in slices])
        if slices
        else np.zeros(table_size)
    )


def _collect_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    limit: int,
    space: RandomIndexingConfig,
    vectors: np.ndarray,
) -> pa.Table:
    """Collect at most ``limit`` labelled documents with their pooled ``features``, in deterministic order."""

    def compute_features(texts: pa.Array) -> pa.Array:
        pooled = space.pool(vectors, texts).astype(np.float32)
        return to_list_array(
            pooled.ravel(), np.arange(len(texts) + 1) * space.n_features
        )

    matched_labels = resolve_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = broadcast(matched_labels.orderBy(xxhash64("doc_id")).limit(limit))
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(
            "quality",
            xxhash64("text").alias("version"),
            make_text_udf(compute_features, "array<float>")("text").alias("features"),
        )
    )
    deduplicated = examples.dropDuplicates(["version", "quality"])
    return deduplicated.orderBy("version", "quality").limit(limit).toArrow()
