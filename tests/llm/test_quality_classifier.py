"""Tests for the quality classifier: word embeddings, MLP training, calibration and held-out accuracy."""

from __future__ import annotations

import re
import statistics
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_text,
    with_edge_case_rows,
)
from tidewright.llm import jobs
from tidewright.llm.kernels.network import (
    MLPClassifier,
    TrainingConfig,
    fit_temperature,
)
from tidewright.llm.kernels.random_indexing import RandomIndexingConfig
from tidewright.llm.quality_classifier import QualityClassifier

VECTOR_SPACE = RandomIndexingConfig(rows=4096, dimensions=32)


def embed_texts(texts: list[str | None]) -> np.ndarray:
    context_sums = np.zeros(VECTOR_SPACE.rows * VECTOR_SPACE.dimensions, np.int64)
    for text in texts:
        VECTOR_SPACE.add_contexts(context_sums, pa.array([text], pa.string()))
    return VECTOR_SPACE.word_vectors(context_sums)


def split_mix(seed: int) -> int:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        seed = (seed ^ seed >> shift) * factor % 2**64
    return seed


def test_context_sums_match_per_word_reference():
    config = RandomIndexingConfig(rows=97, dimensions=8, nonzeros=3, window=2)
    texts = [random_text(1, 200, 30), "Ebb, then flood!? Ebb", *EDGE_CASE_TEXTS]
    expected = np.zeros((config.rows, config.dimensions), np.int64)
    for text in texts:
        words = re.findall(
            rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\x20\x09-\x0d]+",
            (text or "").encode(),
        )
        hashes = list(map(xxhash.xxh3_64_intdigest, words))
        for position, seed in enumerate(hashes):
            index_vector = np.zeros(config.dimensions, np.int64)
            for entry in range(config.nonzeros):
                seed = split_mix(seed)
                index_vector[seed % config.dimensions] += (-1) ** entry
            for centre in range(
                max(0, position - config.window),
                min(len(words), position + config.window + 1),
            ):
                expected[hashes[centre] % config.rows] += (
                    centre != position
                ) * np.roll(index_vector, position - centre)

    context_sums = np.zeros(expected.size, np.int64)
    config.add_contexts(context_sums, pa.array(texts))
    assert context_sums.tolist() == expected.ravel().tolist()


def test_gradients_match_finite_differences_of_log_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40, 5))
    targets = rng.integers(0, 2, 40)
    model = MLPClassifier.train(
        features, targets, TrainingConfig(hidden_units=4, steps=100)
    )

    def perturbed_loss(param: np.ndarray, index: tuple, delta: float) -> float:
        param[index] += delta
        likelihoods = np.abs(1 - targets - model.probabilities(features))
        param[index] -= delta
        return -np.log(likelihoods).mean()

    parameters = (
        model.hidden_weights,
        model.hidden_bias,
        model.output_weights,
        model.output_bias,
    )
    for param, gradient in zip(
        parameters, model.gradients(features, targets), strict=True
    ):
        loss_diffs = [
            perturbed_loss(param, index, 1e-6) - perturbed_loss(param, index, -1e-6)
            for index in np.ndindex(param.shape)
        ]
        assert gradient.any()
        assert gradient.ravel() == pytest.approx(np.array(loss_diffs) / 2e-6, abs=1e-8)


def test_words_with_identical_contexts_have_identical_vectors():
    vectors = embed_texts(
        ["the tide rises", "the flood rises", "a gull flies", random_text(1, 300)]
    )
    tide, flood, gull = VECTOR_SPACE.pool(vectors, pa.array(["tide", "flood", "gull"]))[
        :, : VECTOR_SPACE.dimensions
    ]
    assert tide @ flood == pytest.approx(1)
    assert abs(tide @ gull) < 0.5


def test_pooling_does_not_truncate_long_text():
    vectors = embed_texts([random_text(1, 300, 10)])
    ka_vector, lo_vector = VECTOR_SPACE.pool(vectors, pa.array(["ka", "lo"]))[
        :, : VECTOR_SPACE.dimensions
    ]
    embeddings = np.array([ka_vector] * 20_000 + [lo_vector] * 5000)
    expected = np.concatenate(
        [
            embeddings.sum(axis=0),
            (embeddings**2).sum(axis=0),
            (embeddings[1:] * embeddings[:-1]).sum(axis=0),
        ]
    ) / len(embeddings)
    assert VECTOR_SPACE.pool(vectors, pa.array(["ka " * 20_000 + "lo " * 5000]))[
        0
    ] == pytest.approx(expected, abs=1e-4)


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).uniform(-1, 1, (2000, 2))
    targets = (features[:, 0] * features[:, 1] > 0).astype(int)
    model = MLPClassifier.train(features[:1500], targets[:1500], TrainingConfig())
    assert (
        np.mean((model.probabilities(features[1500:]) > 0.5) == targets[1500:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.05)


def test_fits_embeddings_on_all_documents_and_scores_edge_case_rows_by_text_only(spark):
    # Texts with odd seeds are synthetic low-quality examples.
    texts = [
        random_text(seed, 80, 50).replace(" ", "### " if seed % 2 else " ")
        for seed in range(100)
    ]
    rows = with_edge_case_rows(texts)
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(2, 70)] + [
        (None, 1),
        (71, None),
        (72, 0),
        (72, 1),
        (999, 0),
    ]
    docs_df = documents(spark, rows)
    classifier = QualityClassifier.fit(
        docs_df, labels(spark, label_rows), max_examples=50, space=VECTOR_SPACE
    )
    assert np.array_equal(classifier.vectors, embed_texts([text for _, text in rows]))

    scored = classifier.score(docs_df).collect()
    assert len(scored) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored)
    scores = dict(scored)
    assert [scores[doc_id] > 0.5 for doc_id in range(70, 100)] == [
        doc_id % 2 == 0 for doc_id in range(70, 100)
    ]
    assert scores[100] == pytest.approx(scores[101]) == scores[102]


@pytest.mark.parametrize("texts", [[], [None], ["some words", ""]])
def test_scores_default_to_one_half_without_labels(spark, texts):
    docs_df = documents(spark, enumerate(texts))
    scored_df = QualityClassifier.fit(
        docs_df, labels(spark, []), space=VECTOR_SPACE
    ).score(docs_df)
    assert [row.score for row in scored_df.collect()] == [0.5] * len(texts)


def test_job_predicts_held_out_labels(spark, data_dir):
    scored = jobs.score_quality(spark, data_dir).collect()
    quality_by_id = dict(
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in quality_by_id
    ]
    assert (
        statistics.fmean(
            row.predicted == quality_by_id[row.doc_id] for row in held_out_rows
        )
        > 0.95
    )
