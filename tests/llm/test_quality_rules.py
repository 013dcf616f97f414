"""Tests for rule counts against a reference implementation, and the isolation forest on synthetic outliers."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    sort_rows,
    labels,
    random_text,
    with_edge_case_rows,
)
from tidewright.llm import jobs, quality_rules
from tidewright.llm.kernels.isolation import IsolationForest
from tidewright.llm.kernels.rule_counts import compute_rule_counts

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab#é🌊 \n\t\x00 ", max_size=40), max_size=6))
def test_rule_counts_match_reference(texts):
    actual = compute_rule_counts(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).to_pylist()
    assert [tuple(row[name] for name in BASE_COUNT_COLUMNS) for row in actual] == list(
        map(reference_counts, texts)
    )


def test_counts_edge_case_rows_and_applies_only_base_rules_without_labels(spark):
    rows = with_edge_case_rows(
        [
            random_text(1, 49),
            random_text(2, 50),
            "a b c " * 10 + random_text(3, 30),
            "a b c " * 10 + random_text(3, 29),
        ]
    )
    evaluated = quality_rules.evaluate_documents(
        documents(spark, rows), labels(spark, [])
    ).collect()
    counts = [
        (row.doc_id, *(row[name] for name in BASE_COUNT_COLUMNS)) for row in evaluated
    ]
    assert sort_rows(counts) == sort_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert all(row.kept != row.base_failed for row in evaluated)
    failed = {(row.doc_id, row.n_words): row.base_failed for row in evaluated}
    assert [failed[0, 49], failed[1, 50], failed[2, 60], failed[3, 59]] == [
        True,
        False,
        False,
        True,
    ]


def test_drops_unlabelled_low_quality_documents_and_preserves_other_rows(spark):
    # Synthetic low-quality texts: all caps with exclamation marks, and pipe-delimited words.
    clean_texts = [random_text(seed, 200) + "." for seed in range(300)]
    uppercase_texts = [
        random_text(seed, 200).upper().replace(" ", "!! ") for seed in range(300, 306)
    ]
    pipe_delimited_texts = [
        random_text(seed, 200).replace(" ", " | ") for seed in range(306, 312)
    ]
    docs_df = documents(
        spark, enumerate(clean_texts + uppercase_texts + pipe_delimited_texts)
    )
    label_rows = [(doc_id, int(doc_id < 300)) for doc_id in range(0, 312, 2)] + [
        (None, 0),
        (1, None),
        (3, 0),
        (3, 1),
    ]
    filtered_df = quality_rules.filter_by_quality(docs_df, labels(spark, label_rows))
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.collect()) == sort_rows(
        docs_df.filter("doc_id < 300").collect()
    )


@pytest.mark.parametrize("texts", [[], [random_text(1, 60)], [random_text(1, 60)] * 3])
def test_keeps_all_documents_when_too_few_to_fit_forest(spark, texts):
    evaluated_df = quality_rules.evaluate_documents(
        documents(spark, enumerate(texts)), labels(spark, [(0, 1)])
    )
    assert [(row.kept, row.anomaly_score) for row in evaluated_df.collect()] == [
        (True, 0.5)
    ] * len(texts)


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(255, 3)), [[9, 9, 9]]])
    scores = IsolationForest.grow(
        points, n_trees=100, points_per_tree=256, seed=0
    ).scores(points)
    assert scores.argmax() == 255
    assert scores[-1] > 0.8 > 0.5 > np.median(scores)


@pytest.mark.parametrize(
    ("good", "bad", "expected"),
    [
        ([5, 1, 0], [0, 2, 3], 0.5),
        ([5, 1, 0], [0, 1, 3], 0.7),
        ([1, 1, 1], [0, 0, 0], 1),
        ([0, 0, 0], [1, 1, 1], 0.4),
    ],
)
def test_threshold_minimises_misclassifications_and_keeps_documents_on_ties(
    good, bad, expected
):
    threshold = quality_rules.find_best_threshold(
        np.array([0.4, 0.6, 0.8]), np.array(good), np.array(bad)
    )
    assert threshold == pytest.approx(expected, abs=1e-4)


def test_job_agrees_with_sample_corpus_labels(spark, data_dir):
    evaluated_df = jobs.evaluate_quality_rules(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in evaluated_df.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_anomaly_scores_match_reference_path_lengths():
    rng = np.random.default_rng(0)
    forest = IsolationForest.grow(
        rng.integers(0, 6, (200, 3)).astype(float),
        n_trees=10,
        points_per_tree=16,
        seed=0,
    )
    points = rng.uniform(-3, 9, (50, 3))

    def expected_path_length(
        tree: np.ndarray, point: np.ndarray, node_index: int = 0
    ) -> float:
        feature, low, split, high, length = tree[node_index]
        if split == np.inf:
            return length
        # If the point had been in the training sample, the split would have been drawn from a range that includes it.
        prob_not_isolated = (high - low) / (
            max(high, point[feature]) - min(low, point[feature])
        )
        return 1 + prob_not_isolated * expected_path_length(
            tree, point, 2 * node_index + (1 if point[feature] <= split else 2)
        )

    baseline_length = 2 * sum(1 / k for k in range(1, 16)) - 2 * 15 / 16
    mean_lengths = [
        np.mean([expected_path_length(tree, point) for tree in forest.nodes])
        for point in points
    ]
    assert forest.scores(points) == pytest.approx(
        [2 ** (-mean / baseline_length) for mean in mean_lengths]
    )
