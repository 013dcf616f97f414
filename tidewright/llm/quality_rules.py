"""Quality filtering: two base rules, then an isolation forest on rule statistics with a threshold learned from labels.

Words are runs of characters other than ASCII whitespace. The following counts are computed for each text:

``n_words``, ``word_chars``
    Number of words, and of code points in those words.
``n_symbols``, ``n_marks``
    Number of characters in ``#*$%&|<>``, and of marks (ASCII characters other than letters, digits and whitespace).
``n_marked_words``, ``n_mark_only_words``, ``n_capital_words``
    Number of words that contain a mark, that contain only marks, and that have two or more of A to Z but no a to z.
``n_dup_lines``
    Number of lines that contain a word and duplicate an earlier line.
``n_repeat_words``
    Number of words covered by a word trigram that occurs more than once in the text.

Null and empty texts have all-zero counts and fail the base rules. The text column is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count_if, lit, xxhash64

from tidewright.llm.kernels.arrays import to_struct_array
from tidewright.llm.kernels.isolation import IsolationForest
from tidewright.llm.kernels.rule_counts import (
    COUNT_FIELDS,
    compute_rule_counts,
    compute_ratios,
)
from tidewright.llm.labels import resolve_labels
from tidewright.llm.runtime import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    make_text_udf,
)
from tidewright.sources.staging import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Round scores so that grouping labels by score yields at most 10,001 rows, regardless of the number of documents.
SCORE_DIGITS = 4

_COUNTS_SCHEMA = "struct<" + ", ".join(f"{name}: long" for name in COUNT_FIELDS) + ">"


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest settings. It is fitted on ``n_trees * points_per_tree`` documents sampled across the corpus."""

    n_trees: int = 200
    points_per_tree: int = 32
    seed: int = 0


def evaluate_documents(
    docs: DataFrame, labels: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, rule counts, ``base_failed``, ``anomaly_score`` and ``kept``.

    ``base_failed`` is true if the text has fewer than 50 words or more than half of its words are repeated. Any other
    document is kept unless its score exceeds the threshold that minimises misclassifications over all documents in
    ``labels`` (``doc_id``, ``quality``). If no document is labelled bad, the forest rejects nothing.

    Null text is treated as empty, and long texts are never truncated. Each input row produces one output row,
    including duplicates and rows with a null id, so empty input gives empty output. Other columns are ignored,
    regardless of name.
    """
    rule_counts = _stage_rule_counts(docs)
    forest, threshold = _fit_forest_and_threshold(rule_counts, labels, settings)
    evaluated = _with_verdict(
        rule_counts.withColumn("anomaly_score", _anomaly_score(forest)), threshold
    )
    return evaluated.select(
        "doc_id", "counts.*", "base_failed", "anomaly_score", "kept"
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_documents` keeps.

    The rule counts are computed twice because that is cheaper than joining them back to the texts.
    """
    forest, threshold = _fit_forest_and_threshold(
        _stage_rule_counts(docs), labels, settings
    )
    scorer = _make_scorer(forest)

    def count_and_score(texts: pa.Array) -> pa.Array:
        counts = compute_rule_counts(texts)
        return to_struct_array(counts=counts, anomaly_score=scorer(counts))

    metrics = make_text_udf(
        count_and_score, f"counts {_COUNTS_SCHEMA}, anomaly_score double"
    )("text")
    scored = (
        alias_passthrough_columns(docs)
        .withColumn("measured", metrics)
        .select("*", "measured.*")
    )
    return restore_passthrough_columns(
        _with_verdict(scored, threshold).filter("kept"), docs
    )


def find_best_threshold(
    scores: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
) -> float:
    """Return the threshold that minimises the number of good documents rejected plus bad documents kept.

    ``scores`` must be ascending, with the label counts for each score in ``good_counts`` and ``bad_counts``. The
    threshold is the midpoint of two adjacent scores. Ties go to the highest threshold, and 1 rejects nothing.
    """
    errors = np.concatenate([[0], np.cumsum(bad_counts - good_counts)])
    n_kept = len(scores) - int(np.argmin(errors[::-1]))
    if n_kept == len(scores):
        return 1.0
    max_kept_score = scores[n_kept - 1] if n_kept else scores[0] - 10.0**-SCORE_DIGITS
    return float(max_kept_score + scores[n_kept]) / 2


def _stage_rule_counts(docs: DataFrame) -> DataFrame:
    return stage(
        docs.select(
            "doc_id",
            make_text_udf(compute_rule_counts, _COUNTS_SCHEMA)("text").alias("counts"),
        )
    )


def _fails_base_rules() -> Column:
    n_words = col("counts.n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("counts.n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _make_scorer(forest: IsolationForest) -> Callable[[pa.Array], pa.Array]:
    def compute_anomaly_scores(counts: pa.Array) -> pa.Array:
        return pa.array(forest.scores(compute_ratios(counts)).round(SCORE_DIGITS))

    return compute_anomaly_scores


def _anomaly_score(forest: IsolationForest) -> Column:
    return arrow_udf(_make_scorer(forest), "double")("counts")


def _fit_forest_and_threshold(
    rule_counts: DataFrame, labels: DataFrame, settings: ForestSettings
) -> tuple[IsolationForest, float]:
    passed = rule_counts.filter(~_fails_base_rules())

    # Deduplicate before sampling, otherwise heavily duplicated low-quality text would look normal to the forest.
    hash_ordered = (
        passed.select("counts")
        .distinct()
        .orderBy(xxhash64("counts", lit(settings.seed)), "counts")
    )
    sample = (
        hash_ordered.limit(settings.n_trees * settings.points_per_tree)
        .toArrow()["counts"]
        .combine_chunks()
    )
    forest = IsolationForest.grow(
        compute_ratios(sample),
        settings.n_trees,
        settings.points_per_tree,
        settings.seed,
    )

    labelled = passed.join(resolve_labels(labels), "doc_id").select(
        _anomaly_score(forest).alias("score"), "quality"
    )
    label_counts = labelled.groupBy("score").agg(
        count_if(col("quality") == 1), count_if(col("quality") == 0)
    )
    return forest, find_best_threshold(
        *np.array(sorted(label_counts.collect())).reshape(-1, 3).T
    )


def _with_verdict(scored: DataFrame, threshold: float) -> DataFrame:
    base_failed = _fails_base_rules()
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("anomaly_score") <= threshold),
        }
    )
