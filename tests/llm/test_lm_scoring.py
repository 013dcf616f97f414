"""Tests for cross-entropy difference scoring against pure Python n-gram language models."""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from tests.llm.corpora import documents, random_text, table, with_edge_case_rows
from tidewright.llm import bundles, lm_scoring
from tidewright.llm.lm_scoring import ModelSettings
from tidewright.llm.runtime import read_table

TOKEN_PATTERN = re.compile(rb"[0-9a-z\x80-\xFF]+|[^0-9a-z\x80-\xFF\x20\x09-\x0D]+")


def reference_scores(
    rows: list[tuple], target_ids: set[int], settings: ModelSettings
) -> list[tuple]:
    tokenized_docs = [
        TOKEN_PATTERN.findall((text or "").encode().lower()) for _, text in rows
    ]
    target_mask = [doc_id in target_ids for doc_id, _ in rows]
    word_counts = Counter(
        word
        for words, is_target in zip(tokenized_docs, target_mask)
        if is_target
        for word in words
    )
    min_count = max(
        settings.min_word_count, settings.min_word_share * word_counts.total()
    )
    vocabulary = {word for word, count in word_counts.items() if count >= min_count}
    sequences = [
        ("end", *(word if word in vocabulary else "other" for word in words), "end")
        for words in tokenized_docs
    ]

    def ngrams_ending_at(sequence: tuple, end: int) -> list[tuple]:
        return [
            sequence[end - size : end] for size in range(min(settings.order, end) + 1)
        ]

    doc_counts = [
        Counter(
            g
            for end in range(2, len(tokens) + 1)
            for g in ngrams_ending_at(tokens, end)
        )
        for tokens in sequences
    ]
    target_counts = Counter()
    background_counts = Counter()
    for counts, is_target in zip(doc_counts, target_mask):
        background_counts.update(counts)
        target_counts.update(counts if is_target else {})

    def cross_entropy(sequence: tuple, totals: Counter, held_out: Counter) -> float:
        scale = target_counts[()] / max(totals[()], 1)
        token_losses = []
        for end in range(2, len(sequence) + 1):
            probability = 1 / (len(vocabulary) + 2)
            weight = (len(vocabulary) + 2) / 2
            for ngram in ngrams_ending_at(sequence, end)[1:]:
                count, context_count = (
                    scale * (totals[key] - held_out[key]) for key in (ngram, ngram[:-1])
                )
                probability = (count + weight * probability) / (context_count + weight)
                weight = settings.prior_weight
            token_losses.append(-math.log2(probability))
        return statistics.fmean(token_losses)

    return [
        (
            row[0],
            len(tokens) - 1,
            cross_entropy(tokens, target_counts, counts if is_target else Counter()),
            cross_entropy(tokens, background_counts, counts),
        )
        for row, tokens, counts, is_target in zip(
            rows, sequences, doc_counts, target_mask
        )
    ]


def ids(spark, values):
    return table(spark, [(value,) for value in values], doc_id=pa.int64())


@pytest.mark.parametrize(
    ("settings", "fan_out"),
    [
        (ModelSettings(), 512),
        (ModelSettings(order=3, prior_weight=2, min_word_share=0.02), 3),
    ],
    ids=["bigrams in one hop", "trigrams in several"],
)
def test_losses_match_reference_across_bundles_and_shards(
    spark, monkeypatch, settings, fan_out
):
    monkeypatch.setattr(bundles, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(bundles, "WORDS_PER_SHARD", 30_000)
    monkeypatch.setattr(bundles, "BUNDLE_BYTES", 2000)
    rows = with_edge_case_rows(
        [
            random_text(seed, 3 * seed, 10 + seed).capitalize() + ", too!"
            for seed in range(40)
        ]
    )
    scored_df = lm_scoring.score_documents(
        documents(spark, rows), ids(spark, [*range(20), 5, None, 999]), settings
    )

    def sort_key(row: tuple) -> tuple:
        return repr(row[0]), row[1]

    expected = sorted(reference_scores(rows, set(range(20)), settings), key=sort_key)
    for row, (doc_id, n_tokens, target_loss, background_loss) in zip(
        sorted(scored_df.collect(), key=sort_key), expected, strict=True
    ):
        assert (row.doc_id, row.n_tokens) == (doc_id, n_tokens)
        assert row[2:] == pytest.approx(
            (target_loss, background_loss, target_loss - background_loss)
        )


def test_large_vocabulary_retains_words_seen_twice(spark):
    # Each of the 2.2 million words appears in two identical documents, so every loss has the same closed form.
    n_documents, doc_length = 4400, 1000
    first_word = col("id") % (n_documents // 2) * doc_length
    text = array_join(
        F.sequence(first_word, first_word + doc_length - 1).cast("array<string>"), " "
    )
    docs_df = spark.range(n_documents).select(
        col("id").alias("doc_id"), text.alias("text")
    )

    weight = ModelSettings().prior_weight
    vocab_size = n_documents // 2 * doc_length + 2
    n_other_docs = n_documents - 1
    word_prob, boundary_prob = (
        (count + 0.5) / (n_other_docs * (doc_length + 1) + vocab_size / 2)
        for count in (1, n_other_docs)
    )
    total_bits = -(
        math.log2((1 + weight * word_prob) / (n_other_docs + weight))
        + (doc_length - 1) * math.log2((1 + weight * word_prob) / (1 + weight))
        + math.log2((1 + weight * boundary_prob) / (1 + weight))
    )
    losses = [
        row.target_loss
        for row in lm_scoring.score_documents(docs_df, docs_df).collect()
    ]
    assert losses == pytest.approx([total_bits / (doc_length + 1)] * n_documents)


def test_leave_one_out_excludes_document_but_not_its_duplicate(spark):
    texts = [random_text(seed, 100, 300) for seed in (0, *range(30))]
    scored_df = lm_scoring.score_documents(
        documents(spark, enumerate(texts)), ids(spark, range(31))
    )
    losses = [row.target_loss for row in sorted(scored_df.collect())]
    assert losses[0] == losses[1] < min(losses[2:])


def test_scores_null_and_blank_texts(spark):
    scored_df = lm_scoring.score_documents(
        documents(spark, enumerate([None, " "])), ids(spark, [0])
    )
    assert [row[:2] for row in sorted(scored_df.collect())] == [(0, 1), (1, 1)]


def test_scores_are_zero_when_target_is_empty(spark):
    scored_df = lm_scoring.score_documents(
        documents(spark, enumerate(["a b a", None])), ids(spark, [])
    )
    assert [row.score for row in scored_df.collect()] == [0, 0]


def test_empty_input_returns_no_rows(spark):
    assert (
        lm_scoring.score_documents(documents(spark, []), ids(spark, [1])).collect()
        == []
    )


def test_held_out_documents_in_target_language_score_low(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = lm_scoring.score_documents(
        docs_df, docs_df.filter("lang = 'de' AND doc_id % 2 = 0")
    )
    held_out = scored_df.join(docs_df, "doc_id").filter("doc_id % 2 = 1").collect()
    assert (
        statistics.fmean((row.score < 0) == (row.lang == "de") for row in held_out)
        > 0.85
    )
