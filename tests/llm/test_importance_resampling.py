"""Tests for importance resampling against a pure Python reference implementation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    sort_rows,
    random_text,
    run_sql,
    with_edge_case_rows,
)
from tidewright.llm import jobs, statements
from tidewright.llm.importance_resampling import (
    ResamplingConfig,
    filter_sampled_documents,
    resample_documents,
)
from tidewright.llm.kernels import features
from tidewright.llm.kernels.features import HashedNgramFeatures


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def hash_ngrams(text: str | None, featurizer: HashedNgramFeatures) -> list[int]:
    words = split_words(text)
    ngrams = [
        words[start : start + n]
        for n in range(1, featurizer.max_words + 1)
        for start in range(len(words) - n + 1)
    ]
    return [zlib.crc32(b" ".join(ngram)) % featurizer.n_buckets for ngram in ngrams]


def reference_scores(rows, target_texts, config: ResamplingConfig) -> list[tuple]:
    doc_buckets = [hash_ngrams(text, config.features) for _, text in rows]
    source_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text, config.features)
    )
    n_source, n_target = (
        counts.total() + config.features.n_buckets
        for counts in (source_counts, target_counts)
    )
    ratios = {
        bucket: (target_counts[bucket] + 1) * n_source / ((count + 1) * n_target)
        for bucket, count in source_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }

    scored = []
    for (doc_id, text), buckets in zip(rows, doc_buckets):
        id_hash = int(
            hashlib.sha256(
                f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        log_weight = sum(log_ratios[bucket] for bucket in buckets)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append(
            [
                doc_id,
                len(split_words(text)),
                len(buckets),
                log_weight,
                log_weight + gumbel_noise,
                None,
            ]
        )
    candidates = sorted(
        (r for r in scored if r[1] >= config.min_words),
        key=lambda r: (-r[4], r[0] is None, r[0], r[1]),
    )
    for rank, row in enumerate(
        candidates[: config.percent * len(candidates) // 100], 1
    ):
        row[5] = rank
    return sort_rows(scored)


@given(st.text("aB1 ,\n\x00é🌊İ_", max_size=60), st.integers(1, 4), st.integers(1, 20))
@settings(deadline=None)
def test_feature_counts_are_independent_of_chunk_size(text, max_words, chunk_size):
    featurizer = HashedNgramFeatures(max_words, 1 << 20)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(features, "STRETCH_CHARACTERS", chunk_size)
        (histogram,) = featurizer.histograms(pa.array([text])).to_pylist()
    assert histogram["n_words"] == len(split_words(text))
    assert dict(zip(histogram["buckets"], histogram["counts"])) == Counter(
        hash_ngrams(text, featurizer)
    )


@pytest.mark.parametrize(
    "how",
    [
        ResamplingConfig(),
        ResamplingConfig(HashedNgramFeatures(3, 97), percent=100, min_words=0, seed=7),
    ],
)
def test_resampling_matches_reference_with_edge_case_rows(spark, how):
    rows = with_edge_case_rows(
        [random_text(seed, 15 + seed % 20, 300).title() for seed in range(90)]
        + [random_text(1, 25)] * 40
    )
    target_texts = [random_text(1000, 200, 50), None, "", "ÀÉ 漢字!"]
    result_df = resample_documents(
        documents(spark, rows), documents(spark, enumerate(target_texts)), how
    )
    assert sort_rows(result_df.collect()) == reference_scores(rows, target_texts, how)


def test_ranks_are_contiguous_across_partitions_and_break_ties_by_lowest_id(spark):
    rows = [(doc_id, "same") for doc_id in range(3000)] + [(5, "same")] * 1500
    config = ResamplingConfig(percent=80, min_words=1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = resample_documents(
            documents(spark, rows), documents(spark, []), config
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sort_rows(actual) == reference_scores(rows, [], config)
    assert len({row.score for row in actual}) < 3000


def test_samples_documents_similar_to_target(spark):
    rows = [
        (doc_id, random_text(doc_id, 50, 40 if doc_id % 10 == 0 else 5000))
        for doc_id in range(200)
    ]
    target_df = documents(spark, [(0, random_text(999, 20_000, 40))])
    sampled_df = filter_sampled_documents(
        documents(spark, [*rows, (0, random_text(500, 50))]), target_df
    )
    assert sort_rows(sampled_df.collect()) == sort_rows(
        documents(spark, rows[::10]).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        resample_documents(documents(spark, []), documents(spark, [(0, "a")])).collect()
        == []
    )


def test_job_matches_reference_sql(spark, data_dir):
    actual = sort_rows(jobs.sample_by_importance(spark, data_dir).collect())
    assert actual == run_sql(statements.BENCHMARK_LIKE_SAMPLE_SQL, data_dir)
