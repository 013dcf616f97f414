"""Tests for line deduplication with content-defined chunking against a sequential reference implementation."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.corpora import documents, sort_rows, random_text, with_edge_case_rows
from tidewright.llm import line_dedup
from tidewright.llm.line_chunks import ChunkingConfig

SPARK_HASH_SEED = 42


def lines(first_seed: int, count: int) -> list[str]:
    return [random_text(seed, 6) for seed in range(first_seed, first_seed + count)]


def reference_chunks(
    text_lines: list[str], chunking: ChunkingConfig
) -> list[tuple[str, ...]]:
    hashes = [
        xxhash.xxh64_intdigest(line.encode(), SPARK_HASH_SEED) for line in text_lines
    ]
    rolling_hashes = []
    for index in range(len(hashes)):
        value = 1 << 63
        for lag in range(min(chunking.window, index + 1)):
            value ^= (hashes[index - lag] << lag | hashes[index - lag] >> 64 - lag) % (
                1 << 64
            )
        rolling_hashes.append(value)
    radius = chunking.reach
    boundaries = [
        index + 1
        for index in range(radius, len(rolling_hashes) - radius - 1)
        if rolling_hashes[index]
        < min(
            rolling_hashes[index - radius : index]
            + rolling_hashes[index + 1 : index + radius + 1]
        )
    ]
    return [
        tuple(text_lines[start:stop])
        for start, stop in itertools.pairwise([0, *boundaries, len(text_lines)])
    ]


def find_removable_runs(
    text_lines: list[str], chunking: ChunkingConfig
) -> list[tuple[int, int]]:
    """Return the line ranges of multi-line chunks and, by brute force, of all runs longer than `passage_words`."""
    n_words = [len(line.split()) for line in text_lines]
    boundaries = itertools.accumulate(
        map(len, reference_chunks(text_lines, chunking)), initial=0
    )
    runs = {
        (start, stop)
        for start, stop in itertools.pairwise(boundaries)
        if sum(map(bool, n_words[start:stop])) >= 2
    }
    if chunking.passage_words is not None:
        runs |= {
            (start, stop)
            for start, stop in itertools.combinations(range(len(text_lines) + 1), 2)
            if n_words[start]
            and n_words[stop - 1]
            and sum(n_words[start:stop]) > chunking.passage_words
        }
    return sorted(runs)


def reference_line_dedup(texts: list[str], chunking: ChunkingConfig) -> list[str]:
    seen, results = set(), []
    for text in texts:
        text_lines, removed = text.split("\n"), set()
        for start, stop in find_removable_runs(text_lines, chunking):
            if (run := tuple(text_lines[start:stop])) in seen:
                removed.update(range(start, stop))
            seen.add(run)
        results.append(
            "\n".join(
                line for index, line in enumerate(text_lines) if index not in removed
            )
        )
    return results


def remaining(
    spark, texts: list[str], chunking: ChunkingConfig = ChunkingConfig()
) -> list[str]:
    deduped_df = line_dedup.dedup_lines(
        documents(spark, reversed(list(enumerate(texts)))), chunking
    )
    return [row.text for row in sorted(deduped_df.collect())]


@pytest.fixture(scope="module")
def patchwork() -> list[str]:
    rng = random.Random(0)
    passages = [lines(100 * index, rng.randint(1, 15)) for index in range(12)] + [
        [""],
        [" ", ""],
        ["é"] * 6,
    ]
    mixed_length_lines = [
        random_text(5000 + seed, rng.choice([0, 1, 3, 25, 50, 51, 70]))
        for seed in range(20)
    ]
    passages += [rng.sample(mixed_length_lines, size) for size in range(1, 8)]
    return [
        "\n".join(itertools.chain(*rng.choices(passages, k=rng.randint(1, 5))))
        for _ in range(60)
    ]


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingConfig(),
        ChunkingConfig(3, 2, passage_words=20),
        ChunkingConfig(passage_words=None),
    ],
)
def test_dedup_matches_sequential_reference(spark, patchwork, chunking):
    expected = reference_line_dedup(patchwork, chunking)
    assert expected != patchwork
    assert remaining(spark, patchwork, chunking) == expected


def test_hash_collisions_do_not_remove_distinct_chunks(spark, patchwork, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda chunk: lit(0))
    assert remaining(spark, patchwork) == reference_line_dedup(
        patchwork, ChunkingConfig()
    )


def test_removes_duplicate_passage_at_any_offset_and_keeps_other_lines(spark):
    passage = lines(0, 40)
    padded_docs = [
        lines(1000 * offset, offset) + passage + lines(1000 * offset + 500, 3)
        for offset in range(1, 9)
    ]
    first, *others = (
        text.split("\n")
        for text in remaining(
            spark, ["\n".join(text) for text in [passage, *padded_docs]]
        )
    )
    assert first == passage
    for input_lines, output_lines in zip(padded_docs, others):
        assert output_lines == [line for line in input_lines if line not in passage]


def test_removes_entire_passage_over_fifty_words_regardless_of_line_count(spark):
    word_count_cases = [[51], [26, 25], [1, 60, 1], [20, 0, 0, 31], [1] * 51, [50]]
    texts, expected = [], []
    for case_index, word_counts in enumerate(word_count_cases):
        passage = [
            random_text(100 * case_index + line_index, n_words)
            for line_index, n_words in enumerate(word_counts)
        ]
        for copy_index in range(3):
            before = lines(10_000 + 100 * len(texts), copy_index)
            after = lines(50_000 + 100 * len(texts), 2)
            texts.append("\n".join(before + passage + after))
            expected.append(
                "\n".join(before + after)
                if copy_index and sum(word_counts) > 50
                else texts[-1]
            )
    assert remaining(spark, texts) == expected


def test_long_text_of_one_repeated_line_keeps_first_occurrence(spark):
    (row,) = line_dedup.dedup_lines(
        documents(spark, [(1, "\n".join(["again"] * 100_000))])
    ).collect()
    assert (row.text, row.n_removed_lines, row.removed) == (
        "again",
        99_999,
        [(2, 99_999)],
    )


def test_edge_case_rows_are_unchanged_and_identical_rows_do_not_self_match(spark):
    text = "\n".join(lines(0, 5))
    rows = with_edge_case_rows([text, "\n".join(lines(10, 20_000))])
    result = line_dedup.dedup_lines(documents(spark, [*rows, (None, text)])).collect()
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(
        [*rows, (None, "")]
    )
    assert [
        (row.doc_id, row.n_lines, row.n_removed_lines) for row in result if row.removed
    ] == [(None, 5, 5)]
    assert {row.n_lines for row in result if row.text is None} == {0}


def test_drops_only_documents_emptied_by_dedup(spark):
    text = "\n".join(lines(0, 4))
    docs_df = documents(
        spark, enumerate([text, text, "", None, "one line", "one line"])
    )
    deduped_df = line_dedup.remove_duplicate_chunks(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(deduped_df.collect()) == sort_rows(
        docs_df.filter("doc_id != 1").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert remaining(spark, []) == []
