"""Tests for benchmark overlap search, against a brute-force comparison at every position."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    sort_rows,
    random_text,
    run_sql,
    table,
    with_edge_case_rows,
)
from tidewright.llm import decontamination, jobs, statements
from tidewright.llm.kernels.wu_manber import (
    SCAN_SEGMENT_LENGTH,
    BenchmarkSearch,
    WindowTable,
)

BENCHMARK_ITEMS = [
    (10, random_text(100, 30)),
    (9, random_text(100, 12)),
    (9, "One"),
    (2, "漢字 🌊🌊"),
    (None, random_text(101, 10)),
    (3, None),
    (4, "?!"),
    (10, random_text(100, 30)),
]
TEXTS = [
    random_text(1, 20) + ", " + random_text(100, 15).upper() + "; " + random_text(2, 5),
    random_text(100, 9),
    " ".join(random_text(100, 30).split()[9:]),
    random_text(101, 10).replace(" ", "_\n"),
    random_text(3, 40),
]


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple[int, list[int], list[str]]:
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item_words = split_words(item)
        size = min(window, len(item_words))
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1 if size else 0):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_item_ids - {None}),
    )


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@settings(deadline=None)
@given(
    texts=st.lists(st.none() | st.text("aAbé  .", max_size=50), min_size=1, max_size=5),
    items=st.lists(st.text("abé  .", max_size=20), max_size=5),
    window=st.integers(1, 6),
)
def test_search_matches_brute_force(texts, items, window):
    item_ids = pa.array(map(str, range(len(items))), pa.string())
    actual = BenchmarkSearch(item_ids, pa.array(items, pa.string()), window)(
        pa.array(texts, pa.string())
    )
    expected = [
        reference_contamination(text, list(enumerate(items)), window) for text in texts
    ]
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected


def test_finds_window_at_every_offset_without_false_positives():
    window_table = WindowTable(np.arange(10), np.array([0]), np.array([0]), 10)
    for start in range(2 * SCAN_SEGMENT_LENGTH):
        word_ids = np.full(3 * SCAN_SEGMENT_LENGTH, 99)
        word_ids[start : start + 10] = np.arange(10)
        assert window_table.possible_ends(word_ids).tolist() == [start + 9]


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 200])
def test_edge_case_rows_match_brute_force_regardless_of_benchmark_partitioning(
    spark, part_bytes
):
    rows = with_edge_case_rows(TEXTS)
    overlaps_df = decontamination.find_overlaps(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS), part_bytes=part_bytes
    )
    expected = [
        (doc_id, *reference_contamination(text, BENCHMARK_ITEMS, 10))
        for doc_id, text in rows
    ]
    assert expected[0][2:] == (list(range(20, 35)), ["10", "9"])
    assert sort_rows(overlaps_df.collect()) == sort_rows(expected)


def test_drops_only_contaminated_documents(spark):
    docs = documents(spark, enumerate([*TEXTS, None]))
    clean_df = decontamination.drop_contaminated(
        docs, benchmark(spark, BENCHMARK_ITEMS)
    )
    assert sort_rows(clean_df.collect()) == sort_rows(
        docs.filter("doc_id IN (1, 4, 5)").collect()
    )


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        decontamination.find_overlaps(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    overlaps_df = decontamination.find_overlaps(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert sort_rows(overlaps_df.collect()) == [(1, 2, [], [])]


def test_job_matches_reference_sql(spark, data_dir):
    actual = jobs.find_benchmark_overlaps(spark, data_dir).collect()
    assert any(row.contaminated for row in actual)
    assert sort_rows(actual) == run_sql(statements.BENCHMARK_OVERLAPS_SQL, data_dir)
