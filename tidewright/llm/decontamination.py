"""Benchmark decontamination: find documents that overlap a test set, using Wu-Manber search.

Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A *window* is an n-gram of
``window`` words from a benchmark item, or the whole item if shorter. Items and documents without words match nothing.

The search tables are sent to the executors, so documents are never shuffled. A benchmark larger than ``part_bytes`` is
hash-partitioned into parts of about that size, and the corpus is scanned once per part to bound memory per process.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    col,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tidewright.llm.kernels.wu_manber import BenchmarkSearch
from tidewright.llm.runtime import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    make_text_udf,
)
from tidewright.sources.staging import stage, stage_with_metrics

WINDOW_WORDS = 10
PART_BYTES = 32 << 20


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Match documents against a benchmark of ``item_id`` and ``text`` rows.

    Returns ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each document. ``hit_words`` holds the sorted,
    zero-based positions of the words inside any matched window. ``item_ids`` holds the distinct ids of the matching
    items, as sorted strings. An item with a null id still matches but is not listed.

    Null text is treated as empty, and text is never truncated. Each input row, including duplicates and rows with a
    null id, produces one output row, so empty input returns no rows. Other columns are ignored, regardless of their
    names.
    """
    matches_df = _with_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, window, part_bytes
    )
    return matches_df.select(
        "doc_id",
        "found.n_words",
        sort_array("found.hit_words").alias("hit_words"),
        sort_array(array_distinct(array_compact("found.item_ids"))).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window."""
    matches_df = _with_benchmark_matches(
        alias_passthrough_columns(docs), benchmark, window, part_bytes
    )
    return restore_passthrough_columns(
        matches_df.filter(size("found.hit_words") == 0), docs
    )


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    """Add a ``found`` struct column with each document's word count and benchmark matches."""
    if window < 1:
        raise ValueError("a window has at least one word")
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(col("text") != "")
        .distinct()
    )
    items, metrics = stage_with_metrics(items, bytes=F.sum(octet_length("text")))
    n_parts = max(1, math.ceil(metrics["bytes"] / part_bytes))

    def match_part(part: int) -> Column:
        part_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_parts) == part
        ).toArrow()
        search = BenchmarkSearch(
            part_items["item_id"].combine_chunks(),
            part_items["text"].combine_chunks(),
            window,
        )
        return make_text_udf(
            search, "n_words long, hit_words array<long>, item_ids array<string>"
        )("text")

    matches_df = docs.withColumn("found", match_part(0))
    for part in range(1, n_parts):
        merged_fields = [
            array_union(f"found.{name}", f"more.{name}").alias(name)
            for name in ("hit_words", "item_ids")
        ]
        part_matches_df = stage(matches_df).withColumn("more", match_part(part))
        matches_df = part_matches_df.withColumn(
            "found", struct("found.n_words", *merged_fields)
        ).drop("more")
    return matches_df
