"""Deduplicate repeated runs of lines using content-defined chunking. Uses only built-in Spark functions.

A chunk (see :mod:`.line_chunks`) is removed when a byte-identical chunk occurs earlier, either in a document with a
lower ``doc_id`` or earlier in the same document. As a result, a repeated run of whole lines with more than 50 words is
removed entirely, and the first occurrence of any line is always kept.

Candidate duplicates are found by chunk hash first. Line contents are shuffled only for chunks with a repeated hash,
and only once per line however many chunks contain it. Two chunks are equal if all their lines are equal. Each step
pre-aggregates duplicates within each task before the shuffle and joins the result back from a staged table, which lets
Spark split skewed keys.

Rows with the same ``doc_id`` and text are treated as one document and get the same result. Different texts that share
an id are ordered by hash, and rows with a null id sort last. Null text stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidewright.llm.line_chunks import (
    ChunkingConfig,
    span_start,
    is_non_blank,
    merge_spans,
    outside,
    size_of,
    span_stop,
    slice_by_span,
)
from tidewright.llm.runtime import (
    document_key,
    bind_once,
    restore_passthrough_columns,
    alias_passthrough_columns,
    eager_shuffle_cleanup,
)
from tidewright.sources.staging import stage, stage_with_cleanup


def dedup_lines(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate runs of lines and report what was removed from each document.

    Returns ``doc_id``, the remaining ``text``, the original ``n_lines``, ``n_removed_lines`` and ``removed``, which
    lists the ``first`` line (1-based) and the ``size`` of each removed run.

    Null and empty texts are unchanged, and long texts are never truncated. Each input row produces one output row,
    including duplicates and rows with a null id, so empty input gives empty output. Other columns are ignored,
    regardless of name.
    """
    removed_runs = transform(
        "removed",
        lambda span: struct(
            span_start(span).alias("first"), size_of(span).alias("size")
        ),
    )
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + size_of(span)
    )
    return _with_removed_spans(docs.select("doc_id", "text"), chunking).select(
        "doc_id",
        _remaining_text().alias("text"),
        when(col("text") != "", size(_split_lines()))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        n_removed.alias("n_removed_lines"),
        removed_runs.alias("removed"),
    )


def remove_duplicate_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``docs`` with duplicate chunks removed from ``text``, dropping rows that become blank as a result."""
    deduplicated = _with_removed_spans(
        alias_passthrough_columns(docs), chunking
    ).withColumn("text", _remaining_text())
    return restore_passthrough_columns(
        deduplicated.filter((size("removed") == 0) | is_non_blank(col("text"))), docs
    )


def _with_removed_spans(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Add a ``removed`` column with the sorted, disjoint spans to remove from each text."""
    spark = docs.sparkSession
    rows = docs.withColumn("document", document_key())

    def find_removals() -> DataFrame:
        candidates = stage_with_cleanup(
            spark, lambda: _find_duplicate_candidates(rows, chunking)
        )
        return _find_duplicate_spans(
            stage_with_cleanup(spark, lambda: _resolve_chunk_line_ids(rows, candidates))
        )

    with eager_shuffle_cleanup(spark):
        removals = stage_with_cleanup(spark, find_removals)
    joined = rows.join(removals.hint("shuffle_hash"), "document", "left")
    return joined.select(*docs.columns, coalesce("spans", array()).alias("removed"))


def _find_duplicate_candidates(rows: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return, per ``document``, the ``spans`` of chunks whose hash occurs more than once in the corpus."""

    def hash_chunks(lines: Column) -> Column:
        return transform(
            chunking.spans(lines),
            lambda span: struct(
                span.alias("span"),
                _chunk_hash(slice_by_span(lines, span)).alias("hash"),
            ),
        )

    chunks = stage(
        rows.select("document", inline(bind_once(_split_lines(), hash_chunks)))
    )
    duplicate_hashes = stage(
        chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    return _collect_spans_per_document(
        chunks.join(duplicate_hashes, "hash", "left_semi")
    )


def _resolve_chunk_line_ids(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate ``document`` and ``span`` with its ``line_ids``. Only byte-identical lines share an id."""

    def extract_candidate_lines(lines: Column) -> Column:
        line_numbers = flatten(
            transform(
                "spans", lambda span: sequence(span_start(span), span_stop(span) - 1)
            )
        )
        return transform(
            line_numbers,
            lambda n: struct(n.alias("number"), element_at(lines, n).alias("bytes")),
        )

    with_spans = rows.join(
        _merge_document_spans(candidates).hint("shuffle_hash"), "document"
    )
    lines = stage(
        with_spans.select(
            "document", inline(bind_once(_split_lines(), extract_candidate_lines))
        )
    )
    line_ids = stage(
        lines.select("bytes").distinct().withColumn("id", monotonically_increasing_id())
    )
    numbered_ids = sort_array(collect_set(struct("number", "id")))
    ids_by_doc = (
        lines.join(line_ids, "bytes")
        .groupBy("document")
        .agg(bind_once(numbered_ids, _index_by_line_number).alias("ids"))
    )
    chunks = ids_by_doc.join(candidates, "document").select(
        "document", "ids", explode("spans").alias("span")
    )
    span = col("span")
    return chunks.select(
        "document",
        span,
        F.slice("ids", span_start(span), size_of(span)).alias("line_ids"),
    )


def _index_by_line_number(known: Column) -> Column:
    """Build a dense array of ``id`` values indexed by line ``number``. Gaps, which no span reads, are backfilled."""

    def backfill_id(line: Column, index: Column) -> Column:
        return array_repeat(
            line["id"],
            line["number"] - coalesce(get(known, index - 1)["number"], lit(0)),
        )

    return flatten(transform(known, backfill_id))


def _find_duplicate_spans(chunks: DataFrame) -> DataFrame:
    """Return, per ``document``, the ``spans`` of chunks whose lines match those of an earlier chunk."""
    position = struct("document", "span")
    first_occurrences = stage(
        chunks.groupBy("line_ids").agg(F.min(position).alias("original"))
    )
    return _merge_document_spans(
        _collect_spans_per_document(
            chunks.join(first_occurrences, "line_ids").filter(
                position != col("original")
            )
        )
    )


def _collect_spans_per_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("document").agg(collect_set("span").alias("spans"))


def _merge_document_spans(document_spans: DataFrame) -> DataFrame:
    return document_spans.withColumn("spans", merge_spans(col("spans")))


def _remaining_text() -> Column:
    remaining = array_join(
        bind_once(_split_lines(), lambda lines: outside(lines, col("removed"))), "\n"
    )
    return when(size("removed") == 0, col("text")).otherwise(remaining)


def _chunk_hash(lines: Column) -> Column:
    return xxhash64(lines)


def _split_lines() -> Column:
    return split("text", "\n")
