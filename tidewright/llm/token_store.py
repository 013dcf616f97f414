"""A compressed store of token ids, sorted by ascending ``doc_id``.

The store is a directory of *shards*, one file each, whose names sort in document order. A shard is a sequence of
*segments* of whole documents, and each segment's ids are split into range-coded blocks (see
:mod:`.kernels.range_coder`). Parquet is only the container format, with one row per segment, so that Spark commits
the files safely on any storage system and across retries:

============ ====================================================
``shard``    shard index
``first``    offset of the segment within its shard, in token ids
``n_ids``    number of token ids in the segment
``doc_ids``  ids of the documents in the segment
``lengths``  token count per document, including the end token
``blocks``   encoded blocks
============ ====================================================

A null or empty text is stored as just the end token. Every row is stored, including duplicates. Different texts with
the same ``doc_id`` are ordered by hash, and null ids sort last. Texts are never truncated, an empty input produces an
empty store, and extra columns are ignored regardless of their names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from tidewright.llm.kernels.arrays import lengths_to_offsets
from tidewright.llm.kernels.range_coder import MAX_BLOCK_IDS
from tidewright.llm.kernels.segments import read_segments, write_segments
from tidewright.llm.kernels.tokenizing import BatchTokenizer, get_word_end_ids
from tidewright.llm.runtime import broadcast_kernel

SEGMENT_SCHEMA = "shard long, first long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>"


@dataclass(frozen=True)
class StoreLayout:
    """Size settings: tokens per block, the token count that closes a segment, and average bytes of text per shard."""

    block_ids: int = MAX_BLOCK_IDS
    segment_ids: int = 6_000_000
    shard_bytes: int = 48 << 20


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    layout: StoreLayout = StoreLayout(),
) -> None:
    """Tokenize each text with a ``tokenizers`` JSON file, append ``end_id``, and write the store to a new directory."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    ids_per_block = layout.block_ids
    ids_per_segment = layout.segment_ids

    # Each Python worker loads a broadcast only once, so it reuses one tokenizer for all the shards it writes.
    tokenizer = broadcast_kernel(
        docs.sparkSession,
        BatchTokenizer(tokenizer_json, get_word_end_ids(tokenizer_json)),
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        return write_segments(
            shard_id, batches, tokenizer.value, end_id, ids_per_segment, ids_per_block
        )

    texts = docs.select(col("doc_id").cast("long"), "text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    sort_keys = (col("doc_id").asc_nulls_last(), xxhash64("text"))
    shards = texts.repartitionByRange(
        max(1, math.ceil(text_bytes / layout.shard_bytes)), *sort_keys
    )
    segments = shards.sortWithinPartitions(*sort_keys).mapInArrow(
        write_shard, SEGMENT_SCHEMA
    )
    segments.write.parquet(output_dir, compression="none")


def read_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    ``start`` is the total token count of all preceding documents. A checksum mismatch in any block fails the job.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(store_dir)

    # Small enough to collect: one row per task that wrote the store.
    shard_totals = (
        segments.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).toArrow()
    )
    shard_offsets = lengths_to_offsets(
        np.bincount(shard_totals["shard"], shard_totals["n_ids"]).astype(np.int64)
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return segments.mapInArrow(partial(read_segments, shard_offsets), schema)
