"""Encode a shard's documents into segments of range-coded blocks, and decode them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

from tidewright.llm.kernels.arrays import (
    lengths_to_offsets,
    slice_by_weight,
    to_list_array,
)
from tidewright.llm.kernels.range_coder import (
    DamagedBlock,
    decode_lazily,
    encode_blocks,
)
from tidewright.llm.kernels.text import SLICE_BYTES, iter_text_slices
from tidewright.llm.kernels.tokenizing import BatchTokenizer

_IDS_PER_BATCH = 1 << 20
_SLICES_PER_LOOKUP = 10

# Decoding more blocks at once lowers the cost per id, so segments are buffered until they reach this many blocks.
_BLOCKS_PER_BATCH = 2000


def write_segments(
    shard: int,
    batches: Iterator[pa.RecordBatch],
    tokenizer: BatchTokenizer,
    eos_id: int,
    ids_per_segment: int,
    ids_per_block: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and encode batches of ``doc_id`` and ``text``, given in storage order, yielding one row per segment."""
    shard_offset, pending = 0, []

    def flush_segment() -> pa.RecordBatch:
        nonlocal shard_offset
        doc_ids, lengths, ids = zip(*pending)
        pending.clear()
        doc_ids, lengths, ids = (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            pa.chunked_array(ids),
        )
        blocks = [
            ids[start : start + ids_per_block].to_numpy()
            for start in range(0, len(ids), ids_per_block)
        ]
        list_offsets = np.array([0, len(lengths)])
        shard_offset += len(ids)
        return pa.record_batch(
            {
                "shard": [shard],
                "first": [shard_offset - len(ids)],
                "n_ids": [len(ids)],
                "doc_ids": to_list_array(doc_ids, list_offsets),
                "lengths": to_list_array(lengths, list_offsets),
                "blocks": [encode_blocks(blocks)],
            }
        )

    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], 3 * SLICE_BYTES)
    )
    while group := list(islice(chunks, _SLICES_PER_LOOKUP)):
        for chunk, (ids, offsets) in zip(
            group, tokenizer.encode_slices([chunk["text"] for chunk in group])
        ):
            pending.append(
                (
                    chunk["doc_id"],
                    np.diff(offsets) + 1,
                    np.insert(ids, offsets[1:], eos_id),
                )
            )
            if (
                sum(len(pending_ids) for _, _, pending_ids in pending)
                >= ids_per_segment
            ):
                yield flush_segment()
    if pending:
        yield flush_segment()


def read_segments(
    shard_starts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode segments into batches of documents, with each document's token ids as raw bytes."""
    for segments in _batch_segments(batches):
        blocks = decode_lazily(
            [frame for segment in segments for frame in segment["blocks"].as_py()]
        )
        for segment in segments:
            ids = np.concatenate(list(islice(blocks, len(segment["blocks"]))))
            yield from _iter_document_batches(
                segment, ids, shard_starts[segment["shard"].as_py()]
            )


def _batch_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.StructScalar]]:
    segments, n_blocks = [], 0
    for segment in (
        segment for batch in batches for segment in batch.to_struct_array()
    ):
        segments.append(segment)
        n_blocks += len(segment["blocks"])
        if n_blocks >= _BLOCKS_PER_BATCH:
            yield segments
            segments, n_blocks = [], 0
    yield segments


def _iter_document_batches(
    segment: pa.StructScalar, ids: np.ndarray, shard_start: int
) -> Iterator[pa.RecordBatch]:
    lengths = segment["lengths"].values.to_numpy()
    offsets = lengths_to_offsets(lengths)
    if len(ids) != offsets[-1]:
        raise DamagedBlock(
            f"a segment holds {len(ids)} ids, but its documents have {offsets[-1]}"
        )
    for doc_slice in slice_by_weight(lengths, _IDS_PER_BATCH):
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"].values[doc_slice],
                "start": shard_start + segment["first"].as_py() + offsets[doc_slice],
                "n_tokens": lengths[doc_slice],
                "ids": [
                    ids[start : start + length].tobytes()
                    for start, length in zip(offsets[doc_slice], lengths[doc_slice])
                ],
            }
        )
