"""Split batches of texts into words, operating directly on their UTF-8 bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidewright.llm.kernels.arrays import slice_by_weight

# Kernels need a few dozen bytes of working memory per byte of text in a slice.
SLICE_BYTES = 1 << 20


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table from byte value to the 1-based index of the first matching pattern, or 0 if none matches."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


# Byte class tables for splitting. A word is a run of bytes of the same nonzero class. Non-ASCII counts as letters.
NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
ALPHANUMERIC_OR_PUNCTUATION = build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts: a ragged array of ``ids`` into a per-batch ``vocabulary``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``. An oversized text gets its own slice."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def to_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their byte offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def classify_bytes(data: bytes, class_table: bytes) -> np.ndarray:
    """Look up the class of each byte in ``class_table``."""
    return np.frombuffer(data.translate(class_table), np.uint8)


def split_words(texts: pa.Array, class_table: bytes, lower: bool = False) -> WordBatch:
    """Split ``texts`` into words. If ``lower`` is set, ASCII letters are lowercased first."""
    data, offsets = to_utf8_bytes(texts)
    byte_classes = classify_bytes(data, class_table)
    return split_into_words(
        data.lower() if lower else data,
        offsets,
        byte_classes[1:] != byte_classes[:-1],
        byte_classes,
    )


def split_into_words(
    data: bytes,
    offsets: np.ndarray,
    split_after: np.ndarray,
    byte_classes: np.ndarray | None = None,
) -> WordBatch:
    """Split at text boundaries and after each byte flagged in ``split_after``. Drop segments starting with class 0."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    segments = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    if byte_classes is not None:
        word_indices = np.flatnonzero(byte_classes[starts] != 0)
        starts = starts[word_indices]
        segments = segments.take(word_indices)
    encoded = segments.dictionary_encode()
    return WordBatch(
        encoded.indices.to_numpy().astype(np.int64),
        np.searchsorted(starts, offsets),
        encoded.dictionary,
    )
