"""Hashed word n-gram features, represented as one histogram of bucket counts per text."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tidewright.llm.kernels.arrays import (
    from_list_array,
    lengths_to_offsets,
    row_sums,
    to_list_array,
    to_struct_array,
)

# Word separators: every ASCII character except digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The splitter needs about 100 bytes per character, so long texts are processed in chunks of roughly this length.
STRETCH_CHARACTERS = 1 << 16


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Hashes all space-joined n-grams of 1 to ``max_words`` words into ``n_buckets`` buckets using CRC-32."""

    max_words: int = 1
    n_buckets: int = 10_000

    def histograms(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_words``, its non-empty feature ``buckets``, and their ``counts``."""
        splitter = Split(Regex(SEPARATORS), "removed")
        n_words, buckets, counts = zip(
            *(self._histogram(splitter, text or "") for text in texts.to_pylist())
        )
        offsets = lengths_to_offsets(list(map(len, buckets)))
        return to_struct_array(
            n_words=np.array(n_words, np.int64),
            buckets=to_list_array(np.concatenate(buckets), offsets),
            counts=to_list_array(np.concatenate(counts), offsets),
        )

    def subtotals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the total ``count`` per ``bucket`` across all histograms in one task."""
        totals = np.zeros(self.n_buckets, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                from_list_array(batch["buckets"])[0],
                from_list_array(batch["counts"])[0],
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    def _histogram(
        self, splitter: Split, text: str
    ) -> tuple[int, np.ndarray, np.ndarray]:
        n_words = 0
        overlap = []
        buckets = [np.zeros(0, np.int32)]
        for chunk in _iter_text_chunks(text.encode().lower().decode()):
            words = overlap + splitter.pre_tokenize_str(chunk)
            buckets += self._windows(words, len(overlap))
            n_words += len(words) - len(overlap)
            overlap = words[max(0, len(words) - self.max_words + 1) :]
        return n_words, *np.unique(np.concatenate(buckets), return_counts=True)

    def _windows(
        self, words: list[tuple[str, tuple[int, int]]], n_overlap: int
    ) -> Iterator[np.ndarray]:
        """For each n, yield the buckets of the n-grams that end after the ``n_overlap`` words from the previous chunk.

        Once the words are joined by single spaces, an n-gram is the slice from its first word's start to its last
        word's end.
        """
        joined = " ".join([word for word, _ in words])
        offsets = lengths_to_offsets([end - start + 1 for _, (start, end) in words])
        starts = offsets[:-1].tolist()
        ends = (offsets[1:] - 1).tolist()
        for n_preceding in range(self.max_words):
            last_word_index = max(n_preceding, n_overlap)
            spans = zip(starts[last_word_index - n_preceding :], ends[last_word_index:])
            checksums = np.array(
                [zlib.crc32(joined[start:end].encode()) for start, end in spans],
                np.int64,
            )
            yield (checksums % self.n_buckets).astype(np.int32)


def compute_log_ratios(
    source: np.ndarray, target: np.ndarray, scale: int
) -> np.ndarray:
    """Return each bucket's add-one smoothed target-to-source log probability ratio, times ``scale`` and floored."""
    source, target, n_buckets = (
        source.astype(np.float64),
        target.astype(np.float64),
        len(source),
    )
    ratio = (
        (target + 1)
        * (source.sum() + n_buckets)
        / ((source + 1) * (target.sum() + n_buckets))
    )
    return np.floor(scale * np.log(ratio)).astype(np.int64)


def sum_log_ratios(
    log_ratios: np.ndarray, bucket_lists: pa.Array, count_lists: pa.Array
) -> pa.Array:
    """Return each histogram's ``n_features`` and its ``weight``, the sum of those features' log ratios."""
    (buckets, offsets), (counts, _) = from_list_array(bucket_lists), from_list_array(
        count_lists
    )
    return to_struct_array(
        n_features=row_sums(counts, offsets),
        weight=row_sums(counts * log_ratios[buckets], offsets),
    )


def _iter_text_chunks(text: str) -> Iterator[str]:
    """Yield the text in chunks, splitting only at word boundaries."""
    separators, start = re.compile(SEPARATORS), 0
    while boundary := separators.search(text, start + STRETCH_CHARACTERS):
        yield text[start : boundary.start()]
        start = boundary.end()
    yield text[start:]
