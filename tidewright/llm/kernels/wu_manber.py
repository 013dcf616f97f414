"""Wu-Manber (1994) multi-pattern search for word windows (n-grams). The alphabet is the benchmark's vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewright.llm.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    flag_run_starts,
    slice_by_weight,
    to_list_array,
    to_struct_array,
)
from tidewright.llm.kernels.text import ALPHANUMERIC, split_words

# Each cursor scans a segment of this many words, so one vectorized NumPy step advances thousands of cursors.
SCAN_SEGMENT_LENGTH = 256
COMPARISONS_PER_STEP = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WindowTable:
    """The shift table and suffix buckets for the ``length``-word windows that begin at ``starts`` in ``words``.

    Windows are deduplicated: one shared by several ``items`` is stored once, with the list of those items.
    """

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ) -> None:
        self.words = words
        self.length = length
        self.block = min(3, (length + 1) // 2)
        self.bits = min(22, max(12, (16 * len(starts)).bit_length()))

        self.shift = np.full(
            1 << self.bits, length - self.block + 1, np.min_scalar_type(length)
        )
        for end in range(self.block - 1, length):
            self.shift[self._block_hash(words, starts + end)] = length - 1 - end

        suffix_hashes = self._block_hash(words, starts + length - 1)
        order = np.lexsort(
            [*(words[starts + offset] for offset in range(length)), suffix_hashes]
        )
        starts = starts[order]
        distinct = np.flatnonzero(
            flag_run_starts(*(words[starts + offset] for offset in range(length)))
        )
        self.starts = starts[distinct].astype(np.int32)
        self.buckets = lengths_to_offsets(
            np.bincount(suffix_hashes[order][distinct], minlength=1 << self.bits)
        ).astype(np.int32)
        self.items = items[order].astype(np.int32)
        self.item_offsets = np.append(distinct, len(order)).astype(np.int32)

    def occurrences(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and window indices of the matches in ``word_ids``, in bounded batches."""
        ends = self.possible_ends(word_ids)
        bucket = self._block_hash(word_ids, ends)
        bucket_starts = self.buckets[bucket]
        bucket_sizes = self.buckets[bucket + 1] - self.buckets[bucket]
        for batch in slice_by_weight(bucket_sizes, COMPARISONS_PER_STEP):
            windows = concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            starts = np.repeat(ends[batch] - self.length + 1, bucket_sizes[batch])
            for offset in range(self.length):
                is_match = (
                    word_ids[starts + offset]
                    == self.words[self.starts[windows] + offset]
                )
                starts = starts[is_match]
                windows = windows[is_match]
            yield starts, windows

    def possible_ends(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the candidate window end positions that the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(word_ids), SCAN_SEGMENT_LENGTH)
        stops = np.minimum(cursors + SCAN_SEGMENT_LENGTH, len(word_ids))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shift[self._block_hash(word_ids, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(candidates)

    def items_of(
        self, text_indices: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate (text, window) pairs and explode them into one (text, item) pair per item with that window."""
        text_indices, windows = np.divmod(
            np.unique(text_indices * len(self.starts) + windows), len(self.starts)
        )
        item_starts = self.item_offsets[windows]
        item_counts = self.item_offsets[windows + 1] - item_starts
        return (
            np.repeat(text_indices, item_counts),
            self.items[concat_ranges(item_starts, item_counts)],
        )

    def _block_hash(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self.block):
            hashes = (hashes + words[ends - offset].astype(np.uint64)) * _GOLDEN_RATIO
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)


class BenchmarkSearch:
    """Finds word windows from benchmark items in texts.

    Each window length has its own table, so a single very short item does not reduce the shifts for all the others.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int) -> None:
        words = split_words(texts, ALPHANUMERIC, lower=True)
        self.item_ids = item_ids
        self.vocabulary = words.vocabulary
        self.tables = []
        ids = words.ids.astype(np.int32)
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == length)
            n_windows = words.counts[items] - length + 1
            starts = concat_ranges(words.offsets[items], n_windows)
            self.tables.append(
                WindowTable(ids, starts, np.repeat(items, n_windows), length)
            )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_words``, matched word positions (``hit_words``) and matching ``item_ids``."""
        words = split_words(texts, ALPHANUMERIC, lower=True)
        word_ids = self._translate(words.vocabulary)[words.ids]
        word_to_text = offsets_to_row_indices(words.offsets)
        stride = max(len(self.item_ids), 1)

        is_hit = np.zeros(len(word_ids), bool)
        text_item_keys = np.zeros(0, np.int64)
        for table in self.tables:
            for starts, windows in table.occurrences(word_ids):
                within_text = (
                    word_to_text[starts] == word_to_text[starts + table.length - 1]
                )
                starts = starts[within_text]
                windows = windows[within_text]
                for offset in range(table.length):
                    is_hit[starts + offset] = True
                text_indices, items = table.items_of(word_to_text[starts], windows)
                text_item_keys = np.union1d(
                    text_item_keys, text_indices * stride + items
                )

        hits = np.flatnonzero(is_hit)
        text_indices, items = np.divmod(text_item_keys, stride)
        return to_struct_array(
            n_words=words.counts,
            hit_words=to_list_array(
                hits - words.offsets[word_to_text[hits]],
                np.searchsorted(hits, words.offsets),
            ),
            item_ids=to_list_array(
                self.item_ids.take(items),
                np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            ),
        )

    def _translate(self, vocabulary: pa.Array) -> np.ndarray:
        """Map a batch's vocabulary to benchmark word ids. All out-of-vocabulary words share one extra id."""
        batch_indices = (
            pc.index_in(self.vocabulary, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        ids = np.full(len(vocabulary), len(self.vocabulary), np.int32)
        ids[batch_indices[batch_indices >= 0]] = np.flatnonzero(batch_indices >= 0)
        return ids
