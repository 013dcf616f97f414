"""Word shingle sets in rarest-first order, and a set-similarity join over a bounded tile of them.

A *token* is a shingle's 56-bit hash with its document frequency bucket in the high bits, so sorting tokens gives a
global rarest-first order. Shingles unique to one document sort first. They can never match, so they count towards the
set size but are not stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tidewright.kernels.labelling import find_component_roots
from tidewright.llm.kernels.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    flag_run_starts,
    splitmix64_mix,
    to_list_array,
)
from tidewright.llm.kernels.text import NON_SPACE, split_words

HASH_BITS = 56
CLASSES_PER_DOUBLING = 3
SUFFIX_FILTER_DEPTH = 2

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOKENS_PER_PRODUCT = 2048
_WORDS_PER_STEP = 1 << 19


def compute_prefix_length(set_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix filter length: any two similar sets must share a shingle within their prefixes."""
    return set_size + 1 + (-set_size * threshold.numerator) // threshold.denominator


def bucket_document_frequency(n_documents: np.ndarray, _shard: int) -> np.ndarray:
    """Bucket document frequencies on a log scale, independent of the shard. Only a frequency of 1 maps to bucket 0."""
    return (
        np.ceil(CLASSES_PER_DOUBLING * np.log2(n_documents))
        .clip(0, 127)
        .astype(np.int8)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count of each text, the word ids, and the hash of each vocabulary entry."""
    words = split_words(texts, NON_SPACE, lower=True)
    return words.counts, words.ids, words.vocabulary_hashes()


class ShingleCounts:
    """The distinct shingles of one bundle and their document frequencies within it."""

    def __init__(
        self,
        width: int,
        threshold: Fraction,
        documents: pa.Array,
        n_words: np.ndarray,
        words: np.ndarray,
        word_hashes: np.ndarray,
    ) -> None:
        self.threshold = threshold
        self.documents = documents
        shingles, text_indices = _hash_shingles(
            word_hashes[words.view(np.int64)], n_words.astype(np.int64), width
        )
        self.keys, key_indices = np.unique(shingles, return_inverse=True)
        pairs = np.sort((text_indices << 32) | key_indices)
        pairs = pairs[flag_run_starts(pairs)]
        self.text = pairs >> 32
        self.key_numbers = pairs & 0xFFFFFFFF
        self.counts = [np.bincount(self.key_numbers)]

    def finish(self, frequency_buckets: np.ndarray) -> pa.Table:
        """Return each ``document`` with its set ``size`` and, if its prefix has a shared shingle, its shared ``tokens``.

        Sets with equal size and ``fingerprint`` have the same shared tokens. Near-duplicates usually have the same
        ``family``: a MinHash over shingles too common to be document-specific edits and too rare to be boilerplate.
        """
        n_texts = len(self.documents)
        is_shared = frequency_buckets[self.key_numbers] > 0
        size = np.bincount(self.text, minlength=n_texts)
        n_unique = np.bincount(self.text[~is_shared], minlength=n_texts)
        prefix_length = compute_prefix_length(size, self.threshold)
        is_candidate = n_unique < np.minimum(prefix_length, size)

        selected = np.flatnonzero(is_shared & is_candidate[self.text])
        key_indices = self.key_numbers[selected]
        tokens = self.keys[key_indices] | (
            frequency_buckets[key_indices].astype(np.uint64) << np.uint64(HASH_BITS)
        )
        offsets = lengths_to_offsets(np.where(is_candidate, size - n_unique, 0))
        family = np.zeros(n_texts, np.uint64)
        for row in np.flatnonzero(is_candidate):
            row_tokens = tokens[offsets[row] : offsets[row + 1]]
            row_tokens.sort()
            start = prefix_length[row] - n_unique[row] - 1
            family[row] = splitmix64_mix(
                row_tokens[start : start + 1 + size[row] // 3]
            ).min()

        hashes = splitmix64_mix(tokens)
        digests = np.column_stack(
            [
                row_sums(mixed, offsets, np.uint64)
                for mixed in (hashes, splitmix64_mix(hashes))
            ]
        )
        return pa.table(
            {
                "document": self.documents,
                "size": size,
                "fingerprint": pa.array(
                    [digest.tobytes() for digest in digests],
                    pa.binary(),
                    mask=~is_candidate,
                ),
                "family": family.view(np.int64),
                "tokens": to_list_array(tokens.view(np.int64), offsets),
            }
        )


def _hash_shingles(
    words: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and text index. Texts are zero-padded so a short text still yields one shingle."""
    padded = np.insert(words, np.repeat(np.cumsum(n_words), width - 1), 0)
    windows = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        windows *= _WORD_MULTIPLIER
        windows += padded[offset : offset + len(windows)]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(lengths_to_offsets(n_words + width - 1)[:-1], n_shingles)
    return splitmix64_mix(windows[starts]) >> np.uint64(
        64 - HASH_BITS
    ), offsets_to_row_indices(lengths_to_offsets(n_shingles))


@dataclass(frozen=True)
class _TokenSets:
    """A ragged array of the shared tokens of a tile's sets, each encoded as its dense ``rank`` within the tile."""

    rank: np.ndarray
    offsets: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, tokens: pa.ChunkedArray) -> _TokenSets:
        values, offsets = from_list_array(tokens)
        return cls(
            np.unique(values, return_inverse=True)[1],
            offsets,
            offsets_to_row_indices(offsets),
        )

    def first_from(self, set_indices: np.ndarray, min_rank: np.ndarray) -> np.ndarray:
        """Return the position of each given set's first token with a rank of at least ``min_rank``."""
        return np.searchsorted(
            (self.owner << 32) | self.rank, (set_indices << 32) | min_rank
        )

    def common_entries(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and re-indexed token of each selected entry whose token is selected more than once."""
        set_indices = self.owner[mask]
        ranks = self.rank[mask]
        is_common = np.bincount(ranks) > 1
        common_mask = is_common[ranks]
        return set_indices[common_mask], (np.cumsum(is_common) - 1)[ranks[common_mask]]


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link similar sets between blocks ``low`` and ``high``, which may be the same block.

    Returns each linked ``node``, the ``root`` of its connected component within the tile, and the number of documents
    it links to as ``n_links``. The output therefore scales with the number of sets, not the number of pairs.
    """
    tile = tile.sort_by("node")
    sets = _TokenSets.of(tile["tokens"])
    size, copies, block = (
        tile[name].to_numpy() for name in ("size", "copies", "block")
    )
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    prefix_end = sets.offsets[1:] - (size - compute_prefix_length(size, threshold))

    overlaps = _count_prefix_overlaps(sets, prefix_end, left, right)
    if "compared" in tile.column_names:
        overlaps[_already_compared(tile, left, right)] = 0
    rows, columns = np.nonzero(
        np.triu(overlaps, 1) if tile["low"][0] == tile["high"][0] else overlaps
    )
    src, dst, prefix_overlap = (
        left[rows],
        right[columns],
        overlaps[rows, columns].astype(np.int64),
    )
    min_overlap = -(
        (-(size[src] + size[dst]) * threshold.numerator)
        // (threshold.numerator + threshold.denominator)
    )

    # Length filter.
    candidates = np.flatnonzero(np.minimum(size[src], size[dst]) >= min_overlap)
    # Positional filter: all common tokens up to the end of the earlier prefix have already been counted.
    suffix_rank = (
        np.minimum(
            sets.rank[prefix_end[src[candidates]] - 1],
            sets.rank[prefix_end[dst[candidates]] - 1],
        )
        + 1
    )
    suffixes = [
        np.stack([ids, sets.first_from(ids, suffix_rank), sets.offsets[ids + 1]])
        for ids in (src[candidates], dst[candidates])
    ]
    is_feasible = (
        prefix_overlap[candidates] + _overlap_upper_bound(sets, *suffixes, depth=0)
        >= min_overlap[candidates]
    )
    candidates, suffixes = candidates[is_feasible], [
        suffix[:, is_feasible] for suffix in suffixes
    ]
    # Suffix filter.
    candidates = candidates[
        prefix_overlap[candidates]
        + _overlap_upper_bound(sets, *suffixes, depth=SUFFIX_FILTER_DEPTH)
        >= min_overlap[candidates]
    ]
    candidates = candidates[
        _compute_intersection_sizes(sets, src[candidates], dst[candidates])
        >= min_overlap[candidates]
    ]

    src, dst = src[candidates], dst[candidates]
    n_links = (
        np.bincount(src, copies[dst], len(size))
        + np.bincount(dst, copies[src], len(size))
    ).astype(np.int64)
    roots = tile["node"].take(find_component_roots(len(size), src, dst))
    return pa.table({"node": tile["node"], "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _already_compared(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a ``left`` by ``right`` mask of the pairs whose ``home`` blocks are already recorded as ``compared``."""
    home_blocks, home_indices = np.unique(tile["home"].to_numpy(), return_inverse=True)
    blocks, offsets = from_list_array(tile["compared"])
    in_tile = np.isin(blocks, home_blocks)
    is_compared = np.zeros((len(home_blocks), len(home_blocks)), bool)
    is_compared[
        home_indices[offsets_to_row_indices(offsets)[in_tile]],
        np.searchsorted(home_blocks, blocks[in_tile]),
    ] = True
    return (is_compared | is_compared.T)[
        np.ix_(home_indices[left], home_indices[right])
    ]


def _count_prefix_overlaps(
    sets: _TokenSets, prefix_end: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the prefix tokens that each ``left`` set shares with each ``right`` set."""
    set_indices, token_ids = sets.common_entries(
        np.arange(len(sets.rank)) < prefix_end[sets.owner]
    )
    n_tokens = token_ids.max(initial=-1) + 1
    overlaps = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, n_tokens, _TOKENS_PER_PRODUCT):
        in_batch = token_ids // _TOKENS_PER_PRODUCT == start // _TOKENS_PER_PRODUCT
        has_token = np.zeros(
            (len(prefix_end), min(_TOKENS_PER_PRODUCT, n_tokens - start)), np.float32
        )
        has_token[set_indices[in_batch], token_ids[in_batch] - start] = 1
        overlaps += (has_token[left] @ has_token[right].T).astype(np.int32)
    return overlaps


def _overlap_upper_bound(
    sets: _TokenSets, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return an upper bound on the overlap of two token ranges, each given as (set index, start, stop).

    Both ranges are split recursively at the middle token of ``right``, and each part is bounded by the shorter length.
    """
    (left_set, left_start, left_stop), (right_set, right_start, right_stop) = (
        left,
        right,
    )
    if not depth:
        return np.minimum(left_stop - left_start, right_stop - right_start)
    right_split = (right_start + right_stop) // 2
    left_split = sets.first_from(
        left_set, sets.rank.take(right_split, mode="clip")
    ).clip(left_start, left_stop)
    head_bound = _overlap_upper_bound(
        sets,
        (left_set, left_start, left_split),
        (right_set, right_start, right_split),
        depth - 1,
    )
    return head_bound + _overlap_upper_bound(
        sets,
        (left_set, left_split, left_stop),
        (right_set, right_split, right_stop),
        depth - 1,
    )


def _compute_intersection_sizes(
    sets: _TokenSets, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Compute the exact intersection size of each pair using bitsets."""
    set_indices, token_ids = sets.common_entries(
        np.isin(sets.owner, np.concatenate([src, dst]))
    )
    bitsets = np.zeros(
        (len(sets.offsets) - 1, token_ids.max(initial=0) // 64 + 1), np.uint64
    )
    np.add.at(
        bitsets.ravel(),
        set_indices * bitsets.shape[1] + token_ids // 64,
        np.uint64(1) << (token_ids % 64).astype(np.uint64),
    )
    overlaps = np.zeros(len(src), np.int64)
    batch_size = max(1, _WORDS_PER_STEP // bitsets.shape[1])
    for start in range(0, len(src), batch_size):
        batch = slice(start, start + batch_size)
        overlaps[batch] = np.bitwise_count(
            bitsets[src[batch]] & bitsets[dst[batch]]
        ).sum(axis=1)
    return overlaps
