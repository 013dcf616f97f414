"""Word tokenization, n-gram counting and document losses under the target and background language models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidewright.llm.kernels.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    flag_run_starts,
    splitmix64_mix,
    slice_by_weight,
    to_list_array,
)
from tidewright.llm.kernels.tallies import pack_unsigned
from tidewright.llm.kernels.text import (
    ALPHANUMERIC_OR_PUNCTUATION,
    split_words,
    iter_text_slices,
)

# Token ids start at 1, so n-grams of different orders never pack into the same key.
BOUNDARY, UNKNOWN, FIRST_WORD = 1, 2, 3
MAX_ORDER = 3

# Approximate number of tokens scored per slice, to keep intermediate arrays small. Texts are never split.
SLICE_TOKENS = 1 << 16


def count_words(texts: pa.Array) -> pa.RecordBatch:
    """Return the hash (``word``) and frequency (``count``) of each distinct word."""
    words = split_words(texts, ALPHANUMERIC_OR_PUNCTUATION, lower=True)
    return pa.record_batch(
        {
            "word": words.vocabulary_hashes().view(np.int64),
            "count": np.bincount(words.ids),
        }
    )


def factorize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count of each text, the vocabulary index of each word, and the vocabulary hashes."""
    batches = [
        split_words(texts[text_slice], ALPHANUMERIC_OR_PUNCTUATION, lower=True)
        for text_slice in iter_text_slices(texts)
    ]
    hashes = pa.array(
        np.concatenate([batch.vocabulary_hashes() for batch in batches])
    ).dictionary_encode()
    vocab_offsets = lengths_to_offsets([len(batch.vocabulary) for batch in batches])
    word_ids = [
        hashes.indices.to_numpy()[offset + batch.ids]
        for offset, batch in zip(vocab_offsets, batches)
    ]
    return (
        np.concatenate([batch.counts for batch in batches]),
        np.concatenate(word_ids),
        hashes.dictionary.to_numpy(),
    )


def assign_token_ids(
    min_count: float, n_shards: int, totals: np.ndarray, shard: int
) -> np.ndarray:
    """Return the token id of each word in a shard, or ``UNKNOWN`` for words below ``min_count``.

    Ids combine the shard number with the word's rank in that shard, so they are unique across shards.
    """
    is_known = totals >= min_count
    return np.where(
        is_known, FIRST_WORD + (np.cumsum(is_known) - 1) * n_shards + shard, UNKNOWN
    )


class WordCounts:
    """A bundle's vocabulary, with word frequencies over its target documents."""

    def __init__(
        self,
        details: pa.StructArray,
        n_words: np.ndarray,
        words: np.ndarray,
        hashes: np.ndarray,
    ) -> None:
        self.details = details
        self.n_words = n_words.view(np.int64)
        self.words = words.view(np.int64)
        self.keys = hashes

    @property
    def counts(self) -> list[np.ndarray]:
        """The frequency of each word in the bundle's target documents."""
        in_target = np.repeat(
            self.details.field("in_target").to_numpy(zero_copy_only=False), self.n_words
        )
        return [np.bincount(self.words[in_target], minlength=len(self.keys))]

    def finish(self, token_ids: np.ndarray) -> pa.Table:
        """Return the bundle as a single row, with its words mapped to token ids."""
        details = to_list_array(self.details, np.array([0, len(self.details)]))
        arrays = [pack_unsigned(self.n_words), pack_unsigned(token_ids[self.words])]
        return pa.table(
            {"details": details, "arrays": [arrays], "n_words": [len(self.words)]}
        )


def extend(context_keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Build n-gram keys from context keys and last tokens: bit-packed if both fit in 31 bits, otherwise hashed."""
    keys = (context_keys << np.uint64(32)) | tokens
    oversized = np.flatnonzero((context_keys | tokens) >> np.uint64(31))
    keys[oversized] = splitmix64_mix(
        splitmix64_mix(context_keys[oversized]) + tokens[oversized]
    ) | np.uint64(1 << 63)
    return keys


@dataclass(frozen=True)
class ModelPairStats:
    """Parameters shared by the target and background models, and each model's training token count."""

    order: int
    prior_weight: float
    n_types: int
    target_tokens: int
    background_tokens: int


class NgramCounts:
    """A bundle's n-grams of every order, with frequencies over its target documents and over all documents."""

    def __init__(
        self,
        model_stats: ModelPairStats,
        details: pa.StructArray,
        n_words: np.ndarray,
        words: np.ndarray,
    ) -> None:
        self.models = model_stats
        self.details = details
        n_words = n_words.astype(np.int64)
        tokens = np.insert(words, np.cumsum(n_words), BOUNDARY)
        self.offsets = lengths_to_offsets(n_words + 1)
        self.in_target = np.repeat(
            details.field("in_target").to_numpy(zero_copy_only=False), n_words + 1
        )

        keys = []
        self.key_numbers = []
        ngram_keys = tokens.copy()
        for order in range(model_stats.order):
            for token_slice, offsets in self._slices() if order else []:
                ngram_keys[token_slice] = extend(
                    ngram_keys[token_slice][_context_indices(offsets)],
                    tokens[token_slice],
                )
            distinct_keys, key_ids = _factorize_keys(ngram_keys, sum(map(len, keys)))
            self.key_numbers.append(key_ids)
            keys.append(distinct_keys)
        self.keys = np.concatenate(keys)

    @property
    def counts(self) -> list[np.ndarray]:
        """The frequency of each key in the bundle's target documents and in all of its documents."""
        return [
            sum(
                np.bincount(key_ids[selection], minlength=len(self.keys))
                for key_ids in self.key_numbers
            )
            for selection in (self.in_target, slice(None))
        ]

    def finish(
        self, target_totals: np.ndarray, background_totals: np.ndarray
    ) -> pa.Table:
        """Return each document's mean loss under both models, in bits per token."""
        target_losses, background_losses = [], []
        for token_slice, offsets in self._slices():
            texts = _EncodedTexts(
                self.models,
                offsets,
                [key_ids[token_slice] for key_ids in self.key_numbers],
            )
            target_losses.append(
                texts.losses(
                    target_totals,
                    self.models.target_tokens,
                    self.in_target[token_slice],
                )
            )
            background_losses.append(
                texts.losses(background_totals, self.models.background_tokens, True)
            )
        return pa.table(
            {
                "doc_id": self.details.field("doc_id"),
                "n_tokens": np.diff(self.offsets),
                "target_loss": np.concatenate(target_losses),
                "background_loss": np.concatenate(background_losses),
            }
        )

    def _slices(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield token slices aligned to text boundaries, with the text offsets relative to each slice."""
        for text_slice in slice_by_weight(np.diff(self.offsets), SLICE_TOKENS):
            offsets = self.offsets[text_slice.start : text_slice.stop + 1]
            yield slice(offsets[0], offsets[-1]), offsets - offsets[0]


class _EncodedTexts:
    """A slice of a bundle's texts, encoded for each order as the id of the n-gram ending at each token."""

    def __init__(
        self,
        model_stats: ModelPairStats,
        offsets: np.ndarray,
        key_ids_by_order: list[np.ndarray],
    ) -> None:
        self.models = model_stats
        self.offsets = offsets
        self.key_numbers = key_ids_by_order
        self.text = offsets_to_row_indices(offsets)
        self.previous = _context_indices(offsets)
        self.own_counts = [
            self._count_within_text(key_ids) for key_ids in key_ids_by_order
        ]

    def _count_within_text(self, key_ids: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(
            (self.text << 32) | key_ids, return_inverse=True, return_counts=True
        )
        return counts.astype(np.int32)[inverse]

    def losses(
        self, totals: np.ndarray, n_tokens: int, in_training_set: np.ndarray | bool
    ) -> np.ndarray:
        """Return each text's mean leave-one-out loss, in bits per token.

        Each order is smoothed towards the next lower order, and unigrams towards the uniform distribution.
        """
        lengths = np.diff(self.offsets)
        scale = self.models.target_tokens / max(n_tokens, 1)
        context_count = scale * (n_tokens - in_training_set * lengths[self.text])
        probability = 1 / self.models.n_types
        prior_weight = self.models.n_types / 2
        for order, (key_ids, in_text_count) in enumerate(
            zip(self.key_numbers, self.own_counts), 1
        ):
            count = scale * (totals[key_ids] - in_training_set * in_text_count)
            smoothed = (count + prior_weight * probability) / (
                context_count + prior_weight
            )
            if order > 2:
                # The first word's only context is the boundary token, so back off to the lower order.
                smoothed[self.offsets[:-1]] = probability[self.offsets[:-1]]
            probability = smoothed
            context_count = count[self.previous]
            prior_weight = self.models.prior_weight
        return row_sums(-np.log2(probability), self.offsets, np.float64) / lengths


def _context_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each token's predecessor. A text's first word wraps around to its trailing boundary token."""
    previous = np.arange(-1, offsets[-1] - 1)
    previous[offsets[:-1]] = offsets[1:] - 1
    return previous


def _factorize_keys(keys: np.ndarray, first_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's id, starting at ``first_id``. Uses less memory than np.unique."""
    sort_indices = np.argsort(keys)
    sorted_keys = keys[sort_indices]
    is_run_start = flag_run_starts(sorted_keys)
    ranks = is_run_start.astype(np.int32)
    ranks[0] = first_id
    key_ids = np.empty_like(ranks)
    key_ids[sort_indices] = np.cumsum(ranks, out=ranks)
    return sorted_keys[is_run_start], key_ids
