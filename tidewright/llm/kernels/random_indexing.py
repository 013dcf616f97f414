"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000) and per-text pooling.

A word's *index vector* is a sparse vector of +1 and -1 entries determined by its hash. Its *word vector* is the sum
of its neighbours' index vectors across the corpus, each rotated by its relative position to encode word order. Words
are hashed to the rows of a fixed-size table. On a collision, a frequent word dominates the rare words in its row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidewright.llm.kernels.arrays import offsets_to_row_indices, splitmix64_mix
from tidewright.llm.kernels.text import ALPHANUMERIC_OR_PUNCTUATION, split_words

_WORDS_PER_STEP = 8192


@dataclass(frozen=True)
class RandomIndexingConfig:
    """Table shape (``rows``, ``dimensions``), ``nonzeros`` per index vector and context ``window`` size per side."""

    rows: int = 1 << 16
    dimensions: int = 64
    nonzeros: int = 4
    window: int = 1

    @property
    def n_features(self) -> int:
        """The length of a text's pooled feature vector."""
        return 3 * self.dimensions

    def add_contexts(self, sums: np.ndarray, texts: pa.Array) -> None:
        """Add the index vectors of every word's neighbours in ``texts`` to its row of the flat table ``sums``."""
        words = split_words(texts, ALPHANUMERIC_OR_PUNCTUATION)
        seed = words.vocabulary_hashes()
        row_start = (self._rows(seed) * self.dimensions)[words.ids]
        text_indices = offsets_to_row_indices(words.offsets)
        entries = []
        for entry_index in range(self.nonzeros):
            seed = splitmix64_mix(seed)
            entries.append(
                (
                    (seed % np.uint64(self.dimensions)).astype(np.int64),
                    sums.dtype.type((-1) ** entry_index),
                )
            )

        for distance in range(1, self.window + 1):
            pair_starts = np.flatnonzero(
                text_indices[:-distance] == text_indices[distance:]
            )
            for centre, shift in (
                (pair_starts, distance),
                (pair_starts + distance, -distance),
            ):
                centre_offsets = row_start[centre]
                neighbours = words.ids[centre + shift]
                for dimension, sign in entries:
                    np.add.at(
                        sums,
                        centre_offsets
                        + ((dimension + shift) % self.dimensions)[neighbours],
                        sign,
                    )

    def word_vectors(self, sums: np.ndarray) -> np.ndarray:
        """Return L2-normalised word vectors, after removing the common component caused by frequent neighbours."""
        vectors = sums.reshape(self.rows, self.dimensions).astype(np.float32)
        mean_direction = _l2_normalise(vectors.sum(axis=0))
        vectors -= np.outer(vectors @ mean_direction, mean_direction)
        return _l2_normalise(vectors)

    def pool(self, vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Mean-pool each text's word vectors, their squares and the element-wise products of adjacent vectors.

        The products capture repetition, which a plain mean hides. A text with no words yields a zero vector.
        """
        words = split_words(texts, ALPHANUMERIC_OR_PUNCTUATION)
        rows = self._rows(words.vocabulary_hashes())[words.ids]
        pooled = np.zeros((len(texts), 3, self.dimensions))
        for sums, start, stop in zip(
            pooled, words.offsets[:-1].tolist(), words.offsets[1:].tolist()
        ):
            for chunk_start in range(start, stop, _WORDS_PER_STEP):
                chunk_with_next = vectors.take(
                    rows[chunk_start : min(chunk_start + _WORDS_PER_STEP + 1, stop)],
                    axis=0,
                )
                chunk = chunk_with_next[:_WORDS_PER_STEP]
                sums[0] += np.einsum("ij->j", chunk)
                sums[1] += np.einsum("ij,ij->j", chunk, chunk)
                sums[2] += np.einsum(
                    "ij,ij->j", chunk_with_next[:-1], chunk_with_next[1:]
                )
        return (
            pooled.reshape(len(texts), self.n_features)
            / np.maximum(words.counts, 1)[:, None]
        )

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.rows)).astype(np.int64)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), np.float32(1e-3)
    )
