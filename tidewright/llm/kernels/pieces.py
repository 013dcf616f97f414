"""Array representation of a SentencePiece vocabulary: piece bytes, scores and a byte-level trie."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tidewright.llm.kernels.arrays import lengths_to_offsets, concat_ranges

# Scores are fixed-point integers in this unit, so sums are exact and ties do not depend on summation order.
SCORE_UNIT = 1e-6

# This byte never occurs in valid UTF-8, so no piece can span it.
SEPARATOR = 0xFF

_SPACE_MARKER = "▁"
_NORMALISATION_PROBE = " A  ﬁé\tＡ\n"


@dataclass(frozen=True)
class SentencePieceModel:
    """A SentencePiece vocabulary with a byte-level trie for matching pieces.

    Trie node ``i + 1`` is reached by ``transitions[i]``, which is ``256 * parent + byte``. The root is node 0.
    """

    spellings: pa.Array
    lengths: np.ndarray
    scores: np.ndarray
    is_character: np.ndarray
    byte_pieces: np.ndarray
    unknown: int
    transitions: pd.Index
    piece_at: np.ndarray
    may_join: np.ndarray

    @classmethod
    def of(cls, processor: SentencePieceProcessor) -> SentencePieceModel:
        """Load a lossless model: one with byte fallback, a dummy prefix and no normalisation beyond escaping spaces."""
        pieces = [
            processor.id_to_piece(piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        byte_pieces = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        expected = (" " + _NORMALISATION_PROBE).replace(" ", _SPACE_MARKER)
        if (
            not all(map(processor.is_byte, byte_pieces))
            or processor.normalize(_NORMALISATION_PROBE) != expected
        ):
            raise ValueError(
                "the model must have byte fallback and a dummy prefix, and must not normalise text"
            )

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(pieces))
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_bytes = [b""] * len(pieces)
        piece_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        for byte, piece_id in enumerate(byte_pieces):
            piece_bytes[piece_id] = bytes([byte])

        may_join = np.zeros((256, 256), bool)
        may_join[:, 0x80:0xC0] = True
        nodes, terminal_nodes = {}, []
        for piece_id in normal_ids:
            encoded = piece_bytes[piece_id] = (
                pieces[piece_id].replace(_SPACE_MARKER, " ").encode()
            )
            may_join[list(encoded[:-1]), list(encoded[1:])] = True
            node = 0
            for byte in encoded:
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(nodes) + 1, -1)
        piece_at[terminal_nodes] = normal_ids

        return cls(
            spellings=pa.array(piece_bytes, pa.large_binary()),
            lengths=np.array([len(encoded) for encoded in piece_bytes]),
            scores=np.round(
                _compute_log_probabilities(processor, normal_ids) / SCORE_UNIT
            ).astype(np.int64),
            is_character=np.array([len(piece) == 1 for piece in pieces]),
            byte_pieces=np.array(byte_pieces),
            unknown=processor.unk_id(),
            transitions=pd.Index(list(nodes)),
            piece_at=piece_at,
            may_join=may_join.ravel(),
        )

    def matches(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and piece ids of all matches in ``data``.

        Characters without a single-character piece fall back to byte pieces.
        """
        start = np.flatnonzero(((data & 0xC0) != 0x80) & (data != SEPARATOR))
        end, node = start, np.zeros(len(start), np.int64)
        needs_fallback = data != SEPARATOR
        while len(start):
            node = self.transitions.get_indexer(256 * node + data[end]) + 1
            active = np.flatnonzero(node)
            start = start[active]
            end = end[active] + 1
            node = node[active]
            terminal = np.flatnonzero(self.piece_at[node] >= 0)
            match_starts = start[terminal]
            piece_ids = self.piece_at[node[terminal]]
            yield match_starts, piece_ids
            is_single_char = self.is_character[piece_ids]
            needs_fallback[
                concat_ranges(
                    match_starts[is_single_char],
                    self.lengths[piece_ids[is_single_char]],
                )
            ] = False
        yield np.flatnonzero(needs_fallback), self.byte_pieces[data[needs_fallback]]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, stripping the dummy prefix space added during encoding."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where((ids >= 0) & (ids < len(self.lengths)), ids, self.unknown)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        piece_lists = pa.LargeListArray.from_arrays(
            offsets, self.spellings.take(valid_ids)
        )
        joined = pc.binary_join(
            piece_lists, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        texts = [data.removeprefix(b" ").decode(errors="replace") for data in joined]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _compute_log_probabilities(
    processor: SentencePieceProcessor, normal_ids: list[int]
) -> np.ndarray:
    """Return the log probability of each piece.

    Unigram scores are used as is. BPE models store merge ranks instead, which are converted using Zipf's law.
    Byte pieces score well below all others, as an unknown character does in the SentencePiece library.
    """
    normal_scores = np.array([processor.get_score(piece_id) for piece_id in normal_ids])
    if (normal_scores == normal_scores.round()).all():
        weights = 1 / np.arange(1, len(normal_ids) + 1)
        normal_scores = np.log(weights / weights.sum())
    scores = np.full(processor.get_piece_size(), normal_scores.min() - 10)
    scores[normal_ids] = normal_scores
    return scores
