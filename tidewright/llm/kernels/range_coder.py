"""An adaptive context-mixing range coder for blocks of token ids.

Every block starts from an empty model and can be verified and decoded independently. Coding is sequential within a
block, so it is vectorised across blocks: each block is one *lane*, and each NumPy operation advances all lanes by one
id. All arithmetic is on integers, and a block's encoded bytes depend only on its own ids.

Block layout (little-endian):

======== ==============================================================================
4 bytes  CRC-32 of the remaining bytes
4 bytes  ``TWB1``
4 bytes  CRC-32 of the ids as unsigned 32-bit integers
2 bytes  number of ids
2 bytes  number of distinct ids
1 byte   bytes per distinct id: 2 or 4
...      the distinct ids in order of first occurrence; an id's index is its *symbol*
...      the range-coded symbols, as one big-endian number
======== ==============================================================================
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tidewright.llm.kernels.arrays import lengths_to_offsets
from tidewright.llm.kernels.context_mixer import (
    UPDATE_INTERVAL_STEPS,
    PROBABILITY_BITS,
    ContextMixer,
)
from tidewright.llm.kernels.predictions import DecoderHistory, precompute_predictions

MAX_BLOCK_IDS = 1 << 13

_MAGIC = b"TWB1"
_HEADER_FORMAT = "<4sIHHB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CHECKSUM_BYTES = 4

_DIGIT_BITS = 32
_FULL_RANGE = 1 << 62
_MIN_RANGE = _FULL_RANGE >> _DIGIT_BITS


class DamagedBlock(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode each array of 1 to :data:`MAX_BLOCK_IDS` unsigned 32-bit ids as a frame."""
    lengths = np.array([len(block) for block in blocks], np.int64)
    if ((lengths < 1) | (lengths > MAX_BLOCK_IDS)).any():
        raise ValueError(f"a block holds 1 to {MAX_BLOCK_IDS} ids")
    symbols = np.zeros((len(blocks), _padded_step_count(lengths)), np.int16)
    alphabets = []
    for lane, block in zip(symbols, blocks):
        dict_array = pa.array(block).dictionary_encode()
        lane[: len(block)] = dict_array.indices.to_numpy()
        alphabets.append(dict_array.dictionary.to_numpy())
    payloads = _encode_symbols(symbols, lengths, max(map(len, alphabets), default=0))
    return [_pack_frame(*parts) for parts in zip(blocks, alphabets, payloads)]


def decode_blocks(frames: Sequence[bytes]) -> list[np.ndarray]:
    """Decode each frame to its ids. Raises :class:`DamagedBlock` on a checksum mismatch."""
    return list(decode_lazily(frames))


def decode_lazily(frames: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Like :func:`decode_blocks`, but map each block's symbols to ids and verify them only when it is consumed."""
    if not frames:
        return
    lengths, checksums, alphabets, payloads = zip(*map(_unpack_frame, frames))
    symbols = _decode_symbols(payloads, np.array(lengths), max(map(len, alphabets)))
    for alphabet, lane, length, checksum in zip(alphabets, symbols, lengths, checksums):
        block = alphabet.take(lane[:length])
        if zlib.crc32(block) != checksum:
            raise DamagedBlock("the decoded ids do not match their checksum")
        yield block


def _padded_step_count(lengths: np.ndarray) -> int:
    """Return the longest lane's length, rounded up to a multiple of the update interval."""
    return (
        -(-int(lengths.max(initial=0)) // UPDATE_INTERVAL_STEPS) * UPDATE_INTERVAL_STEPS
    )


def _range_constants(dtype: type) -> list[np.ndarray]:
    """Return the coder constants as arrays.

    Converting a Python scalar takes NumPy about as long as processing a thousand lanes.
    """
    return [
        np.array(value, dtype) for value in (PROBABILITY_BITS, _MIN_RANGE, _DIGIT_BITS)
    ]


def _iter_symbol_intervals(
    symbols: np.ndarray, n_symbols: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start and size of each lane's coding interval, one step at a time."""
    mixer = ContextMixer(len(symbols))
    for predictions, totals, edges, symbol_ids in precompute_predictions(
        symbols, n_symbols
    ):
        starts, sizes, hit_mass = mixer.forecast(predictions, totals).interval(
            edges, symbol_ids
        )
        mixer.learn(
            np.maximum(totals[-1], edges[1, -1]) - totals[0],
            predictions >= 0,
            hit_mass,
            sizes,
        )
        yield from zip(starts.astype(np.int64), sizes.astype(np.int64))


def _encode_symbols(
    symbols: np.ndarray, lengths: np.ndarray, n_symbols: int
) -> list[bytes]:
    """Range-encode each lane's symbols. ``sums[i]`` is the total added to the lower bound at the i-th scale."""
    n_lanes = len(lengths)
    low = np.zeros(n_lanes, np.int64)
    span = np.full(n_lanes, _FULL_RANGE)
    sums = np.zeros(
        (symbols.shape[1] * (PROBABILITY_BITS + 1) // _DIGIT_BITS + 2, n_lanes),
        np.int64,
    )
    flat_sums = sums.ravel()
    cursor = np.arange(n_lanes)
    probability_bits, min_range, digit_bits = _range_constants(np.int64)
    payloads = [b""] * n_lanes
    end_steps = set(lengths.tolist())

    for step, (start, size) in enumerate(_iter_symbol_intervals(symbols, n_symbols), 1):
        span >>= probability_bits
        low += span * start
        span *= size

        (renorm_lanes,) = (span < min_range).nonzero()
        positions = cursor[renorm_lanes]
        flat_sums[positions] = low[renorm_lanes]
        cursor[renorm_lanes] = positions + n_lanes
        low[renorm_lanes] = 0
        span[renorm_lanes] <<= digit_bits
        if step in end_steps:
            for lane in np.flatnonzero(lengths == step):
                payloads[lane] = _propagate_carries(
                    np.append(sums[: cursor[lane] // n_lanes, lane], low[lane])
                )
    return payloads


def _propagate_carries(sums: np.ndarray) -> bytes:
    """Serialise ``sums`` as the 32-bit digits of a big-endian number, carrying any overflow into higher digits."""
    base, carries = (
        int.from_bytes(digits.astype(">u4").tobytes())
        for digits in (sums, sums >> _DIGIT_BITS)
    )
    return (base + (carries << _DIGIT_BITS)).to_bytes(4 * (len(sums) + 1))


def _decode_symbols(
    payloads: Sequence[memoryview], lengths: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Decode each lane by replaying the encoder's ranges. ``offset`` is the coded value minus the lower bound."""
    n_lanes = len(payloads)
    n_steps = _padded_step_count(lengths)
    end_steps = set(lengths.tolist())
    mixer = ContextMixer(n_lanes)
    history = DecoderHistory(n_lanes, n_steps, n_symbols)
    digits = np.frombuffer(b"".join([*payloads, bytes(4)]), ">u4")
    cursor = lengths_to_offsets([len(payload) // 4 for payload in payloads])[:-1] + 2
    offset = (digits[cursor - 2].astype(np.uint64) << _DIGIT_BITS) | digits[cursor - 1]
    span = np.full(n_lanes, _FULL_RANGE, np.uint64)
    has_prediction, hit_mass = (
        np.empty((2, UPDATE_INTERVAL_STEPS, n_lanes), dtype)
        for dtype in (bool, np.int32)
    )
    sizes = np.empty((UPDATE_INTERVAL_STEPS, n_lanes), np.int32)
    probability_bits, min_range, digit_bits = _range_constants(np.uint64)

    for first_step in range(0, n_steps, UPDATE_INTERVAL_STEPS):
        total_before = history.total
        for step in range(UPDATE_INTERVAL_STEPS):
            if first_step + step in end_steps:
                # A finished lane reads zero padding, so it keeps decoding its first symbol.
                (
                    offset[lengths == first_step + step],
                    cursor[lengths == first_step + step],
                ) = 0, len(digits)
            distribution = mixer.forecast(history.guesses, history.total)
            span >>= probability_bits
            edges = history.take(
                distribution.slot_at((offset // span).astype(np.int32))
            )
            start, sizes[step], hit_mass[:, step] = distribution.interval(edges, edges)
            has_prediction[:, step] = distribution.guesses >= 0
            offset -= span * start.astype(np.uint64)
            span *= sizes[step].astype(np.uint64)

            (renorm_lanes,) = (span < min_range).nonzero()
            positions = cursor[renorm_lanes]
            offset[renorm_lanes] = (offset[renorm_lanes] << digit_bits) | digits.take(
                positions, mode="clip"
            )
            cursor[renorm_lanes] = positions + 1
            span[renorm_lanes] <<= digit_bits
        mixer.learn(history.total - total_before, has_prediction, hit_mass, sizes)
        history.end_lesson()
    return history.symbols


def _pack_frame(ids: np.ndarray, alphabet: np.ndarray, payload: bytes) -> bytes:
    width = 2 if alphabet.max() < 1 << 16 else 4
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        zlib.crc32(ids.astype("<u4")),
        len(ids),
        len(alphabet),
        width,
    )
    body = header + alphabet.astype(f"<u{width}").tobytes() + payload
    return _checksum(body) + body


def _unpack_frame(frame: bytes) -> tuple[int, int, np.ndarray, memoryview]:
    body = memoryview(frame)[_CHECKSUM_BYTES:]
    if frame[:_CHECKSUM_BYTES] != _checksum(body) or not frame.startswith(
        _MAGIC, _CHECKSUM_BYTES
    ):
        raise DamagedBlock("a block's bytes do not match their checksum")
    _, checksum, n_ids, n_distinct, width = struct.unpack_from(_HEADER_FORMAT, body)
    alphabet = np.frombuffer(body, f"<u{width}", n_distinct, _HEADER_BYTES).astype(
        "<u4"
    )
    return n_ids, checksum, alphabet, body[_HEADER_BYTES + width * n_distinct :]


def _checksum(body: bytes | memoryview) -> bytes:
    return zlib.crc32(body).to_bytes(_CHECKSUM_BYTES, "little")
