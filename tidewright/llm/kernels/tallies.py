"""Compact binary encoding for arrays of counts and keys."""

from __future__ import annotations

import numpy as np
import zstandard

_BYTES_PER_VALUE = 8


def pack_unsigned(values: np.ndarray) -> bytes:
    """Compress non-negative integers: split them into byte planes, drop the unused high planes, and apply zstd."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = (
        values.astype("<u8").view(np.uint8).reshape(-1, _BYTES_PER_VALUE)[:, :width].T
    )
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack_unsigned(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_unsigned` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], _BYTES_PER_VALUE), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def pack_signed(values: np.ndarray) -> bytes:
    """Zigzag-encode signed integers and compress them with :func:`pack_unsigned`."""
    values = values.astype(np.int64)
    return pack_unsigned((values << 1) ^ (values >> 63))


def unpack_signed(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_signed` into signed 64-bit integers."""
    values = unpack_unsigned(packed).view(np.int64)
    return (values >> 1) ^ -(values & 1)
