"""Order-0 to order-2 predictions for :mod:`.context_mixer`, computed from each lane's symbol history.

Symbols are numbered from 0 in order of first occurrence. Order 0 assigns each symbol a run of consecutive *slots*
equal to its count, with a minimum of one. A symbol's *edges* are its cumulative frequency bounds: its first slot and
that of the next symbol. An order with no prediction returns -1.

The combined tables of all lanes far exceed the CPU cache, so each step minimises random memory access.
``mode="wrap"`` is the fastest mode of NumPy's ``take``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tidewright.llm.kernels.context_mixer import UPDATE_INTERVAL_STEPS

# Size of the per-lane hash table for order-2 contexts (symbol pairs).
_PAIR_CONTEXTS = 1 << 12
_PAIR_MULTIPLIER = np.array(2531, np.int16)
_PAIR_MASK = np.array(_PAIR_CONTEXTS - 1, np.int16)

_LANES_PER_COUNT = 32


def precompute_predictions(
    symbols: np.ndarray, n_symbols: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the mixer inputs for each update interval.

    For each step, these are the predicted symbols, the total slot count, the actual symbol's edges, and the ids of
    the actual symbol and the next one in the alphabet.
    """
    n_lanes, n_steps = symbols.shape
    lanes = np.arange(n_lanes, dtype=np.int32)
    window = np.zeros((2, n_lanes), np.int16)
    max_symbol = np.zeros((UPDATE_INTERVAL_STEPS + 1, n_lanes), np.int16)

    # Orders 1 and 2 share one successor table. It has a row per context, so frequently used entries are contiguous.
    successors = np.full((n_symbols + _PAIR_CONTEXTS) * n_lanes, -1, np.int16)
    for start in range(0, n_steps, UPDATE_INTERVAL_STEPS):
        max_symbol[0] = max_symbol[-1]
        if start.bit_count() <= 1:
            edge_table = np.concatenate(
                [
                    _compute_slot_edges(symbols[lane_slice, :start], n_symbols)
                    for lane_slice in _iter_lane_slices(n_lanes)
                ]
            )
            extra_slots = (
                edge_table[lanes, max_symbol[0] + 1].astype(np.int32) - max_symbol[0]
            )
        window = np.concatenate(
            [
                window[-2:],
                symbols[:, start : start + UPDATE_INTERVAL_STEPS].copy().T.copy(),
            ]
        )
        second_last = window[:-2]
        last = window[1:-1]
        current = window[2:]
        contexts = np.stack(
            [last, n_symbols + _hash_pair_context(second_last, last)],
            axis=1,
            dtype=np.int32,
        )
        indices = (
            (contexts * n_lanes + lanes)
            .astype(np.int64)
            .reshape(UPDATE_INTERVAL_STEPS, -1)
        )
        predictions = np.empty(indices.shape, np.int16)
        for index, prediction, actual in zip(
            indices, predictions, np.hstack([current, current])
        ):
            successors.take(index, out=prediction, mode="wrap")
            successors[index] = actual
        for symbol, prev_max, next_max in zip(current, max_symbol, max_symbol[1:]):
            np.maximum(prev_max, symbol, out=next_max)

        edge_indices = current + _row_starts(edge_table)
        edges = np.array(
            [
                edge_table.ravel()[side:].take(edge_indices, mode="wrap")
                for side in (0, 1)
            ],
            np.int32,
        )
        by_order = (
            predictions.reshape(UPDATE_INTERVAL_STEPS, 2, -1)
            .swapaxes(0, 1)
            .astype(np.int32, order="C")
        )
        yield by_order, extra_slots + max_symbol[:-1], edges, np.array(
            [current, current + 1], np.int32
        )


class DecoderHistory:
    """Decoder state: the decoded ``symbols``, and the next step's predictions (``guesses``) and ``total`` slot count.

    Each prediction is stored as its symbol's first slot, so assigning its probability mass needs no extra lookup.
    """

    def __init__(self, n_lanes: int, n_steps: int, n_symbols: int) -> None:
        self.symbols = np.empty((n_lanes, n_steps), np.int16)
        self.guesses = np.full((2, n_lanes), -1, np.int32)
        self.total = np.ones(n_lanes, np.int32)
        self._n_symbols, self._n_found = n_symbols, 0
        self._lesson = np.empty((UPDATE_INTERVAL_STEPS, n_lanes), np.int16)
        self._taken = np.empty((4, n_lanes), np.int16)

        # Store each symbol's first slot next to its successor, so a single memory read fetches both.
        self._by_symbol = np.full((n_lanes, n_symbols + 2, 2), -1, np.int16)
        self._by_pair = np.full((n_lanes, _PAIR_CONTEXTS), -1, np.int16)
        self._last = np.zeros(n_lanes, np.int16)
        self._last_place = self._symbol_rows = _row_starts(self._by_symbol)
        self._pair_place = self._pair_rows = _row_starts(self._by_pair)

        width = self._symbols_in_reach()
        self._by_symbol[:, : width + 1, 0] = np.arange(width + 1)
        self._owners = _owners(
            _compute_slot_edges(self.symbols[:, :0], width), width + 1
        )
        self._owner_rows = _row_starts(self._owners)

    def take(self, slot: np.ndarray) -> np.ndarray:
        """Decode the symbol at ``slot`` in each lane, advance the state and return the symbol's edges."""
        by_symbol = self._by_symbol.ravel()
        by_pair = self._by_pair.ravel()
        slot_buffer = self._taken
        symbol = self._lesson[self._n_found % UPDATE_INTERVAL_STEPS]
        self._owners.take(self._owner_rows + slot, out=symbol, mode="wrap")
        index = self._symbol_rows + (symbol + symbol)
        by_symbol.take(index, out=slot_buffer[0], mode="wrap")
        by_symbol[2:].take(index, out=slot_buffer[1], mode="wrap")

        by_symbol[1:][self._last_place] = by_pair[self._pair_place] = slot_buffer[0]
        self._pair_place = self._pair_rows + _hash_pair_context(self._last, symbol)
        self._last, self._last_place, self._n_found = symbol, index, self._n_found + 1
        by_symbol[1:].take(index, out=slot_buffer[2], mode="wrap")
        by_pair.take(self._pair_place, out=slot_buffer[3], mode="wrap")
        slots = slot_buffer.astype(np.int32)
        self.guesses, self.total = slots[2:], np.maximum(self.total, slots[1])
        return slots[:2]

    def end_lesson(self) -> None:
        """Flush this update interval's symbols to the history, and recount frequencies if the history has doubled."""
        self.symbols[:, self._n_found - UPDATE_INTERVAL_STEPS : self._n_found] = (
            self._lesson.T
        )
        if self._n_found.bit_count() == 1 and self._n_found < self.symbols.shape[1]:
            self._recount()

    def _symbols_in_reach(self) -> int:
        """Return how many symbols need slots until the next recount, given that each step can introduce a new one."""
        return min(self._n_symbols, _next_recount_step(self._n_found)) + 1

    def _recount(self) -> None:
        """Reallocate slots from the current counts, and remap each stored prediction to its symbol's new first slot."""
        width = self._symbols_in_reach()
        slot_to_symbol = np.empty(
            (len(self.symbols), self._n_found + width + 1), np.int16
        )
        for lanes in _iter_lane_slices(len(slot_to_symbol)):
            edges = _compute_slot_edges(self.symbols[lanes, : self._n_found], width)
            slot_mapping = _lookup_per_lane(edges, self._owners[lanes])
            successors = self._by_symbol[lanes, : self._n_found, 1]
            for slots in (
                successors,
                self._by_pair[lanes],
                self.guesses.T[lanes],
                self.total[lanes, None],
            ):
                slots[:] = _lookup_per_lane(slot_mapping, slots)
            self._by_symbol[lanes, : width + 1, 0] = edges[:, :-1]
            slot_to_symbol[lanes] = _owners(edges, slot_to_symbol.shape[1])
        self._owners, self._owner_rows = slot_to_symbol, _row_starts(slot_to_symbol)


def _next_recount_step(n_counted: int) -> int:
    return max(2 * n_counted, UPDATE_INTERVAL_STEPS)


def _iter_lane_slices(n_lanes: int) -> Iterator[slice]:
    return (
        slice(start, start + _LANES_PER_COUNT)
        for start in range(0, n_lanes, _LANES_PER_COUNT)
    )


def _hash_pair_context(second_last: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash a symbol pair to an order-2 context index. Overflow is harmless because only the low bits are used."""
    return (second_last * _PAIR_MULTIPLIER + last) & _PAIR_MASK


def _compute_slot_edges(history: np.ndarray, width: int) -> np.ndarray:
    """Return each lane's edges for the first ``width`` symbols, counted over ``history``, followed by a -1 sentinel."""
    indices = history + width * np.arange(len(history))[:, None]
    counts = np.bincount(indices.ravel(), minlength=width * len(history)).reshape(
        -1, width
    )
    edges = np.empty((len(history), width + 2), np.int16)
    edges[:, 0], edges[:, 1:-1], edges[:, -1] = (
        0,
        np.maximum(counts, 1).cumsum(axis=1),
        -1,
    )
    return edges


def _owners(edges: np.ndarray, n_slots: int) -> np.ndarray:
    """Build each lane's slot-to-symbol lookup table, padded to ``n_slots`` with -1."""
    sizes = np.diff(edges).astype(np.int64)
    sizes[:, -1] = n_slots - edges[:, -2]
    symbols = np.empty(sizes.shape, np.int16)
    symbols[:], symbols[:, -1] = np.arange(sizes.shape[1], dtype=np.int16), -1
    return np.repeat(symbols, sizes.ravel()).reshape(len(edges), n_slots)


def _row_starts(table: np.ndarray) -> np.ndarray:
    return np.arange(0, table.size, table[0].size)


def _lookup_per_lane(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each lane's ``keys`` in its row of ``table``. Every row ends in a -1 sentinel, so key -1 maps to -1."""
    indices = keys.astype(np.int64)
    indices += _row_starts(table)[:, None]
    return table.take(indices, mode="wrap")
