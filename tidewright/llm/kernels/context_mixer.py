"""Adaptive probability model for the range coder, vectorised over independent blocks (*lanes*).

It mixes the predictions from :mod:`.predictions`. Probabilities are fixed-point integers scaled by ``2 ** 22``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PROBABILITY_BITS = 22
UPDATE_INTERVAL_STEPS = 32

_PROBABILITY_SCALE = 1 << PROBABILITY_BITS
_ORDER_ZERO_RESERVE = _PROBABILITY_SCALE >> 6
_MIN_WEIGHT = _PROBABILITY_SCALE >> 9

# Total credit divided among the predictors for each symbol.
_CREDIT = 1 << 8

# Right-shifting by this gives all ones for a negative number, else 0. NumPy handles an array faster than a Python int.
_SIGN_SHIFT = np.array(31, np.int32)


class Prediction(NamedTuple):
    """Predicted distribution of the next symbol.

    ``guesses`` are the order-1 and order-2 predicted symbols, and ``stakes`` is the probability mass given to each.
    ``unit`` is the probability mass of each of the ``total`` order-0 slots.
    """

    guesses: np.ndarray
    stakes: np.ndarray
    unit: np.ndarray
    total: np.ndarray

    def interval(
        self, slot_bounds: np.ndarray, names: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and size of a symbol's coding interval, and the mass that orders 1 and 2 contribute to it.

        The symbol spans ``slot_bounds``. ``names`` holds the IDs that ``guesses`` uses for this symbol and the next.
        """
        mass_before = self.guesses - names[:, None]
        mass_before >>= _SIGN_SHIFT
        mass_before &= self.stakes
        bounds = self.unit * slot_bounds
        bounds += mass_before[:, 0]
        bounds += mass_before[:, 1]

        # Only the novel symbol ends beyond the total, and it gets all the remaining probability mass.
        end = np.maximum(bounds[1], (self.total - slot_bounds[1]) & _PROBABILITY_SCALE)
        return bounds[0], end - bounds[0], mass_before[1] - mass_before[0]

    def slot_at(self, point: np.ndarray) -> np.ndarray:
        """Return a slot of the symbol whose interval contains ``point``. Each guess must be a symbol's first slot."""
        guess_starts = self.unit * self.guesses
        shifted = point - self.stakes
        after_first = np.maximum(
            np.minimum(shifted[0], guess_starts[1]), shifted[0] - self.stakes[1]
        )
        up_to_first = np.minimum(
            np.maximum(np.minimum(point, guess_starts[1]), shifted[1]), guess_starts[0]
        )
        return np.minimum(
            _unsigned_divide(np.maximum(after_first, up_to_first), self.unit),
            self.total,
        )


class ContextMixer:
    """Models the probability of each lane's next symbol as a weighted sum of four predictors.

    - Order 0: the symbol frequencies so far, recounted whenever the history doubles.
    - Order 1 and order 2: the symbol that last followed the current one-symbol and two-symbol context.
    - Novelty: the next unseen symbol.

    The weights are learned by online expectation-maximisation: each predictor is credited with its share of the
    probability assigned to the actual symbol. An order whose context is unseen passes its weight to order 0.

    Weights and counts change only between update intervals of 32 steps. The encoder knows all symbols, so it queries
    all steps between two updates at once, with a step axis before the lane axis. The decoder queries step by step.
    """

    def __init__(self, n_lanes: int) -> None:
        # Rows: novelty, order 1, order 2.
        self.credits = np.repeat([[6 * _CREDIT], [_CREDIT], [_CREDIT]], n_lanes, axis=1)
        self.chances = np.full((3, n_lanes), 10, np.int64)
        self._reweigh()

    def forecast(self, guesses: np.ndarray, total: np.ndarray) -> Prediction:
        """Distribute the probability mass over the ``guesses`` and the ``total`` slots of the symbols seen so far."""
        mass = ~guesses
        mass >>= _SIGN_SHIFT
        mass &= self.weights if guesses.ndim == 2 else self.weights[:, None]
        return Prediction(
            guesses,
            mass,
            _unsigned_divide(self.not_novel - mass[0] - mass[1], total),
            total,
        )

    def learn(
        self,
        n_novel: np.ndarray,
        has_guess: np.ndarray,
        hit_mass: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Update the weights from the prediction outcomes of one update interval."""
        self.credits[0] += _CREDIT * n_novel
        self.credits[1:] += _unsigned_divide(_CREDIT * hit_mass, sizes).sum(
            axis=1, dtype=np.int32
        )
        self.chances[0] += len(sizes)
        self.chances[1:] += has_guess.view(np.int8).sum(axis=1, dtype=np.int8)
        self._reweigh()

    def _reweigh(self) -> None:
        """Weight each predictor by its mean credit, keeping the order-0 reserve, then decay the statistics."""
        weights = (
            self.credits * (_PROBABILITY_SCALE // _CREDIT) // self.chances + _MIN_WEIGHT
        )
        self.not_novel = np.maximum(
            _PROBABILITY_SCALE - weights[0], 2 * _ORDER_ZERO_RESERVE
        ).astype(np.int32)
        available = self.not_novel - _ORDER_ZERO_RESERVE
        self.weights = (
            weights[1:] * available // np.maximum(weights[1] + weights[2], available)
        ).astype(np.int32)
        decayed_counts = self.chances - (self.chances >> 3)
        self.credits, self.chances = (
            self.credits * decayed_counts // self.chances,
            decayed_counts,
        )


def _unsigned_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Floor-divide non-negative 32-bit integers, avoiding the overhead of signed division."""
    return (dividend.view(np.uint32) // divisor.view(np.uint32)).view(np.int32)
