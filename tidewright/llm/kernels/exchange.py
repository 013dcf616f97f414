"""Shuffle protocol that gives each bundle the corpus-wide totals of its keys, with bounded rows per sender.

Keys are batched into *requests* and routed to their shard over a butterfly network of one or more *hops*. A shard ID
has one digit per hop. At each hop a sender partitions its keys by their next digit, so it sends at most ``fan_out``
requests regardless of the number of shards. Intermediate receivers sum the counts by key and forward them. Responses
follow the same route in reverse.

The digit determines the key's remainder modulo ``fan_out``, so only the quotients are sent: sorted, delta-encoded and
packed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidewright.llm.kernels.arrays import (
    lengths_to_offsets,
    flag_run_starts,
    splitmix64_mix,
)
from tidewright.llm.kernels.tallies import pack_unsigned, unpack_unsigned

RESPONSE_SCHEMA = pa.schema(
    {"sender": pa.int64(), "receiver": pa.int64(), "counts": pa.list_(pa.binary())}
)
REQUEST_SCHEMA = RESPONSE_SCHEMA.append(pa.field("keys", pa.binary()))


@dataclass(frozen=True)
class Exchange:
    """An exchange that aggregates ``n_counts`` counters per key.

    Keys that differ only in their lowest ``dropped_bits`` share their totals. If given, ``condense(totals, shard)``
    transforms a shard's totals into the values it returns.
    """

    fan_out: int
    n_hops: int = 1
    n_counts: int = 1
    dropped_bits: int = 0
    condense: Callable[[np.ndarray, int], np.ndarray] | None = None

    @property
    def n_shards(self) -> int:
        return self.fan_out**self.n_hops

    def send(
        self, hop: int, sender: int, keys: np.ndarray, counts: Sequence[np.ndarray]
    ) -> pa.Table:
        """Build the requests for one sender. At hop 0, the sender is a bundle."""
        quotients, digits, partitions = self._split(hop, keys)
        address = (
            sender
            if hop
            else int(splitmix64_mix(np.array([sender], np.uint64))[0]) % self.n_shards
        )
        stride = self.fan_out**hop
        requests = {
            "sender": np.full(len(partitions), sender),
            "receiver": address + (digits - address // stride % self.fan_out) * stride,
            "counts": [
                [pack_unsigned(counter[indices]) for counter in counts]
                for indices in partitions
            ],
            "keys": [
                pack_unsigned(np.diff(quotients[indices], prepend=np.uint64(0)))
                for indices in partitions
            ],
        }
        return pa.table(requests, REQUEST_SCHEMA)

    def forward(self, hop: int, requests: pa.Table) -> pa.Table:
        """Aggregate one receiver's ``requests`` and build the requests it sends at the next ``hop``."""
        keys, totals, _ = self._add_up(requests)
        return self.send(hop, requests["receiver"][0].as_py(), keys, totals)

    def answer(self, requests: pa.Table) -> pa.Table:
        """Build a shard's response to each of its requests."""
        _, totals, key_indices = self._add_up(requests)
        if self.condense is not None:
            totals = [
                self.condense(counter, requests["receiver"][0].as_py())
                for counter in totals
            ]
        return _build_responses(requests, totals, key_indices)

    def pass_back(self, hop: int, requests: pa.Table, responses: pa.Table) -> pa.Table:
        """Respond to each of ``requests``, using the ``responses`` to what their receiver forwarded at ``hop``."""
        keys, _, key_indices = self._add_up(requests)
        return _build_responses(requests, self.read(hop, keys, responses), key_indices)

    def read(self, hop: int, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode the responses to one sender into one row per counter, aligned with its ``keys``."""
        totals = np.zeros((self.n_counts, len(keys)), np.int64)
        for indices, packed in zip(
            self._split(hop, keys)[2],
            responses.sort_by("receiver")["counts"],
            strict=True,
        ):
            totals[:, indices] = list(map(unpack_unsigned, packed.as_py()))
        return totals

    def _split(
        self, hop: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Partition keys by digit. Return the quotients, the distinct digits, and each digit's indices in key order."""
        keys = keys if hop else keys >> np.uint64(self.dropped_bits)
        quotients, remainders = np.divmod(keys, np.uint64(self.fan_out))
        digits = (
            (remainders + (splitmix64_mix(quotients) >> np.uint64(1)))
            % np.uint64(self.fan_out)
        ).astype(np.uint16)
        order = np.argsort(keys, kind="stable")
        order = order[np.argsort(digits[order], kind="stable")]
        run_starts = np.flatnonzero(flag_run_starts(digits[order]))
        return (
            quotients,
            digits[order[run_starts]].astype(np.int64),
            np.split(order, run_starts)[1:],
        )

    def _add_up(
        self, requests: pa.Table
    ) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Return one receiver's distinct keys, their totals, and each request's indices into those keys."""
        request_keys = [
            np.cumsum(unpack_unsigned(packed))
            for packed in requests["keys"].to_pylist()
        ]
        keys, inverse = np.unique(np.concatenate(request_keys), return_inverse=True)
        counters = zip(*requests["counts"].to_pylist())
        totals = [
            np.bincount(
                inverse, np.concatenate(list(map(unpack_unsigned, counter)))
            ).astype(np.int64)
            for counter in counters
        ]
        return (
            keys,
            totals,
            np.split(inverse, lengths_to_offsets(list(map(len, request_keys)))[1:-1]),
        )


def _build_responses(
    requests: pa.Table, totals: Sequence[np.ndarray], key_indices: list[np.ndarray]
) -> pa.Table:
    counts = [
        [pack_unsigned(counter[indices]) for counter in totals]
        for indices in key_indices
    ]
    return pa.table(
        {
            "sender": requests["sender"],
            "receiver": requests["receiver"],
            "counts": counts,
        },
        RESPONSE_SCHEMA,
    )
