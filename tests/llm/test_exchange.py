"""Tests for the exchange of counts between bundles and shards, against a local aggregation."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tidewright.llm import bundles
from tidewright.llm.bundles import BundledCorpus
from tidewright.llm.kernels.exchange import Exchange


def filter_rows(rows: pa.Table, column: str, value: int) -> pa.Table:
    return rows.filter(rows[column].to_numpy() == value)


def run_exchange(messages: pa.Table, exchange: Exchange, next_hop: int = 1) -> pa.Table:
    by_receiver = {
        receiver: filter_rows(messages, "receiver", receiver)
        for receiver in set(messages["receiver"].to_pylist())
    }
    if next_hop == exchange.n_hops:
        return pa.concat_tables(map(exchange.answer, by_receiver.values()))
    forwarded = pa.concat_tables(
        exchange.forward(next_hop, batch) for batch in by_receiver.values()
    )
    downstream_responses = run_exchange(forwarded, exchange, next_hop + 1)
    responses = [
        exchange.pass_back(
            next_hop, batch, filter_rows(downstream_responses, "sender", receiver)
        )
        for receiver, batch in by_receiver.items()
    ]
    return pa.concat_tables(responses)


@pytest.mark.parametrize(
    "exchange",
    [Exchange(1), Exchange(7), Exchange(5, 2), Exchange(3, 3, dropped_bits=4)],
)
def test_each_bundle_receives_global_totals_for_its_keys(exchange):
    exchange, rng = replace(exchange, n_counts=2), np.random.default_rng(0)
    small_keys = np.arange(150, dtype=np.uint64)
    key_pool = np.unique(
        np.concatenate(
            [small_keys, ~small_keys, rng.integers(0, 1 << 64, 300, np.uint64)]
        )
    )
    keys = {
        i << 33: rng.choice(key_pool, size, replace=False)
        for i, size in enumerate([0, 1, *[200] * 20])
    }
    counts = {
        bundle: rng.integers(0, 1 << 33, (2, len(bundle_keys)))
        for bundle, bundle_keys in keys.items()
    }
    totals = Counter()
    for bundle, bundle_keys in keys.items():
        for key, count_pair in zip(bundle_keys.tolist(), counts[bundle].T):
            totals[key >> exchange.dropped_bits] += count_pair

    responses = run_exchange(
        pa.concat_tables(
            exchange.send(0, bundle, keys[bundle], counts[bundle]) for bundle in keys
        ),
        exchange,
    )

    for bundle, bundle_keys in keys.items():
        actual = exchange.read(0, bundle_keys, filter_rows(responses, "sender", bundle))
        assert actual.T.tolist() == [
            totals[key >> exchange.dropped_bits].tolist()
            for key in bundle_keys.tolist()
        ]


@pytest.mark.parametrize("n_words", [10**8, 10**10, 10**12, 2 * 10**13])
def test_rows_and_bytes_sent_per_bundle_are_bounded_regardless_of_corpus_size(n_words):
    exchange = BundledCorpus(None, 0, n_words).exchange()
    keys = np.unique(
        np.random.default_rng(0).integers(0, 1 << 56, 1_000_000, np.uint64)
    )

    messages = exchange.send(0, 12345, keys, [np.ones(len(keys), np.int64)])

    assert 1 <= exchange.n_shards * bundles.WORDS_PER_SHARD / n_words < 1.1
    assert len(messages) <= bundles.MAX_FAN_OUT
    assert messages.nbytes < 6 * len(keys)
