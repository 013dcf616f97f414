"""Corpus-wide n-gram counts, joined back to the documents without creating a Spark row per n-gram.

A *bundle* is a few megabytes of consecutive documents, encoded as integers and staged as one row. Each bundle
pre-aggregates its counts by key and sends them to hash-partitioned *shards*. Each shard sums the counts per key and
returns the totals to every bundle. The bundles are then cogrouped with their responses to compute per-document results.

The shard count scales with the corpus, so bundle and shard sizes stay bounded. The number of rows that each sends is
bounded too, because larger shard counts are routed over more hops: two above roughly 5 GB of text, and three above
2.5 TB. A key costs one entry per sender regardless of its frequency, and documents are not partitioned by any input
column, so there are no hot keys or skewed partitions.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, size
from pyspark.sql.pandas.types import from_arrow_schema

from tidewright.llm.kernels.arrays import to_list_array
from tidewright.llm.kernels.exchange import RESPONSE_SCHEMA, REQUEST_SCHEMA, Exchange
from tidewright.llm.kernels.tallies import pack_unsigned, unpack_unsigned
from tidewright.llm.kernels.text import iter_text_slices
from tidewright.operators.grouping import realias_columns
from tidewright.sources.staging import stage_with_metrics

BUNDLE_BYTES = 10 << 20
WORDS_PER_SHARD = 1_500_000
MAX_FAN_OUT = 512


class KeyCounts(Protocol):
    """An operator's partial aggregate for one bundle: distinct ``keys`` in a fixed order, and their ``counts``."""

    keys: np.ndarray
    counts: Sequence[np.ndarray]

    def finish(self, *totals: np.ndarray) -> pa.Table:
        """Return the results for the bundle's documents, given the corpus-wide totals for each array in ``counts``."""


@dataclass(frozen=True)
class BundledCorpus:
    """A corpus staged as bundles, with its document and word counts."""

    table: DataFrame
    n_documents: int
    n_words: int

    @classmethod
    def stage(
        cls,
        docs: DataFrame,
        details: Column,
        encode: Callable[[pa.Array], Sequence[np.ndarray]],
    ) -> BundledCorpus:
        """Stage bundles holding each document's ``details`` and the arrays that ``encode`` returns for the texts.

        The first array must contain the word count of each text.
        """

        def make_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc_slice in iter_text_slices(batch["text"], BUNDLE_BYTES):
                    arrays = encode(batch["text"][doc_slice])
                    yield pa.record_batch(
                        {
                            "details": to_list_array(
                                batch["details"][doc_slice],
                                np.array([0, len(arrays[0])]),
                            ),
                            "arrays": [[pack_unsigned(values) for values in arrays]],
                            "n_words": [int(arrays[0].sum())],
                        }
                    )

        input_df = docs.select(details.alias("details"), "text")
        schema = f"details array<{input_df.schema['details'].dataType.simpleString()}>, arrays array<binary>, n_words long"
        bundles_df = input_df.mapInArrow(make_bundles, schema).withColumn(
            "bundle", monotonically_increasing_id()
        )
        staged_df, metrics = stage_with_metrics(
            bundles_df, documents=F.sum(size("details")), words=F.sum("n_words")
        )
        return cls(staged_df, metrics["documents"], metrics["words"])

    def exchange(self, keys_per_word: int = 1) -> Exchange:
        """Create an exchange with enough shards for the estimated key count, using as few hops as possible."""
        n_shards = max(
            1,
            math.ceil(
                keys_per_word * (self.n_words + self.n_documents) / WORDS_PER_SHARD
            ),
        )
        n_hops = next(
            hops for hops in itertools.count(1) if MAX_FAN_OUT**hops >= n_shards
        )
        return Exchange(
            next(
                fan_out for fan_out in itertools.count(1) if fan_out**n_hops >= n_shards
            ),
            n_hops,
        )

    def finish_with_totals(
        self, count_keys: Callable[..., KeyCounts], exchange: Exchange, schema: str
    ) -> DataFrame:
        """Sum ``count_keys(details, *arrays)`` across bundles, then finalise each bundle with its keys' totals."""

        def count_bundle_keys(
            bundles: pa.RecordBatch | pa.Table, row: int
        ) -> KeyCounts:
            return count_keys(
                bundles["details"][row].values,
                *map(unpack_unsigned, bundles["arrays"][row].as_py()),
            )

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, bundle_id in enumerate(batch["bundle"].to_pylist()):
                    key_counts = count_bundle_keys(batch, row)
                    yield from exchange.send(
                        0, bundle_id, key_counts.keys, key_counts.counts
                    ).to_batches()

        def finalise_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
            key_counts = count_bundle_keys(bundle, 0)
            return key_counts.finish(*exchange.read(0, key_counts.keys, responses))

        responses_df = _compute_responses(
            self.table.mapInArrow(build_requests, from_arrow_schema(REQUEST_SCHEMA)),
            exchange,
            next_hop=1,
        )
        return (
            self.table.groupBy("bundle")
            .cogroup(responses_df.groupBy("sender"))
            .applyInArrow(finalise_bundle, schema)
        )


def _compute_responses(
    requests_df: DataFrame, exchange: Exchange, next_hop: int
) -> DataFrame:
    """Return the response to each request. Intermediate hops read their requests twice, reusing the shuffle files."""

    def respond(requests: pa.Table) -> pa.Table:
        return exchange.answer(requests)

    def forward_requests(requests: pa.Table) -> pa.Table:
        return exchange.forward(next_hop, requests)

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return exchange.pass_back(next_hop, requests, responses)

    by_receiver = requests_df.groupBy("receiver")
    if next_hop == exchange.n_hops:
        return by_receiver.applyInArrow(respond, from_arrow_schema(RESPONSE_SCHEMA))
    responses_df = _compute_responses(
        by_receiver.applyInArrow(forward_requests, from_arrow_schema(REQUEST_SCHEMA)),
        exchange,
        next_hop + 1,
    )
    by_sender = realias_columns(responses_df, *RESPONSE_SCHEMA.names).groupBy("sender")
    return by_receiver.cogroup(by_sender).applyInArrow(
        relay_responses, from_arrow_schema(RESPONSE_SCHEMA)
    )
