"""SentencePiece encoding, with N-best segmentation of each whole text, and decoding.

A segmentation's score is the sum of its pieces' log-probabilities. Unigram models store these directly. BPE models
store only the merge order, so piece probabilities are derived from rank using Zipf's law. The best segmentation is then
valid over the same ids, but for a whole document it rarely matches the standard BPE output and is about 1% longer. Use
the same encoding method for both training and serving.

Encoding is lossless: every segmentation decodes to the original text. Characters without a piece use byte fallback, as
does U+2581, which would otherwise decode to a space. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size
from sentencepiece import SentencePieceProcessor

from tidewright.llm.kernels.arrays import slice_by_weight, to_struct_array
from tidewright.llm.kernels.lattice import n_best_segmentations
from tidewright.llm.kernels.pieces import SentencePieceModel
from tidewright.llm.kernels.text import SLICE_BYTES
from tidewright.llm.runtime import make_text_udf

N_BEST = 3

# Larger slices let more repeated words reuse the same lattice.
_SLICE_BYTES = 2 * SLICE_BYTES
_SEGMENTATIONS_SCHEMA = "array<struct<score: double, ids: array<int>>>"


class SentencePieceCodec:
    """Encodes and decodes text with a ``.model`` file, which is read once and sent to executors in the task closure."""

    def __init__(self, model_file: str) -> None:
        self.model = SentencePieceModel.of(
            SentencePieceProcessor(model_file=model_file)
        )

    def segmentations(self, text: Column | str, n_best: int = N_BEST) -> Column:
        """Return an array of up to ``n_best`` segmentations, each with ``score`` and ``ids``, best first.

        Ties are broken deterministically, based only on the text. A null or empty text has a single segmentation with
        no ids and a score of 0.
        """
        return make_text_udf(self._kernel(n_best), _SEGMENTATIONS_SCHEMA, _SLICE_BYTES)(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids to text. A null array decodes to null.

        Control ids produce no output, null and unknown ids decode to the model's unknown-piece marker, and invalid
        UTF-8 bytes decode to the replacement character.
        """
        model = self.model

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for batch_slice in slice_by_weight(
                    id_lists.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
                ):
                    yield model.decode(id_lists[batch_slice])

        return arrow_udf(decode_ids, "string")(ids)

    def encode_documents(self, docs: DataFrame, n_best: int = N_BEST) -> DataFrame:
        """Encode each document and check that it decodes back to the original text.

        Returns ``doc_id``, the best segmentation's ``n_tokens``, ``ids`` and ``score``, the other segmentations as
        ``runners_up``, and ``round_trip``, which is true if decoding ``ids`` reproduces the text.

        Null text is treated as empty, and long texts are never truncated. Each input row produces one output row,
        including duplicates and rows with a null id, so empty input gives empty output. Other columns are ignored,
        regardless of name.
        """
        model, segment = self.model, self._kernel(n_best)

        # Decode in the same UDF to avoid sending the ids to a second Python worker.
        def encode_and_verify(texts: pa.Array) -> pa.Array:
            segmentations = segment(texts)
            decoded = model.decode(pc.list_element(segmentations, 0).field("ids"))
            return to_struct_array(
                found=segmentations, round_trip=pc.equal(decoded, texts.fill_null(""))
            )

        encode_udf = make_text_udf(
            encode_and_verify,
            f"found {_SEGMENTATIONS_SCHEMA}, round_trip boolean",
            _SLICE_BYTES,
        )
        best = col("encoded.found")[0]
        return docs.select("doc_id", encode_udf("text").alias("encoded")).select(
            "doc_id",
            size(best["ids"]).cast("long").alias("n_tokens"),
            best["ids"].alias("ids"),
            best["score"].alias("score"),
            F.slice("encoded.found", 2, n_best).alias("runners_up"),
            "encoded.round_trip",
        )

    def _kernel(self, n_best: int) -> Callable[[pa.Array], pa.Array]:
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        return partial(n_best_segmentations, self.model, n_best)
