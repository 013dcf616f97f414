"""Round-trip tests for the range coder and the token store."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import documents, sort_rows, random_text, with_edge_case_rows
from tidewright.llm import jobs, token_store
from tidewright.llm.kernels import tokenizing
from tidewright.llm.kernels.range_coder import (
    MAX_BLOCK_IDS,
    DamagedBlock,
    decode_blocks,
    encode_blocks,
)
from tidewright.llm.kernels.tokenizing import BatchTokenizer
from tidewright.llm.token_store import StoreLayout

WORD_TOKENIZER = jobs.get_tokenizer_path(jobs.WORD_TOKENIZER_FILE)
BYTE_TOKENIZER = jobs.get_tokenizer_path("byte_bpe_50k.json")


def encode_to_bytes(tokenizer: Tokenizer, text: str | None, eos_id: int) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
    ).tobytes()


def bits_per_id(ids: list[int] | np.ndarray) -> float:
    (frame,) = encode_blocks([np.array(ids, np.uint32)])
    assert decode_blocks([frame])[0].tolist() == list(ids)
    return 8 * len(frame) / len(ids)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.lists(
            st.integers(0, 3) | st.integers(0, 2**32 - 1), min_size=1, max_size=150
        ),
        max_size=5,
    )
)
def test_arbitrary_blocks_round_trip(blocks):
    frames = encode_blocks([np.array(block, np.uint32) for block in blocks])
    assert [block.tolist() for block in decode_blocks(frames)] == blocks


def test_blocks_in_a_batch_are_encoded_independently():
    rng = np.random.default_rng(0)
    blocks = [
        (rng.zipf(1.3, size) % 50_000).astype(np.uint32) for size in (700, 1, 33, 2000)
    ]
    frames = encode_blocks(blocks)
    assert frames == [encode_blocks([block])[0] for block in blocks]
    assert all(
        np.array_equal(decode_blocks([frame])[0], block)
        for frame, block in zip(frames, blocks)
    )


def test_each_context_order_compresses_predictable_sequences():
    rng = np.random.default_rng(0)
    skewed = rng.choice(16, MAX_BLOCK_IDS, p=[0.85] + [0.01] * 15)
    cycle = np.arange(MAX_BLOCK_IDS) % 16
    second_order = [0, 1]
    while len(second_order) < MAX_BLOCK_IDS:
        second_order.append(sum(second_order[-2:]) % 10)
    assert 4 < bits_per_id(rng.integers(16, size=MAX_BLOCK_IDS)) < 4.2
    assert bits_per_id(skewed) < 1.4
    assert bits_per_id(cycle) < 0.2
    assert bits_per_id(second_order) < 0.3
    assert bits_per_id(np.arange(MAX_BLOCK_IDS)) < 16.1


def test_decode_detects_corrupted_blocks():
    (frame,) = encode_blocks([np.arange(60, dtype=np.uint32) ** 2 % 17])
    bit_flipped = [
        frame[:offset] + bytes([frame[offset] ^ 4]) + frame[offset + 1 :]
        for offset in range(len(frame))
    ]
    for corrupted in [*bit_flipped, frame[:-1], frame + b"\x00", b""]:
        with pytest.raises(DamagedBlock):
            decode_blocks([corrupted])


def test_case_sensitive_tokenizer_preserves_case():
    hf_tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    hf_tokenizer.normalizer = None
    tokenizer_json = hf_tokenizer.to_str()
    text = "Tide TIDE tide Ébb"
    ids, _ = BatchTokenizer(
        tokenizer_json, tokenizing.get_word_end_ids(tokenizer_json)
    ).encode(pa.array([text]))
    assert ids.tolist() == hf_tokenizer.encode(text, add_special_tokens=False).ids


def test_per_word_encoding_matches_hf_tokenizer(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    tokenizer_json = Path(WORD_TOKENIZER).read_text(encoding="utf-8")
    word_end_ids = tokenizing.get_word_end_ids(tokenizer_json)
    assert word_end_ids
    batch_tokenizer = BatchTokenizer(tokenizer_json, word_end_ids)
    hf_tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    assert batch_tokenizer.spelling
    characters = "aZÉßµªÿ×' \n\t1.,Σİ́ \x1c\x85\x00🌊"
    fragments = st.sampled_from([*characters, "'s", "<|endoftext|>"]) | st.text(
        max_size=2
    )

    @settings(deadline=None, max_examples=400)
    @given(st.lists(st.lists(fragments, max_size=15).map("".join), max_size=4))
    def check(texts):
        ids, offsets = batch_tokenizer.encode(pa.array(texts, pa.string()))
        expected = [
            hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected

    check()


def test_word_is_cached_once_regardless_of_case_and_trailing_punctuation():
    hf_tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    tokenizer_json = hf_tokenizer.to_str()
    text = "Tide TIDE\n\ttide, café café. café, 2×. <|ENDOFTEXT|>"
    batch_tokenizer = BatchTokenizer(
        tokenizer_json, tokenizing.get_word_end_ids(tokenizer_json)
    )

    ids, _ = batch_tokenizer.encode(pa.array([text]))

    assert ids.tolist() == hf_tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(batch_tokenizer.words.to_pylist()) == [
        ",",
        ".",
        "2×.",
        "<|ENDOFTEXT|>",
        "café",
        "tide",
    ]


def test_many_full_blocks_round_trip_across_frequency_updates():
    rng = np.random.default_rng(0)
    blocks = [
        (rng.zipf(1.1 + lane / 50, MAX_BLOCK_IDS - lane) % 50_000).astype(np.uint32)
        for lane in range(70)
    ]
    frames = encode_blocks(blocks)
    assert frames[-1:] == encode_blocks(blocks[-1:])
    assert all(map(np.array_equal, decode_blocks(frames), blocks))


@pytest.mark.parametrize(
    "tokenizer_file", [WORD_TOKENIZER, BYTE_TOKENIZER], ids=["words", "bytes"]
)
def test_edge_case_rows_round_trip_in_order_across_shards_and_segments(
    spark, tmp_path, tokenizer_file
):
    rows = with_edge_case_rows([random_text(seed, 10 * seed) for seed in range(60)])[
        ::-1
    ]
    layout = StoreLayout(block_ids=300, segment_ids=1000, shard_bytes=500_000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        token_store.write_tokens(
            documents(spark, rows),
            str(tmp_path / "store"),
            tokenizer_file,
            70_000,
            layout,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    stored = (
        token_store.read_tokens(spark, str(tmp_path / "store"))
        .orderBy("start")
        .collect()
    )

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, encode_to_bytes(tokenizer, text, 70_000)) for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, bytes(row.ids)) for row in stored) == sort_rows(
        expected
    )
    assert [row.start for row in stored] == np.cumsum(
        [0] + [len(row.ids) // 4 for row in stored[:-1]]
    ).tolist()

    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None) + [
        None,
        None,
    ]
    shards = [
        pq.read_table(path) for path in sorted((tmp_path / "store").glob("part-*"))
    ]
    assert sum(map(len, shards)) > len(shards) > 2
    assert [row.doc_id for row in stored] == sorted_doc_ids
    assert [
        doc_id
        for shard in shards
        for segment in shard["doc_ids"].to_pylist()
        for doc_id in segment
    ] == sorted_doc_ids


def test_reading_store_with_missing_block_raises(spark, tmp_path):
    intact_path = str(tmp_path / "whole")
    truncated_path = str(tmp_path / "cut")
    docs_df = documents(spark, [(1, random_text(1, 100))])
    token_store.write_tokens(
        docs_df, intact_path, WORD_TOKENIZER, 1, StoreLayout(block_ids=50)
    )
    spark.read.parquet(intact_path).withColumn(
        "blocks", F.slice("blocks", 2, 99)
    ).write.parquet(truncated_path)
    with pytest.raises(PythonException, match="DamagedBlock"):
        token_store.read_tokens(spark, truncated_path).collect()


def test_empty_input_writes_empty_store(spark, tmp_path):
    token_store.write_tokens(
        documents(spark, []), str(tmp_path / "store"), WORD_TOKENIZER, 1
    )
    assert token_store.read_tokens(spark, str(tmp_path / "store")).collect() == []


def test_job_output_matches_hf_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    expected = []
    start = 0
    for row in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = encode_to_bytes(tokenizer, row["text"], 1)
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert (
        sorted(map(tuple, jobs.build_token_store(spark, data_dir).collect()))
        == expected
    )


def reference_intervals(symbols: list[int]) -> Iterator[tuple[int, int]]:
    """Yield each symbol's interval (start, size), scaled to 2 ** 22, from a scalar version of the probability model."""
    prob_scale, credits, trials = 1 << 22, [6 * 256, 256, 256], [10, 10, 10]
    successors, counts, alphabet_size = {}, Counter(), 1
    for step, (second_last, last, symbol) in enumerate(
        zip([0, 0, *symbols], [0, *symbols], symbols)
    ):
        if step % 32 == 0:
            means = [
                credit * (prob_scale // 256) // n for credit, n in zip(credits, trials)
            ]
            escape_mass, *weights = (mean + (prob_scale >> 9) for mean in means)
            seen_mass = max(prob_scale - escape_mass, prob_scale >> 5)
            weight_budget = seen_mass - (prob_scale >> 6)
            weights = [
                weight * weight_budget // max(sum(weights), weight_budget)
                for weight in weights
            ]
            credits = [credit * (n - n // 8) // n for credit, n in zip(credits, trials)]
            trials = [n - n // 8 for n in trials]
            counts = Counter(symbols[:step]) if step.bit_count() == 1 else counts

        contexts = [(1, last), (2, (second_last * 2531 + last) % 4096)]
        predictions = [
            (context[0], successors[context], weight)
            for context, weight in zip(contexts, weights)
            if context in successors
        ]
        frequencies = [
            max(counts[seen_symbol], 1) for seen_symbol in range(alphabet_size)
        ]
        unit = (seen_mass - sum(mass for *_, mass in predictions)) // sum(frequencies)
        sizes = [unit * frequency for frequency in frequencies]
        for _, predicted, mass in predictions:
            sizes[predicted] += mass
        sizes.append(prob_scale - sum(sizes))
        yield sum(sizes[:symbol]), sizes[symbol]

        for order, predicted, mass in [(0, alphabet_size, sizes[-1]), *predictions]:
            credits[order] += (predicted == symbol) * 256 * mass // sizes[symbol]
            trials[order] += 1
        successors.update(dict.fromkeys(contexts, symbol))
        alphabet_size = max(alphabet_size, symbol + 1)


def test_vectorized_encoding_matches_scalar_reference():
    rng = np.random.default_rng(0)
    blocks = [
        rng.zipf(1.4, 1500) % 50_000,
        np.tile([9, 8, 9, 7], 100),
        np.arange(70),
        np.array([5]),
    ]
    for block, frame in zip(
        blocks,
        encode_blocks([block.astype(np.uint32) for block in blocks]),
        strict=True,
    ):
        alphabet = list(dict.fromkeys(block.tolist()))
        low, span, n_bytes = 0, 1 << 62, 8
        for start, size in reference_intervals(
            [alphabet.index(token) for token in block]
        ):
            low = low + (span >> 22) * start
            span = (span >> 22) * size
            if span < 1 << 30:
                low = low << 32
                span = span << 32
                n_bytes = n_bytes + 4
        assert frame[17:] == np.array(alphabet, "<u2").tobytes() + low.to_bytes(n_bytes)


def test_unset_tokenizer_dir_raises_helpful_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="set TOKENIZER_DIR"):
        jobs.get_tokenizer_path(jobs.WORD_TOKENIZER_FILE)
