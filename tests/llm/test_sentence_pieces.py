"""Tests for n-best segmentation against exhaustive search and SentencePiece, and for encode/decode round trips."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    documents,
    sort_rows,
    random_text,
    table,
    with_edge_case_rows,
)
from tidewright.llm import jobs
from tidewright.llm.kernels.lattice import n_best_segmentations
from tidewright.llm.kernels.pieces import SCORE_UNIT, SentencePieceModel
from tidewright.llm.sentence_pieces import SentencePieceCodec

MODEL_FILE = jobs.get_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
SENTENCES = [
    "The tide turns at seven.",
    "Unbelievable  spacing\tand\nlines",
    "naïve café 漢字 🌊 12345",
    " a",
]


@pytest.fixture(scope="module")
def codec() -> SentencePieceCodec:
    return SentencePieceCodec(MODEL_FILE)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=MODEL_FILE)


def segment(
    model: SentencePieceModel, texts: list[str], n_best: int
) -> list[list[dict]]:
    return n_best_segmentations(model, n_best, pa.array(texts, pa.string())).to_pylist()


def test_n_best_scores_match_exhaustive_search(codec, library):
    model = codec.model
    scores = {
        library.id_to_piece(piece_id).replace("▁", " "): model.scores[piece_id]
        for piece_id in range(259, len(library))
    }

    def compute_reference_scores(text: str, n_best: int) -> list[int]:
        """Return the n-best scores using dynamic programming over the prefixes of the text."""
        prefix_scores = [[0]]
        for end, character in enumerate(text, 1):
            edges = [
                (start, scores[text[start:end]])
                for start in range(end)
                if text[start:end] in scores
            ]
            if character not in scores:
                edges.append(
                    (
                        end - 1,
                        len(character.encode()) * model.scores[model.byte_pieces[0]],
                    )
                )
            totals = [
                total + edge_score
                for start, edge_score in edges
                for total in prefix_scores[start]
            ]
            prefix_scores.append(sorted(totals, reverse=True)[:n_best])
        return prefix_scores[-1]

    fragments = st.sampled_from([*"aaeinst   .\né▁7𓂀", "the", "tion", "ing"])

    @settings(deadline=None)
    @given(
        st.lists(st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=4),
        st.integers(1, 12),
    )
    def check(texts, n_best):
        for text, paths in zip(texts, segment(model, texts, n_best), strict=True):
            totals = [model.scores[path["ids"]].sum() for path in paths]
            assert totals == compute_reference_scores(text and " " + text, n_best)
            assert [path["score"] for path in paths] == [
                total * SCORE_UNIT for total in totals
            ]
            assert len({tuple(path["ids"]) for path in paths}) == len(paths)
            assert set(
                model.decode(
                    pa.array([path["ids"] for path in paths], pa.list_(pa.int32()))
                ).tolist()
            ) == {text}
            assert paths == segment(model, [text], n_best)[0]

    check()


def test_unigram_segmentations_match_sentencepiece(codec, library):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model_proto = model_pb2.ModelProto.FromString(library.serialized_model_proto())
    model_proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(model_proto.pieces[259:], codec.model.scores[259:]):
        piece.score = score * SCORE_UNIT
    unigram = SentencePieceProcessor(model_proto=model_proto.SerializeToString())

    texts = [
        "The tide turns at seven.",
        "naïve café 漢字 𓂀 12345",
        "Unbelievable lines\nof text",
    ]
    for text, paths in zip(texts, segment(SentencePieceModel.of(unigram), texts, 5)):
        assert [path["ids"] for path in paths] == unigram.nbest_encode(
            text, nbest_size=5
        )


def test_search_terminates_on_long_input_with_tied_scores(codec):
    (paths,) = segment(codec.model, ["a" * 20_003], 5)
    assert len({tuple(path["ids"]) for path in paths}) == 5


def test_edge_case_rows_round_trip_with_codec_and_sentencepiece(spark, codec, library):
    rows = with_edge_case_rows([*SENTENCES, random_text(1, 200)])
    encoded = codec.encode_documents(documents(spark, rows)).collect()
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in encoded)
    decoded = [(row.doc_id, library.decode(row.ids)) for row in encoded]
    assert sort_rows(decoded) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    for row in encoded:
        assert all(alternative.score <= row.score for alternative in row.runners_up)
        assert {library.decode(alternative.ids) for alternative in row.runners_up} <= {
            library.decode(row.ids)
        }
    assert {(row.score, len(row.runners_up)) for row in encoded if not row.ids} == {
        (0, 0)
    }


def test_decode_handles_sentencepiece_ids_and_edge_cases(spark, codec, library):
    edge_cases = {
        None: None,
        (): "",
        (1, 272, 2): "the",
        (272, None, -1, 99_999): "the ⁇  ⁇  ⁇ ",
        (258,): "�",
    }
    cases = [(library.encode(text), text) for text in SENTENCES] + list(
        edge_cases.items()
    )
    cases_df = table(spark, cases, ids=pa.list_(pa.int32()), text=pa.string())
    assert all(
        decoded == text
        for decoded, text in cases_df.select(codec.decode("ids"), "text").collect()
    )


def test_empty_input_returns_no_rows(spark, codec):
    assert codec.encode_documents(documents(spark, [])).collect() == []
