"""Tests for the corpus pipeline on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import documents, labels, random_text, table
from tidewright.llm import jobs
from tidewright.sources.staging import stage

N_CLEAN_DOCS = 150


def make_paragraphs(first_seed: int, count: int) -> str:
    return "\n".join(
        random_text(seed, 30) for seed in range(first_seed, first_seed + count)
    )


CASES = {
    200: None,
    201: "too short",
    202: random_text(1, 200).upper().replace(" ", "!! "),
    203: random_text(2, 200).upper().replace(" ", "!! "),
    204: make_paragraphs(1000, 12),
    205: make_paragraphs(20_000, 3) + "\n" + make_paragraphs(1100, 12),
    206: make_paragraphs(1200, 12).replace("\n", " "),
    207: random_text(3, 100)
    + " "
    + random_text(30_000, 12)
    + " "
    + random_text(4, 100),
}


def write_data_dir(spark, output_dir, rows) -> str:
    label_rows = [(doc_id, 1) for doc_id in range(N_CLEAN_DOCS)] + [(202, 0)]
    documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    ).write.parquet(f"{output_dir}/documents.parquet")
    labels(spark, label_rows).write.parquet(f"{output_dir}/labels.parquet")
    benchmark_df = table(
        spark, [(1, random_text(30_000, 40))], item_id=pa.int64(), text=pa.string()
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, make_paragraphs(1000 + 100 * doc_id, 12))
        for doc_id in range(N_CLEAN_DOCS)
    ]
    input_dir = write_data_dir(
        spark,
        tmp_path,
        [
            *clean_rows,
            *CASES.items(),
            clean_rows[7],
            (None, make_paragraphs(40_000, 12)),
        ],
    )
    docs_df, dropped_ids = spark.read.parquet(f"{input_dir}/documents.parquet"), {}
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, apply_stage in filter_stages:
        filtered_df = stage(apply_stage(spark, docs_df, input_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids[name] = sorted(
            row.doc_id
            for row in docs_df.select("doc_id")
            .exceptAll(filtered_df.select("doc_id"))
            .collect()
        )
        docs_df = filtered_df
    assert dropped_ids == {
        "quality_rules": [200, 201, 202, 203],
        "line_dedup": [204],
        "jaccard_join": [7, 206],
        "decontamination": [207],
    }

    output_rows = docs_df.collect()
    texts = {row.doc_id: row.text for row in output_rows}
    assert all(row.n_chars == len(row.text) for row in output_rows)
    assert dict(clean_rows).items() <= texts.items()
    assert texts[205].startswith(make_paragraphs(20_000, 3)) and len(
        texts[205]
    ) < 0.7 * len(CASES[205])
    tokenizer = SentencePieceProcessor(
        model_file=jobs.get_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )
    assert {
        row.doc_id: tokenizer.decode(row.ids)
        for row in encode(spark, docs_df, input_dir).collect()
    } == texts


def test_pipeline_succeeds_when_first_stage_drops_all_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(spark, tmp_path, [(1, None), (None, "")])
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_without_truncating_long_text(
    spark, tmp_path, name
):
    long_text = make_paragraphs(50_000, 3000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(4, random_text(4, 80))] * 2,
        (None, random_text(5, 80)),
    ]
    input_dir = write_data_dir(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")

    result = dict(corpus_pipeline.STAGES)[name](spark, docs_df, input_dir).collect()

    expected_ids = {
        "quality_rules": [3, 4, 4, None],
        "jaccard_join": [1, 2, 3, 4, None],
    }.get(name, [1, 2, 3, 4, 4, None])
    assert sorted((row.doc_id for row in result), key=repr) == expected_ids
    (long_row,) = [row for row in result if row.doc_id == 3]
    assert (
        long_row.round_trip if name == "sentence_pieces" else long_row.text == long_text
    )
