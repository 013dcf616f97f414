"""Prepare raw documents as token ids for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with ``labels`` and ``benchmark``.
All but the last return the columns of ``docs``. Each result is written as Parquet and read back for the next stage, so
losing an executor never requires recomputing more than part of one stage.

Every stage handles texts of any length without truncation, returns no rows for empty input, and accepts rows with a
null ``doc_id``. Extra columns of any name are allowed, and all stages but the last pass them through.

Run it with ``spark-submit corpus_pipeline.py <data folder> <output folder>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tidewright.llm import decontamination, jaccard_join, line_dedup, quality_rules
from tidewright.llm.jobs import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from tidewright.llm.runtime import configure, read_table
from tidewright.llm.sentence_pieces import SentencePieceCodec
from tidewright.session import get_or_create_session
from tidewright.sources.staging import stage_with_cleanup


def filter_low_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts.

    Duplicate rows are either all kept or all dropped.
    """
    return quality_rules.filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that appear in an earlier document, and drop documents that become empty.

    Null and empty texts are unchanged. Duplicate rows count as one document: all are kept, with the same text.
    """
    configure(spark)
    deduplicated_df = line_dedup.remove_duplicate_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group whose five-word shingles have a Jaccard similarity of 0.8 or more.

    Null and empty texts never match other documents and are kept. Duplicate rows are reduced to one.
    """
    configure(spark)
    return jaccard_join.keep_one_per_component(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts never match and are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each document's best SentencePiece segmentations, and decode to verify a lossless round trip.

    Null and empty texts produce no tokens. Duplicate rows each produce an output row.
    """
    configure(spark)
    return SentencePieceCodec(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).encode_documents(docs)


STAGES = [
    ("quality_rules", filter_low_quality_documents),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("sentence_pieces", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each staged table is deleted once the next one is written."""

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, apply_stage = STAGES[n_stages - 1]
        return stage_with_cleanup(
            spark, lambda: apply_stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    options = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), options.data).write.parquet(
        options.output
    )
