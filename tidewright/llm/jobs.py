"""Preconfigured jobs that each apply one operator, with its production settings, to the tables in a data directory.

The directory must contain the tables a job reads (``documents``, ``labels``, ``benchmark``, ``conversations``,
``embeddings`` or ``pages``), each as ``<name>.parquet``. Unless a job is given an explicit path, tokenizer files are
looked up in the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tidewright.llm import (
    centroid_clustering,
    chat_layouts,
    decontamination,
    importance_resampling,
    jaccard_join,
    line_dedup,
    lm_scoring,
    quality_rules,
    sanitisation,
    token_store,
    url_filters,
)
from tidewright.llm.chat_template import ChatTemplate
from tidewright.llm.kernels.identifiers import IDENTIFIER_KINDS
from tidewright.llm.labels import resolve_labels
from tidewright.llm.quality_classifier import QualityClassifier
from tidewright.llm.runtime import read_table
from tidewright.llm.sentence_pieces import SentencePieceCodec
from tidewright.sizing import broadcast_if_small
from tidewright.sources.outputs import OutputStore

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
HELD_OUT_FOLDS = 5
MIN_GOOD_SCORE = 0.3
NEAR_DUPLICATE_CONFIG = jaccard_join.SimilarityConfig(shingle_words=4, threshold=0.85)
TOPIC_KMEANS_CONFIG = centroid_clustering.KMeansConfig(
    dimensions=64, n_clusters=16, passes=3
)
SITE_RULES = (
    url_filters.Rule("site", "org/", "allow"),
    url_filters.Rule("site", "example.org/es/", "block"),
    url_filters.Rule("site", "example.org/en/1", "block"),
    url_filters.Rule("site", "com/fr/", "allow"),
    url_filters.Rule("site", "com/de/", "block"),
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of the named tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {name}, or give the job that file's path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def segment_documents(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's n-best SentencePiece segmentations and whether the best one round-trips to its text."""
    codec = SentencePieceCodec(
        model_file or get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return codec.encode_documents(read_table(spark, data_dir, "documents"))


def score_cross_entropy_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's cross-entropy difference, using the documents labelled good as the target."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return lm_scoring.score_documents(
        docs, resolve_labels(labels).filter("quality = 1")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good. A fifth are ``held_out``: their labels are not trained on."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0, lit(False)
    )
    scored_df = QualityClassifier.fit(docs, labels.filter(~is_held_out)).score(docs)
    prediction = (col("score") >= MIN_GOOD_SCORE).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def build_token_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back and return each one's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store_dir = OutputStore(spark, output).path("tokens")
    token_store.write_tokens(
        docs,
        store_dir,
        tokenizer_file or get_tokenizer_path(WORD_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
    )
    stored_df = token_store.read_tokens(spark, store_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def format_chat_records(records: DataFrame, output: str | None = None) -> DataFrame:
    """Write chat records in any supported layout as training text, then read them back and return their digests."""
    return _write_chats(chat_layouts.parse_chat_records(records), output)


def format_conversations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extra_rows: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`format_chat_records`, for the ``conversations`` table and any ``extra_rows`` (one row per turn)."""
    turns_df = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    if extra_rows is not None:
        turns_df = turns_df.union(extra_rows.select(turns_df.columns))
    return _write_chats(chat_layouts.collect_turns(turns_df), output)


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that already appear in an earlier one."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts and whether it passes the rules and the isolation forest."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_rules.evaluate_documents(docs, labels).select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of near-duplicates."""
    return jaccard_join.group_documents(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def find_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def redact_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sanitised text, with the counts and offsets of the redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return sanitisation.sanitise_documents(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        _sha256(format_spans(filter_spans(*IDENTIFIER_KINDS))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("text").alias("sanitised_text"),
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's cluster and squared distance, with the inertia and a digest of its centroid."""
    assignments, clusters = centroid_clustering.cluster_vectors(
        read_table(spark, data_dir, "embeddings"), TOPIC_KMEANS_CONFIG
    )
    (total_inertia,) = clusters.agg(F.sum("inertia")).first()
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        lit(total_inertia).cast("long").alias("inertia"),
        _sha256(array_join(col("centroid").cast("array<string>"), ",")).alias(
            "centroid_sha256"
        ),
    )
    joined_df = assignments.join(
        broadcast_if_small(cluster_stats, TOPIC_KMEANS_CONFIG.n_clusters), "cluster"
    )
    return joined_df.select(
        *assignments.columns, "cluster_inertia", "inertia", "centroid_sha256"
    )


def evaluate_url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on a site ``rule`` or else a common blocklist ``pattern``."""
    rules = url_filters.create_rules_df(spark, [*SITE_RULES, *url_filters.COMMON_RULES])
    is_site_rule = col("kind") == "site"
    return url_filters.evaluate_urls(
        read_table(spark, data_dir, "pages"), rules
    ).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )


def sample_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight with the benchmark as the target, and its rank if in the 10% sample."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return importance_resampling.resample_documents(docs, benchmark).drop("n_words")


def _write_chats(chats: DataFrame, output: str | None) -> DataFrame:
    template = ChatTemplate()
    stored_df = OutputStore(chats.sparkSession, output).table(
        "chats", template.format_chats(chats)
    )
    parsed_df = stored_df.select(
        "conv_id",
        template.parse(col("formatted")).alias("turns"),
        template.trained_text(col("formatted"), col("loss_mask")).alias("trained"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    turn_strings = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        _sha256(array_join(turn_strings, "")).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        _sha256(col("trained")).alias("loss_sha256"),
        "formatted_chars",
    )


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
