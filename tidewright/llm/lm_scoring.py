"""Score similarity to a target set, relative to the corpus, by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on the target documents and a background model on all documents. The models are *matched*:
they share the same vocabulary, order and smoothing, and the background counts are scaled to the target's size rather
than sampled. Scoring is leave-one-out: a row's own n-grams are excluded from the counts. N-grams from its duplicates
are not, so a duplicated text has lower losses than a unique one; deduplicate first to avoid this.

Tokens are runs of letters and digits, or runs of other symbols, with A to Z lowercased, plus one boundary token per
text. An empty text consists of the boundary token only. The vocabulary and models stay distributed and grow with the
corpus (see :mod:`.bundles`). One exchange assigns token ids to words, and a second aggregates the n-gram counts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from tidewright.llm.bundles import BundledCorpus
from tidewright.llm.kernels.ngrams import (
    MAX_ORDER,
    ModelPairStats,
    NgramCounts,
    WordCounts,
    count_words,
    assign_token_ids,
    factorize_words,
)
from tidewright.llm.runtime import eager_shuffle_cleanup, map_text_batches
from tidewright.sources.staging import (
    stage_with_metrics,
    stage_for_join,
    stage_with_cleanup,
    staging_scope,
)


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters shared by the target and background models.

    The vocabulary has no size limit. It contains every word that occurs at least ``min_word_count`` times in the target
    and, if set, makes up at least ``min_word_share`` of it. All other words map to a single unknown token. Each
    context's counts are smoothed with ``prior_weight`` pseudo-counts from the next lower order.
    """

    order: int = 2
    prior_weight: float = 500.0
    min_word_count: int = 2
    min_word_share: float = 0.0

    def __post_init__(self) -> None:
        if not 1 <= self.order <= MAX_ORDER:
            raise ValueError(f"order must be 1 to {MAX_ORDER}")
        if self.prior_weight <= 0 or self.min_word_share < 0:
            raise ValueError(
                "prior_weight must be positive and min_word_share not negative"
            )


def score_documents(
    docs: DataFrame, target_ids: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Score each document against the target set, the documents whose ``doc_id`` is in ``target_ids``.

    Returns ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and their difference, ``score``. Losses are
    mean bits per token, and a lower score means more similar to the target. If the target set is empty, both models
    are uniform and every score is 0.

    Null text is treated as empty, and long texts are never truncated. Every row is counted and scored, including
    duplicates and rows with a null id, so empty input gives empty output. Other columns are ignored, regardless of
    name.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        target_flags = stage_for_join(
            target_ids.select("doc_id", lit(True).alias("in_target")).distinct()
        )
        flagged = (
            docs.select("doc_id", "text")
            .join(target_flags, "doc_id", "left")
            .fillna({"in_target": False})
        )
        vocabulary = _build_vocabulary(flagged.filter("in_target"), settings)
        tokenized = stage_with_cleanup(
            docs.sparkSession,
            partial(_tokenize_documents, flagged, vocabulary.min_count),
        )
    n_documents, n_words = tokenized.agg(
        F.sum(F.size("details")), F.sum("n_words")
    ).first()
    corpus = BundledCorpus(tokenized, n_documents or 0, n_words or 0)

    model_stats = ModelPairStats(
        order=settings.order,
        prior_weight=settings.prior_weight,
        n_types=vocabulary.size + 2,
        target_tokens=vocabulary.target_words + flagged.filter("in_target").count(),
        background_tokens=corpus.n_words + corpus.n_documents,
    )
    losses = corpus.finish_with_totals(
        partial(NgramCounts, model_stats),
        replace(corpus.exchange(keys_per_word=max(1, settings.order - 1)), n_counts=2),
        schema="doc_id long, n_tokens long, target_loss double, background_loss double",
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


@dataclass(frozen=True)
class _Vocabulary:
    min_count: float
    size: int
    target_words: int


def _build_vocabulary(target_docs: DataFrame, settings: ModelSettings) -> _Vocabulary:
    with staging_scope(target_docs.sparkSession):
        partial_counts = map_text_batches(
            target_docs, count_words, "word long, count long"
        )
        counts, metrics = stage_with_metrics(
            partial_counts.groupBy("word").agg(F.sum("count").alias("n")),
            all=F.sum("n"),
        )
        min_count = max(
            1, settings.min_word_count, settings.min_word_share * metrics["all"]
        )
        return _Vocabulary(
            min_count, counts.filter(col("n") >= min_count).count(), metrics["all"]
        )


def _tokenize_documents(flagged: DataFrame, min_count: float) -> DataFrame:
    """Tokenize documents into bundles. Words seen at least ``min_count`` times in the target get their own token id."""
    details = struct(col("doc_id").cast("long").alias("doc_id"), "in_target")
    corpus = BundledCorpus.stage(flagged, details, factorize_words)
    exchange = corpus.exchange()
    tokenized = corpus.finish_with_totals(
        WordCounts,
        replace(
            exchange, condense=partial(assign_token_ids, min_count, exchange.n_shards)
        ),
        schema=corpus.table.drop("bundle").schema.toDDL(),
    )
    return tokenized.withColumn("bundle", monotonically_increasing_id())
