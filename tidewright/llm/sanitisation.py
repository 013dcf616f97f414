"""Redact personal data (PII) and the terms that could re-identify it (based on Sánchez and Batet, 2016).

The *protected entities* are email addresses, IPv4 addresses, card numbers and phone numbers, detected by pattern
matching. Masking an entity is not enough if a remaining term, such as its owner's surname, co-occurs with it throughout
the corpus. Out of N documents, let ``n_entity`` mention an entity, ``n_term`` contain a term, and ``n_both`` contain
both, at any distance. Co-occurrence in a single text is not evidence, since every rare term appears in some text. The
``copies`` of one text containing both are therefore held out, and only the rest of the corpus counts as evidence:

    information = log(N / n_entity)
    disclosure  = log(N / n_entity * (n_both - copies) / (n_term - copies)) / information

Disclosure is the fraction of the entity's information that the term reveals: their pointwise mutual information divided
by the entity's information content. In every document that mentions an entity, each term above the disclosure threshold
is generalised to its first three letters, or removed if that prefix is still above it. A term that is part of the
identifier itself, such as the name in an email address, is always removed. Documents without entities are unchanged.

All counts cover the whole corpus and are pre-aggregated within tasks before the shuffle. Only documents that mention an
entity are themselves staged or shuffled. Each entity is paired with the terms of all its texts except the one with the
most terms, which is handled by a lookup join, so the row count for an address directory stays linear in its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    log,
    md5,
    size,
    struct,
    try_divide,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tidewright.llm.kernels.identifiers import (
    count_terms,
    extract_entities,
    sanitise,
    extract_terms,
)
from tidewright.llm.runtime import (
    eager_shuffle_cleanup,
    map_text_batches,
    make_text_udf,
)
from tidewright.operators.salting import SaltedJoinSide
from tidewright.sources.staging import (
    stage,
    stage_with_metrics,
    stage_for_join,
    stage_with_cleanup,
)

# Maximum number of high-frequency terms to broadcast. Affects only shuffle volume, never the result.
BROADCAST_TERMS = 200_000

# Number of entities per salt bucket when joining a text's entities to its terms.
ENTITIES_PER_SALT = 64

_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "replacement": pa.string(),
        }
    )
)
_SANITISED = pa.struct({"text": pa.string(), "spans": _SPANS})


@dataclass(frozen=True)
class DisclosureRule:
    """A term is risky if its disclosure exceeds ``max_disclosure`` and it co-occurs with the entity in at least
    ``min_texts`` distinct texts.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2

    def __post_init__(self) -> None:
        if self.min_texts < 2:
            raise ValueError(
                "min_texts must be at least 2, because one text is held out"
            )


def sanitise_documents(
    docs: DataFrame, rule: DisclosureRule = DisclosureRule()
) -> DataFrame:
    """Return each document's ``doc_id``, sanitised ``text`` and the replaced ``spans`` of the original text.

    A span has a ``kind`` (email, ip, card, phone or term, in that order), a ``start`` and an exclusive ``end`` in code
    points, and a ``replacement``. If identifiers of different kinds overlap, the first one's placeholder covers both.

    Null and empty texts are unchanged, and long texts are never truncated. Each input row produces one output row, so
    empty input gives empty output. Duplicate rows count as separate documents but not as distinct texts. Other columns
    are ignored, regardless of name.
    """
    spark = docs.sparkSession
    scanned = docs.select(
        "doc_id",
        "text",
        make_text_udf(extract_entities, "array<string>")("text").alias("entities"),
    )
    has_entities = size("entities") > 0
    docs_with_entities = stage(
        scanned.where(has_entities).withColumn("digest", unhex(md5("text")))
    )
    with eager_shuffle_cleanup(spark):
        risky_terms = stage_with_cleanup(
            spark, partial(_find_risky_terms_per_text, docs, docs_with_entities, rule)
        )

    def sanitise_batch(texts: pa.Array, term_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), term_lists.to_pylist())
        return pa.array(
            [sanitise(text, set(terms or ())) for text, terms in pairs], _SANITISED
        )

    sanitised = docs_with_entities.join(risky_terms, "digest", "left").select(
        "doc_id",
        arrow_udf(sanitise_batch, from_arrow_type(_SANITISED))("text", "terms").alias(
            "sanitised"
        ),
    )
    unchanged = scanned.where(~has_entities).select(
        "doc_id", "text", array().cast(from_arrow_type(_SPANS))
    )
    return sanitised.select("doc_id", "sanitised.*").union(unchanged)


def _find_risky_terms_per_text(
    docs: DataFrame, carriers: DataFrame, rule: DisclosureRule
) -> DataFrame:
    """Return, per text ``digest``, the ``terms`` anywhere in that text that disclose an entity it mentions."""
    n_documents = docs.count()
    mentions = stage(_get_entity_mentions(carriers, n_documents, rule))
    candidates = stage_with_cleanup(
        docs.sparkSession, partial(_get_candidate_terms, docs, carriers, mentions)
    )

    # Terms with the same document frequency and candidate texts score the same, so evaluate them as one group (`kin`).
    term_stats = candidates.groupBy("term", "n_term").agg(
        count("*").alias("n_texts"), _digest_set_hash()
    )
    terms = stage(
        term_stats.where(col("n_texts") >= rule.min_texts).withColumn(
            "kin", xxhash64("texts", "n_term")
        )
    )
    term_groups = stage(
        candidates.join(terms.select("term", "kin"), "term")
        .select("digest", "kin", "n_term")
        .distinct()
    )

    n_held_out = col("n_both") / col("n_texts")
    information = log(n_documents / col("n_entity"))
    mutual_information = information + log(
        try_divide(col("n_both") - n_held_out, col("n_term") - n_held_out)
    )
    is_risky = (col("n_texts") >= rule.min_texts) & (
        mutual_information > rule.max_disclosure * information
    )
    disclosures = stage(
        _count_cooccurrences(mentions, term_groups)
        .where(is_risky)
        .select("entity", "kin")
    )

    risky_groups = (
        disclosures.join(term_groups, "kin")
        .join(mentions, ["digest", "entity"], "left_semi")
        .select("digest", "kin")
    )
    return (
        risky_groups.distinct()
        .join(terms, "kin")
        .groupBy("digest")
        .agg(collect_list("term").alias("terms"))
    )


def _count_cooccurrences(mentions: DataFrame, term_groups: DataFrame) -> DataFrame:
    """Compute ``n_both`` and ``n_texts`` per ``entity`` and term group (``kin``).

    The result includes at least every potentially risky pair that co-occurs in two or more texts.
    """
    with_group_counts = mentions.join(
        stage_for_join(term_groups.groupBy("digest").count()), "digest"
    )
    longest_texts = with_group_counts.groupBy("entity").agg(
        F.max(struct("count", "digest", "copies")).alias("longest")
    )
    other_mentions = mentions.join(stage_for_join(longest_texts), "entity").where(
        "digest != longest.digest"
    )

    pairs = (
        SaltedJoinSide.of(other_mentions, ["digest"], ENTITIES_PER_SALT)
        .multiply(term_groups)
        .where("n_term <= max_n_term")
    )
    count_exprs = [F.sum("copies").alias("n_both"), count("*").alias("n_texts")]
    partial_counts = (
        pairs.groupBy("entity", "kin", "n_entity", "n_term", "longest")
        .agg(*count_exprs)
        .select("*", "longest.*")
    )
    with_longest_match = partial_counts.join(
        term_groups.select("digest", "kin", lit(1).alias("there")),
        ["digest", "kin"],
        "left",
    )
    total_exprs = {
        "n_both": expr("n_both + there * copies"),
        "n_texts": expr("n_texts + there"),
    }
    return with_longest_match.fillna(0, ["there"]).withColumns(total_exprs)


def _digest_set_hash() -> Column:
    """Return an aggregate expression that fingerprints a set of text digests."""
    return struct(*(bit_xor(xxhash64(lit(seed), "digest")) for seed in range(2))).alias(
        "texts"
    )


def _get_entity_mentions(
    carriers: DataFrame, n_documents: int, rule: DisclosureRule
) -> DataFrame:
    """Return, per text ``digest`` and ``entity``, the text's ``copies``, ``n_entity`` and ``max_n_term``.

    A term in more than ``max_n_term`` documents is safe even if it occurs in every document that mentions the entity.
    Entities that occur in exactly the same texts are disclosed by the same terms, so only one representative is kept,
    and a long list of addresses costs the same as a single one.
    """
    exploded = carriers.select("digest", explode("entities").alias("entity"))
    mentions = stage(
        exploded.groupBy("digest", "entity").agg(count("*").alias("copies"))
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), count("*").alias("n"), _digest_set_hash()
    )
    recurring = entity_stats.where(col("n") >= rule.min_texts)
    representatives = stage(
        recurring.groupBy("texts", "n_entity").agg(F.min("entity").alias("entity"))
    )
    max_n_term = ceil(
        col("n_entity")
        * F.pow(n_documents / col("n_entity"), 1.0 - rule.max_disclosure)
    )
    return mentions.join(
        representatives.select("entity", "n_entity", max_n_term.alias("max_n_term")),
        "entity",
    )


def _get_candidate_terms(
    docs: DataFrame, carriers: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return, per text ``digest``, each ``term`` rare enough to disclose one of its entities, with ``n_term``."""
    partial_counts = map_text_batches(docs, count_terms, "term string, n_term long")
    totals = partial_counts.groupBy("term").agg(F.sum("n_term").alias("n_term"))
    term_counts, metrics = stage_with_metrics(totals, all=F.sum("n_term"))
    frequent_terms = broadcast(
        term_counts.where(col("n_term") > metrics["all"] / BROADCAST_TERMS)
    )

    frequency_limits = mentions.groupBy("digest").agg(
        F.max("max_n_term").alias("max_n_term")
    )
    texts = (
        carriers.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(frequency_limits, "digest")
    )
    term = explode(make_text_udf(extract_terms, "array<string>")("text")).alias("term")
    occurrences = texts.select("digest", "max_n_term", term).join(
        frequent_terms, "term", "left"
    )
    prefiltered = occurrences.where("n_term IS NULL OR n_term <= max_n_term").drop(
        "n_term"
    )
    return (
        prefiltered.join(term_counts, "term")
        .where("n_term <= max_n_term")
        .drop("max_n_term")
    )
