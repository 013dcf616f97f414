"""Exact Jaccard self-join on word shingles, using prefix filtering (PPJoin+: Xiao, Wang, Lin and Yu, 2008).

Words are runs of anything but ASCII whitespace, with A to Z lower-cased. A document's set is its distinct shingles,
or its whole text as one shingle if it has too few words. A text without words has an empty set and no links.

1. Count each shingle's document frequency over the corpus, and sort each set rarest first. Similar sets must share a
   shingle in their *prefixes*, so a document that shares no prefix shingle is pruned immediately.
2. Collapse exact duplicates, and documents that differ only in shingles unique to them, into one *node*.
3. Pack nodes into size-bounded *blocks*. Most blocks hold one or a few nodes; a large *family* of near-duplicates
   spans several blocks.
4. Join nodes to blocks on prefix shingles, applying length and positional filters. Joining to blocks instead of nodes
   avoids materialising the pairs of a large family as rows.
5. Process each pair of blocks with candidates as a *tile*: apply the length, positional and suffix filters to each
   node pair and verify the remaining pairs. A pair belongs to exactly one tile, so it is verified once.
6. Merge the results across tiles, which return components and link counts rather than pairs.

Counting links requires every tile of a family, which is quadratic in its size. Computing only components does not: a
large family is first linked along a spanning tree of tiles, and then only nodes that are not yet connected are joined.

No candidate that could change the result is ever dropped. Shingles are compared by 56-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tidewright.llm.bundles import BundledCorpus
from tidewright.llm.components import connected_components
from tidewright.llm.kernels.shingles import (
    HASH_BITS,
    ShingleCounts,
    hash_words,
    link_tile,
    bucket_document_frequency,
)
from tidewright.llm.runtime import (
    doc_id_of,
    document_key,
    restore_passthrough_columns,
    alias_passthrough_columns,
    eager_shuffle_cleanup,
)
from tidewright.sizing import broadcast_if_small, spread
from tidewright.sources.staging import (
    stage,
    stage_with_metrics,
    stage_for_join,
    stage_with_cleanup,
)

BLOCK_TOKENS = 1 << 18
BLOCK_NODES = 512

# Maximum number of children per block in a large family's spanning tree.
TREE_WIDTH = 16

# Hash bits that distinguish shingles within a shard. A collision only inflates a shingle's frequency, and does so
# consistently for all documents.
FREQUENCY_KEY_BITS = 32

_KEY_TYPE = "struct<unnamed: boolean, id: long, version: long>"
_NODE_IDENTITY = ["fingerprint", "size"]
_TILE = ["low", "high"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents link when their ``shingle_words``-word shingle sets have a Jaccard index of at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "a shingle has at least one word, and the threshold is above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a ratio of integers, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)


def group_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component, including its own, or null if all
    of those ids are null. Null text has no words, and text is never truncated. Each input row, including duplicates,
    produces one output row, so empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    return _select_doc_ids(
        _compute_document_components(docs, similarity, count_links=False)
    )


def link_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Like :func:`group_documents`, but add ``n_links``: the number of other rows linked, including duplicates."""
    return _select_doc_ids(
        _compute_document_components(docs, similarity, count_links=True), "n_links"
    )


def keep_one_per_component(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each component.

    Only one of several rows with the same id and text is kept.
    """
    components = _compute_document_components(docs, similarity, count_links=False)
    duplicate_keys = (
        components.filter("document != component").select("document").distinct()
    )
    aliased_df = alias_passthrough_columns(docs)
    tiebreakers = [
        col(name).cast("string") for name in aliased_df.columns if name != "text"
    ]
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(*tiebreakers)
    )
    unique_df = (
        aliased_df.withColumn("document", document_key())
        .withColumn("number", row_number)
        .filter("number = 1")
    )
    return restore_passthrough_columns(
        unique_df.join(duplicate_keys, "document", "left_anti"), docs
    )


def _select_doc_ids(components: DataFrame, *extra_columns: str) -> DataFrame:
    return components.select(
        doc_id_of(col("document")).alias("doc_id"),
        col("size").alias("n_shingles"),
        doc_id_of(col("component")).alias("component_id"),
        *extra_columns,
    )


def _compute_document_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each ``document`` with its ``size``, ``component`` and ``n_links``.

    ``n_links`` may be an undercount unless ``count_links`` is true.
    """
    spark = docs.sparkSession
    threshold = similarity.fraction

    def build_components() -> DataFrame:
        shingle_sets = stage_with_cleanup(
            spark, partial(_build_ordered_shingle_sets, docs, similarity)
        )
        candidate_sets = shingle_sets.filter(col("fingerprint").isNotNull())
        nodes = stage(_build_nodes(candidate_sets))
        blocked_nodes, has_large_family = _assign_blocks(nodes)
        find_links = (
            _find_spanning_edges
            if has_large_family and not count_links
            else _tile_links
        )
        node_summaries = stage_for_join(
            _summarise_node_links(
                nodes, stage(find_links(blocked_nodes, threshold)), threshold
            )
        )
        labelled_sets = candidate_sets.join(node_summaries, _NODE_IDENTITY, "left")
        return labelled_sets.unionByName(
            shingle_sets.filter(col("fingerprint").isNull()), allowMissingColumns=True
        ).select(
            "document",
            "size",
            coalesce("component", "document").alias("component"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    with eager_shuffle_cleanup(spark):
        return stage_with_cleanup(spark, build_components)


def _build_ordered_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    bundles = BundledCorpus.stage(docs, document_key(), hash_words)
    exchange = bundles.exchange()
    spare_bits = max(
        0, HASH_BITS - FREQUENCY_KEY_BITS - exchange.n_shards.bit_length() + 1
    )
    return bundles.finish_with_totals(
        partial(ShingleCounts, similarity.shingle_words, similarity.fraction),
        replace(exchange, dropped_bits=spare_bits, condense=bucket_document_frequency),
        schema=f"document {_KEY_TYPE}, size long, fingerprint binary, family long, tokens array<long>",
    )


def _build_nodes(shingle_sets: DataFrame) -> DataFrame:
    nodes = shingle_sets.groupBy(*_NODE_IDENTITY).agg(
        F.min("document").alias("node"),
        count("*").alias("copies"),
        first("family").alias("family"),
        first("tokens").alias("tokens"),
    )
    return nodes.withColumn("n_tokens", F.size("tokens").cast("long"))


def _assign_blocks(nodes: DataFrame) -> tuple[DataFrame, bool]:
    """Hash-partition each family into ``n_blocks`` blocks, based on its node and token counts.

    Also return whether any family needs more than one block.
    """
    load = greatest(count("*") / BLOCK_NODES, F.sum("n_tokens") / BLOCK_TOKENS)
    block_counts = nodes.groupBy("family").agg(ceil(load).alias("n_blocks"))
    large_families, metrics = stage_with_metrics(
        block_counts.filter("n_blocks > 1"), families=count("*")
    )
    joined_df = nodes.join(
        broadcast_if_small(large_families, metrics["families"]), "family", "left"
    ).fillna(1, ["n_blocks"])
    salted_df = joined_df.withColumn("part", pmod(xxhash64("node"), "n_blocks"))
    return (
        salted_df.withColumn("block", xxhash64("family", "part")),
        metrics["families"] > 0,
    )


def _tile_links(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all links, in the output format of :func:`link_tile`."""
    entries = _build_prefix_entries(nodes, threshold)
    prefix_matches = entries.join(_build_postings(entries), "token")
    return _link_tiles(
        _replicate_to_tiles(nodes, _candidates(prefix_matches, threshold), "node"),
        threshold,
    )


def _find_spanning_edges(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Find a subset of the links that yields the same connected components as the full set."""
    spanning_tiles = stage(_select_spanning_tiles(nodes, threshold))
    block_pairs = spanning_tiles.selectExpr(
        "stack(2, block, other, other, block) AS (block, other)"
    ).distinct()
    initial_links = stage(
        _link_tiles(_replicate_to_tiles(nodes, block_pairs, "block"), threshold)
    )

    labelled_nodes = nodes.join(
        stage_for_join(_label_linked_nodes(initial_links)), "node", "left"
    )
    regrouped_nodes = _isolate_unconnected_nodes(
        labelled_nodes.withColumn("group", xxhash64(coalesce("component", "node"))),
        spanning_tiles,
    )
    candidates = _candidates(
        _join_across_groups(_build_prefix_entries(regrouped_nodes, threshold)),
        threshold,
    )
    return initial_links.union(
        _link_tiles(
            _replicate_to_tiles(
                regrouped_nodes, candidates, "node", "home", "compared"
            ),
            threshold,
        )
    )


def _isolate_unconnected_nodes(
    nodes: DataFrame, spanning_tiles: DataFrame
) -> DataFrame:
    """Reassign blocks, moving nodes the spanning tree left outside their family's main ``group`` to separate blocks.

    Otherwise, one such node per block would force every pair of blocks to be compared. Each node records its original
    block as ``home``, and the blocks that one was ``compared`` with, so that no pair is verified twice.
    """
    block_summaries = spanning_tiles.groupBy("block").agg(
        collect_set("other").alias("compared"), F.min("host").alias("host")
    )
    joined_df = nodes.join(stage_for_join(block_summaries), "block", "left")
    main_groups = (
        joined_df.groupBy("host", "group")
        .count()
        .groupBy("host")
        .agg(max_by("group", "count").alias("main"))
    )
    reassigned_df = joined_df.join(
        stage_for_join(main_groups), "host", "left"
    ).withColumns(
        {
            "family": expr("IF(group != main, xxhash64(host), family)"),
            "home": col("block"),
            "compared": coalesce("compared", array()),
        }
    )
    return _assign_blocks(reassigned_df.drop("n_blocks"))[0]


def _select_spanning_tiles(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Select a few tiles per ``block`` that are likely to connect a large family.

    Each row holds the ``block``, the ``other`` block and the latter's family, ``host``. Each block of a large family is
    paired with itself and its parent. A block with outliers, nodes that share many prefix tokens with a large family
    but have a different MinHash, is paired with one block of that family.
    """
    parent_block = xxhash64("family", expr(f"part DIV {TREE_WIDTH}"))
    family_tiles = nodes.filter("n_blocks > 1").select(
        "block", explode(array("block", parent_block)), "family"
    )

    entries = _build_prefix_entries(nodes, threshold)
    largest_family_by_token = (
        entries.filter("n_blocks > 1")
        .groupBy("token")
        .agg(F.max(struct("n_blocks", "family")).alias("host"))
    )
    cross_family_entries = entries.join(
        stage_for_join(largest_family_by_token), "token"
    ).filter("host.family != family")
    min_overlap_ratio = float(threshold * (1 - threshold) / (1 + threshold))
    outliers = (
        cross_family_entries.groupBy("node", "size", "block", "host")
        .count()
        .filter(col("count") > min_overlap_ratio * col("size"))
    )
    outlier_tiles = outliers.select(
        "block", xxhash64("host.family", pmod("block", "host.n_blocks")), "host.family"
    )
    return family_tiles.union(outlier_tiles).toDF("block", "other", "host").distinct()


def _join_across_groups(entries: DataFrame) -> DataFrame:
    """Join ``entries`` to their postings, excluding matches where both sides belong entirely to the same ``group``.

    The join key prevents a token's main group from matching itself, since a post-join filter would generate all of
    those pairs first.
    """
    group_counts = entries.groupBy("token", "group").count()
    token_stats = group_counts.groupBy("token").agg(
        max_by("group", "count").alias("main"), count("*").alias("groups")
    )
    multi_group_entries = stage(
        entries.join(stage_for_join(token_stats.filter("groups > 1")), "token").drop(
            "family", "n_blocks"
        )
    )

    sole_group = when(F.min("group") == F.max("group"), F.min("group")).alias(
        "sole_group"
    )
    postings = _build_postings(
        multi_group_entries, sole_group, expr("bool_and(group = main)").alias("of_main")
    )
    probe_entries = multi_group_entries.withColumn(
        "of_main", expr("explode(IF(group = main, array(false), array(false, true)))")
    )
    return probe_entries.join(postings, ["token", "of_main"]).filter(
        "NOT (group <=> sole_group)"
    )


def _build_prefix_entries(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per node and prefix ``token``, with ``reach``: the largest set size it can match on that token."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    suffix_length = expr(f"(size * {numerator} - 1) div {denominator}")
    prefix = F.slice("tokens", 1, (col("n_tokens") - suffix_length).cast("int"))
    entries = nodes.select("*", posexplode(prefix).alias("position", "token"))

    # Positional filter: if this is the first shared token, the remaining tokens bound the overlap, and therefore the
    # size of the other set.
    max_partner_size = expr(
        f"(n_tokens - position) * {numerator + denominator} div {numerator} - size"
    )
    passthrough_columns = [
        name
        for name in ("node", "size", "block", "family", "n_blocks", "group")
        if name in nodes.columns
    ]
    return entries.select(
        "token", *passthrough_columns, max_partner_size.alias("reach")
    )


def _build_postings(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    return entries.groupBy("token", col("block").alias("other")).agg(
        count("*").alias("holders"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("reach").alias("farthest"),
        *extra_aggs,
    )


def _candidates(prefix_matches: DataFrame, threshold: Fraction) -> DataFrame:
    """From entries joined to postings, pair each ``node`` with every block, ``other``, that may hold a similar node."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = col("size")
    min_size = col("smallest")
    max_size = col("largest")
    prefix_matches = prefix_matches.filter("other != block OR holders > 1")
    length_filtered = prefix_matches.filter(
        (max_size * denominator >= size * numerator)
        & (size * denominator >= min_size * numerator)
    )
    match_stats = length_filtered.groupBy("node", "size", "other").agg(
        count("*").alias("matches"),
        bool_or((min_size <= col("reach")) & (size <= col("farthest"))).alias(
            "within_reach"
        ),
        F.min(min_size).alias("smallest"),
        F.max(max_size).alias("largest"),
    )

    # Beyond the prefix matches, two sets share fewer than threshold * (larger size) tokens. The bound is convex in the
    # partner's size, so if any size in a block can reach the required overlap, the smallest or the largest can.
    def can_meet_threshold(partner_size: Column) -> Column:
        scaled_overlap_bound = (
            col("matches") * denominator + greatest(size, partner_size) * numerator
        )
        return (
            scaled_overlap_bound * (numerator + denominator)
            > (size + partner_size) * numerator * denominator
        )

    return match_stats.filter(
        col("within_reach")
        & (can_meet_threshold(min_size) | can_meet_threshold(max_size))
    ).select("node", "other")


def _replicate_to_tiles(
    nodes: DataFrame, partner_blocks: DataFrame, key: str, *extra_columns: str
) -> DataFrame:
    """Replicate each node to one tile per ``other`` block listed for it in ``partner_blocks``."""
    tile_columns = least("block", "other").alias("low"), greatest(
        "block", "other"
    ).alias("high")
    members = nodes.join(stage_for_join(partner_blocks), key)
    return members.select(
        *tile_columns, "block", "node", "size", "copies", "tokens", *extra_columns
    )


def _link_tiles(members: DataFrame, threshold: Fraction) -> DataFrame:
    def process_tile(tile: pa.Table) -> pa.Table:
        return link_tile(tile, threshold)

    tiles = spread(members, *_TILE).groupBy(_TILE)
    return tiles.applyInArrow(
        process_tile, f"node {_KEY_TYPE}, root {_KEY_TYPE}, n_links long"
    )


def _label_linked_nodes(tile_links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component`` and ``outside``, its count of links outside the node."""
    node_stats = tile_links.groupBy("node").agg(
        F.min("root").alias("lowest"), F.sum("n_links").alias("outside")
    )
    node_stats = stage_for_join(node_stats)
    root_components = connected_components(
        tile_links.join(node_stats, "node").select("root", "lowest")
    )
    joined_df = node_stats.join(
        root_components.withColumnRenamed("node", "lowest"), "lowest", "left"
    )
    return joined_df.select(
        "node", coalesce("component", "lowest").alias("component"), "outside"
    )


def _summarise_node_links(
    nodes: DataFrame, tile_links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``component`` and per-document ``n_links`` for each node with at least one link."""
    joined_df = nodes.join(_label_linked_nodes(tile_links), "node", "left")

    # Any two documents in the same node intersect in exactly that node's tokens.
    overlap = col("n_tokens")
    are_similar = (
        overlap * threshold.denominator
        >= (2 * col("size") - overlap) * threshold.numerator
    )
    n_links = coalesce("outside", lit(0)) + when(
        are_similar, col("copies") - 1
    ).otherwise(0)
    return joined_df.filter(n_links > 0).select(
        *_NODE_IDENTITY,
        coalesce("component", "node").alias("component"),
        n_links.alias("n_links"),
    )
