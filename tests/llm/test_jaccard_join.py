"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    sort_rows,
    random_text,
    run_sql,
    table,
    with_edge_case_rows,
    word,
)
from tidewright.llm import bundles, jaccard_join, jobs, statements
from tidewright.llm.components import connected_components
from tidewright.llm.jaccard_join import SimilarityConfig


def reference_jaccard_join(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for _, text in rows:
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {
                words[start : start + shingle_size]
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    n_links = [0] * len(rows)
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= similarity.fraction * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            n_links[left] += 1
            n_links[right] += 1
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    component_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            n_links,
        )
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate clusters of texts related by small edits, so that many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(12):
        variants = [
            (
                random_text(cluster_id, rng.randint(1, 150), 40)
                + " "
                + random_text(99, rng.choice([0, 30]))
            ).split()
        ]
        for _ in range(rng.choice([1, 5, 60])):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                position = rng.choice([0, rng.randint(0, len(words))])
                words[position : position + rng.randint(0, 3)] = [
                    word(rng.randrange(60))
                ] * rng.randint(0, 2)
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85), SimilarityConfig(2, 0.5)]
)
def test_links_match_reference_when_clusters_span_blocks_and_shards(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 6)
    monkeypatch.setattr(bundles, "WORDS_PER_SHARD", 2000)
    monkeypatch.setattr(bundles, "BUNDLE_BYTES", 10_000)
    rows = list(enumerate(generate_near_duplicates(similarity.shingle_words)))
    linked_df = jaccard_join.link_documents(documents(spark, rows), similarity)
    expected = reference_jaccard_join(rows, similarity)
    assert sort_rows(linked_df.collect()) == expected
    grouped_df = jaccard_join.group_documents(documents(spark, rows), similarity)
    assert sort_rows(grouped_df.collect()) == sort_rows(row[:3] for row in expected)


def test_tile_row_count_scales_linearly_with_near_duplicates(spark, monkeypatch):
    tile_row_counts = []
    original_link_tiles = jaccard_join._link_tiles

    def count_and_link(members_df, threshold):
        tile_row_counts[-1] += members_df.count()
        return original_link_tiles(members_df, threshold)

    def make_near_duplicate(seed: int) -> str:
        """Return a randomly edited copy. Heavily edited copies have few links, so the tree misses some of them."""
        rng = random.Random(seed)
        words = random_text(1, 200).split()
        for position in rng.sample(
            range(200), *rng.choices([1, 2, 3, 4], [10, 10, 3, 1])
        ):
            words[position] = word(rng.randrange(2))
        return " ".join(words)

    monkeypatch.setattr(jaccard_join, "_link_tiles", count_and_link)
    for n_copies in (2000, 8000):
        tile_row_counts.append(0)
        docs_df = documents(spark, enumerate(map(make_near_duplicate, range(n_copies))))
        grouped_df = jaccard_join.group_documents(docs_df, jobs.NEAR_DUPLICATE_CONFIG)
        assert {row.component_id for row in grouped_df.collect()} == {0}
    assert (
        tile_row_counts[1] < 4.5 * tile_row_counts[0] < 4.5 * 4 * 2000
    ), tile_row_counts


def test_edge_case_rows_and_pairs_at_threshold_match_reference(spark):
    at_threshold = [
        random_text(1, 24),
        random_text(1, 20),
        random_text(2, 24),
        random_text(2, 19),
    ]
    short_texts = ["Tiny text", "tiny\nTEXT", "tiny text too", "É", "é"]
    # The first two are too dissimilar to link directly, but each links to the third. The last two have no links.
    transitive = [
        random_text(3, 20) + " a b c",
        random_text(3, 20) + " d e f",
        random_text(3, 20),
    ]
    unlinked = [random_text(4, 20) + " a b c", random_text(4, 20) + " d e f"]
    rows = with_edge_case_rows(
        at_threshold
        + short_texts
        + transitive
        + unlinked
        + generate_near_duplicates(0)
        + ["", None]
    )
    rows += [
        (None, random_text(1, 24)),
        (None, random_text(5, 30)),
        (None, random_text(5, 31)),
    ]
    expected = reference_jaccard_join(rows, SimilarityConfig())
    assert {
        (1, 16, 0, 3),
        (3, 15, 3, 0),
        (10, 19, 9, 1),
        (13, 19, 13, 0),
        (None, 26, None, 1),
    } <= set(expected)
    assert (
        sort_rows(jaccard_join.link_documents(documents(spark, rows)).collect())
        == expected
    )


def test_duplicates_differing_only_by_a_unique_word_collapse_to_one_node(
    spark, monkeypatch
):
    node_counts = []
    original_tile_links = jaccard_join._tile_links

    def count_and_link(nodes_df, threshold):
        node_counts.append(nodes_df.count())
        return original_tile_links(nodes_df, threshold)

    monkeypatch.setattr(jaccard_join, "_tile_links", count_and_link)
    texts = [random_text(1, 100)] * 2000 + [
        f"{random_text(1, 100)} page{index}" for index in range(2000)
    ]
    linked_df = jaccard_join.link_documents(documents(spark, enumerate(texts)))
    assert {(row.component_id, row.n_links) for row in linked_df.collect()} == {
        (0, 3999)
    }
    assert node_counts == [2]


def test_keeps_one_row_per_component(spark):
    rows = [
        (5, random_text(1, 50)),
        (2, random_text(1, 48)),
        (None, random_text(1, 50)),
        (3, random_text(2, 50)),
        (4, None),
        (6, None),
    ]
    deduped_df = jaccard_join.keep_one_per_component(documents(spark, [*rows, rows[1]]))
    assert sort_rows(deduped_df.collect()) == sort_rows(
        documents(spark, [rows[1], *rows[3:]]).collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_links(spark, rows):
    linked_df = jaccard_join.link_documents(documents(spark, rows))
    assert sort_rows(linked_df.collect()) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(node, node + 1) for node in range(12)]
        + [(200, leaf) for leaf in range(100, 110)]
        + [(7, 7), (300, 300)]
    )
    components_df = connected_components(
        table(spark, edges, one=pa.int64(), other=pa.int64())
    )
    expected = [(node, 0) for node in range(1, 13)] + [
        (node, 100) for node in [*range(101, 110), 200]
    ]
    assert sorted(map(tuple, components_df.collect())) == expected


def test_job_matches_reference_sql(spark, data_dir):
    actual = jobs.group_near_duplicates(spark, data_dir).collect()
    assert sort_rows(actual) == run_sql(statements.NEAR_COPY_COMPONENTS_SQL, data_dir)
