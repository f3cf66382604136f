"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import explode, lit

from pricewright.llm import near_duplicates
from pricewright.llm.components import find_connected_components
from pricewright.llm.frames import IntermediateTables, select_id_and_text_bytes
from pricewright.llm.lsh_forest import (
    LSHForestSettings,
    compute_signatures,
    choose_prefix_depth,
)
from pricewright.llm.near_duplicates import (
    cluster_near_duplicates,
    remove_near_duplicates,
)
from pricewright.sources.records import create_dataframe
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    jaccard_clusters,
    random_text,
    make_repetitive_corpus,
)


def make_similar_texts() -> dict[int, str | None]:
    texts = list(make_repetitive_corpus().values())
    texts += [
        apply_random_edits(random_text(200, "crowd"), 1 + seed % 4, seed)
        for seed in range(60)
    ]
    chain_words = random_text(500, "chain").split()
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 300, 20)]
    # Pairs sharing 80 of 100 shingles are exactly at the threshold; pairs sharing 79 are just below it.
    for seed in range(40):
        texts += [
            random_text(104, f"edge{seed}"),
            random_text(83 + seed % 2, f"edge{seed}"),
        ]
    random.Random(1).shuffle(texts)
    return dict(enumerate(texts, -5))


@pytest.mark.parametrize(
    ("percent", "block_documents"), [(80, 1024), (80, 7), (50, 1024)]
)
def test_clusters_and_link_counts_match_brute_force(spark, percent, block_documents):
    texts = make_similar_texts()
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts),
        LSHForestSettings(threshold=percent / 100),
        block_documents,
    )
    assert {
        row.doc_id: (row.class_id, row.n_links) for row in clusters_df.collect()
    } == jaccard_clusters(texts, percent)


@pytest.fixture
def seats_taken(monkeypatch):
    """Record the number of document-to-tile assignments in each verification call."""
    original_verified = near_duplicates._verified
    counts = []

    def spy_verified(assignments_df, *args):
        counts.append(assignments_df.select(explode("seats")).count())
        return original_verified(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", spy_verified)
    return counts


def test_templated_pages_get_exact_link_counts_with_linear_work(
    spark, as_if_large, seats_taken
):
    def make_pages(template: str, num_unique_words: int, num_pages: int) -> list[str]:
        suffixes = (
            [
                f"{template}-{num_unique_words}-{page}-{word}"
                for word in range(num_unique_words)
            ]
            for page in range(num_pages)
        )
        return [" ".join([random_text(84, template), *words]) for words in suffixes]

    # A template has 80 shingles. Pages with 10 unique shingles match each other exactly at the threshold,
    # pages with 11 to 20 match only pages that have fewer, and pages with 21 match none.
    pages = [
        page
        for num_unique_words in (0, 1, 9, 10, 11, 20, 21)
        for page in make_pages("mixed", num_unique_words, 60)
    ]
    pages += [
        *make_pages("twins", 10, 80),
        *make_pages("distant", 11, 80),
        *make_pages("boilerplate", 40, 80),
    ]
    pages += pages[::7]
    random.Random(2).shuffle(pages)
    texts = dict(enumerate(pages))
    docs_df = make_documents_df(spark, [*texts.items(), *list(texts.items())[:50]])
    clusters_df = cluster_near_duplicates(docs_df, block_documents=10)
    assert {
        row.doc_id: (row.class_id, row.n_links) for row in clusters_df.collect()
    } == jaccard_clusters(texts)
    assert sum(seats_taken) < len(texts)


def test_disabling_link_counts_preserves_clusters_and_skips_intra_cluster_tiles(
    spark, seats_taken
):
    texts = make_similar_texts() | {
        1000 + seed: apply_random_edits(random_text(300, "template"), 1, seed)
        for seed in range(600)
    }
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), block_documents=10, count_links=False
    )
    assert dict(clusters_df.collect()) == {
        doc_id: cluster_id
        for doc_id, (cluster_id, _) in jaccard_clusters(texts).items()
    }
    assert sum(seats_taken) < 3 * len(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(300, 1)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (9, random_text(300, 2)),
    ]
    docs_df = make_documents_df(spark, rows).select(
        lit("given").alias("class_id"), "*", lit(1).alias("first")
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row.doc_id or 0, row.class_id) for row in deduplicated_df.collect()
    ) == [(n, "given") for n in (0, 3, 9)]


def test_handles_empty_input(spark):
    assert remove_near_duplicates(make_documents_df(spark, {})).collect() == []


def test_probe_recall_matches_expected_recall(spark):
    settings = LSHForestSettings(trees=8, target_recall=0.9)
    docs_df = make_documents_df(spark, {n: random_text(104, n) for n in range(2000)})
    probe_depths = [
        row.probe_depth
        for row in compute_signatures(
            select_id_and_text_bytes(docs_df), settings
        ).collect()
    ]
    for depth in (4, 5, 6, 7):
        measured_recall = sum(
            probe_depth >= depth for probe_depth in probe_depths
        ) / len(probe_depths)
        assert measured_recall == pytest.approx(
            settings.expected_recall(depth), abs=0.03
        )


def test_reduces_prefix_depth_until_measured_and_expected_recall_meet_target():
    assert (
        choose_prefix_depth({}, LSHForestSettings())
        == choose_prefix_depth({7: 1000}, LSHForestSettings())
        == 6
    )
    assert choose_prefix_depth({7: 990, 5: 9, 4: 1}, LSHForestSettings()) == 4
    assert choose_prefix_depth({7: 1000}, LSHForestSettings(target_recall=0.99)) == 7
    assert choose_prefix_depth({7: 1000}, LSHForestSettings(threshold=0.6)) == 2


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    edges_df = create_dataframe(
        spark, ({"a": a, "b": b} for a, b in edges), "a bigint, b bigint"
    )
    with IntermediateTables() as intermediates:
        roots = dict(find_connected_components(edges_df, intermediates).collect())
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )
