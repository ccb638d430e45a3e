"""Tests that near-duplicate detection by block matrix multiplication matches an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from scopecast.llm import jaccard, overlaps, queries, queries_sql
from scopecast.llm.batches import lengths_to_offsets
from scopecast.llm.components import connected_components, min_reachable_nodes
from scopecast.llm.jaccard import drop_near_duplicates, find_near_duplicates
from scopecast.llm.shingles import LEVEL_MASK, SimilarityConfig
from scopecast.operators.small import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    inject_task_failures,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_links(texts, config):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        width = config.n_words
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }

    shingle_sets = list(map(get_shingles, texts))
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if (intersection_size := len(left & right))
        and 100 * intersection_size
        >= config.min_percent * (len(left) + len(right) - intersection_size)
    ]
    components = reference_components(range(len(shingle_sets)), edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(shingle_sets))
    return [
        (doc_id, len(shingles), components[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_edge_case_texts():
    """Return shuffled duplicates, near-threshold variants, chained overlaps, shared passages and edge-case texts."""
    rng = random.Random(0)
    base_words = generate_prose(1, 120).split()
    long_text = generate_prose(2, 20_000)
    variants = [
        " ".join(
            f"w{rng.random()}" if rng.random() < 0.012 else word for word in base_words
        )
        for _ in range(120)
    ]
    sliding_windows = [
        " ".join(generate_prose(3, 300).split()[start : start + 80])
        for start in range(0, 200, 4)
    ]
    shared_passage_texts = [
        f"{generate_prose(seed, 60)} {generate_prose(4, 60)}" for seed in range(10, 50)
    ]
    prefixes = [" ".join(map(str, range(length))) for length in range(1, 26)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWORDS",
        "É",
        "é",
        long_text,
        long_text.upper(),
        long_text[500:],
    ]
    texts += variants + sliding_windows + shared_passage_texts + prefixes
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("min_percent", [50, 80, 90, 100])
def test_sets_at_similarity_threshold_share_enough_signatures(min_percent):
    config = SimilarityConfig(1, min_percent)
    rng = np.random.default_rng(min_percent)
    for union_size in [*range(1, 400), 1_000, 5_000]:
        shingle_hashes = rng.integers(0, 2**64, union_size, np.uint64)
        n_different = union_size * (100 - min_percent) // 100
        n_left_only = rng.choice([0, n_different // 2, n_different])
        left = shingle_hashes[: union_size - n_different + n_left_only]
        right = shingle_hashes[n_left_only:]
        shared_signatures = np.intersect1d(
            config.marks(np.sort(left)), config.marks(np.sort(right))
        )
        levels, counts = np.unique(shared_signatures & LEVEL_MASK, return_counts=True)
        assert (counts >= 2**levels / 8 + 4).any()


@pytest.mark.parametrize("dense_share", [0, 0.02, 1])
def test_overlap_counts_match_dense_matrix_product(monkeypatch, dense_share):
    for name, value in {
        "DENSE_SHARE": dense_share,
        "PANEL_CELLS": 500,
        "PRODUCTS_PER_STEP": 100,
    }.items():
        monkeypatch.setattr(overlaps, name, value)
    left, right = np.split(
        np.random.default_rng(0).random((50, 200)) < np.linspace(0, 0.8, 200) ** 2, [20]
    )
    blocks = [
        overlaps.IncidenceBlock(
            np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(axis=1))
        )
        for matrix in (left, right)
    ]
    assert np.array_equal(overlaps.overlap_counts(*blocks), left.astype(int) @ right.T)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(40, 99))]
    edges += [tuple(rng.sample(range(100, 160), 2)) for _ in range(45)]
    expected = reference_components(range(160), edges)
    assert min_reachable_nodes(160, *np.transpose(edges)).tolist() == list(
        expected.values()
    )
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, parent bigint"
    )
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_near_duplicates_match_brute_force_after_task_failures(spark):
    texts = make_edge_case_texts()
    config = SimilarityConfig(3, 90)
    result_df = find_near_duplicates(
        inject_task_failures(documents(spark, enumerate(texts))), config
    )
    assert collect_sorted_rows(result_df.drop("row_key")) == reference_links(
        texts, config
    )


@pytest.mark.usefixtures("as_if_large")
def test_near_duplicates_match_brute_force_when_cluster_spans_many_blocks(spark):
    texts = make_edge_case_texts()
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(), block_rows=16
    )
    assert collect_sorted_rows(result_df.drop("row_key")) == reference_links(
        texts, SimilarityConfig()
    )


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    n_tile_rows = spark.sparkContext.accumulator(0)

    def count_rows(tile, similarity, original_links_in_tile=jaccard._links_in_tile):
        n_tile_rows.add(len(tile))
        return original_links_in_tile(tile, similarity)

    monkeypatch.setattr(jaccard, "_links_in_tile", count_rows)
    words = generate_prose(7, 200).split()
    texts = [
        " ".join([*words[: i % 200], f"own{i}", *words[i % 200 :]]) for i in range(600)
    ]
    texts += [texts[0], " ".join(words[30:]), " ".join(words[:-36])]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(), block_rows=16
    )
    assert collect_sorted_rows(result_df.drop("row_key")) == reference_links(
        texts, SimilarityConfig()
    )
    assert 0 < n_tile_rows.value < 3 * len(texts)


def test_near_duplicates_match_sql_on_generated_corpus(corpus):
    assert_same_rows(
        corpus.run(queries.similar_documents),
        corpus.sql(queries_sql.NEAR_DUPLICATES_SQL),
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = generate_prose(5, 100)
    expected = [
        (1, text),
        (3, ""),
        (4, None),
        (None, text),
        (5, generate_prose(6, 100)),
    ]
    docs_df = documents(
        spark, [*expected, (1, text), (2, f"{text} more"), (2, f"{text} more")]
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        documents(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
