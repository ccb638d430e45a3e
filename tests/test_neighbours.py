"""Tests that the partitioned nearest-neighbour search exactly matches a brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scopecast.operators import neighbours
from scopecast.operators.kd_tree import find_k_nearest
from scopecast.operators.small import create_small_df
from tests.support import collect_sorted_rows, count_shuffled_rows


def find_neighbours_brute_force(
    queries: np.ndarray, donors: np.ndarray, k: int
) -> list[tuple]:
    matches = []
    for query_id, point in enumerate(queries):
        distances = np.sqrt(np.square(donors - point).sum(axis=1))
        nearest_ids = np.argsort(distances, kind="stable")[:k]
        matches += [
            (query_id, rank + 1, donor_id, distances[donor_id])
            for rank, donor_id in enumerate(nearest_ids)
        ]
    return matches


def search(spark, queries: np.ndarray, donors: np.ndarray, k: int):
    dfs = [
        create_small_df(
            spark,
            [(point_id, *point) for point_id, point in enumerate(points)],
            "id bigint, x double, y double",
        )
        for points in (queries, donors)
    ]
    return neighbours.find_nearest_neighbours(*dfs, "id", ["x", "y"], k)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    n_donors=st.integers(0, 1500),
    span=st.sampled_from([2, 9, 10**6]),
)
def test_local_search_matches_brute_force(seed, n_donors, span):
    rng = np.random.default_rng(seed)
    queries, donors = (
        rng.integers(span, size=(count, 3)).astype(float) for count in (25, n_donors)
    )
    actual = find_k_nearest(queries, donors, np.full(len(queries), np.inf), 4)
    expected = [
        (query_id, donor_id, distance)
        for query_id, _, donor_id, distance in find_neighbours_brute_force(
            queries, donors, 4
        )
    ]
    assert list(zip(*actual, strict=True)) == expected


@pytest.mark.parametrize("max_cells", [2, 100])
def test_partitioned_search_matches_brute_force_on_skewed_data(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr(neighbours, "MAX_CELLS", max_cells)
    monkeypatch.setattr(neighbours, "_ROWS_PER_ROUTING_TASK", 50)
    monkeypatch.setattr(neighbours, "DONORS_PER_CELL", 60)
    monkeypatch.setattr(neighbours, "MAX_DONORS_PER_TASK", 25)
    monkeypatch.setattr(neighbours, "MAX_QUERIES_PER_TASK", 20)
    rng = np.random.default_rng(1)
    queries, donors = (
        rng.integers(30, size=(count, 2)).astype(float) for count in (150, 900)
    )
    queries[::3], donors[::3], queries[1] = 7.0, 7.0, -500.0
    assert collect_sorted_rows(
        search(spark, queries, donors, 5)
    ) == find_neighbours_brute_force(queries, donors, 5)


def test_shuffle_size_scales_linearly_beyond_max_cells(spark, monkeypatch):
    limits = {
        "MAX_CELLS": 2,
        "DONORS_PER_CELL": 64,
        "MAX_DONORS_PER_TASK": 128,
        "MAX_QUERIES_PER_TASK": 64,
    }
    for name, value in limits.items():
        monkeypatch.setattr(neighbours, name, value)
    shuffled_row_counts = []
    for n_donors in (1500, 6000):
        queries, donors = (
            np.random.default_rng(count).random((count, 2))
            for count in (n_donors // 4, n_donors)
        )
        result_df = search(spark, queries, donors, 3)
        assert collect_sorted_rows(result_df) == find_neighbours_brute_force(
            queries, donors, 3
        )
        shuffled_row_counts.append(count_shuffled_rows(result_df))
    assert 3 < shuffled_row_counts[1] / shuffled_row_counts[0] < 5


@pytest.mark.parametrize("n_donors", [0, 3])
def test_search_handles_fewer_than_k_donors(spark, n_donors):
    queries = np.ones((2, 2))
    donors = np.arange(2.0 * n_donors).reshape(-1, 2)
    assert collect_sorted_rows(
        search(spark, queries, donors, 5)
    ) == find_neighbours_brute_force(queries, donors, 5)
