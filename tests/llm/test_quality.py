"""Tests that the quality classifier matches reference formulas and is accurate on held-out documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scopecast.llm import quality
from scopecast.llm.documents import LABELS_SCHEMA
from scopecast.llm.quality import (
    FourierMap,
    QualityModel,
    filter_by_quality,
    isotonic_regression,
    text_statistics,
)
from scopecast.llm.queries import quality_scores
from scopecast.operators.small import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    inject_task_failures,
)
from tests.support import collect_sorted_rows


def make_synthetic_text(seed):
    """Return clean prose for even seeds, and text corrupted in one of three ways for odd seeds."""
    text = generate_prose(seed, 60 + seed % 90)
    corrupted_texts = [
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
        f"{text.split()[0]} " * 80,
    ]
    return corrupted_texts[seed % 3] if seed % 2 else text


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 4))
    features = FourierMap.draw(np.zeros(4), np.ones(4), 20_000, 2.0, seed=1).features(
        points
    )[:, :-1]
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / (2 * 2.0**2))
    assert np.abs(features @ features.T - kernel).max() < 0.04


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(1, 5)), min_size=1, max_size=10)
)
def test_isotonic_regression_matches_min_max_formula(bins):
    sums, counts = np.transpose(bins)
    indices = range(len(bins))
    means = {
        (start, end): sums[start : end + 1].sum() / counts[start : end + 1].sum()
        for start in indices
        for end in indices[start:]
    }
    expected = [
        max(min(means[start, end] for end in indices[i:]) for start in indices[: i + 1])
        for i in indices
    ]
    assert np.allclose(isotonic_regression(sums, counts), expected)


@pytest.mark.usefixtures("as_if_large")
def test_distributed_fit_matches_ridge_regression_and_scores_all_texts(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 40)
    docs_df = inject_task_failures(
        documents(
            spark, [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(200)]
        )
    )
    labels_df = create_small_df(
        spark, [(doc_id, 1 - doc_id % 2, 0) for doc_id in range(200)], LABELS_SCHEMA
    )
    stats_df = docs_df.select("doc_id", text_statistics())
    QualityModel.fit(stats_df, labels_df, n_features=32, penalty=0.5).save(
        spark, str(tmp_path)
    )
    model = QualityModel.load(spark, str(tmp_path))

    features = model.fourier.features(
        np.array([row.statistics for row in sorted(stats_df.collect())])
    )
    expected_weights = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(33), features.T @ (1 - np.arange(200) % 2)
    )
    assert (
        np.allclose(model.weights, expected_weights)
        and (np.diff(model.probabilities) >= 0).all()
    )
    edge_cases_df = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 20_000)])
    )
    assert all(
        0 <= score <= 1
        for (score,) in edge_cases_df.select(model.score(text_statistics())).collect()
    )


def test_filter_drops_only_low_quality_documents_despite_invalid_labels(spark):
    rows = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(300)] + [
        (None, make_synthetic_text(0)),
        (2, make_synthetic_text(2)),
    ]
    labels = [(doc_id, 1 - doc_id % 2, None) for doc_id in range(200)]
    labels += [(0, 1, 0), (4, None, 0), (None, 0, 0), (6, 7, 0), (999, 0, 0)]
    filtered_df = filter_by_quality(
        documents(spark, rows), create_small_df(spark, labels, LABELS_SCHEMA)
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents(spark, [row for row in rows if not (row[0] or 0) % 2])
    )


@pytest.mark.parametrize("rows", [[], [(1, "any text"), (2, None)]])
def test_filter_keeps_all_rows_when_labels_are_empty(spark, rows):
    docs_df = documents(spark, rows)
    assert collect_sorted_rows(
        filter_by_quality(docs_df, create_small_df(spark, [], LABELS_SCHEMA))
    ) == collect_sorted_rows(docs_df)


def test_held_out_accuracy_on_generated_corpus(corpus):
    scores = corpus.run(quality_scores)
    held_out = scores[scores.held_out].merge(corpus.sql("FROM labels"))
    assert (
        len(scores) == len(corpus.sql("FROM documents"))
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
