"""Tests that source mixing meets its targets, samples documents without bias and is deterministic."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from scopecast.llm.mixing import apply_mix, cyclic_weights, fixed_weights, plan_mix
from scopecast.llm.queries import source_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, inject_task_failures
from tests.support import get_physical_plan, collect_sorted_rows, to_pandas


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_on_target(plan):
    by_source = {
        group.source.iloc[0]: group for _, group in plan.groupby("source", dropna=False)
    }
    targets = reference_targets(
        {source: group["size"].sum() for source, group in by_source.items()}
    )
    for source, group in by_source.items():
        assert set(group.source_size) == {group["size"].sum()} and np.allclose(
            group.target, targets[source]
        )
        assert (
            abs(group.taken.sum() - targets[source]) <= group["size"].max() / 2 + 1e-6
        )
        assert (
            abs(group.copies - targets[source] / max(group["size"].sum(), 1))[
                group["size"] > 0
            ]
            < 1
        ).all()
    assert (plan.taken == plan.copies * plan["size"]).all() and plan.copies.between(
        0, 3
    ).all()


def test_mix_meets_targets_on_generated_corpus_without_python_udfs(corpus):
    plan = source_mix(corpus.spark, corpus.folder)
    assert_on_target(to_pandas(plan))
    assert "Python" not in get_physical_plan(plan) and "Arrow" not in get_physical_plan(
        plan
    )


@pytest.mark.usefixtures("as_if_large")
def test_plan_mix_handles_skew_and_edge_cases_regardless_of_partitioning(spark):
    sources = ["hot"] * 8 + ["Z", "a", "￿", "🙂", None]
    rows = [(i, "w " * (i % 37), None, sources[i % 13]) for i in range(500)] + [
        (7, "same row", None, "a")
    ] * 40
    rows += [(None, text, None, "tiny") for text in EDGE_CASE_TEXTS]
    rows += [(900, "", None, "blank"), (901, "w " * 900, None, "Z")]
    plan, rerun_plan = (
        plan_mix(docs_df, cyclic_weights([1, 2, 3]), fan_in=8).drop("row_key")
        for docs_df in (
            documents(spark, rows),
            inject_task_failures(documents(spark, rows[::-1], 1)),
        )
    )
    assert collect_sorted_rows(plan) == collect_sorted_rows(rerun_plan)
    plan = to_pandas(plan)
    assert sorted(plan["size"]) == sorted(
        len((row[1] or "").encode().split()) for row in rows
    )
    assert not plan.copies[plan["size"] == 0].any()
    assert_on_target(plan)


def test_sampling_rate_is_independent_of_document_length(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('w ', pow(7, id % 3)) AS text", "'one' AS source"
    )
    plan = to_pandas(plan_mix(docs_df, fixed_weights({"one": 1}), share=1.3))
    assert np.allclose(plan.groupby("size").copies.mean(), 1.3, atol=0.02)
    assert abs(plan.taken.sum() - 1.3 * plan["size"].sum()) <= 49 / 2


def test_apply_mix_replicates_and_drops_whole_rows(spark):
    included_rows = [
        (1, "a b", "en", None),
        (1, "a b", "en", None),
        (None, "c", "de", None),
    ]
    docs_df = documents(spark, [*included_rows, (2, "w " * 99, "en", "unwanted")])
    assert collect_sorted_rows(
        apply_mix(docs_df, plan_mix(docs_df, fixed_weights({None: 1})))
    ) == collect_sorted_rows(documents(spark, included_rows * 3))


def test_heavily_duplicated_row_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("scopecast.llm.mixing.COPIES_PER_LANE", 7)
    docs_df = documents(
        spark, [(None, "same row", None, "a")] * 600 + [(1, "a b", None, "b")] * 100
    )
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, fixed_weights({"a": 9, "b": 1.5}), share=1.5)
    )
    result = to_pandas(mixed_df.select("source", spark_partition_id().alias("task")))
    assert result.source.value_counts().to_dict() == {"a": 900, "b": 150}
    assert result.task.value_counts().max() < len(result) / 3


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert apply_mix(docs_df, plan_mix(docs_df, cyclic_weights([1]))).isEmpty()
