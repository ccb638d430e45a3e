"""Tests for per-entity feature joins and per-group lookup joins."""

import pytest

from scopecast.operators import joins
from scopecast.operators.small import create_small_df
from scopecast.session import BROADCAST_SETTING
from tests.support import get_physical_plan, collect_sorted_rows, to_pandas


@pytest.fixture
def facts(spark):
    return create_small_df(spark, [("a", 1), ("b", 2)], "name string, id int")


def test_join_features_drops_keeps_or_fills_unmatched_rows(spark, facts):
    features_df = create_small_df(spark, [(1, 0.5), (3, 0.7)], "id int, share double")
    assert collect_sorted_rows(
        joins.join_features(facts, features_df, "id", "inner")
    ) == [("a", 1, 0.5)]
    assert collect_sorted_rows(joins.join_features(facts, features_df, "id")) == [
        ("a", 1, 0.5),
        ("b", 2, None),
    ]
    assert collect_sorted_rows(
        joins.join_features(facts, features_df, "id", fill=True)
    ) == [("a", 1, 0.5), ("b", 2, 0.0)]


def test_join_features_rejects_duplicate_columns(facts):
    with pytest.raises(ValueError, match="name"):
        joins.join_features(facts, facts, "id")


def test_presence_flag_does_not_duplicate_rows(spark, facts):
    child_df = create_small_df(spark, [(1,), (1,), (None,)], "id int")
    assert collect_sorted_rows(
        joins.add_presence_flag(facts, child_df, "id", "present")
    ) == [("a", 1, True), ("b", 2, False)]


@pytest.mark.parametrize(
    ("limit", "strategy"), [("1MB", "BroadcastHashJoin"), ("1k", "SortMergeJoin")]
)
def test_lookup_broadcasts_only_when_measured_size_is_within_threshold(
    spark, configure, monkeypatch, limit, strategy
):
    configure(BROADCAST_SETTING, limit)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 10)
    labels = {"hot": "x" * 2000, None: "none"}
    keys = ["hot"] * 200 + [None, "other"]
    lookup = joins.LookupTable(
        create_small_df(spark, labels.items(), "key string, label string"), ["key"]
    )
    joined_df = lookup.join(
        create_small_df(spark, enumerate(keys), "id int, key string")
    )
    assert strategy in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == [
        (row_id, key, labels.get(key)) for row_id, key in enumerate(keys)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_large_lookup_salts_hot_key_across_partitions(spark, configure, monkeypatch):
    configure(BROADCAST_SETTING, -1)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 20)
    skewed_df = spark.range(4000).selectExpr("id", "IF(id < 2000, 0, id) AS key")
    joined_df = joins.join_lookup(
        skewed_df,
        spark.range(4000).selectExpr("id AS key", "-id AS label"),
        ["key"],
        "inner",
    )
    partition_sizes = to_pandas(
        joined_df.selectExpr("spark_partition_id() AS task")
    ).task.value_counts()
    assert partition_sizes.sum() == 4000 and partition_sizes.max() < 1000
