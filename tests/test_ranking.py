"""Tests for ranks, running totals, order statistics and splits when groups and ties span multiple partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from scopecast.functions.hashing import hash_fold
from scopecast.operators import ranking
from scopecast.operators.splitting import assign_balanced_folds, stratified_split
from scopecast.session import BROADCAST_SETTING
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    count_shuffled_rows,
    to_pandas,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    """Return skewed data with about half of the rows in one group and a third of the values tied."""
    rng = np.random.default_rng(0)
    values = rng.choice([-1e300, -2.5, 0.0, 1e-300, *rng.normal(1, 0.02, 200)], 2000)
    groups = rng.choice(np.array(["hot", "hot", "hot", "b", "B", None]), 2000)
    pdf = pd.DataFrame(
        {
            "id": range(2000),
            "grp": groups,
            "x": np.where(rng.random(2000) < 0.33, 0.99, values),
        }
    )
    return pd.concat(
        [
            pdf,
            pd.DataFrame(
                {
                    "id": [-1, -2, -3],
                    "grp": ["one", "two", "two"],
                    "x": [4.0, -8.0, 90.0],
                }
            ),
        ]
    )


def test_ranks_and_positions(spark, rows):
    grouped = (
        (sorted_pdf := rows.sort_values(["x", "id"], ignore_index=True))
        .groupby("grp", dropna=False)
        .x
    )
    expected = sorted_pdf.assign(
        group_size=grouped.transform("size"), position=grouped.cumcount()
    )
    ranked_df = ranking.rank_rows(spark.createDataFrame(rows), "x", "id", ["grp"])
    assert_same_rows(
        to_pandas(ranked_df), expected.assign(rank=grouped.rank(method="min"))
    )


def test_skewed_group_is_spread_across_partitions(spark, rows):
    numbered_df = ranking.add_row_numbers(
        spark.createDataFrame(rows), ["x", "id"], ["grp"]
    )
    partition_sizes = to_pandas(
        numbered_df.select(spark_partition_id().alias("task"))
    ).task.value_counts()
    assert partition_sizes.max() < len(rows) / 4


def test_running_totals(spark, rows):
    sorted_pdf = rows.sort_values(["x", "id"], ignore_index=True)
    expected = sorted_pdf.assign(
        total=sorted_pdf.groupby("grp", dropna=False).id.cumsum()
    )
    totals_df = ranking.add_running_totals(
        spark.createDataFrame(rows), ["x", "id"], {"total": "id"}, ["grp"]
    )
    assert_same_rows(to_pandas(totals_df), expected)


@pytest.mark.parametrize("window_rows", [ranking.MAX_WINDOW_ROWS, 3])
def test_exact_medians(spark, rows, monkeypatch, window_rows):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", window_rows)
    expected = (
        rows.groupby("grp", dropna=False)
        .x.agg(n_values="size", median="median")
        .reset_index()
    )
    medians_df = ranking.exact_median(spark.createDataFrame(rows), "x", ["grp"])
    assert_same_rows(
        to_pandas(medians_df), expected.replace({np.nan: None}), rtol=0, atol=0
    )


def test_only_rows_near_a_median_are_shuffled(spark, configure):
    configure(BROADCAST_SETTING, -1)
    df = spark.range(30_000).selectExpr("id % 3 AS grp", "IF(id < 10000, 0D, id) AS x")
    medians_df = ranking.exact_median(df, "x", ["grp"])
    assert collect_sorted_rows(medians_df) == [
        (0, 10_000, 14998.5),
        (1, 10_000, 14999.5),
        (2, 10_000, 15000.5),
    ]
    assert count_shuffled_rows(medians_df) < 3_000


def test_median_prefilter_prioritizes_largest_groups(spark, configure, monkeypatch):
    configure(BROADCAST_SETTING, -1)
    monkeypatch.setattr(ranking, "MAX_BROADCAST_GROUPS", 1)
    df = spark.range(30_000).selectExpr(
        "IF(id < 100, id % 2, NULL) AS grp", "CAST(id AS DOUBLE) AS x"
    )
    medians_df = ranking.exact_median(df, "x", ["grp"])
    assert collect_sorted_rows(medians_df) == [
        (None, 29_900, 15049.5),
        (0, 50, 49.0),
        (1, 50, 50.0),
    ]
    assert count_shuffled_rows(medians_df) < 3_000


def test_prefiltered_medians_handle_null_keys_edge_case_values_and_empty_input(
    spark, configure
):
    configure(BROADCAST_SETTING, -1)
    # Hashing skips nulls, so the first two groups have the same hash.
    groups = {
        ("a", None): [-5.0, 1.0, 1.0, None],
        (None, "a"): [-8.0, 90.0],
        (None, None): [0.0],
        ("", ""): [None],
    }
    records = [(*key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(records, "a string, b string, x double")
    medians_df = ranking.exact_median(df, "x", ["a", "b"])
    assert collect_sorted_rows(medians_df) == [
        (None, None, 1, 0.0),
        (None, "a", 2, 41.0),
        ("a", None, 3, 1.0),
    ]
    assert collect_sorted_rows(ranking.exact_median(df, "x", [])) == [(6, 0.5)]
    assert (
        collect_sorted_rows(ranking.exact_median(df.where("x IS NULL"), "x", ["a"]))
        == []
    )


@pytest.mark.parametrize("percent", [1, 90, 100])
def test_exact_percentiles(spark, rows, percent):
    percentiles_df = ranking.exact_percentile(
        spark.createDataFrame(rows.dropna()), "x", percent, ["grp"]
    )
    expected = [
        (name, len(x), sorted(x)[-(-len(x) * percent // 100) - 1])
        for name, x in rows.groupby("grp").x
    ]
    assert collect_sorted_rows(percentiles_df) == expected


def test_balanced_folds_depend_on_seed_but_not_on_partitioning_or_row_order(spark):
    folds = collect_sorted_rows(assign_balanced_folds(spark.range(12), "id"))
    assert list(np.bincount([fold for _, fold in folds])) == [3, 3, 2, 2, 2]
    assert (
        collect_sorted_rows(
            assign_balanced_folds(spark.range(11, -1, -1, numPartitions=1), "id")
        )
        == folds
    )
    assert (
        collect_sorted_rows(assign_balanced_folds(spark.range(12), "id", seed=1))
        != folds
    )


def test_hash_folds_are_approximately_balanced(spark):
    fold_sizes = collect_sorted_rows(spark.range(5000).groupBy(hash_fold("id")).count())
    assert fold_sizes == [(fold, pytest.approx(1000, rel=0.1)) for fold in range(5)]


def test_stratified_split_is_not_biased_by_id_order(spark):
    split_pdf = to_pandas(
        stratified_split(
            spark.range(4000).withColumn("odd", col("id") % 2), "id", ["odd"], 0.2
        )
    )
    validation_pdf = split_pdf[split_pdf.in_validation]
    assert list(validation_pdf.odd.value_counts()) == [400, 400]
    assert validation_pdf.id.mean() == pytest.approx(2000, rel=0.08)
