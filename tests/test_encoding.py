"""Tests for vocabularies, categorical encoding and per-key aggregation."""

import math

import pytest
from pyspark.sql.functions import col, format_string

from scopecast.operators import aggregation, encoding
from scopecast.operators.small import ResultTooLargeError, create_small_df
from scopecast.plans import company_features as jobs
from scopecast.schema import GOALS, HOLDOUT, SECTORS, TRAIN
from tests import made_up
from tests.support import collect_sorted_rows


def test_one_hot_encoding_applies_train_vocabulary_to_holdout(spark):
    train_df = create_small_df(spark, [("B",), ("A",), (None,), ("",)], "region string")
    holdout_df = create_small_df(
        spark, [(1, "A"), (2, "Z"), (3, None)], "id int, region string"
    )
    encoded_df = encoding.one_hot_encode(
        holdout_df, "region", encoding.fit_vocabulary(train_df, "region")
    )
    assert encoded_df.columns == ["id", "region_A", "region_B"]
    assert collect_sorted_rows(encoded_df) == [
        (1, True, False),
        (2, False, False),
        (3, False, False),
    ]


def test_numeric_categories_are_sorted_numerically(spark):
    vocabulary = encoding.fit_vocabulary(
        create_small_df(spark, [(11,), (2,), (9,)], "goal int"), "goal"
    )
    assert [category.name for category in vocabulary] == ["goal_2", "goal_9", "goal_11"]


def test_vocabulary_resolves_column_name_collisions():
    vocabulary = encoding.build_vocabulary(["C", "c", "c__2", "a.b", "a b"], "x_")
    assert [category.name for category in vocabulary] == [
        "x_C",
        "x_a b",
        "x_a.b",
        "x_c",
        "x_c__2",
    ]
    assert [category.column for category in vocabulary] == [
        "x_C",
        "x_a_b",
        "x_a_b__2",
        "x_c__2",
        "x_c__2__2",
    ]


def test_sparse_encoding_works_above_category_limit(spark, monkeypatch, configure):
    df = spark.range(40).select("id", format_string("code %02d", "id").alias("code"))
    expected = [
        (row_id, f"code {row_id:02d}", row_id if row_id < 30 else None, 30)
        for row_id in range(40)
    ]
    assert (
        collect_sorted_rows(encoding.encode_sparse(df, "code", df.filter("id < 30")))
        == expected
    )

    monkeypatch.setattr(encoding, "CATEGORIES_PER_BLOCK", 5)
    configure(encoding.MAX_CATEGORIES.setting, 5)
    assert (
        collect_sorted_rows(encoding.encode_sparse(df, "code", df.filter("id < 30")))
        == expected
    )
    with pytest.raises(ResultTooLargeError, match="encode_sparse"):
        encoding.fit_vocabulary(df, "code")
    configure(encoding.MAX_CATEGORIES.setting, 40)
    assert len(encoding.fit_vocabulary(df, "code")) == 40


def test_long_format_outputs_support_high_cardinality_codes(spark, tmp_path):
    codes = range(5000)
    tables = {
        TRAIN: [(code, f"{code:04d}", *[None] * 10) for code in codes],
        HOLDOUT: [(-1, "unseen", *[None] * 8)],
        SECTORS: [
            (code, f"{code:04d}", None, None, None, 0.25) for code in [*codes, 4500]
        ],
        GOALS: [(code, code, None) for code in [*codes, 4500]],
    }
    folder = str(made_up.write_tables(tables, tmp_path))

    def collect_entity_features(job):
        return collect_sorted_rows(
            job(spark, folder)
            .filter("entity_id = 4500")
            .drop("company_set", "entity_id")
        )

    assert collect_entity_features(jobs.region_indicators) == [
        (f"region_code_{code:04d}", code, code == 4500) for code in codes
    ]
    assert collect_entity_features(jobs.sector_features) == [
        (f"sect_{code:04d}_pct", 0.5 * (code == 4500)) for code in codes
    ]
    assert collect_entity_features(jobs.goal_features) == sorted(
        (f"sdg_id_{code}", code, 2 * (code == 4500)) for code in codes
    )


def test_pivot_skips_null_keys_categories_and_values(spark):
    rows = [
        (1, "A", 0.25),
        (1, "A", 0.25),
        (1, "C", math.nan),
        (2, "C", None),
        (3, None, 1.0),
        (None, "A", 1.0),
    ]
    df = create_small_df(spark, rows, "id int, code string, share double")
    pivoted_df = aggregation.pivot_sum(
        df, "id", "code", "share", encoding.build_vocabulary("AC")
    )
    assert collect_sorted_rows(pivoted_df) == [(1, 0.5, 0.0), (2, 0.0, 0.0)]


def test_group_sum_counts_duplicate_indicators(spark):
    rows = [(1, True, 1.0), (1, True, math.nan), (2, False, None), (None, True, 1.0)]
    df = create_small_df(spark, rows, "id int, pledged boolean, amount double")
    assert collect_sorted_rows(aggregation.group_sum(df, "id")) == [
        (1, 2, 1.0),
        (2, 0, 0.0),
    ]


def test_weighted_average_skips_null_values_and_is_null_for_zero_total_weight(spark):
    rows = [
        (1, 2.0, 1.0),
        (1, 6.0, 3.0),
        (1, None, 50.0),
        (2, 1.0, 1.0),
        (2, 5.0, -1.0),
    ]
    df = create_small_df(spark, rows, "id int, value double, weight double")
    assert collect_sorted_rows(
        aggregation.weighted_average(df, "id", "value", "weight")
    ) == [(1, 5.0), (2, None)]


def test_out_of_fold_sums_exclude_own_fold_without_precision_loss(spark):
    df = create_small_df(
        spark,
        [(0, 1e30), (1, 1.0), (2, 2.0), (aggregation.NO_FOLD, 5.0)],
        "fold int, x double",
    )
    sums_df = aggregation.compute_out_of_fold_sums(df, [], {"x": col("x")}, n_folds=3)
    assert collect_sorted_rows(sums_df) == [
        (aggregation.NO_FOLD, 1e30),
        (0, 3.0),
        (1, 1e30),
        (2, 1e30),
    ]
