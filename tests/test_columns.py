"""Tests for selecting, renaming, filling and reshaping columns."""

import math

import pytest

from scopecast.functions.sql_text import literal
from scopecast.operators import columns
from scopecast.operators.small import (
    ResultTooLargeError,
    collect_bounded,
    create_small_df,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def table(spark):
    schema = "id int, sect_A_pct double, SECT_b boolean, `subsect.x` bigint"
    return create_small_df(
        spark, [(1, math.nan, None, None), (2, 0.5, True, 3)], schema
    )


def test_select_columns_preserves_requested_order(table):
    assert columns.select_columns(table, ["subsect.x", "id"]).columns == [
        "subsect.x",
        "id",
    ]


@pytest.mark.parametrize(
    "operator", [columns.select_columns, columns.drop_columns, columns.fill_null]
)
def test_unknown_column_raises_key_error(table, operator):
    with pytest.raises(KeyError, match="ID"):
        operator(table, ["ID"])


def test_pattern_selection_uses_case_sensitive_partial_match(table):
    assert columns.select_by_regex(table, "^sect_").columns == ["sect_A_pct"]
    assert columns.select_by_substring(table, "t.", keep=["id"]).columns == [
        "id",
        "subsect.x",
    ]


def test_affix_columns_leaves_key_unchanged(table):
    renamed_df = columns.affix_columns(
        table.select("id", "SECT_b"), "a_", "_z", keep=["id"]
    )
    assert renamed_df.columns == ["id", "a_SECT_b_z"]


def test_fill_null_handles_nan_and_booleans_and_preserves_types(table):
    filled_df = columns.fill_null(table, table.columns)
    assert filled_df.dtypes == table.dtypes
    assert collect_sorted_rows(filled_df) == [(1, 0.0, False, 0), (2, 0.5, True, 3)]
    assert collect_sorted_rows(columns.fill_nulls_by_substring(table, "sect"))[0] == (
        1,
        0.0,
        None,
        0,
    )


def test_missing_values_are_normalized_to_null(spark):
    df = create_small_df(
        spark,
        [("", math.inf), (" ", math.nan), ("NA", -1.0)],
        "text string, number double",
    )
    assert collect_sorted_rows(columns.normalize_missing_values(df)) == [
        (None, None),
        (" ", None),
        ("NA", -1.0),
    ]


def test_log_transform_round_trip(spark):
    df = create_small_df(spark, [(-0.5,), (0.0,), (2.5e10,)], "x double")
    restored_df = columns.inverse_log_transform(columns.log_transform(df, ["x"]), ["x"])
    assert collect_sorted_rows(restored_df) == [
        (None,),
        (0.0,),
        (pytest.approx(2.5e10),),
    ]


def test_unpivot_without_features_returns_no_rows(table):
    assert columns.unpivot_features(table, ["id"], []).isEmpty()


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "\\",
        "${env:HOME}",
        "--",
        "É\U0001f3ed",
        "",
        True,
        -(2**63),
        5e-324,
        -1e300,
        0.1,
        math.inf,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ResultTooLargeError):
        collect_bounded(spark.range(4), 3, "rows")
