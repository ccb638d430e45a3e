"""Tests for population statistics and the feature selection rules that use them."""

import pytest

from scopecast.operators.columns import unpivot_features
from scopecast.operators.selection import (
    NoFeaturesError,
    select_by_correlation,
    select_by_variance,
)
from scopecast.operators.small import create_small_df
from scopecast.operators.statistics import (
    compute_distribution_drift,
    collect_summary_stats,
    standardize,
    compute_target_correlations,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(("n_rows", "selected"), [(19, ["id"]), (18, ["id", "rare"])])
def test_selection_uses_population_variance(spark, n_rows, selected):
    assert (
        select_by_variance(
            spark.range(n_rows).selectExpr("id", "id = 0 AS rare"), ["id", "rare"]
        )
        == selected
    )


def test_variance_threshold_is_exclusive_and_empty_selection_raises(spark):
    with pytest.raises(NoFeaturesError, match="0.25"):
        select_by_variance(spark.range(2), ["id"], threshold=0.25)


def test_large_constant_has_zero_variance_and_standardizes_to_zero(spark):
    df = spark.range(1, 4).selectExpr("id", "1.1e22D AS constant")
    stats = collect_summary_stats(df, df.columns)
    assert stats["constant"].variance == 0
    assert collect_sorted_rows(standardize(df, stats)) == [
        (pytest.approx(value), 0.0) for value in (-1.224745, 0, 1.224745)
    ]


def test_correlation_uses_complete_pairs_and_is_null_for_a_constant(spark):
    rows = [
        (1.0, 5.0, 1.0, 9.0),
        (2.0, 5.0, -2.0, 6.0),
        (3.0, 5.0, 1.0, 3.0),
        (4.0, 7.0, 0.0, None),
    ]
    df = create_small_df(
        spark, rows, "falling double, constant double, unrelated double, y double"
    )
    features = df.columns[:3]
    correlations_df = compute_target_correlations(df, features, ["y"]).select(
        "feature_no", "n_pairs", "correlation"
    )
    assert collect_sorted_rows(correlations_df) == [
        (0, 3, pytest.approx(-1)),
        (1, 3, None),
        (2, 3, pytest.approx(0)),
    ]
    assert select_by_correlation(df, features, "y") == ["falling"]


@pytest.mark.usefixtures("many_partitions")
def test_drift_for_identical_shifted_and_missing_distributions(spark):
    df = spark.range(400).selectExpr(
        "IF(id % 2 = 0, 'a', 'b') AS side",
        "id DIV 2 AS same",
        "id DIV 2 + 50 * (id % 2) AS shifted",
        "IF(id % 2 = 0, 1, NULL) AS one_sided",
    )
    unpivoted_df = unpivot_features(df, ["side"], df.columns[1:]).selectExpr(
        "*", "1 AS weight"
    )
    drift_df = compute_distribution_drift(unpivoted_df, "side", "a", "b").select(
        "feature_name", "n_b", "ks_distance"
    )
    assert collect_sorted_rows(drift_df) == [
        ("one_sided", 0, None),
        ("same", 200, 0.0),
        ("shifted", 200, pytest.approx(0.25)),
    ]
