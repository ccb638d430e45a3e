"""Tests for moment summaries and the models fitted from them."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel

from scopecast.models import moments as moments_module
from scopecast.models.clusters import assign_clusters, fit_centres
from scopecast.models.linear import LinearModel, fit_models
from scopecast.models.moments import (
    Moments,
    collect_summaries,
    leave_one_out,
    summarize,
)
from scopecast.models.robust import EPSILON, HuberSearch, fit_huber
from scopecast.models.solvers import (
    NotConvergedError,
    fit_lasso,
    fit_nonnegative,
    forward_selection,
    principal_components,
)
from scopecast.models.stages import (
    CategoryEncoder,
    LeastSquares,
    PopulationScaler,
    VarianceSelector,
)
from scopecast.operators.small import create_small_df
from tests.brute_force import minimize_huber_objective
from tests.support import collect_sorted_rows

given_any_seed = given(st.integers(0, 10**6))
fast_settings = settings(
    max_examples=25, deadline=None, database=None, derandomize=True
)


@fast_settings
@given_any_seed
def test_merged_partition_moments_match_full_dataset(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(5000, 3)) * [1e10, 1, 0] + [1e11, 1e6, 0.1]
    partials = [
        Moments.of(chunk)
        for chunk in np.split(matrix, np.unique(rng.integers(1, 5000, 6)))
    ]
    merged = Moments.from_bytes(Moments.merge(partials).to_bytes())
    assert merged.n_rows == 5000 and merged.variance[2] == 0 and merged.mean[2] == 0.1
    assert merged.variance[:2] == pytest.approx(matrix.var(axis=0)[:2], rel=1e-9)
    assert [complement.n_rows for complement in leave_one_out(partials)] == [
        5000 - partial.n_rows for partial in partials
    ]


def test_duplicate_features_share_coefficient_and_predictions_are_not_clipped(spark):
    train_df = spark.range(5).selectExpr(
        "id AS x", "id AS again", "7 AS constant", "3 + 2 * id AS y"
    )
    model = fit_models(train_df, ["x", "again", "constant"], ["y"])["y"]
    assert list(model.slopes) == [pytest.approx(1), pytest.approx(1), 0]
    out_of_range_df = spark.range(1).selectExpr(
        "-5 AS x", "-5 AS again", "0 AS constant"
    )
    assert out_of_range_df.select(model.prediction()).first()[0] == pytest.approx(-7)


def test_recovers_coefficients_of_nearly_collinear_features():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 1)) + rng.normal(size=(500, 2)) * 1e-7
    model = LinearModel.fit(Moments.of(np.column_stack([x, x @ [5, -3]])), ["a", "b"])
    assert model.slopes == pytest.approx([5, -3], rel=1e-6)


def test_summaries_are_complete_when_task_exceeds_max_open_groups(spark, monkeypatch):
    monkeypatch.setattr(moments_module, "_MAX_OPEN_GROUPS", 3)
    df = spark.range(600).selectExpr(
        "nullif(id % 20, 0) AS grp", "id AS x", "IF(id < 300, id, NULL) AS y"
    )
    summaries = collect_summaries(summarize(df, ["x"], ["y"], by=["grp"]))
    assert {key: summary.n_rows for key, summary in summaries.items()} == {
        (group or None, "y"): 15 for group in range(20)
    }


@fast_settings
@given_any_seed
def test_nonnegative_fit_matches_exhaustive_subset_search(seed):
    rng = np.random.default_rng(seed)
    x, y = rng.random((12, 5)), rng.normal(1, 2, 12)
    candidates = [
        np.linalg.lstsq(x * mask, y)[0] * mask
        for mask in map(np.array, product([0, 1], repeat=5))
    ]
    min_sse = min(
        np.square(y - x @ candidate).sum()
        for candidate in candidates
        if candidate.min() >= 0
    )
    slopes, objective = fit_nonnegative(Moments.of(np.column_stack([x, y])))
    assert slopes.min() >= 0
    assert (
        objective * (y @ y) == pytest.approx(min_sse) == np.square(y - x @ slopes).sum()
    )


def test_forward_selection_stops_at_perfect_fit_and_prefers_first_collinear_feature():
    a, b, noise = np.random.default_rng(0).normal(size=(3, 50))
    steps = list(
        forward_selection(
            Moments.of(np.column_stack([noise, 2 * a, a, b, 5 * a + b])), 10
        )
    )
    assert [feature_index for feature_index, _ in steps] == [1, 3]


def test_principal_components_exclude_zero_variance_directions():
    share = np.linspace(0, 1, 7)
    components, variance_ratios = principal_components(
        Moments.of(np.column_stack([1 - share, share, 0 * share])), 5
    )
    assert components == pytest.approx(np.array([[0.5**0.5, -(0.5**0.5), 0]]))
    assert variance_ratios == pytest.approx([1])


@pytest.mark.parametrize(
    ("n_rows", "n_zero", "n_huge"), [(1000, 0, 50), (1000, 850, 0), (9, 0, 0)]
)
def test_huber_search_converges_even_when_scale_approaches_zero(n_rows, n_zero, n_huge):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n_rows, 6))
    y = x.sum(axis=1) + rng.normal(size=n_rows)
    y[:n_zero], y[:n_huge] = 0, 1000
    matrix = np.column_stack([x, y])
    search = HuberSearch(Moments.of(matrix), "abcdef")
    for _ in range(100):
        model, scale = search.proposal()
        outlier_signs = np.clip(
            (y - model.offset - x @ model.slopes) / (EPSILON * scale), -1, 1
        ).astype(int)
        search.advance(
            {
                sign: Moments.of(matrix[outlier_signs == sign])
                for sign in set(outlier_signs)
            }
        )
        if search.done:
            break
    assert search.done
    assert search.result().objective <= minimize_huber_objective(x, y) * (1 + 1e-5)


def test_rare_mixes_get_own_clusters_and_no_cluster_is_empty(spark):
    position_expr = "CAST(IF(id < 2, id, 2) AS INT)"
    df = spark.range(500).selectExpr(
        "id", f"array(named_struct('position', {position_expr}, 'value', 1D)) AS mix"
    )
    assigned_df = assign_clusters(df, "mix", fit_centres(df, "id", "mix", width=4, k=8))
    assert collect_sorted_rows(
        assigned_df.groupBy("cluster_id", "squared_distance").count()
    ) == [(0, 0, 498), (1, 0, 1), (2, 0, 1)]


def test_pipeline_model_predicts_correctly_after_save_and_load(spark, tmp_path):
    schema = "region string, size double, flat double, y double"
    train_df = create_small_df(
        spark,
        [("AB"[n % 2], float(n), 1.0, 10.0 * (n % 2) + 2 * n) for n in range(8)],
        schema,
    )
    features = ["size", "region_A", "region_B"]
    stages = [
        CategoryEncoder(inputCol="region"),
        VarianceSelector(inputCols=[*features, "flat"]),
        PopulationScaler(inputCols=features),
        LeastSquares(inputCols=features, labelCols=["y"], outputCols=["estimate"]),
    ]
    Pipeline(stages=stages).fit(train_df).save(str(tmp_path / "chain"))
    scored_df = PipelineModel.load(str(tmp_path / "chain")).transform(
        create_small_df(spark, [("B", 20.0, 9.0, None)], schema)
    )
    assert "flat" not in scored_df.columns
    assert scored_df.first().estimate == pytest.approx(50)


def test_solvers_raise_when_iteration_limit_is_reached(spark, monkeypatch):
    limits = {
        "solvers._MAX_LASSO_SWEEPS": 1,
        "solvers._MAX_STEPS_PER_SLOPE": 0,
        "robust.MAX_PASSES": 1,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"scopecast.models.{name}", value)
    matrix = np.random.default_rng(0).standard_cauchy((50, 3)).cumsum(axis=1)
    with pytest.raises(NotConvergedError, match="lasso"):
        fit_lasso(Moments.of(matrix), ["a", "b"], 0.01)
    with pytest.raises(NotConvergedError, match="non-negative"):
        fit_nonnegative(Moments.of(matrix))
    with pytest.raises(NotConvergedError, match="Huber"):
        fit_huber(
            create_small_df(spark, matrix.tolist(), "a double, b double, y double"),
            ["a", "b"],
            ["y"],
        )
