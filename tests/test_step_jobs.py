"""Tests that single-step jobs with data-dependent schemas match the end-to-end baseline."""

import pandas as pd
import pytest

from scopecast.features.baseline import build_candidates, build_features
from scopecast.operators.encoding import get_feature_names, build_vocabulary
from scopecast.plans import model_steps, table_steps
from scopecast.plans.company_features_sql import ACTIVITY_TYPE_TOTALS
from scopecast.sources.inputs import Inputs
from tests.brute_force import (
    TARGETS,
    ReferenceRegression,
    predict_targets,
    iter_training_rows,
    predict_out_of_fold,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def run(open_data):
    """Return a job runner for the edge-case dataset that casts feature columns to float and restores their exact names."""
    data = open_data("awkward")
    feature_names = build_candidates(
        Inputs.from_folder(data.spark, data.folder)
    ).spec.candidates

    def run_job(job) -> pd.DataFrame:
        result = data.run(job)
        return result.astype(
            {column: float for column in result if column in feature_names}
        ).rename(columns=feature_names)

    return run_job


def get_features_by_prefix(data, prefix: str) -> list[str]:
    return [name for name in data.candidates if name.startswith(prefix)]


def test_region_sector_and_goal_features_match_baseline(run, awkward):
    train, holdout = (
        awkward.companies.query(f"company_set == '{name}'")
        for name in ("train", "holdout")
    )
    region_cols, sector_cols, goal_cols = (
        ["entity_id", *get_features_by_prefix(awkward, prefix)]
        for prefix in ("region_code_", "sect_", "sdg_")
    )
    assert_same_rows(
        run(table_steps.encoded_regions)[region_cols], holdout[region_cols]
    )
    assert_same_rows(run(table_steps.sector_columns), awkward.train[sector_cols])
    assert_same_rows(run(table_steps.goal_columns), awkward.train[goal_cols])
    assert_same_rows(
        run(table_steps.companies_with_filled_goals)[goal_cols], train[goal_cols]
    )


def test_pivoted_shares_are_inner_joined_to_companies(run, awkward):
    assert {"sect_C_pct", "sect_c_pct__2"} < set(
        table_steps.named_sector_shares(awkward.spark, awkward.folder).columns
    )
    result = run(table_steps.companies_with_shares).filter(regex="^entity_id$|^sect_")
    assert_same_rows(
        result, awkward.train[["entity_id", *get_features_by_prefix(awkward, "sect_")]]
    )


def test_scaler_and_regression_are_fitted_on_same_rows(awkward):
    tables = build_features(Inputs.from_folder(awkward.spark, awkward.folder))
    scaler, regression = model_steps.fit_scaled_regression(
        tables.train, tables.spec.selected, TARGETS[0]
    ).stages
    rows = awkward.train.dropna(subset=[*awkward.selected, TARGETS[0]])
    counts, means, *_ = zip(
        *(scaler.state()[column] for column in tables.spec.selected), strict=True
    )
    assert set(counts) == {len(rows)} and means == pytest.approx(
        list(rows[awkward.selected].mean())
    )
    model = regression.models()["s1_predictions"]
    assert model.n_fit == len(rows) and model.mean == pytest.approx(0, abs=1e-9)


def test_pledge_counts_equal_sum_of_indicators(run):
    indicators = run(table_steps.encoded_pledges)
    counts = run(table_steps.pledge_counts).astype({"entity_id": float})
    assert_same_rows(counts, indicators.groupby("entity_id").sum().reset_index())


def test_adjustments_by_type(awkward):
    totals = awkward.sql(ACTIVITY_TYPE_TOTALS)
    pivoted = totals.pivot(
        index="entity_id", columns="activity_type", values="adjustment_total"
    )
    expected = pivoted.fillna(0).set_axis(
        list(get_feature_names(build_vocabulary(pivoted.columns, "activity_"))), axis=1
    )
    assert_same_rows(
        awkward.run(table_steps.adjustments_by_type), expected.reset_index()
    )


def test_feature_tables_and_vectors_match_baseline(run, awkward):
    selected = awkward.selected
    assert_same_rows(
        run(table_steps.write_feature_tables),
        awkward.train[[*selected, "entity_id", *TARGETS]],
    )
    assert_same_rows(
        run(table_steps.read_holdout_features),
        awkward.holdout[[*selected, "entity_id"]],
    )
    assert_same_rows(
        run(model_steps.selected_holdout_features),
        awkward.holdout[["entity_id", *selected]],
    )
    vectors = run(model_steps.training_vectors)
    unpacked = pd.DataFrame(list(vectors.features), columns=selected).assign(
        entity_id=vectors.entity_id
    )
    assert_same_rows(unpacked, awkward.train[[*selected, "entity_id"]].dropna())


def test_coefficients_reproduce_reference_predictions(run, awkward):
    train_companies = awkward.companies.query("company_set == 'train'")
    cases = [
        (
            model_steps.direct_emissions_fit,
            train_companies,
            awkward.candidates[:5],
            TARGETS[:1],
        ),
        (model_steps.both_scopes_fit, awkward.train, awkward.selected, TARGETS),
    ]
    for job, train, features, targets in cases:
        coefficients = run(job).set_index(["target_name", "term"]).coefficient
        for target in targets:
            rows = train.dropna(subset=[*features, target])
            predictions = (
                coefficients[target]["intercept"]
                + rows[features] @ coefficients[target][features]
            )
            assert predictions.to_numpy() == pytest.approx(
                ReferenceRegression(rows, features, target).predict(rows)
            )


def test_estimates_match_reference_predictions(run, awkward):
    expected = predict_targets(awkward.train, awkward.holdout, awkward.selected)
    assert_same_rows(run(model_steps.saved_model_estimates), expected, atol=1e-5)
    assert_same_rows(
        run(model_steps.written_submission).drop(columns="row_index"),
        expected,
        atol=1e-5,
    )
    assert_same_rows(
        run(model_steps.chained_stage_estimates),
        expected.drop(columns="s2_predictions"),
        atol=1e-5,
    )
    train, holdout = (
        awkward.companies.query(f"company_set == '{name}'")
        for name in ("train", "holdout")
    )
    company_features = awkward.candidates[:5] + get_features_by_prefix(
        awkward, "region_code_"
    )
    assert_same_rows(
        run(model_steps.fact_only_estimates),
        predict_targets(train, holdout, company_features),
        atol=1e-5,
    )


def test_cross_validation_metrics_match_reference(run, awkward):
    scores = []
    for target, rows in iter_training_rows(awkward.train, awkward.selected):
        squared_errors = (
            predict_out_of_fold(rows, awkward.selected, target) - rows[target]
        ) ** 2
        scores += [
            (target, fold, len(group), group.mean())
            for fold, group in squared_errors.groupby(rows.fold)
        ]
    fold_metrics = pd.DataFrame(
        scores, columns=["target_name", "fold", "n_scored", "mse"]
    )
    rmse_by_target = (fold_metrics.mse**0.5).groupby(fold_metrics.target_name)
    assert_same_rows(run(model_steps.fold_mse), fold_metrics)
    assert_same_rows(
        run(model_steps.validation_fold_mse),
        fold_metrics.query("fold == 0").drop(columns="fold"),
    )
    assert_same_rows(
        run(model_steps.rmse_summary),
        [(name, rmse.mean(), rmse.std(ddof=0)) for name, rmse in rmse_by_target],
    )
