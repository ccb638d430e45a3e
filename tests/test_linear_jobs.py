"""Test the linear model jobs against a NumPy reference fitted on row-level data."""

import numpy as np
import pandas as pd
import pytest

from scopecast.plans import (
    baseline,
    comparison,
    evaluation,
    feature_selection,
    log_model,
    peer_estimates,
)
from tests.brute_force import (
    TARGETS,
    ReferenceRegression,
    predict_targets,
    iter_training_rows,
    minimize_huber_objective,
    huber_objective,
    to_log_scale,
    predict_out_of_fold,
    rmse,
)
from tests.support import assert_same_rows

PREDICTION_COLUMNS = ["s1_predictions", "s2_predictions"]


def log_estimates(data) -> pd.DataFrame:
    log_predictions = predict_targets(
        to_log_scale(data.train), to_log_scale(data.holdout), data.selected
    )
    return log_predictions.assign(**np.expm1(log_predictions[PREDICTION_COLUMNS]))


def test_baseline_estimates(data):
    expected = predict_targets(data.train, data.holdout, data.selected)
    assert_same_rows(data.run(baseline.estimate_emissions), expected, atol=1e-5)


def test_every_holdout_company_is_estimated(data):
    holdout_df = data.companies.query("company_set == 'holdout'")
    expected = predict_targets(data.train, holdout_df, data.selected, fill=True).assign(
        sectors_missing=~holdout_df.has_sectors,
        n_filled=holdout_df[data.selected].isna().sum(axis=1),
    )
    assert_same_rows(
        data.run(baseline.estimate_every_holdout_company), expected, atol=1e-5
    )


def test_cross_validation_scores(data):
    expected = []
    for target, df in iter_training_rows(data.train, data.selected):
        errors_by_fold = (
            predict_out_of_fold(df, data.selected, target) - df[target]
        ).groupby(df.fold)
        scores = errors_by_fold.agg(rmse)
        for fold, errors in errors_by_fold:
            expected.append(
                (
                    target,
                    fold,
                    len(errors),
                    scores[fold],
                    scores.mean(),
                    scores.std(ddof=0),
                )
            )
    assert_same_rows(data.run(baseline.validate_baseline_model), expected)


def test_out_of_fold_predictions(data):
    expected = [
        (target, *row)
        for target, df in iter_training_rows(data.train, data.selected)
        for row in zip(
            df.entity_id,
            df.fold,
            df[target],
            predict_out_of_fold(df, data.selected, target),
            strict=True,
        )
    ]
    assert_same_rows(data.run(baseline.out_of_fold_predictions), expected, atol=1e-5)


def test_training_performance(data):
    n_train = (data.companies.company_set == "train").sum()
    expected = []
    for target, df in iter_training_rows(data.train, data.selected):
        errors = ReferenceRegression(df, data.selected, target).predict(df) - df[target]
        r2 = (
            1 - rmse(errors) ** 2 / df[target].var(ddof=0)
            if df[target].nunique() > 1
            else None
        )
        counts = len(data.selected), len(df), n_train - len(df)
        expected.append((target, *counts, rmse(errors), errors.abs().mean(), r2))
    assert_same_rows(data.run(baseline.training_performance_report), expected)


def test_coefficients_after_saving_and_loading(data):
    expected = []
    for target, df in iter_training_rows(data.train, data.selected):
        model = ReferenceRegression(df, data.selected, target)
        terms = zip(
            data.selected, model.mean, model.scale, model.coefficients, strict=True
        )
        expected += [(target, name, len(df), *params) for name, *params in terms]
        expected.append((target, "intercept", len(df), None, None, model.intercept))
    assert_same_rows(data.run(baseline.baseline_coefficients), expected, atol=1e-6)


def test_log_model_estimates(data):
    assert_same_rows(
        data.run(log_model.estimate_emissions_log_model), log_estimates(data)
    )


def test_prediction_intervals(data):
    holdout_df = to_log_scale(data.holdout).dropna(subset=data.selected)
    expected = []
    for target, df in iter_training_rows(
        to_log_scale(data.train), data.selected, min_folds=2
    ):
        errors = sorted(
            (predict_out_of_fold(df, data.selected, target) - df[target]).abs()
        )
        half_width = errors[(9 * len(errors) + 9) // 10 - 1]
        for entity_id, prediction in zip(
            holdout_df.entity_id,
            ReferenceRegression(df, data.selected, target).predict(holdout_df),
            strict=True,
        ):
            expected.append(
                (
                    target,
                    entity_id,
                    *np.expm1(
                        [prediction, prediction - half_width, prediction + half_width]
                    ),
                    half_width,
                )
            )
    assert_same_rows(data.run(log_model.prediction_intervals), expected)


def test_emissions_by_geography(data):
    companies = data.companies.fillna(
        {"region_code": "unknown", "country_code": "unknown"}
    )
    levels = {
        "country": {},
        "region": {"country_code": "all"},
        "world": {"region_code": "all", "country_code": "all"},
    }
    expected = []
    for target, prediction_column in zip(TARGETS, PREDICTION_COLUMNS, strict=True):
        df = companies.assign(known=companies[target].where(companies[target] >= 0))
        df["guessed"] = log_estimates(data)[prediction_column]
        for level, rollup_overrides in levels.items():
            for group_key, group in df.assign(**rollup_overrides).groupby(
                ["region_code", "country_code"]
            ):
                counts = group.known.count(), group.guessed.count()
                totals = group.known.sum(), group.guessed.sum()
                expected.append(
                    (
                        target,
                        level,
                        *group_key,
                        *counts,
                        len(group) - sum(counts),
                        *totals,
                    )
                )
    assert_same_rows(data.run(log_model.emissions_by_geography), expected)


def test_model_comparison(data):
    features, expected = data.selected, []
    estimators = {
        "mean": lambda train_df, test_df, y: np.full(len(test_df), train_df[y].mean()),
        "revenue_ratio": lambda train_df, test_df, y: test_df.revenue
        * train_df[y].sum()
        / train_df.revenue.sum(),
        "linear": lambda train_df, test_df, y: ReferenceRegression(
            train_df, features, y
        ).predict(test_df),
        "log_linear": lambda train_df, test_df, y: np.expm1(
            ReferenceRegression(to_log_scale(train_df), features, y).predict(
                to_log_scale(test_df)
            )
        ),
    }
    for target, complete_df in iter_training_rows(
        to_log_scale(data.train), features, min_folds=2
    ):
        df, results = data.train.loc[complete_df.index], []
        for name, predict in estimators.items():
            fold_errors = [
                predict(df.drop(fold_df.index), fold_df, target) - fold_df[target]
                for _, fold_df in df.groupby("fold")
            ]
            cv_metrics = np.mean(
                [(rmse(errors), np.abs(errors).mean()) for errors in fold_errors],
                axis=0,
            )
            results.append(
                (target, name, rmse(predict(df, df, target) - df[target]), *cv_metrics)
            )
        expected += [
            (*result, rank)
            for rank, result in enumerate(
                sorted(results, key=lambda row: row[3]), start=1
            )
        ]
    assert_same_rows(data.run(comparison.compare_models), expected)


def test_ridge_penalty_search(data):
    expected = []
    for target, df in iter_training_rows(
        to_log_scale(data.train), data.selected, min_folds=2
    ):
        scores = {
            penalty: (
                predict_out_of_fold(df, data.selected, target, penalty) - df[target]
            )
            .groupby(df.fold)
            .agg(rmse)
            for penalty in (1, 0.1, 0.01, 0.001, 0)
        }
        best_penalty = min(scores, key=lambda penalty: scores[penalty].mean())
        expected += [
            (
                target,
                penalty,
                fold_rmse.mean(),
                fold_rmse.std(ddof=0),
                penalty == best_penalty,
            )
            for penalty, fold_rmse in scores.items()
        ]
    assert_same_rows(data.run(evaluation.ridge_penalty_search), expected)


def test_leave_one_country_out_validation(data):
    expected = []
    for target, df in iter_training_rows(to_log_scale(data.train), data.selected):
        for country, test_df in df.groupby("country_code"):
            train_df = df.drop(test_df.index)
            errors = (
                ReferenceRegression(train_df, data.selected, target).predict(test_df)
                - test_df[target]
                if len(train_df)
                else [np.nan]
            )
            expected.append(
                (
                    target,
                    country,
                    len(train_df),
                    len(test_df),
                    rmse(errors),
                    np.mean(errors),
                )
            )
    assert_same_rows(data.run(evaluation.leave_one_country_out_validation), expected)


def test_errors_by_revenue_decile(data):
    expected = []
    for target, train_df in iter_training_rows(data.train, data.selected, min_folds=2):
        errors_df = train_df.assign(
            error=predict_out_of_fold(train_df, data.selected, target)
            - train_df[target]
        ).dropna(subset="revenue")
        deciles = 1 + 10 * np.arange(len(errors_df)) // len(errors_df)
        for decile, group in errors_df.sort_values(["revenue", "entity_id"]).groupby(
            deciles
        ):
            decile_stats = len(group), group.revenue.min(), group.revenue.max()
            squared_error_share = (group.error**2).sum() / (errors_df.error**2).sum()
            expected.append(
                (
                    target,
                    decile,
                    *decile_stats,
                    rmse(group.error),
                    group.error.mean(),
                    squared_error_share,
                )
            )
    assert_same_rows(data.run(evaluation.error_by_revenue_decile), expected, rtol=1e-8)


def test_permutation_importance_averages_over_all_row_pairs(data):
    expected = []
    for target, df in iter_training_rows(
        to_log_scale(data.train), data.selected, min_folds=2
    ):
        model = ReferenceRegression(df[df.fold != 0], data.selected, target)
        test_df = df[df.fold == 0]
        errors = model.predict(test_df) - test_df[target].to_numpy()
        for name, effects in zip(
            data.selected,
            (model.standardized(test_df) * model.coefficients).T,
            strict=True,
        ):
            permuted_rmse = rmse(
                [
                    rmse(error - effect + effects)
                    for error, effect in zip(errors, effects, strict=True)
                ]
            )
            expected.append((target, name, len(test_df), rmse(errors), permuted_rmse))
    assert_same_rows(
        data.run(feature_selection.permutation_feature_importance), expected
    )


def test_forward_selection(data):
    expected = []
    for target, df in iter_training_rows(to_log_scale(data.train), data.candidates):
        selected, current_rmse = [], df[target].std(ddof=0)
        while len(selected) < 10:
            remaining = [name for name in data.candidates if name not in selected]
            rmse_by_feature = {
                name: rmse(
                    ReferenceRegression(df, [*selected, name], target).predict(df)
                    - df[target]
                )
                for name in remaining
            }
            best_rmse = min(rmse_by_feature.values())
            if current_rmse - best_rmse <= 1e-9:
                break
            selected.append(
                next(
                    name
                    for name in remaining
                    if rmse_by_feature[name] <= best_rmse * (1 + 1e-9)
                )
            )
            current_rmse = rmse_by_feature[selected[-1]]
            expected.append((target, len(selected), selected[-1], current_rmse))
    assert_same_rows(data.run(feature_selection.forward_feature_selection), expected)


def test_lasso_satisfies_optimality_conditions(data):
    result = data.run(feature_selection.lasso_feature_selection)
    train_by_target = dict(
        iter_training_rows(to_log_scale(data.train), data.candidates)
    )
    assert set(result.target_name) == set(train_by_target)
    for target, df in train_by_target.items():
        terms = (
            result[result.target_name == target]
            .set_index("feature_name")
            .loc[data.candidates]
        )
        x = ReferenceRegression(df, data.candidates, target).standardized(df)
        coefficients = terms.coefficient.to_numpy()
        residuals = (df[target] - df[target].mean()).to_numpy() - x @ coefficients
        negative_gradient = x.T @ residuals / len(df)
        assert np.abs(negative_gradient).max() <= 0.02 + 1e-8
        assert negative_gradient[terms.selected] == pytest.approx(
            0.02 * np.sign(coefficients[terms.selected]), abs=1e-8
        )
        assert list(terms.selected) == list(coefficients != 0)
        assert terms.objective.to_numpy() == pytest.approx(
            rmse(residuals) ** 2 / 2 + 0.02 * np.abs(coefficients).sum()
        )


def test_robust_fit_minimizes_huber_objective(data):
    result = data.run(log_model.robust_emissions_fit)
    train_by_target = dict(iter_training_rows(to_log_scale(data.train), data.selected))
    assert set(result.target_name) == set(train_by_target)
    for target, df in train_by_target.items():
        terms = result[result.target_name == target].set_index("term")
        x = ReferenceRegression(df, data.selected, target).standardized(df)
        y = df[target].to_numpy()
        first_row = terms.iloc[0]
        residuals = (
            y
            - terms.coefficient["intercept"]
            - x @ terms.coefficient[data.selected].to_numpy()
        )
        assert first_row.n_fit == len(df)
        assert first_row.objective == pytest.approx(
            huber_objective(residuals, first_row.residual_scale), rel=1e-9
        )
        assert first_row.objective <= minimize_huber_objective(x, y) * (1 + 1e-6)


def test_per_sector_models(data):
    features = ["revenue", "environmental_score"]
    sectors = data.sector_sql(
        "SELECT entity_id, sector_code FROM dominant WHERE nace_level = 2"
    )
    companies = (
        to_log_scale(data.companies)
        .merge(sectors, how="left")
        .fillna({"sector_code": ""})
    )
    expected = []
    for target in TARGETS:
        pooled_df = companies.dropna(subset=[*features, target])
        for sector, holdout_df in companies.query("company_set == 'holdout'").groupby(
            "sector_code"
        ):
            has_sector_model = (
                bool(sector) and (pooled_df.sector_code == sector).sum() >= 30
            )
            train_df = (
                pooled_df[pooled_df.sector_code == sector]
                if has_sector_model
                else pooled_df
            )
            predictions = (
                np.expm1(
                    ReferenceRegression(train_df, features, target).predict(holdout_df)
                )
                if len(train_df)
                else [None] * len(holdout_df)
            )
            for entity_id, prediction in zip(
                holdout_df.entity_id, predictions, strict=True
            ):
                expected.append(
                    (
                        target,
                        entity_id,
                        sector or None,
                        has_sector_model,
                        len(train_df),
                        prediction,
                    )
                )
    assert_same_rows(data.run(peer_estimates.per_sector_models), expected)
