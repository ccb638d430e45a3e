"""Feature selection and feature importance jobs."""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from scopecast.features.baseline import build_candidates
from scopecast.features.saved import get_modelling_tables
from scopecast.features.sizes import to_log_scale
from scopecast.features.spec import FeatureSpec
from scopecast.models.moments import Moments, feature_moments, target_moments
from scopecast.models.solvers import fit_lasso, forward_selection
from scopecast.models.validation import (
    VALIDATION_FOLD,
    shuffled_rmse,
    summarize_folds,
    with_folds,
)
from scopecast.operators.selection import (
    MIN_CORRELATION,
    VARIANCE_THRESHOLD,
    passes_correlation_threshold,
    passes_variance_threshold,
)
from scopecast.operators.small import create_small_df
from scopecast.operators.statistics import compute_target_correlations
from scopecast.schema import ENTITY_ID, TARGETS
from scopecast.sources.inputs import Inputs

LASSO_PENALTY = 0.02
MAX_FORWARD_STEPS = 10


def variance_selection(
    spark: SparkSession, data_dir: str, threshold: float = VARIANCE_THRESHOLD
) -> DataFrame:
    """Return each candidate feature's population variance on the training set and whether it passes the threshold."""
    tables = build_candidates(Inputs.from_folder(spark, data_dir))
    names = tables.spec.candidates
    rows = [
        (
            names[column],
            index,
            stats.n_values,
            stats.variance,
            passes_variance_threshold(stats, threshold),
        )
        for index, (column, stats) in enumerate(tables.spreads.items())
    ]
    schema = "feature_name string, feature_no int, n_values bigint, feature_variance double, selected boolean"
    return create_small_df(spark, rows, schema)


def correlation_selection(
    spark: SparkSession, data_dir: str, threshold: float = MIN_CORRELATION
) -> DataFrame:
    """Select features by their correlation with each target. Unlike variance, correlation is scale-invariant."""
    tables = build_candidates(Inputs.from_folder(spark, data_dir))
    return compute_target_correlations(
        tables.train, tables.spec.candidates, TARGETS
    ).select(
        "target_name",
        "feature_name",
        "n_pairs",
        "correlation",
        passes_correlation_threshold(threshold).alias("selected"),
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations over complete training rows to identify redundant candidate features."""
    tables = build_candidates(Inputs.from_folder(spark, data_dir))
    names = list(tables.spec.names.values())
    moments = feature_moments(tables.train, tables.spec.selected)
    n_companies, matrix = 0, np.full((len(names), len(names)), None)
    if moments is not None:
        non_constant_mask = np.outer(moments.varies, moments.varies)
        n_companies, matrix = moments.n_rows, np.where(
            non_constant_mask, moments.correlation, None
        )
    rows = [
        (names[i], names[j], n_companies, matrix[i, j])
        for i, j in combinations(range(len(names)), 2)
    ]
    return create_small_df(
        spark,
        rows,
        "feature_a string, feature_b string, n_companies bigint, correlation double",
    )


def lasso_feature_selection(
    spark: SparkSession, data_dir: str, penalty: float = LASSO_PENALTY
) -> DataFrame:
    """Select a sparse feature set for each target by fitting a log-scale lasso model on all candidates."""
    spec, moments_by_target = _compute_log_scale_moments(spark, data_dir)
    rows = []
    for target, moments in moments_by_target.items():
        model = fit_lasso(moments, spec.selected, penalty)
        objective = (
            model.errors_on(moments).mse / 2
            + penalty * np.abs(model.coefficients).sum()
        )
        for name, coefficient in zip(
            spec.names.values(), model.coefficients.tolist(), strict=True
        ):
            rows.append((target, name, coefficient, coefficient != 0, objective))
    schema = "target_name string, feature_name string, coefficient double, selected boolean, objective double"
    return create_small_df(spark, rows, schema)


def forward_feature_selection(
    spark: SparkSession, data_dir: str, max_features: int = MAX_FORWARD_STEPS
) -> DataFrame:
    """Run greedy forward selection per target, adding the feature that most reduces log-scale RMSE at each step."""
    spec, moments_by_target = _compute_log_scale_moments(spark, data_dir)
    names = list(spec.names.values())
    rows = [
        (target, step, names[index], rmse)
        for target, moments in moments_by_target.items()
        for step, (index, rmse) in enumerate(
            forward_selection(moments, max_features), start=1
        )
    ]
    return create_small_df(
        spark,
        rows,
        "target_name string, round_no int, feature_name string, rmse double",
    )


def permutation_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the log model's RMSE on the validation fold before and after permuting each feature."""
    tables = get_modelling_tables(spark, data_dir, output_dir)
    train_df = with_folds(to_log_scale(tables.train), ENTITY_ID)
    rows = []
    for target, folds in summarize_folds(
        train_df, tables.spec.selected, TARGETS
    ).items():
        if VALIDATION_FOLD in folds.training:
            model = folds.models()[VALIDATION_FOLD]
            validation_moments = folds.held_out[VALIDATION_FOLD]
            for name, rmse in zip(
                tables.spec.names.values(),
                shuffled_rmse(model, validation_moments),
                strict=True,
            ):
                rows.append(
                    (
                        target,
                        name,
                        validation_moments.n_rows,
                        model.errors_on(validation_moments).rmse,
                        rmse,
                    )
                )
    schema = "target_name string, feature_name string, n_scored bigint, base_rmse double, shuffled_rmse double"
    return create_small_df(spark, rows, schema)


def _compute_log_scale_moments(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureSpec, dict[str, Moments]]:
    tables = build_candidates(Inputs.from_folder(spark, data_dir))
    return tables.spec, target_moments(
        to_log_scale(tables.train), tables.spec.selected, TARGETS
    )
