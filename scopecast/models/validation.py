"""Cross-validation of linear models from a single pass over the data."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from scopecast.functions.hashing import N_FOLDS, SEED, hash_fold
from scopecast.functions.sql_text import (
    literal_array_sql,
    literal,
    quote,
    balanced_sum_sql,
)
from scopecast.models.linear import LinearModel
from scopecast.models.moments import (
    TARGET,
    Moments,
    collect_summaries,
    design_names,
    leave_one_out,
    summarize,
)
from scopecast.operators.columns import drop_null_rows, stack

FOLD = "fold"
# The held-out fold for a single train/validation split.
VALIDATION_FOLD = 0

FitFunction = Callable[[Moments, Sequence[str]], LinearModel]


class FoldScore(NamedTuple):
    """The error on one held-out fold; ``mse`` is ``None`` if the other folds are empty."""

    fold: int
    n_scored: int
    mse: float | None

    @property
    def rmse(self) -> float | None:
        """The root mean squared error."""
        return None if self.mse is None else self.mse**0.5


class Folds:
    """Per-fold moments for one target. Scaling is part of each fit, which prevents leakage from held-out rows."""

    def __init__(self, features: Sequence[str], held_out: Mapping[int, Moments]):
        self.features = tuple(features)
        self.held_out = dict(sorted(held_out.items()))

    @cached_property
    def whole(self) -> Moments:
        """The merged moments of all folds."""
        return Moments.merge(self.held_out.values())

    @cached_property
    def training(self) -> dict[int, Moments]:
        """Each fold's training moments, merged from the other folds. Empty unless at least two folds have rows."""
        training_splits = zip(
            self.held_out, leave_one_out(list(self.held_out.values())), strict=True
        )
        return {
            fold: moments for fold, moments in training_splits if moments is not None
        }

    def using(self, features: Sequence[str]) -> "Folds":
        """Return these folds restricted to a feature subset, without another pass over the data."""
        indices = [*map(self.features.index, features), len(self.features)]
        return Folds(
            features,
            {fold: moments.columns(indices) for fold, moments in self.held_out.items()},
        )

    def models(self, fit: FitFunction = LinearModel.fit) -> dict[int, LinearModel]:
        """Fit one model per fold, trained on the other folds."""
        return {
            fold: fit(moments, self.features) for fold, moments in self.training.items()
        }

    def final_model(self, fit: FitFunction = LinearModel.fit) -> LinearModel:
        """Fit a model on all folds."""
        return fit(self.whole, self.features)

    def scores(self, fit: FitFunction = LinearModel.fit) -> list[FoldScore]:
        """Score each held-out fold with the model trained on the other folds."""
        models = self.models(fit)
        return [
            FoldScore(
                fold,
                moments.n_rows,
                models[fold].errors_on(moments).mse if fold in models else None,
            )
            for fold, moments in self.held_out.items()
        ]


def with_folds(
    df: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column by hashing the key. Needs no shuffle, and assignments are stable as the table grows."""
    return df.withColumn(FOLD, hash_fold(key, n_folds, seed))


def summarize_folds(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    sparse: Mapping[str, int] | None = None,
) -> dict[str, Folds]:
    """Compute per-fold moments for each target that has complete rows. Accepts any zero-based ``fold`` column."""
    held_out = {target: {} for target in targets}
    for (fold, target), moments in collect_summaries(
        summarize(df, features, targets, [FOLD], sparse)
    ).items():
        held_out[target][fold] = moments
    return {
        target: Folds(design_names(features, sparse), by_fold)
        for target, by_fold in held_out.items()
        if by_fold
    }


def rmse_mean_and_std(scores: Sequence[FoldScore]) -> tuple[float | None, float | None]:
    """Return the unweighted mean and population standard deviation of the per-fold RMSE."""
    values = [score.rmse for score in scores if score.mse is not None]
    return (float(np.mean(values)), float(np.std(values))) if values else (None, None)


def predict_by_model_index(
    models: Mapping[int, LinearModel], index_col: str = FOLD
) -> Column:
    """Predict each row with the model selected by ``index_col``, or null if there is no such model.

    The models share the same features, so a single expression looks up the coefficients by model index.
    """
    if not models:
        return lit(None).cast("double")

    def build_lookup_sql(values: Mapping[int, float]) -> str:
        return f"get({literal_array_sql(map(values.get, range(max(values) + 1)))}, {quote(index_col)})"

    first_model = next(iter(models.values()))
    terms = [
        build_lookup_sql(
            {key: model.value_at(first_model.mean) for key, model in models.items()}
        )
    ]
    for index, name in enumerate(first_model.features):
        slope = build_lookup_sql(
            {key: model.slopes[index] for key, model in models.items()}
        )
        terms.append(
            f"{slope} * (CAST({quote(name)} AS DOUBLE) - {literal(first_model.mean[index])})"
        )
    return expr(balanced_sum_sql(terms))


def predict_out_of_fold(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    folds: Mapping[str, Folds],
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns, ``actual`` and out-of-fold ``predicted`` for each target and complete row."""
    models = {
        fold * len(targets) + index: model
        for index, target in enumerate(targets)
        if target in folds
        for fold, model in folds[target].models().items()
    }
    cols_by_target = {
        target: {"actual": col(target), "_model": col(FOLD) * len(targets) + index}
        for index, target in enumerate(targets)
    }
    stacked_df = stack(
        drop_null_rows(df, features),
        list(dict.fromkeys([*keep, *features])),
        TARGET,
        cols_by_target,
    )
    predicted = predict_by_model_index(models, "_model").alias("predicted")
    return drop_null_rows(stacked_df, ["actual"]).select(
        *keep, TARGET, "actual", predicted
    )


def shuffled_rmse(model: LinearModel, moments: Moments) -> np.ndarray:
    """Compute the RMSE with each feature permuted in turn, averaging the squared error over all permutations.

    Permuting a feature adds ``slope * (x[j] - x[i])`` to row i's error. The mean squared error over all pairs
    has a closed form, so there is no sampling noise and no second pass.
    """
    covariance = (
        moments.factor[:, :-1].T @ model.centred_errors(moments) / moments.n_rows
    )
    mse_increase = (
        2 * model.slopes * (model.slopes * moments.variance[:-1] - covariance)
    )
    return np.sqrt(np.maximum(model.errors_on(moments).mse + mse_increase, 0))
