"""NumPy reference models, fitted directly on rows to verify the library's fits from summary statistics."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

TARGETS = ["target_scope_1", "target_scope_2"]


class ReferenceRegression:
    """Minimum-norm least-squares regression on standardized features, with an optional ridge penalty."""

    def __init__(
        self,
        rows: pd.DataFrame,
        features: Sequence[str],
        target: str,
        penalty: float = 0.0,
    ):
        self.features = list(features)
        x = rows[self.features].to_numpy(float)
        y = rows[target].to_numpy(float)
        is_constant = np.ptp(x, axis=0) == 0
        self.mean = np.where(is_constant, x[0], x.mean(axis=0))
        self.scale = np.where(is_constant, 1, x.std(axis=0))
        self.intercept = y.mean()
        design = np.vstack(
            [self.standardized(rows), np.sqrt(len(x) * penalty) * np.eye(len(features))]
        )
        self.coefficients = np.linalg.lstsq(
            design, np.pad(y - y.mean(), (0, len(features))), rcond=1e-10
        )[0]

    def standardized(self, rows: pd.DataFrame) -> np.ndarray:
        return (rows[self.features].to_numpy(float) - self.mean) / self.scale

    def predict(self, rows: pd.DataFrame, fill: bool = False) -> np.ndarray:
        x = self.standardized(rows)
        return self.intercept + (
            (np.nan_to_num(x) if fill else x) * self.coefficients
        ).sum(axis=1)


def to_log_scale(rows: pd.DataFrame) -> pd.DataFrame:
    """Apply ln(1 + x) to positive revenue and non-negative targets; other values become NaN."""
    targets = {
        target: np.log1p(rows[target].where(rows[target] >= 0)) for target in TARGETS
    }
    return rows.assign(
        revenue=np.log1p(rows.revenue.where(rows.revenue > 0)), **targets
    )


def iter_training_rows(
    train: pd.DataFrame, features: Sequence[str], min_folds: int = 1
) -> Iterator[tuple[str, pd.DataFrame]]:
    """Yield each target with its complete rows, if they span at least ``min_folds`` folds."""
    for target in TARGETS:
        rows = train.dropna(subset=[*features, target])
        if rows.fold.nunique() >= min_folds:
            yield target, rows


def predict_targets(
    train: pd.DataFrame, test: pd.DataFrame, features: Sequence[str], fill: bool = False
) -> pd.DataFrame:
    """Fit on ``train`` and predict both targets for ``test``."""
    models = {
        target: ReferenceRegression(rows, features, target)
        for target, rows in iter_training_rows(train, features)
    }
    scope_1, scope_2 = (
        models[target].predict(test, fill) if target in models else np.nan
        for target in TARGETS
    )
    return test[["entity_id"]].assign(s1_predictions=scope_1, s2_predictions=scope_2)


def predict_out_of_fold(
    rows: pd.DataFrame, features: Sequence[str], target: str, penalty: float = 0.0
) -> pd.Series:
    """Predict each row with a model fitted on the other folds."""
    predicted = pd.Series(np.nan, rows.index)
    for fold, held_out in rows.groupby("fold"):
        if len(held_out) < len(rows):
            predicted[held_out.index] = ReferenceRegression(
                rows[rows.fold != fold], features, target, penalty
            ).predict(held_out)
    return predicted


def rmse(errors: Sequence[float]) -> float:
    return float(np.sqrt(np.mean(np.square(np.asarray(errors)))))


def huber_objective(residuals: np.ndarray, scale: float) -> float:
    z = np.abs(residuals / scale)
    return float(np.mean(scale + scale * np.where(z <= 1.35, z**2, 2.7 * z - 1.8225)))


def minimize_huber_objective(x: np.ndarray, y: np.ndarray) -> float:
    """Return the Huber objective after 300 steps of iteratively reweighted least squares."""
    design = np.column_stack([np.ones(len(y)), x])
    weights = np.ones(len(y))
    for _ in range(300):
        sqrt_weights = np.sqrt(weights)
        residuals = (
            y
            - design
            @ np.linalg.lstsq(
                design * sqrt_weights[:, None], y * sqrt_weights, rcond=1e-10
            )[0]
        )
        scale = max(
            np.sqrt(weights @ residuals**2 / np.sum(1 + 1.35**2 * (1 / weights - 1))),
            1e-11,
        )
        weights = 1.35 * scale / np.maximum(np.abs(residuals), 1.35 * scale)
    return huber_objective(residuals, scale)
