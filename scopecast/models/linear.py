"""Least squares on standardized features, fitted from summaries and applied as a native column expression."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from scopecast.functions.sql_text import literal, quote, balanced_sum_sql
from scopecast.models.moments import Moments, PartialMoments, target_moments
from scopecast.operators.small import create_small_df

# Singular values below this fraction of the largest are treated as rounding error and dropped.
RANK_TOLERANCE = 1e-9


class ErrorMetrics(NamedTuple):
    """Regression error metrics. ``mean_error`` is predicted minus actual."""

    mse: float
    mean_error: float

    @property
    def rmse(self) -> float:
        """Root mean squared error."""
        return self.mse**0.5


class LinearModel(NamedTuple):
    """The model ``intercept + sum(coefficient * (feature - mean) / scale)``, with scaling from the training data."""

    features: tuple[str, ...]
    n_fit: int
    mean: np.ndarray
    scale: np.ndarray
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, moments: Moments, features: Sequence[str], penalty: float = 0.0
    ) -> "LinearModel":
        """Minimize the mean squared error plus ``penalty`` times the sum of squared coefficients (ridge).

        Indicator and share features are often collinear. This returns the minimum-norm solution, so the
        result is unique and a constant feature gets a coefficient of exactly 0.
        """
        design, target = standardized_system(moments)
        non_constant = moments.varies[:-1]
        coefficients = np.zeros(len(features))
        if non_constant.any():
            u, singular_values, vt = np.linalg.svd(
                design[:, non_constant], full_matrices=False
            )
            rank_mask = singular_values > RANK_TOLERANCE * singular_values[0]
            regularized_inverse = singular_values[rank_mask] / (
                singular_values[rank_mask] ** 2 + penalty
            )
            coefficients[non_constant] = vt[rank_mask].T @ (
                regularized_inverse * (u[:, rank_mask].T @ target)
            )
        return cls.with_coefficients(moments, features, coefficients)

    @classmethod
    def with_coefficients(
        cls, moments: Moments, features: Sequence[str], coefficients: np.ndarray
    ) -> "LinearModel":
        """Build a model with the given coefficients that passes through the feature and target means."""
        mean, scale = moments.mean, moments.scale
        return cls(
            tuple(features),
            moments.n_rows,
            mean[:-1],
            scale[:-1],
            coefficients,
            float(mean[-1]),
        )

    @property
    def slopes(self) -> np.ndarray:
        """The coefficients of the unstandardized features."""
        return self.coefficients / self.scale

    @property
    def offset(self) -> float:
        """The intercept for unstandardized features, to be used with ``slopes``."""
        return self.value_at(np.zeros(len(self.features)))

    def value_at(self, feature_vector: np.ndarray) -> float:
        """Return the prediction for a single feature vector."""
        return float(self.intercept + self.slopes @ (feature_vector - self.mean))

    def prediction(self, fill_missing: bool = False) -> Column:
        """Return the unclipped prediction. A null feature makes it null unless ``fill_missing`` imputes the mean."""
        terms = [
            f"coalesce({term}, 0D)" if fill_missing else term
            for term in self._terms().values()
        ]
        return expr(balanced_sum_sql([literal(self.intercept), *terms]))

    def contribution(self, features: Collection[str]) -> Column:
        """Return the contribution of ``features`` to the prediction, relative to holding them at their means."""
        return expr(
            balanced_sum_sql(
                [
                    "0D",
                    *[term for name, term in self._terms().items() if name in features],
                ]
            )
        )

    def _terms(self) -> dict[str, str]:
        return {
            name: f"{literal(slope)} * (CAST({quote(name)} AS DOUBLE) - {literal(mean)})"
            for name, slope, mean in zip(
                self.features, self.slopes, self.mean, strict=True
            )
        }

    def centred_errors(self, moments: Moments) -> np.ndarray:
        """Return the mean-centred prediction errors, expressed as an additional column of ``moments.factor``."""
        return moments.factor[:, :-1] @ self.slopes - moments.factor[:, -1]

    def errors_on(self, moments: Moments) -> ErrorMetrics:
        """Compute exact error metrics from ``moments`` without rescanning the data."""
        bias = self.value_at(moments.mean[:-1]) - moments.mean[-1]
        error_variance = np.square(self.centred_errors(moments)).sum() / moments.n_rows
        return ErrorMetrics(float(error_variance + bias**2), float(bias))

    def to_json(self) -> dict:
        """Convert the model to a JSON-serializable dict."""
        return {
            name: np.asarray(value).tolist() for name, value in self._asdict().items()
        }

    @classmethod
    def from_json(cls, payload: dict) -> "LinearModel":
        """Deserialize a model from the output of ``to_json``."""
        arrays = {
            name: np.array(payload[name]) for name in ("mean", "scale", "coefficients")
        }
        return cls(
            tuple(payload["features"]),
            payload["n_fit"],
            intercept=payload["intercept"],
            **arrays,
        )


def standardized_system(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return a reduced ``(design, target)`` system where ``|design @ coefficients - target|^2`` is the MSE."""
    factor = moments.factor / np.sqrt(moments.n_rows)
    return factor[:, :-1] / moments.scale[:-1], factor[:, -1]


def fit_models(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    penalty: float = 0.0,
    parts: PartialMoments | None = None,
) -> dict[str, LinearModel]:
    """Fit one model per target on the rows that have that target and all features, in one scan or from ``parts``."""
    summaries = target_moments(df, features, targets, parts=parts)
    return {
        target: LinearModel.fit(moments, features, penalty)
        for target, moments in summaries.items()
    }


def predict_target(
    models: Mapping[str, LinearModel], target: str, fill_missing: bool = False
) -> Column:
    """Return the prediction column for ``target``, or a null column if it has no fitted model."""
    return (
        models[target].prediction(fill_missing)
        if target in models
        else lit(None).cast("double")
    )


def coefficient_table(
    spark: SparkSession, models: Mapping[str, LinearModel], names: Collection[str]
) -> DataFrame:
    """Return each target's intercept and unstandardized coefficients, with the features labelled by ``names``."""
    terms = [
        (target, *term, model.n_fit)
        for target, model in models.items()
        for term in [
            ("intercept", model.offset),
            *zip(names, model.slopes, strict=True),
        ]
    ]
    return create_small_df(
        spark,
        terms,
        "target_name string, term string, coefficient double, n_fit bigint",
    )
