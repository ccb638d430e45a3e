"""Huber regression with a jointly fitted scale (Owen, "A robust hybrid of lasso and ridge regression", 2007).

The objective is the mean of ``s + s * H(residual / s)``, where H is quadratic up to ``EPSILON`` and linear
beyond. Its value, gradient and Hessian are computed from the moments of three groups: negative outliers, inliers
and positive outliers. Damped Newton steps therefore need about five passes, shared by all targets, whereas a
quasi-Newton solver needs about thirty per target.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, least, lit

from scopecast.functions.sql_text import column
from scopecast.models.linear import RANK_TOLERANCE, LinearModel, standardized_system
from scopecast.models.moments import (
    Moments,
    collect_summaries,
    summarize,
    target_moments,
)
from scopecast.models.solvers import NotConvergedError

EPSILON = 1.35
# Converged when the predicted decrease from a full Newton step is at most this fraction of the objective.
TOLERANCE = 1e-7
MAX_PASSES = 300

_MIN_SCALE = 1e-12
_MIN_DAMPING = 1e-6
_MAX_SHRINK = 0.8
_STABILITY_TOLERANCE = 1e-3
_SIDES = (-1, 0, 1)


class RobustFit(NamedTuple):
    """A fitted model with its residual scale and objective value."""

    model: LinearModel
    residual_scale: float
    objective: float


class _SearchPoint(NamedTuple):
    """A parameter vector (intercept, whitened coefficients, scale) with its objective, gradient and Hessian."""

    parameters: np.ndarray
    objective: float
    gradient: np.ndarray
    hessian: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Compute a damped Newton step that keeps the scale positive."""
        scale = self.parameters[-1]
        damped_hessian = self.hessian + 2 * damping / scale * np.eye(len(self.gradient))
        step = -np.linalg.solve(damped_hessian, self.gradient)
        if step[-1] >= -_MAX_SHRINK * scale:
            return step
        # The scale is approaching zero. Let the coefficients converge first, or their steps would shrink with it.
        coef_step = -np.linalg.solve(damped_hessian[:-1, :-1], self.gradient[:-1])
        if -self.gradient[:-1] @ coef_step > _STABILITY_TOLERANCE * scale / (
            1 + damping
        ):
            return np.append(coef_step, 0)
        scale_step = -_MAX_SHRINK * scale
        return np.append(
            coef_step
            - scale_step
            * np.linalg.solve(damped_hessian[:-1, :-1], damped_hessian[:-1, -1]),
            scale_step,
        )


class HuberSearch:
    """Damped Newton optimizer for one target. Alternate ``proposal`` and ``advance`` until ``done`` is true."""

    def __init__(self, moments: Moments, features: Sequence[str]):
        self.start = LinearModel.fit(moments, features)
        design, target = standardized_system(moments)
        u, singular_values, vt = np.linalg.svd(design, full_matrices=False)
        rank_mask = singular_values > RANK_TOLERANCE * singular_values[0]
        self.basis = (
            moments.varies[:-1, None] * vt[rank_mask].T / singular_values[rank_mask]
        )
        scale = max(0.6 * self.start.errors_on(moments).rmse, _MIN_SCALE)
        self.trial = np.array(
            [self.start.intercept, *(u[:, rank_mask].T @ target), scale]
        )
        self.best: _SearchPoint | None = None
        self.damping = 1e-3
        self.done = False

    def proposal(self) -> tuple[LinearModel, float]:
        """Return the model and residual scale to evaluate next."""
        return self._model(self.trial), float(self.trial[-1])

    def advance(self, moments_by_side: Mapping[int, Moments | None]) -> None:
        """Run one iteration from the moments of negative outliers (-1), inliers (0) and positive outliers (1)."""
        point = self._evaluate(
            {
                side: moments
                for side, moments in moments_by_side.items()
                if moments is not None
            }
        )
        if self.best is None or point.objective < self.best.objective:
            self.best, self.damping = point, max(self.damping / 4, _MIN_DAMPING)
        else:
            self.damping *= 10
        predicted_decrease = -self.best.gradient @ self.best.step(_MIN_DAMPING)
        self.done = (
            predicted_decrease <= TOLERANCE * self.best.objective
            or self.best.parameters[-1] <= _MIN_SCALE
        )
        self.trial = self.best.parameters + self.best.step(self.damping)

    def result(self) -> RobustFit:
        """Return the best fit so far."""
        return RobustFit(
            self._model(self.best.parameters),
            float(self.best.parameters[-1]),
            self.best.objective,
        )

    def _model(self, parameters: np.ndarray) -> LinearModel:
        return self.start._replace(
            intercept=float(parameters[0]), coefficients=self.basis @ parameters[1:-1]
        )

    def _evaluate(self, moments_by_side: Mapping[int, Moments]) -> _SearchPoint:
        scale, n_params = self.trial[-1], len(self.trial)
        objective = scale
        gradient = np.eye(n_params)[-1]
        hessian = np.zeros((n_params, n_params))
        for side, moments in moments_by_side.items():
            weight = moments.n_rows / self.start.n_fit
            # The last row holds the means, and matrix.T @ matrix gives the group's second moments.
            matrix = np.vstack(
                [
                    moments.factor / np.sqrt(moments.n_rows),
                    moments.mean - np.append(self.start.mean, 0),
                ]
            )
            design = np.column_stack(
                [
                    np.eye(len(matrix))[-1],
                    matrix[:, :-1] / self.start.scale @ self.basis,
                ]
            )
            residual = (matrix[:, -1] - design @ self.trial[:-1]) / scale
            if side == 0:
                objective += weight * scale * (residual @ residual)
                gradient -= weight * np.append(
                    2 * design.T @ residual, residual @ residual
                )
                augmented = np.column_stack([design, residual])
                hessian += weight * 2 / scale * augmented.T @ augmented
            else:
                objective += (
                    weight * scale * (2 * EPSILON * side * residual[-1] - EPSILON**2)
                )
                gradient -= weight * np.append(
                    2 * EPSILON * side * design[-1], EPSILON**2
                )
        return _SearchPoint(self.trial, float(objective), gradient, hessian)


def fit_huber(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> dict[str, RobustFit]:
    """Fit a Huber regression for each target that has complete rows. ``df`` is scanned once per Newton step."""
    summaries = target_moments(df, features, targets)
    searches = {
        target: HuberSearch(moments, features) for target, moments in summaries.items()
    }
    for _ in range(MAX_PASSES):
        active_searches = {
            target: search for target, search in searches.items() if not search.done
        }
        if not active_searches:
            break
        _step_searches(df, features, active_searches)
    if not all(search.done for search in searches.values()):
        raise NotConvergedError(
            f"The Huber fit was still improving after {MAX_PASSES} passes."
        )
    return {target: search.result() for target, search in searches.items()}


def _step_searches(
    df: DataFrame, features: Sequence[str], searches: Mapping[str, HuberSearch]
) -> None:
    """Advance every target's search by one iteration in a single pass over the data."""
    side_cols = {
        f"_side_of_{target}": _residual_side(target, *search.proposal())
        for target, search in searches.items()
    }
    summaries = collect_summaries(
        summarize(
            df.withColumns(side_cols), features, list(searches), by=list(side_cols)
        )
    )
    for index, (target, search) in enumerate(searches.items()):
        groups = [
            (key[index], moments)
            for key, moments in summaries.items()
            if key[-1] == target
        ]
        search.advance(
            {
                side: Moments.merge(
                    moments for group_side, moments in groups if group_side == side
                )
                for side in _SIDES
            }
        )


def _residual_side(target: str, model: LinearModel, scale: float) -> Column:
    """Classify residuals as -1, 0 or 1. The cast truncates towards zero, so those inside the threshold become 0."""
    scaled_residual = (column(target) - model.prediction()) / (EPSILON * scale)
    return greatest(least(scaled_residual, lit(1.0)), lit(-1.0)).cast("int")
