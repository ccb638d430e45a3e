"""Solvers for sparse regression, constrained regression and principal components.

These methods iterate, but only on a ``Moments`` summary of a few kilobytes. Spark scans the data once, whereas a
gradient method would scan it in every iteration.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from scopecast.models.linear import RANK_TOLERANCE, LinearModel, standardized_system
from scopecast.models.moments import Moments

# Errors or loadings that differ by less than this count as equal.
TIE_TOLERANCE = 1e-9

_LASSO_TOLERANCE = 1e-11
_MAX_LASSO_SWEEPS = 100_000
_MAX_STEPS_PER_SLOPE = 10


class NotConvergedError(RuntimeError):
    """Raised when a solver reaches its iteration limit without converging."""


def fit_lasso(moments: Moments, features: Sequence[str], penalty: float) -> LinearModel:
    """Minimize half the mean squared error plus ``penalty`` times the L1 norm of the coefficients.

    Uses coordinate descent with covariance updates (Friedman, Hastie and Tibshirani, "Regularization paths
    for generalized linear models via coordinate descent", 2010).
    """
    design, target = standardized_system(moments)
    gram = design.T @ design
    target_covariance = design.T @ target
    tolerance = _LASSO_TOLERANCE * np.linalg.norm(target)
    coefficients = np.zeros(len(features))
    for _ in range(_MAX_LASSO_SWEEPS):
        previous = coefficients.copy()
        for index in np.flatnonzero(moments.varies[:-1]):
            unpenalized = (
                coefficients[index]
                + target_covariance[index]
                - gram[index] @ coefficients
            )
            coefficients[index] = unpenalized - np.clip(unpenalized, -penalty, penalty)
        if np.abs(coefficients - previous).max() <= tolerance:
            return LinearModel.with_coefficients(moments, features, coefficients)
    raise NotConvergedError(
        f"The lasso did not settle within {_MAX_LASSO_SWEEPS:,} sweeps."
    )


def forward_selection(moments: Moments, max_steps: int) -> Iterator[tuple[int, float]]:
    """Greedily add the feature that reduces RMSE most, yielding its index and the resulting RMSE at each step.

    Ties are broken by lowest index. Stops early when no feature improves the RMSE.
    """
    candidates, residual = standardized_system(moments)
    for _ in range(max_steps):
        norms = np.linalg.norm(candidates, axis=0)
        directions = candidates / np.where(norms > RANK_TOLERANCE, norms, np.inf)
        candidate_residuals = residual[:, None] - directions * (residual @ directions)
        errors = np.linalg.norm(candidate_residuals, axis=0)
        gains = np.linalg.norm(residual) - errors
        if gains.max() <= TIE_TOLERANCE:
            return
        best = int(
            np.argmax(
                (errors <= errors.min() * (1 + TIE_TOLERANCE))
                & (norms > RANK_TOLERANCE)
            )
        )
        yield best, float(errors[best])
        residual = candidate_residuals[:, best]
        candidates = candidates - np.outer(
            directions[:, best], directions[:, best] @ candidates
        )


def fit_nonnegative(moments: Moments) -> tuple[np.ndarray, float]:
    """Fit non-negative least squares (NNLS) without an intercept.

    Returns the slopes and their squared error relative to that of all-zero slopes. Uses the active-set method of
    Lawson and Hanson, "Solving Least Squares Problems" (1974).
    """
    uncentred = np.vstack([moments.factor, np.sqrt(moments.n_rows) * moments.mean])
    norms = np.linalg.norm(uncentred, axis=0)
    norms[norms == 0] = 1
    design = uncentred[:, :-1] / norms[:-1]
    target = uncentred[:, -1] / norms[-1]
    slopes = _feasible_start(design, target)
    for _ in range(_MAX_STEPS_PER_SLOPE * len(slopes)):
        negative_gradient = np.where(
            slopes > 0, 0, design.T @ (target - design @ slopes)
        )
        if negative_gradient.max() <= RANK_TOLERANCE:
            return slopes * norms[-1] / norms[:-1], float(
                np.square(target - design @ slopes).sum()
            )
        slopes = _refit_nonnegative(
            design, target, slopes, entering=int(negative_gradient.argmax())
        )
    raise NotConvergedError(
        f"The non-negative fit did not settle within {_MAX_STEPS_PER_SLOPE} steps per slope."
    )


def principal_components(
    moments: Moments, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n_components`` unit-length principal components and their explained variance ratios.

    Signs are chosen so that each component's largest-magnitude loading is positive, using the first on ties.
    """
    _, singular_values, components = np.linalg.svd(moments.factor, full_matrices=False)
    noise_floor = RANK_TOLERANCE * max(
        singular_values[0], np.sqrt(moments.n_rows) * np.abs(moments.mean).max()
    )
    n_components = min(n_components, int((singular_values > noise_floor).sum()))
    components = components[:n_components]
    for component in components:
        magnitudes = np.abs(component)
        component *= np.sign(
            component[np.argmax(magnitudes >= magnitudes.max() - TIE_TOLERANCE)]
        )
    return (
        components,
        singular_values[:n_components] ** 2 / np.square(singular_values).sum(),
    )


def _fit_free_slopes(
    design: np.ndarray, target: np.ndarray, free_mask: np.ndarray
) -> np.ndarray:
    """Solve unconstrained least squares for the free slopes, fixing the others at zero."""
    slopes = np.zeros(len(free_mask))
    slopes[free_mask] = np.linalg.lstsq(
        design[:, free_mask], target, rcond=RANK_TOLERANCE
    )[0]
    return slopes


def _feasible_start(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Drop negative slopes and refit until none remain. This warm start reduces the number of active-set steps."""
    free_mask = design.any(axis=0)
    while (slopes := _fit_free_slopes(design, target, free_mask)).min() < 0:
        free_mask = slopes > 0
    return slopes


def _refit_nonnegative(
    design: np.ndarray, target: np.ndarray, slopes: np.ndarray, entering: int
) -> np.ndarray:
    """Add index ``entering`` to the free set and refit, removing each slope that hits the zero bound."""
    free_mask = slopes > 0
    free_mask[entering] = True
    while True:
        unconstrained = _fit_free_slopes(design, target, free_mask)
        infeasible = np.flatnonzero(unconstrained < 0)
        if not len(infeasible):
            return unconstrained
        step_sizes = slopes[infeasible] / (
            slopes[infeasible] - unconstrained[infeasible]
        )
        slopes = np.maximum(slopes + step_sizes.min() * (unconstrained - slopes), 0)
        free_mask[infeasible[step_sizes.argmin()]] = False
