"""Feature selection by variance and target correlation on the training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from scopecast.operators.small import collect_bounded
from scopecast.operators.statistics import (
    Spread,
    collect_summary_stats,
    compute_target_correlations,
)

# A feature is kept if its variance is strictly above this. An indicator must be set in 5.3% to 94.7% of rows to pass.
VARIANCE_THRESHOLD = 0.05
MIN_CORRELATION = 0.1


class NoFeaturesError(ValueError):
    """Raised when feature selection leaves no features to train on."""


def passes_variance_threshold(
    stats: Spread, threshold: float = VARIANCE_THRESHOLD
) -> bool:
    """Return whether a column's variance exceeds the threshold."""
    return stats.variance is not None and stats.variance > threshold


def filter_by_variance(
    column_stats: Mapping[str, Spread], threshold: float = VARIANCE_THRESHOLD
) -> list[str]:
    """Return the columns that pass the variance threshold, in input order. Raises ``NoFeaturesError`` if none do."""
    selected = [
        name
        for name, stats in column_stats.items()
        if passes_variance_threshold(stats, threshold)
    ]
    if not selected:
        raise NoFeaturesError(
            f"None of the {len(column_stats)} candidate features has a variance above {threshold}."
        )
    return selected


def select_by_variance(
    df: DataFrame, candidates: Sequence[str], threshold: float = VARIANCE_THRESHOLD
) -> list[str]:
    """Return the candidates whose population variance, on unscaled values, exceeds the threshold."""
    return filter_by_variance(collect_summary_stats(df, candidates), threshold)


def passes_correlation_threshold(min_correlation: float = MIN_CORRELATION) -> Column:
    """Build the predicate ``abs(correlation) >= min_correlation``, which is false for null correlations."""
    return coalesce(F.abs("correlation") >= min_correlation, lit(False))


def select_by_correlation(
    df: DataFrame,
    candidates: Sequence[str],
    target: str,
    min_correlation: float = MIN_CORRELATION,
) -> list[str]:
    """Return the candidates whose absolute target correlation is at least ``min_correlation``, in input order."""
    correlated = compute_target_correlations(df, candidates, [target]).filter(
        passes_correlation_threshold(min_correlation)
    )
    indices = sorted(
        row.feature_no
        for row in collect_bounded(correlated, len(candidates), "correlations")
    )
    if not indices:
        raise NoFeaturesError(
            f"No candidate feature has a correlation of {min_correlation} or more with {target}."
        )
    return [candidates[i] for i in indices]
