"""Column statistics for wide tables.

Columns are unpivoted to long format and partially aggregated by column index in the scan task. This keeps the
generated code small regardless of table width, and each task shuffles only one row per column.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from scopecast.functions.aggregates import total, non_null_weight_sum, weighted_mean
from scopecast.functions.sql_text import column, literal, quote
from scopecast.operators.columns import (
    drop_null_rows,
    feature_name,
    normalize_missing_values,
    replace_columns,
    stack,
    unpivot_features,
)
from scopecast.operators.joins import LookupTable
from scopecast.operators.ranking import add_running_totals
from scopecast.operators.small import collect_bounded
from scopecast.session import materialize

Features = Mapping[str, str] | Sequence[str]


class Spread(NamedTuple):
    """Summary statistics for a column: count, mean and population variance."""

    n_values: int
    mean: float | None
    variance: float | None

    @property
    def scale(self) -> float:
        """The standard deviation, or 1 for a constant column to avoid division by zero."""
        return self.variance**0.5 if self.variance else 1.0

    def padded(self, n_values: int) -> "Spread":
        """Return the statistics after zero-padding the column to ``n_values`` values."""
        if n_values == self.n_values:
            return self
        fraction = self.n_values / n_values
        mean = self.mean or 0.0
        variance = self.variance or 0.0
        return Spread(
            n_values,
            fraction * mean,
            fraction * (variance + (1 - fraction) * mean * mean),
        )


EMPTY_STATS = Spread(0, None, None)


def summary_stat_exprs() -> list[Column]:
    """Return the aggregate expressions over ``value`` for a ``Spread``. They are exact for constant columns."""
    return [
        expr("count(value) AS n_values"),
        expr("IF(min(value) = max(value), min(value), avg(value)) AS mean"),
        expr("IF(min(value) = max(value), 0D, var_pop(value)) AS variance"),
    ]


def aggregate_by_feature(
    df: DataFrame,
    features: Features,
    agg_exprs: Sequence[Column],
    using: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each feature's ``value`` with ``agg_exprs``, which may also reference the ``using`` columns."""
    names = features.values() if isinstance(features, Mapping) else features
    long_df = unpivot_features(normalize_missing_values(df), using, features)
    return (
        long_df.groupBy("feature_no").agg(*agg_exprs).select(feature_name(names), "*")
    )


def compute_column_variance(df: DataFrame, features: Features) -> DataFrame:
    """Compute ``n_values``, ``mean`` and population ``variance`` per feature, ignoring missing values."""
    return aggregate_by_feature(df, features, summary_stat_exprs())


def collect_summary_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, Spread]:
    """Collect summary statistics for each column, in the order given."""
    column_stats = dict.fromkeys(columns, EMPTY_STATS)
    for row in collect_bounded(
        compute_column_variance(df, list(columns)), len(columns), "column statistics"
    ):
        column_stats[row.feature_name] = Spread(row.n_values, row.mean, row.variance)
    return column_stats


def standardize(df: DataFrame, column_stats: Mapping[str, Spread]) -> DataFrame:
    """Subtract each column's mean and divide by its population standard deviation."""
    scaled_exprs = {
        name: f"(CAST({quote(name)} AS DOUBLE) - {literal(stats.mean or 0.0)}) / {literal(stats.scale)}"
        for name, stats in column_stats.items()
    }
    return replace_columns(df, scaled_exprs)


def compute_target_correlations(
    df: DataFrame, features: Features, targets: Sequence[str]
) -> DataFrame:
    """Compute ``n_pairs`` and Pearson ``correlation`` (null if either column is constant) per feature and target."""
    agg_exprs = []
    for i, target in enumerate(targets):
        x = f"IF({quote(target)} IS NULL, NULL, value)"
        y = f"IF(value IS NULL, NULL, {quote(target)})"
        # Spark's built-in ``corr`` raises an error on constant columns.
        pearson_sql = f"sign(covar_pop({x}, {y})) * sqrt(least(regr_r2({x}, {y}), 1))"
        agg_exprs.append(expr(f"count({x}) AS n_{i}"))
        agg_exprs.append(
            expr(
                f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {pearson_sql}, NULL) AS r_{i}"
            )
        )
    cols_by_target = {
        target: {"n_pairs": col(f"n_{i}"), "correlation": col(f"r_{i}")}
        for i, target in enumerate(targets)
    }
    feature_stats = aggregate_by_feature(df, features, agg_exprs, using=targets)
    return stack(
        feature_stats, ["feature_name", "feature_no"], "target_name", cols_by_target
    )


def compute_distribution_drift(
    long_df: DataFrame, label_col: str, first_label: str, second_label: str
) -> DataFrame:
    """Compare each feature's distribution between the rows labelled ``first_label`` and ``second_label``.

    Each input row has a ``feature_name``, a ``value`` and a frequency ``weight``. The result has ``n_<label>``
    and ``mean_<label>`` for both labels, and the exact Kolmogorov-Smirnov ``ks_distance``. Duplicate values are
    aggregated before sorting, so an indicator reduces to two rows regardless of table size.
    """
    labels = (first_label, second_label)
    feature_key = ["feature_name"]
    weight_exprs = [
        total(when(column(label_col) == label, col("weight"))).alias(label)
        for label in labels
    ]
    value_counts = materialize(
        long_df.groupBy(*feature_key, "value").agg(*weight_exprs)
    )
    feature_stats = value_counts.groupBy(*feature_key).agg(
        *[non_null_weight_sum("value", label).alias(f"n_{label}") for label in labels],
        *[weighted_mean("value", label).alias(f"mean_{label}") for label in labels],
    )
    stats_lookup = LookupTable(feature_stats, feature_key)
    cumulative_counts = add_running_totals(
        drop_null_rows(value_counts, ["value"]),
        ["value"],
        {f"to_{label}": label for label in labels},
        feature_key,
    )
    ecdfs = [try_divide(f"to_{label}", f"n_{label}") for label in labels]
    ks_distances = (
        stats_lookup.join(cumulative_counts)
        .groupBy(*feature_key)
        .agg(F.max(F.abs(ecdfs[0] - ecdfs[1])).alias("ks_distance"))
    )
    return stats_lookup.table.join(ks_distances, feature_key, "left")
