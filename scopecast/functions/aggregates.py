"""Aggregate expressions: totals, weighted means and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, sqrt, try_divide, when

from scopecast.functions.sql_text import column


def total(value: str | Column) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column(value)), lit(0))


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """Return the weighted mean of non-null values, or null if their weights sum to 0."""
    return try_divide(
        F.sum(column(value) * column(weight)), non_null_weight_sum(value, weight)
    )


def non_null_weight_sum(value: str | Column, weight: str | Column) -> Column:
    """Sum the weights of rows where ``value`` is not null."""
    return total(when(column(value).isNotNull(), column(weight)))


def varies(value: str | Column) -> Column:
    """Check for at least two distinct non-null values. Unlike a variance check, this is immune to rounding error."""
    return coalesce(F.min(column(value)) < F.max(column(value)), lit(False))


def mean_squared_error(actual: str | Column, predicted: str | Column) -> Column:
    """Return the mean squared error over rows where both values are non-null."""
    return avg(F.pow(column(predicted) - column(actual), 2))


def root_mean_squared_error(actual: str | Column, predicted: str | Column) -> Column:
    """Return the root mean squared error, in the same units as the target."""
    return sqrt(mean_squared_error(actual, predicted))


def mean_absolute_error(actual: str | Column, predicted: str | Column) -> Column:
    """Return the mean absolute error over rows where both values are non-null."""
    return avg(F.abs(column(predicted) - column(actual)))
