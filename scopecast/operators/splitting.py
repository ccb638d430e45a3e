"""Random splits with exact sizes. They depend only on the keys and the seed, not on partitioning or row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from scopecast.functions.hashing import N_FOLDS, SEED, random_sort_key
from scopecast.operators.ranking import add_row_numbers


def assign_balanced_folds(
    df: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign ``fold`` round-robin in random row order. Fold sizes differ by at most one, with larger folds first."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    fold = (col("position") % n_folds).cast("int")
    return _add_random_row_numbers(df, key, (), seed).select(
        *df.columns, fold.alias("fold")
    )


def stratified_split(
    df: DataFrame, key: str, strata: Sequence[str], fraction: float, seed: int = SEED
) -> DataFrame:
    """Add ``stratum_size`` and ``in_validation``, true for ``fraction`` of each stratum, rounded to the nearest row."""
    if not 0 <= fraction <= 1:
        raise ValueError("The fraction must lie between 0 and 1.")
    in_validation = col("position") < floor(col("group_size") * fraction + 0.5)
    return _add_random_row_numbers(df, key, strata, seed).select(
        *df.columns,
        col("group_size").alias("stratum_size"),
        in_validation.alias("in_validation")
    )


def _add_random_row_numbers(
    df: DataFrame, key: str, strata: Sequence[str], seed: int
) -> DataFrame:
    return add_row_numbers(
        df.withColumn("_draw", random_sort_key(key, seed)), ["_draw", key], strata
    )
