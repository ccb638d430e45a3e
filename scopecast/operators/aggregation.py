"""Aggregations that reduce a one-to-many table to one row per key.

Sums and counts are single hash aggregations. Spark partially aggregates before the shuffle, so even a heavily
skewed key shuffles only one row per task. Rows with a missing key are excluded because they cannot be attributed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
)

from scopecast.functions.aggregates import weighted_mean
from scopecast.functions.hashing import N_FOLDS
from scopecast.functions.sql_text import column, literal, quote
from scopecast.operators.columns import normalize_missing_values, select_columns
from scopecast.operators.encoding import Vocabulary

# Sentinel fold for non-training rows, which can safely use statistics from all folds.
NO_FOLD = -1


def group_sum(df: DataFrame, key: str, names: Sequence[str] | None = None) -> DataFrame:
    """Sum the named columns (default: all non-key) per key. Booleans count true values; all-null groups give 0."""
    names = [name for name in df.columns if name != key] if names is None else names
    valid_df = _select_non_null_key_rows(df, key, names)
    dtypes = dict(valid_df.dtypes)
    sum_exprs = {
        name: (
            f"count_if({quote(name)})"
            if dtypes[name] == "boolean"
            else f"coalesce(sum({quote(name)}), 0)"
        )
        for name in names
    }
    return _aggregate_by_key(valid_df, key, sum_exprs)


def pivot_sum(
    df: DataFrame, key: str, category: str, value: str, vocabulary: Vocabulary
) -> DataFrame:
    """Pivot categories into columns holding the sum of ``value`` per key, with 0 for missing combinations.

    Only keys with a non-null category are returned. Conditional sums need one shuffle, whereas ``pivot`` needs two.
    """
    valid_df = _select_non_null_key_rows(df, key, [category, value]).filter(
        column(category).isNotNull()
    )
    sum_exprs = {
        output_col: f"coalesce(sum(IF({quote(category)} = {literal(code)}, {quote(value)}, NULL)), 0)"
        for code, _, output_col in vocabulary
    }
    return _aggregate_by_key(valid_df, key, sum_exprs)


def sum_by_category(
    df: DataFrame, key: str, category: str, value: str | None = None
) -> DataFrame:
    """Build a ``sums`` map per key, from each of its categories to the sum (or row count if ``value`` is omitted).

    Unlike ``pivot_sum``, this supports any number of categories.
    """
    valid_df = _select_non_null_key_rows(
        df, key, [category, *filter(None, [value])]
    ).filter(column(category).isNotNull())
    total = coalesce(F.sum(column(value)), lit(0)) if value else count("*")
    totals_df = valid_df.groupBy(column(key), column(category)).agg(
        total.alias("_total")
    )
    entries_df = collect_by_key(
        totals_df, key, {"sums": collect_list(struct(column(category), "_total"))}
    )
    return entries_df.withColumn("sums", map_from_entries("sums"))


def weighted_average(df: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """Compute the weighted mean per key, skipping rows missing a value or weight; null if the weights sum to 0."""
    return (
        _select_non_null_key_rows(df, key, [value, weight])
        .groupBy(column(key))
        .agg(weighted_mean(value, weight).alias(value))
    )


def count_rows(
    df: DataFrame, key: str, count_col: str, distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Compute the row count per key, plus an exact distinct count for each ``{alias: column}`` in ``distinct_cols``.

    With multiple ``count(DISTINCT)`` aggregates, Spark duplicates every row for each one and shuffles the copies
    twice. Multiple columns therefore use ``collect_set``, which needs one shuffle. A key's sets cannot spill, so
    those columns should have low cardinality; count ID or free-text columns in separate calls.
    """
    count_template = (
        "CAST(size(collect_set({})) AS BIGINT)"
        if len(distinct_cols) > 1
        else "count(DISTINCT {})"
    )
    count_exprs = {
        name: count_template.format(quote(input_col))
        for name, input_col in distinct_cols.items()
    }
    return _aggregate_by_key(
        _select_non_null_key_rows(df, key, list(distinct_cols.values())),
        key,
        {count_col: "count(*)", **count_exprs},
    )


def collect_by_key(
    df: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Apply aggregates such as ``collect_list``, returning one row per key. ``df`` must have few rows per key.

    ``groupBy`` would sort twice and serialize every list in between. A window sorts once, and a join on the key
    can reuse that sort order.
    """
    key_window = Window.partitionBy(column(key)).orderBy(column(key))
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_cols = [
        aggregate.over(unbounded_window).alias(name)
        for name, aggregate in aggregates.items()
    ]
    return (
        df.select(column(key), *agg_cols, row_number().over(key_window).alias("_no"))
        .filter("_no = 1")
        .drop("_no")
    )


def compute_out_of_fold_sums(
    df: DataFrame,
    group_by: Sequence[str],
    values: Mapping[str, Column],
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """For each group and ``fold``, sum the group's rows in the other folds. ``NO_FOLD`` sums over all folds.

    This is the basis of leakage-free target encoding. Summing the other folds, rather than subtracting the current
    fold from a total, ensures a fold's values cannot affect its own result, even through rounding error.
    """
    fold_sums_df = (
        df.filter(col("fold") != NO_FOLD)
        .groupBy(*group_by, col("fold").alias("_source"))
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
    )
    return (
        fold_sums_df.withColumn(
            "fold", explode(sequence(lit(NO_FOLD), lit(n_folds - 1)))
        )
        .filter(col("fold") != col("_source"))
        .groupBy(*group_by, "fold")
        .agg(*[F.sum(name).alias(name) for name in values])
    )


def _select_non_null_key_rows(
    df: DataFrame, key: str, names: Sequence[str]
) -> DataFrame:
    return normalize_missing_values(select_columns(df, [key, *names])).filter(
        column(key).isNotNull()
    )


def _aggregate_by_key(
    df: DataFrame, key: str, aggregates: Mapping[str, str]
) -> DataFrame:
    if not aggregates:
        return df.select(column(key)).distinct()
    return df.groupBy(column(key)).agg(
        *[expr(f"{sql} AS {quote(name)}") for name, sql in aggregates.items()]
    )
