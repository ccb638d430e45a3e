"""Categorical feature encoding.

A vocabulary is fitted once and then applied to any DataFrame, so training and scoring always get the same
columns. Values are matched exactly; null and empty values never produce a feature.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
)

from scopecast.functions.sql_text import column, literal, literal_array, quote
from scopecast.operators.columns import normalize_missing_values, require_columns
from scopecast.operators.joins import LookupTable
from scopecast.operators.ranking import add_row_numbers
from scopecast.operators.small import CollectLimit, create_small_df

MAX_CATEGORIES = CollectLimit(
    "spark.scopecast.maxCategories",
    4096,
    "categories to make columns of, where encode_sparse takes any number",
)
# Vocabularies up to this size are indexed on the driver, avoiding a distributed sort.
# Larger ones are cross joined in blocks of this size.
CATEGORIES_PER_BLOCK = 4096


class Category(NamedTuple):
    """A category value with its feature name and output column.

    ``name`` and ``column`` differ only when names would collide in Spark, as with ``sect_C`` and ``sect_c``,
    or when the name has characters other than letters, digits and underscores.
    """

    value: str | int
    name: str
    column: str


Vocabulary = tuple[Category, ...]


def build_vocabulary(
    values: Iterable[str | int], prefix: str = "", suffix: str = ""
) -> Vocabulary:
    """Build a vocabulary from the distinct values, sorting strings by code point and numbers numerically."""
    categories, used_names = [], set()
    for value in sorted(set(values)):
        name = f"{prefix}{value}{suffix}"
        sanitized_name = candidate = re.sub(r"[^A-Za-z0-9_]", "_", name)
        counter = 1
        while candidate.lower() in used_names:
            counter += 1
            candidate = f"{sanitized_name}__{counter}"
        used_names.add(candidate.lower())
        categories.append(Category(value, name, candidate))
    return tuple(categories)


def get_feature_names(vocabulary: Vocabulary) -> dict[str, str]:
    """Map each output column to its feature name, in vocabulary order."""
    return {category.column: category.name for category in vocabulary}


def collect_distinct_values(sources: Sequence[tuple[DataFrame, str]]) -> list[list]:
    """Collect the distinct values of each ``(df, column)`` pair in a single Spark job."""
    aliases = [f"value_{index}" for index in range(len(sources))]
    dfs = [
        df.select(column(name).alias(alias))
        for (df, name), alias in zip(sources, aliases, strict=True)
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    distinct_df = normalize_missing_values(union_df).dropna(how="all").distinct()
    rows = MAX_CATEGORIES.collect(distinct_df)
    return [[row[alias] for row in rows if row[alias] is not None] for alias in aliases]


def fit_vocabulary(
    df: DataFrame, name: str, prefix: str | None = None, suffix: str = ""
) -> Vocabulary:
    """Fit a vocabulary on one column. Features are named ``<column>_<value>`` unless a prefix is given."""
    (values,) = collect_distinct_values([(df, name)])
    return build_vocabulary(values, f"{name}_" if prefix is None else prefix, suffix)


def one_hot_encode(
    df: DataFrame, name: str, vocabulary: Vocabulary, keep_source: bool = False
) -> DataFrame:
    """Append one boolean column per category. A null or unseen value is false in all of them."""
    require_columns(df, [name])
    passthrough_cols = [
        quote(col_name) for col_name in df.columns if keep_source or col_name != name
    ]
    indicators = [
        f"{quote(name)} <=> {literal(value)} AS {quote(output_col)}"
        for value, _, output_col in vocabulary
    ]
    return df.selectExpr(*passthrough_cols, *indicators)


def encode_sparse(df: DataFrame, name: str, train_df: DataFrame) -> DataFrame:
    """Add the category index ``feature_no`` and category count ``n_features``, using the values in ``train_df``.

    This sparse one-hot encoding stores only the index of the active indicator, so it supports any number of
    categories. ``feature_no`` is null for a null or unseen value.
    """
    distinct_df, local_values = _get_distinct_values(train_df, name)
    if local_values is not None:
        rows = [(value, index) for index, value in enumerate(local_values)]
        lookup_df = create_small_df(
            df.sparkSession,
            rows,
            f"{quote(name)} {distinct_df.dtypes[0][1]}, feature_no int",
        )
        encoded_df = df.join(broadcast(lookup_df), name, "left")
        n_features = len(rows)
    else:
        indexed_df = add_row_numbers(distinct_df, [name])
        lookup = LookupTable(
            indexed_df.select(name, col("position").cast("int").alias("feature_no")),
            [name],
        )
        encoded_df = lookup.join(df)
        n_features = lookup.n_rows
    return encoded_df.select(
        *map(column, df.columns), "feature_no", lit(n_features).alias("n_features")
    )


def cross_join_categories(df: DataFrame, name: str, train_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with the distinct values of column ``name`` in ``train_df``.

    Adds ``category`` and its index ``feature_no``. The long-format output supports any number of categories.
    """
    distinct_df, local_values = _get_distinct_values(train_df, name)
    if local_values is not None:
        return df.select(
            "*",
            posexplode(literal_array(local_values, distinct_df.dtypes[0][1])).alias(
                "feature_no", "category"
            ),
        )
    entry = struct(
        col("position").cast("int").alias("feature_no"), column(name).alias("category")
    )
    by_block = add_row_numbers(distinct_df, [name]).groupBy(
        expr(f"position DIV {CATEGORIES_PER_BLOCK} AS _block")
    )
    lookup = LookupTable(
        by_block.agg(collect_list(entry).alias("_entries")), ["_block"]
    )
    exploded_df = df.withColumn(
        "_block", explode(sequence(lit(0).cast("bigint"), lit(lookup.n_rows - 1)))
    )
    return lookup.join(exploded_df, "inner").select(
        *map(column, df.columns), inline("_entries")
    )


def _get_distinct_values(df: DataFrame, name: str) -> tuple[DataFrame, list | None]:
    """Return a column's distinct values as a DataFrame and as a sorted list (``None`` if they exceed one block)."""
    distinct_df = normalize_missing_values(df.select(column(name))).dropna().distinct()
    local_values = [value for (value,) in distinct_df.take(CATEGORIES_PER_BLOCK + 1)]
    return distinct_df, (
        sorted(local_values) if len(local_values) <= CATEGORIES_PER_BLOCK else None
    )
