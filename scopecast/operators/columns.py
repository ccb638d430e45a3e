"""Operators to select, rename, fill and reshape columns. None of them triggers a shuffle."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from scopecast.functions.sql_text import (
    array_sql,
    column,
    literal,
    literal_array,
    quote,
)

_FLOAT_TYPES = ("float", "double")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``KeyError`` if any named column is missing. Matching is case-sensitive."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise KeyError(f"No such columns: {missing_cols}. The table has {df.columns}.")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(df, names)
    return df.selectExpr(*map(quote, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Unknown names raise an error, so a typo cannot leak a label into the features."""
    require_columns(df, names)
    return select_columns(df, [name for name in df.columns if name not in names])


def select_by_regex(df: DataFrame, pattern: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep``, then columns whose name contains a match. Unlike ``colRegex``, this is case-sensitive."""
    matched_cols = [
        name for name in df.columns if name not in keep and re.search(pattern, name)
    ]
    return select_columns(df, [*keep, *matched_cols])


def select_by_substring(
    df: DataFrame, substring: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, then columns whose name contains ``substring``."""
    return select_by_regex(df, re.escape(substring), keep)


def affix_columns(
    df: DataFrame, prefix: str = "", suffix: str = "", keep: Sequence[str] = ()
) -> DataFrame:
    """Add a prefix and a suffix to every column name not in ``keep``."""
    return df.toDF(
        *[name if name in keep else f"{prefix}{name}{suffix}" for name in df.columns]
    )


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column order."""
    require_columns(df, expressions)
    return df.selectExpr(
        *[
            f"{expressions.get(name, quote(name))} AS {quote(name)}"
            for name in df.columns
        ]
    )


def normalize_missing_values(df: DataFrame) -> DataFrame:
    """Convert empty strings, NaN and infinite values to null."""
    expressions = {}
    for name, data_type in df.dtypes:
        if data_type == "string":
            expressions[name] = f"IF({quote(name)} != '', {quote(name)}, NULL)"
        elif data_type in _FLOAT_TYPES:
            expressions[name] = (
                f"IF(abs({quote(name)}) < {literal(float('inf'))}, {quote(name)}, NULL)"
            )
    return replace_columns(df, expressions)


def drop_null_rows(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any named column. Unlike ``dropna``, this skips checks on non-nullable columns."""
    predicates = [
        f"{quote(name)} IS NOT NULL" for name in names if df.schema[name].nullable
    ]
    return df.filter(" AND ".join(predicates)) if predicates else df


def fill_null(df: DataFrame, names: Sequence[str], value: float = 0) -> DataFrame:
    """Replace null and NaN in the named numeric or boolean columns, preserving their types."""
    require_columns(df, names)
    dtypes = dict(df.dtypes)
    expressions = {}
    for name in names:
        input_expr = (
            f"nanvl({quote(name)}, NULL)"
            if dtypes[name] in _FLOAT_TYPES
            else quote(name)
        )
        expressions[name] = (
            f"coalesce({input_expr}, CAST({literal(value)} AS {dtypes[name]}))"
        )
    return replace_columns(df, expressions)


def fill_nulls_by_substring(
    df: DataFrame, substring: str, value: float = 0
) -> DataFrame:
    """Replace null and NaN in every column whose name contains ``substring``."""
    return fill_null(df, [name for name in df.columns if substring in name], value)


def log_transform(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Apply ``log1p`` to the named columns to reduce right skew. Negative values become null."""
    return replace_columns(
        df,
        {name: f"IF({quote(name)} >= 0, log1p({quote(name)}), NULL)" for name in names},
    )


def inverse_log_transform(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Invert ``log_transform``, restoring the named columns to their original scale."""
    return replace_columns(df, {name: f"expm1({quote(name)})" for name in names})


def unpivot_features(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Mapping[str, str] | Sequence[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot features to long format: ``id_cols``, ``feature_name``, zero-based ``feature_no`` and ``value``.

    ``features`` is a list of columns, or a mapping from each column to its output feature name.
    """
    names = features.values() if isinstance(features, Mapping) else features
    exploded_df = df.selectExpr(
        *map(quote, id_cols),
        f"posexplode({array_sql(map(quote, features), value_type)}) AS (feature_no, value)",
    )
    return exploded_df.select(
        *map(column, id_cols), feature_name(names), "feature_no", "value"
    )


def feature_name(names: Iterable[str]) -> Column:
    """Look up the feature name at index ``feature_no``."""
    return literal_array(names, "string")[col("feature_no")].alias("feature_name")


def stack(
    df: DataFrame,
    id_cols: Sequence[str],
    key_col: str,
    cols_by_key: Mapping[object, Mapping[str, Column]],
) -> DataFrame:
    """Explode each row into one row per entry of ``cols_by_key``, storing the entry's key in ``key_col``."""
    structs = [
        struct(
            lit(key).alias(key_col),
            *[value.alias(name) for name, value in cols.items()],
        )
        for key, cols in cols_by_key.items()
    ]
    return df.select(*map(column, id_cols), inline(array(*structs)))
