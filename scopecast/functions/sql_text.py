"""Helpers for safely rendering identifiers and literals as SQL.

Feature tables have dozens to hundreds of similar columns. Passing Spark one SQL string per column is about
ten times faster than building each expression through calls into the JVM.
"""

import math
import re
from collections.abc import Iterable, Sequence
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .^-]*")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier. The name may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the column with this exact name, without treating dots as nested field access."""
    return col(quote(name)) if isinstance(name, str) else name


def literal(value: str | bool | float) -> str:
    """Return a SQL literal exactly equal to ``value``."""
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, Integral):
        return f"({value})"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def array_sql(expressions: Iterable[str], element_type: str = "double") -> str:
    """Build a SQL array of expressions cast to ``element_type``. The array keeps that type even when empty."""
    elements = ", ".join(
        f"CAST({expression} AS {element_type})" for expression in expressions
    )
    return (
        f"array({elements})" if elements else f"CAST(array() AS ARRAY<{element_type}>)"
    )


def literal_array_sql(values: Iterable, element_type: str = "double") -> str:
    """Build a SQL array of literals, mapping ``None`` to null."""
    elements = ", ".join(
        "NULL" if value is None else literal(value) for value in values
    )
    return f"CAST(array({elements}) AS ARRAY<{element_type}>)"


def literal_array(values: Iterable, element_type: str = "double") -> Column:
    """Return a constant array column."""
    return expr(literal_array_sql(values, element_type))


def balanced_sum_sql(terms: Sequence[str]) -> str:
    """Sum one or more SQL terms as a balanced tree, keeping the expression shallow even with hundreds of terms."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({balanced_sum_sql(terms[:mid])} + {balanced_sum_sql(terms[mid:])})"
