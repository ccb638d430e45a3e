"""Expressions on sparse vectors stored as arrays of ``(position, value)``. Cost scales with the entry count."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from scopecast.functions.sql_text import array_sql, literal_array_sql, literal, quote


def dot(vector_col: str, weights: np.ndarray) -> Column:
    """Return the dot product with a constant dense vector."""
    return expr(
        _sum_over_entries(vector_col, f"entry.value * {_element_at_position(weights)}")
    )


def squared_distances(vector_col: str, points: np.ndarray) -> Column:
    """Return an array of squared Euclidean distances to a small set of dense points."""
    distances = [
        _sum_over_entries(
            vector_col,
            f"entry.value * (entry.value - 2 * {_element_at_position(point)})",
            start=point @ point,
        )
        for point in points
    ]
    return expr(array_sql(f"greatest({distance}, 0D)" for distance in distances))


def _element_at_position(values: np.ndarray) -> str:
    return f"{literal_array_sql(values)}[entry.position]"


def _sum_over_entries(vector_col: str, term_sql: str, start: float = 0.0) -> str:
    return f"aggregate({quote(vector_col)}, {literal(start)}, (total, entry) -> total + {term_sql})"
