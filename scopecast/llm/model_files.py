"""Persist fitted models so that new corpora can be scored without the training data."""

import io
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from scopecast.sources.versions import VersionedTable, save_rows


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray | list]
) -> None:
    """Save a model's arrays as a new Parquet table version, with one row per array serialized in ``.npy`` format."""
    rows = []
    for name, array in arrays.items():
        buffer = io.BytesIO()
        np.save(buffer, array, allow_pickle=False)
        rows.append((name, buffer.getvalue()))
    save_rows(spark, rows, "name string, content binary", path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays from the latest saved version, keyed by name."""
    rows = VersionedTable(spark, path).read().collect()
    return {
        name: np.load(io.BytesIO(content), allow_pickle=False) for name, content in rows
    }
