"""Log transforms for revenue and emissions, which both span many orders of magnitude."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import log1p

from scopecast.functions.values import non_negative, positive_or_null
from scopecast.operators.columns import log_transform
from scopecast.schema import TARGETS

SIZE_COLUMNS = ("revenue", *TARGETS)


def to_log_scale(df: DataFrame) -> DataFrame:
    """Apply ln(1 + x) to any revenue and target columns. Non-positive revenue and negative targets become null."""
    size_cols = [name for name in SIZE_COLUMNS if name in df.columns]
    return log_transform(
        (
            df.withColumn("revenue", positive_or_null("revenue"))
            if "revenue" in size_cols
            else df
        ),
        size_cols,
    )


def with_log_sizes(df: DataFrame) -> DataFrame:
    """Add ``log_<name>`` for each of ``SIZE_COLUMNS``. Invalid values become null in both the raw and log columns."""
    cleaned_cols = {"revenue": positive_or_null("revenue")} | {
        target: non_negative(target) for target in TARGETS
    }
    return df.withColumns(
        cleaned_cols
        | {f"log_{name}": log1p(value) for name, value in cleaned_cols.items()}
    )


def log_column_names(names: Iterable[str]) -> list[str]:
    """Replace any ``SIZE_COLUMNS`` in ``names`` with the corresponding log columns from ``with_log_sizes``."""
    return [f"log_{name}" if name in SIZE_COLUMNS else name for name in names]
