"""Helpers for moving small results, such as vocabularies and coefficients, between the executors and the driver."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scopecast.functions.hashing import SEED, random_sort_key


class ResultTooLargeError(ValueError):
    """Raised when a result collected to the driver exceeds its row limit."""


class CollectLimit(NamedTuple):
    """A limit on results collected to the driver. It can be raised through a Spark config key if memory allows."""

    setting: str
    default: int
    what: str

    def collect(self, df: DataFrame, rows_per_item: int = 1) -> list[Row]:
        """Collect all rows of ``df``, allowing up to the configured limit times ``rows_per_item``."""
        max_items = int(df.sparkSession.conf.get(self.setting, str(self.default)))
        return collect_bounded(
            df, max_items * rows_per_item, f"{self.what} (see {self.setting})"
        )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows of ``df``. Raises ``ResultTooLargeError`` above ``max_rows`` instead of truncating."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ResultTooLargeError(
            f"Expected at most {max_rows:,} {description}, but there are more."
        )
    return rows


def collect_sample(
    df: DataFrame, key: str, columns: Sequence[str], size: int, seed: int = SEED
) -> list[Row]:
    """Collect ``columns`` from about ``size`` rows, sampled by unique key, to initialize an exact algorithm."""
    fraction = size / max(df.count(), 1)
    sample = df.where(F.abs(random_sort_key(key, seed) / 2.0**63) <= fraction)
    return collect_bounded(sample.select(*columns), 2 * size + 100, "sampled rows")


def rows_to_arrow(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Convert row tuples to an Arrow table."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Convert a few row tuples to a DataFrame that Spark can read without starting Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        rows_to_arrow(rows, to_arrow_schema(spark_schema)), spark_schema
    )
