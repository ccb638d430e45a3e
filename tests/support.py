"""Test helpers for running jobs on a data directory and comparing their results."""

from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from scopecast.plans.shared_sql import FEATURES_LONG, SECTOR_WEIGHTS
from scopecast.schema import SCHEMAS


class DataSet:
    """A test data directory, accessible from Spark jobs, DuckDB and pandas."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = str(folder)
        self.database = duckdb.connect()
        self.database.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = folder / f"{name}.parquet"
            if path.exists():
                self.database.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)

    def run(
        self, job: Callable[..., DataFrame], output_dir: Path | None = None
    ) -> pd.DataFrame:
        args = [str(output_dir)] if output_dir else []
        return to_pandas(job(self.spark, self.folder, *args))

    def sql(self, statement: str) -> pd.DataFrame:
        return self.database.sql(statement).to_arrow_table().to_pandas()

    def sector_sql(self, statement: str) -> pd.DataFrame:
        return self.sql(f"WITH {SECTOR_WEIGHTS} {statement}")

    @cached_property
    def candidates(self) -> list[str]:
        return list(
            self.sql(
                f"WITH {FEATURES_LONG} FROM candidates ORDER BY feature_no"
            ).feature_name
        )

    @cached_property
    def selected(self) -> list[str]:
        return list(
            self.sql(
                f"WITH {FEATURES_LONG} FROM chosen ORDER BY feature_no"
            ).feature_name
        )

    @cached_property
    def companies(self) -> pd.DataFrame:
        """All companies with their candidate features, region and country codes, fold and targets."""
        long_df = self.sql(f"WITH {FEATURES_LONG} FROM all_cells")
        wide_df = long_df.pivot(
            index=["company_set", "entity_id", "has_sectors"],
            columns="feature_name",
            values="value",
        )
        attributes_df = self.sector_sql(
            "SELECT company_set, entity_id, fold, COLUMNS('.*_code|target.*') "
            "FROM companies LEFT JOIN folds USING (entity_id)"
        )
        return wide_df.reset_index().merge(
            attributes_df, on=["company_set", "entity_id"]
        )

    @property
    def train(self) -> pd.DataFrame:
        return self.companies.query("company_set == 'train' and has_sectors")

    @property
    def holdout(self) -> pd.DataFrame:
        return self.companies.query("company_set == 'holdout' and has_sectors")

    def weight_matrix(self, level: int) -> pd.DataFrame:
        """Pivot sector weights to one row per company and one column per sector."""
        weights = self.sector_sql(f"FROM weights WHERE nace_level = {level}")
        return weights.pivot(
            index="entity_id", columns="sector_code", values="weight"
        ).fillna(0)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: pd.DataFrame,
    expected: pd.DataFrame | Sequence[tuple],
    rtol: float = 1e-9,
    atol: float = 1e-9,
) -> None:
    """Assert that rows match in any order. ``expected`` is a DataFrame with the same columns or a list of tuples."""
    if not isinstance(expected, pd.DataFrame):
        expected = pd.DataFrame(list(expected), columns=actual.columns)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_columns = [name for name in actual if actual[name].dtype == float]
    sort_columns = [
        name for name in actual if name not in float_columns
    ] + float_columns
    expected = expected.astype(dict.fromkeys(float_columns, float))
    actual, expected = (
        df.sort_values(sort_columns).reset_index(drop=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, check_names=False, rtol=rtol, atol=atol
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written when ``df`` was collected."""

    def count_records_written(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_records_written(children.apply(index))
            for index in range(children.size())
        )

    return count_records_written(df._jdf.queryExecution().executedPlan())
