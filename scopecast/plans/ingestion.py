"""Jobs that ingest raw, possibly malformed CSV files into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scopecast.schema import CHILD_TABLES, COMPANY_TABLES
from scopecast.session import run_concurrently
from scopecast.sources.csv_lines import (
    validate_lines,
    infer_column_types,
    split_valid_and_rejected,
)
from scopecast.sources.deliveries import read_deliveries
from scopecast.sources.storage import materialize_as_parquet, resolve_output_dir
from scopecast.sources.versions import VersionedTable


def ingest_company_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw train and holdout files into typed tables and quarantine malformed lines with a rejection reason.

    Returns every data line with its status and, if it was accepted, its typed fields.
    """
    return ingest(
        read_deliveries(spark, data_dir),
        COMPANY_TABLES,
        resolve_output_dir(spark, output_dir),
        "company",
    )


def ingest_child_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw sector, activity and goal files into typed tables and quarantine malformed lines."""
    return ingest(
        read_deliveries(spark, data_dir),
        CHILD_TABLES,
        resolve_output_dir(spark, output_dir),
        "child",
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's schema from all its values and report what makes a column fall back to string."""
    return infer_column_types(read_deliveries(spark, data_dir))


def ingest(
    lines_df: DataFrame, table_names: Sequence[str], output_dir: str, prefix: str
) -> DataFrame:
    """Parse the lines once, then concurrently write one table per input and a ``<prefix>_quarantine`` table."""
    spark = lines_df.sparkSession
    validated_df = materialize_as_parquet(validate_lines(lines_df, table_names))
    valid_dfs, rejected_df = split_valid_and_rejected(validated_df, table_names)
    outputs = {**valid_dfs, f"{prefix}_quarantine": rejected_df}
    run_concurrently(
        spark,
        lambda name: VersionedTable(spark, f"{output_dir}/{name}").replace(
            outputs[name]
        ),
        outputs,
    )
    return validated_df.drop("line_text")
