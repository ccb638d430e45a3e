"""Streaming ingestion of CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from scopecast.operators.small import create_small_df
from scopecast.schema import INPUT_TABLES
from scopecast.session import materialize
from scopecast.sources.csv_lines import (
    validate_lines,
    split_valid_and_rejected,
    count_by_status,
)
from scopecast.sources.deliveries import stream_deliveries, add_line_numbers
from scopecast.sources.storage import resolve_output_dir
from scopecast.sources.versions import VersionedTable
from scopecast.streaming.runner import append_idempotent, run_available_now


def stream_csv_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive, and record each file's accepted and rejected line counts in ``ledger``.

    Valid rows are appended to a typed table per input and rejected rows to a quarantine table, so a bad file never
    blocks the rest.
    """
    ingest_dir = f"{resolve_output_dir(spark, output_dir)}/ingested"

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        validated = materialize(validate_lines(add_line_numbers(lines), INPUT_TABLES))
        valid, rejected = split_valid_and_rejected(validated, INPUT_TABLES)
        append_idempotent(
            {**valid, "quarantine": rejected, "ledger": count_by_status(validated)},
            ingest_dir,
            batch_id,
        )

    run_available_now(
        stream_deliveries(spark, data_dir), ingest_batch, f"{ingest_dir}/_progress"
    )
    ledger = VersionedTable(spark, f"{ingest_dir}/ledger")
    if not ledger.exists():
        return count_by_status(
            create_small_df(
                spark, [], "file_id bigint, input_name string, status string"
            )
        )
    return ledger.read()
