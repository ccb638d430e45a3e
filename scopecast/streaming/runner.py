"""Run streaming queries with the available-now trigger and idempotent sinks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from scopecast.operators.small import create_small_df
from scopecast.session import run_concurrently
from scopecast.sources.versions import VersionedTable


def run_available_now(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Call ``handle_batch`` with each batch's new or updated rows until all available data is processed.

    Offsets and state are stored in ``checkpoint_dir``. After a crash, the last batch is replayed with the same id.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def upsert_stream(changes: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Upsert a streaming aggregate into a versioned table. The stream emits full rows, so replays are idempotent."""
    table = VersionedTable(changes.sparkSession, path, key)
    run_available_now(
        changes,
        lambda batch, batch_id: table.upsert(batch, batch_id=batch_id),
        f"{path}/_progress",
    )
    return (
        table.read()
        if table.exists()
        else create_small_df(changes.sparkSession, [], changes.schema)
    )


def append_idempotent(
    outputs: Mapping[str, DataFrame], output_dir: str, batch_id: int
) -> None:
    """Append each output to its named table, skipping tables that have already committed this batch."""

    def append(name: str) -> None:
        table = VersionedTable(outputs[name].sparkSession, f"{output_dir}/{name}")
        if table.notes.get("batch_id", -1) < batch_id:
            table.append(outputs[name], batch_id=batch_id)

    run_concurrently(next(iter(outputs.values())).sparkSession, append, outputs)
