"""Sort a corpus into contiguous shards of roughly equal byte size.

Shard boundaries depend only on the data, so per-shard results are deterministic across clusters and retries.
Spark's built-in range partitioning samples rows, so its boundaries vary between runs and ignore row size.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    xxhash64,
)

from scopecast.functions.sql_text import column
from scopecast.llm.batches import ROW_BYTES, split_by_label_runs
from scopecast.llm.documents import sanitized_text
from scopecast.operators.ranking import add_running_totals
from scopecast.session import PARTITIONS_SETTING, materialize

MIN_SHARD_BYTES = 1 << 20
# Shards grow to stay within this count, so one value per shard takes at most 8 MB and a few such arrays can be broadcast.
MAX_SHARDS = 1 << 20

_SORT_COLUMNS = ("place", "tie", "content")


class Shards(NamedTuple):
    """Globally sorted ``rows`` with columns ``shard``, ``doc_id`` and ``text``. No shard spans partitions."""

    rows: DataFrame
    shard_bytes: int


def sort_into_shards(
    docs: DataFrame, order_by: str = "doc_id", min_bytes: int = MIN_SHARD_BYTES
) -> Shards:
    """Sort documents into shards by an integer column, shuffling the text only once.

    Ties are broken by id, then by text hash. Tied rows may span shards; only exact duplicate rows are guaranteed to
    share one. A null sort value or id is replaced by the text hash for ordering.
    """
    text_hash = xxhash64("text")
    leading_keys = [
        coalesce(column(name).cast("bigint"), text_hash)
        for name in (order_by, "doc_id")
    ]
    sort_keys = [
        key.alias(name)
        for key, name in zip([*leading_keys, text_hash], _SORT_COLUMNS, strict=True)
    ]
    n_bytes = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
    sizes = materialize(docs.groupBy(*sort_keys).agg(F.sum(n_bytes).alias("n_bytes")))
    shard_bytes = max(
        min_bytes,
        math.ceil((sizes.agg(F.sum("n_bytes")).first()[0] or 0) / (MAX_SHARDS - 1)),
    )
    boundaries = add_running_totals(
        sizes, _SORT_COLUMNS, {"reached": "n_bytes"}
    ).filter(f"reached % {shard_bytes} < n_bytes")
    upper_bounds = np.sort(
        _to_record_array(boundaries.select(*_SORT_COLUMNS).toArrow().columns)
    )
    broadcast_bounds = docs.sparkSession.sparkContext.broadcast(upper_bounds)

    @arrow_udf("bigint")
    def assign_shard(
        sort_values: pa.Array, tiebreakers: pa.Array, text_hashes: pa.Array
    ) -> pa.Array:
        return pa.array(
            np.searchsorted(
                broadcast_bounds.value,
                _to_record_array([sort_values, tiebreakers, text_hashes]),
            )
        )

    n_shards = len(upper_bounds) + 1
    n_partitions = min(n_shards, int(docs.sparkSession.conf.get(PARTITIONS_SETTING)))
    sharded_df = (
        docs.select(*sort_keys, col("doc_id").cast("bigint"), sanitized_text())
        .withColumn("shard", assign_shard(*_SORT_COLUMNS))
        .repartitionById(
            n_partitions, expr(f"CAST(shard * {n_partitions} DIV {n_shards} AS INT)")
        )
        .sortWithinPartitions(*_SORT_COLUMNS, "text")
    )
    return Shards(sharded_df.select("shard", "doc_id", "text"), shard_bytes)


def iter_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily yield each shard id and its record batches from one partition of ``Shards.rows``."""
    runs = (
        run
        for batch in batches
        for run in split_by_label_runs(batch, batch["shard"].to_numpy())
    )
    for shard_id, shard_runs in groupby(runs, itemgetter(0)):
        yield shard_id, map(itemgetter(1), shard_runs)


def _to_record_array(keys: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Combine the key columns into a structured array whose records compare lexicographically."""
    return np.asarray(
        np.rec.fromarrays([key.to_numpy() for key in keys], names=_SORT_COLUMNS)
    )
