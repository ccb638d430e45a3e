"""Incremental exact deduplication of a corpus ingested in batches. Whitespace is ignored when comparing texts.

Each batch is deduplicated by SHA-256 digest and saved as an immutable snapshot: its distinct texts bucketed by
digest, plus one binary fuse filter per bucket. A later batch probes the filters of earlier snapshots using only its
digests. The few candidate matches are joined to the stored texts and verified byte for byte. Both sides of that
join are already bucketed, so each text is shuffled only once.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    replace,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from scopecast.llm.batches import flatten_column
from scopecast.llm.documents import WHITESPACE_BYTES, filter_by_row_keys, row_key
from scopecast.llm.fuse_filter import FuseFilter
from scopecast.operators.joins import join_lookup
from scopecast.operators.small import create_small_df
from scopecast.session import PARTITIONS_SETTING, materialize
from scopecast.sources.storage import scratch_folder
from scopecast.sources.versions import get_latest_version, new_version

# Limit on the incoming digests one task checks against a filter. Larger buckets are salted by the ``lane`` column.
DIGESTS_PER_LANE = 2_000_000

_TEXTS_SCHEMA = "digest binary, doc_id bigint, normalised string"
_FILTERS_SCHEMA = "bucket int, seed bigint, segment_length bigint, table binary"
_MATCHES_SCHEMA = "digest binary, doc_id bigint, snapshot int, earlier_id bigint"


class Snapshot:
    """The persisted distinct texts of one batch and their binary fuse filters."""

    def __init__(self, spark: SparkSession, path: str):
        version = get_latest_version(spark, path)
        self.spark = spark
        self.folder = version.folder
        self.n_buckets = version.notes["n_buckets"]

    @classmethod
    def write(
        cls, batch: DataFrame, path: str, n_buckets: int | None = None
    ) -> "Snapshot":
        """Deduplicate a batch and write it as a snapshot.

        ``n_buckets`` defaults to the number of shuffle partitions. Use the same value for later batches.
        Each text is stored under the id of its top-ranked row: longest original text first, then lowest id.
        """
        spark = batch.sparkSession
        n_buckets = n_buckets or int(spark.conf.get(PARTITIONS_SETTING))
        deduplicated = (
            _digested(batch)
            .groupBy("digest")
            .agg(F.min(struct("rank", "normalised")).alias("best"))
        )
        texts = deduplicated.select("digest", "best.rank.doc_id", "best.normalised")
        with new_version(
            spark, path, n_buckets=n_buckets
        ) as folder, _temporary_table_name(spark) as name:
            texts.write.bucketBy(n_buckets, "digest").saveAsTable(
                name, format="parquet", path=f"{folder}/texts"
            )
            buckets = _read_digests(spark, folder, n_buckets).groupBy("bucket")
            buckets.applyInArrow(_build_filter, _FILTERS_SCHEMA).write.parquet(
                f"{folder}/filters"
            )
        return cls(spark, path)

    def texts(self) -> DataFrame:
        """Read ``digest``, ``doc_id`` and ``normalised`` as a bucketed table, so joins on digest avoid a shuffle."""
        location = f"{self.folder}/texts".replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_TEXTS_SCHEMA}) USING parquet "
                f"CLUSTERED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    def screen(self, incoming: "Snapshot") -> DataFrame:
        """Return each incoming ``digest`` that matches this snapshot's filters. May include false positives."""
        digests = _read_digests(self.spark, incoming.folder, self.n_buckets)
        n_salts = max(1, math.ceil(digests.count() / self.n_buckets / DIGESTS_PER_LANE))
        filters = self.spark.read.schema(_FILTERS_SCHEMA).parquet(
            f"{self.folder}/filters"
        )
        replicated_filters = filters.withColumn(
            "lane", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        salted_digests = digests.withColumn(
            "lane", pmod(xxhash64("digest"), n_salts).cast("int")
        )
        cogrouped = salted_digests.groupBy("bucket", "lane").cogroup(
            replicated_filters.groupBy("bucket", "lane")
        )
        return cogrouped.applyInArrow(_apply_filter, "digest binary")

    def seen_in(self, earlier_snapshots: Sequence["Snapshot"]) -> DataFrame:
        """Find this snapshot's texts that have a byte-for-byte match in an earlier snapshot.

        Returns ``digest``, ``doc_id``, the index of the first matching ``snapshot`` in ``earlier_snapshots``, and
        the text's id in that snapshot as ``earlier_id``.
        """
        matches = [create_small_df(self.spark, [], _MATCHES_SCHEMA)]
        for index, snapshot in enumerate(earlier_snapshots):
            candidates = self.texts().join(
                snapshot.screen(self).hint("merge"), "digest", "left_semi"
            )
            stored_texts = (
                snapshot.texts().toDF("digest", "earlier_id", "stored").hint("merge")
            )
            # Use BETWEEN because Spark would treat an equality as a second join key and shuffle both sides.
            verified = candidates.join(stored_texts, "digest").filter(
                "normalised BETWEEN stored AND stored"
            )
            matches.append(
                verified.select("digest", "doc_id", lit(index), "earlier_id")
            )
        first_match_aggs = [
            F.min("snapshot").alias("snapshot"),
            min_by("earlier_id", "snapshot").alias("earlier_id"),
        ]
        return (
            reduce(DataFrame.union, matches)
            .groupBy("digest", "doc_id")
            .agg(*first_match_aggs)
        )


def find_exact_duplicates(batches: Sequence[DataFrame]) -> DataFrame:
    """Process one or more batches in order and assign every row to its duplicate group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key``. Exactly one row per
    group is kept across all batches: the one with the most code points, then the lowest id (nulls last), with
    remaining ties broken arbitrarily. Null, empty and whitespace-only texts form a single group.
    """
    spark = batches[0].sparkSession
    with scratch_folder(spark) as scratch_dir:
        snapshots = [
            Snapshot.write(batch, f"{scratch_dir}/{index}")
            for index, batch in enumerate(batches)
        ]
        matches = materialize(
            _union_with_batch_index(
                [
                    snapshot.seen_in(snapshots[:index])
                    for index, snapshot in enumerate(snapshots)
                ]
            )
        )
    rows = _union_with_batch_index(
        [_digested(batch).drop("normalised") for batch in batches]
    )
    rows = materialize(
        rows.withColumn(
            "rank", col("rank").withField("row", monotonically_increasing_id())
        )
    )
    # This window sees at most one row per text and batch, regardless of how many duplicates there are.
    group_window = Window.partitionBy("digest", coalesce("snapshot", "batch"))
    duplicate_groups = (
        rows.groupBy("batch", "digest")
        .agg(F.min("rank").alias("best"), count("*").alias("n_rows"))
        .join(matches.hint("merge"), ["batch", "digest"], "left")
        .withColumns(
            {
                "best": F.min("best").over(group_window),
                "group_size": F.sum("n_rows").over(group_window),
            }
        )
        .filter(col("group_size") > 1)
        .select("batch", "digest", "n_rows", "best", "group_size")
    )
    best_rank = coalesce("best", "rank")
    return join_lookup(
        rows, duplicate_groups, ["batch", "digest"], uses="n_rows"
    ).select(
        "rank.doc_id",
        best_rank["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (best_rank["row"] == col("rank.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def split_into_batches(docs: DataFrame, n_batches: int = 2) -> list[DataFrame]:
    """Split a full corpus into batches by hash of ``doc_id``. More batches reduce peak shuffle space."""
    return [
        docs.filter(pmod(xxhash64("doc_id"), n_batches) == index)
        for index in range(n_batches)
    ]


def drop_exact_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their original columns."""
    return filter_by_row_keys(
        docs, find_exact_duplicates(split_into_batches(docs, n_batches)).filter("kept")
    )


def _digested(docs: DataFrame) -> DataFrame:
    """Compute ``row_key``, the ``normalised`` text, its ``digest``, and a ``rank`` (the lowest-ranked row is kept)."""
    text = coalesce(col("text"), lit(""))
    doc_id = col("doc_id").cast("bigint")
    normalised = reduce(
        lambda acc, char: replace(acc, lit(char)), WHITESPACE_BYTES.decode(), text
    )
    rank = struct(
        (-length(text)).alias("shortness"),
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
    )
    ranked = docs.select(row_key(), rank.alias("rank"), normalised.alias("normalised"))
    return ranked.withColumn("digest", unhex(sha2("normalised", 256)))


def _union_with_batch_index(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [table.withColumn("batch", lit(index)) for index, table in enumerate(tables)],
    )


def _read_digests(spark: SparkSession, folder: str, n_buckets: int) -> DataFrame:
    texts = spark.read.schema(_TEXTS_SCHEMA).parquet(f"{folder}/texts")
    return texts.select(pmod(F.hash("digest"), n_buckets).alias("bucket"), "digest")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place.

    A table is required because bucketing metadata is stored only in the catalog.
    """
    name = f"scopecast_snapshot_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _digests_to_filter_keys(digests: pa.Table) -> np.ndarray:
    values, offsets = flatten_column(digests["digest"], np.dtype("<u8"))
    return values[offsets[:-1]]


def _build_filter(digests: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(_digests_to_filter_keys(digests))
    return pa.table(
        {
            "bucket": digests["bucket"][:1],
            **{name: [value] for name, value in fuse_filter._asdict().items()},
        }
    )


def _apply_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(digests) or not len(filters):
        return digests.select(["digest"]).slice(0, 0)
    fuse_filter = FuseFilter(*(filters[name][0].as_py() for name in FuseFilter._fields))
    return digests.select(["digest"]).filter(
        fuse_filter.may_contain(_digests_to_filter_keys(digests))
    )
