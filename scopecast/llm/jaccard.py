"""Exact Jaccard similarity self-join on word n-grams, implemented as a blocked sparse matrix product.

Given the document-by-n-gram incidence matrix ``A``, ``A @ A.T`` holds the intersection size of every pair. Identical
rows are deduplicated, and the rest are partitioned into blocks so that similar rows are mostly co-located. A tile of
the product (a pair of blocks) is computed only if its blocks share a signature (see ``shingles``) and pass the size
filter; no other tile can contain a link, i.e. a pair that meets the threshold. Each task accumulates a tile's overlaps
and drops the pairs below the minimum overlap for their sizes. It outputs each row's link count and a spanning forest,
so the pairs themselves are never emitted.

A large cluster of near-duplicates would span many blocks and need a quadratic number of tiles. However, Jaccard
distance is a metric: by the triangle inequality, all rows within half the maximum distance of the cluster's consensus
set (its core) link to each other. Those tiles are fully connected, so their links are counted without multiplication.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from scopecast.llm.batches import to_binary_array, flatten_column, run_boundaries
from scopecast.llm.components import connected_components, min_reachable_nodes
from scopecast.llm.documents import filter_by_row_keys, row_key
from scopecast.llm.overlaps import IncidenceBlock, overlap_counts
from scopecast.llm.shingles import (
    FREE_BIT,
    SimilarityConfig,
    min_shared_signatures,
    signature_level,
)
from scopecast.operators.joins import LookupTable, join_lookup
from scopecast.session import PARTITIONS_SETTING, materialize
from scopecast.sources.storage import materialize_as_parquet, scratch_folder

# Approximate row and n-gram limits per block. Whichever is reached first applies, which bounds memory per task.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 20

# The two halves of a shingle set's 128-bit digest. The first is the partition key; together they identify the set.
_SET_KEY_COLUMNS = ["set_key", "set_check"]
# The core and non-core sets of each ``home`` cluster form separate groups, and each group is split into blocks.
_GROUP_KEY_COLUMNS = ["home", "in_core"]
_LINKS_SCHEMA = (
    "set_key bigint, set_check bigint, node bigint, parent bigint, n_links bigint"
)
_BUCKETS_PER_PARTITION = 4
_NARROW_ROWS_PER_TASK = 100_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``row_key`` for each input row.

    ``component_id`` is the minimum id in the row's connected component, and ``n_links`` is the number of other rows
    it links to directly. The threshold is inclusive. Rows with no words or a null id have no links, and a null id
    gives a null component. Duplicate rows link to each other; texts with the same id belong to the same component.
    """
    with scratch_folder(docs.sparkSession) as scratch_dir:
        sketches = docs.select(row_key(), _sketch(similarity).alias("sketch")).select(
            "row_key", "sketch.*"
        )
        sketches = materialize_as_parquet(sketches, f"{scratch_dir}/sketches")
        rows = materialize(
            sketches.select("row_key", *_SET_KEY_COLUMNS, "n_shingles"),
            _NARROW_ROWS_PER_TASK,
        )
        probes = materialize_as_parquet(
            _select_probes(
                materialize_as_parquet(
                    _find_shared_signatures(sketches), f"{scratch_dir}/shared"
                )
            )
        )
    doc_id = col("row_key.doc_id")
    distinct_sets = rows.groupBy(*_SET_KEY_COLUMNS).agg(
        F.min(doc_id).cast("bigint").alias("node"),
        min_by("row_key.content", doc_id).alias("content"),
        F.max("n_shingles").alias("size"),
        count(doc_id).alias("copies"),
        count("*").alias("n_rows"),
    )
    sets = materialize(distinct_sets, _NARROW_ROWS_PER_TASK)
    links = _find_links(
        docs, sets.filter(col("copies") > 0), probes, similarity, block_rows
    )
    components = connected_components(links.filter(col("node") > col("parent")))
    degrees = links.groupBy(*_SET_KEY_COLUMNS).agg(F.sum("n_links").alias("to_others"))
    duplicate_sets = (
        sets.join(degrees.hint("merge"), _SET_KEY_COLUMNS, "left")
        .filter((col("n_rows") > 1) | col("to_others").isNotNull())
        .select(
            *_SET_KEY_COLUMNS,
            "n_rows",
            "node",
            (col("copies") - 1 + coalesce("to_others", lit(0))).alias("n_links"),
        )
    )
    is_eligible = doc_id.isNotNull() & (col("n_shingles") > 0)
    rows_with_nodes = join_lookup(
        rows, duplicate_sets, _SET_KEY_COLUMNS, uses="n_rows"
    ).select(
        "row_key",
        "n_shingles",
        coalesce(when(is_eligible, col("node")), doc_id).alias("node"),
        coalesce(when(is_eligible, col("n_links")), lit(0)).alias("n_links"),
    )
    component_id = coalesce("component", "node").alias("component_id")
    return join_lookup(rows_with_nodes, components, ["node"]).select(
        doc_id, "n_shingles", component_id, "n_links", "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each connected component, preserving all columns."""
    assignments = find_near_duplicates(docs, similarity)
    return filter_by_row_keys(
        docs, assignments.filter(col("doc_id").eqNullSafe(col("component_id")))
    )


def _text_bytes() -> Column:
    return coalesce(col("text"), lit("")).cast("binary")


def _sketch(similarity: SimilarityConfig) -> Column:
    """Return a struct column with the digest, size and signatures of each text's shingle set."""

    @arrow_udf("set_key bigint, set_check bigint, n_shingles bigint, marks binary")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        digests, sizes, signatures = [], [], []
        for text in texts:
            shingles = similarity.shingles(text.as_py())
            digests.append(xxh3_128_digest(shingles))
            sizes.append(len(shingles))
            signatures.append(similarity.marks(shingles).tobytes())
        digest_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T.copy()
        return pa.StructArray.from_arrays(
            [*digest_halves, sizes, signatures],
            [*_SET_KEY_COLUMNS, "n_shingles", "marks"],
        )

    return sketch_texts(_text_bytes())


def _find_shared_signatures(sketches: DataFrame) -> DataFrame:
    """Return (``mark``, ``set_key``) pairs for signatures found in multiple sets. The result may contain duplicates.

    Nearly all signatures are unique, so they are shuffled as packed arrays rather than as rows. When a signature
    repeats within a batch, only one entry is routed to its bucket. The rest are already known to be shared, so they
    are flagged and salted across buckets. This avoids skew even if a signature occurs in a third of the corpus.
    """
    n_buckets = _BUCKETS_PER_PARTITION * int(
        sketches.sparkSession.conf.get(PARTITIONS_SETTING)
    )

    def bucket_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, unique_indices = np.unique(
                batch["set_key"].to_numpy(), return_index=True
            )
            signatures, offsets = flatten_column(
                batch["marks"].take(unique_indices), np.int64
            )
            order = np.argsort(signatures)
            signatures = signatures[order]
            keys = np.repeat(keys, np.diff(offsets))[order]
            boundaries = run_boundaries(signatures)
            counts = np.diff(boundaries)
            # Tie order varies between CPUs, so pick the representative by key to keep bucketing deterministic on retry.
            is_representative = keys == np.repeat(
                np.minimum.reduceat(keys, boundaries[:-1]), counts
            )
            routing_keys = np.where(is_representative, signatures, signatures ^ keys)
            signatures[np.repeat(counts > 1, counts)] |= FREE_BIT
            buckets = (routing_keys >> 8) % n_buckets
            # Sort the keys within each bucket for better compression.
            order = np.lexsort((keys, buckets))
            boundaries = run_boundaries(buckets[order])
            packed = {
                "marks": to_binary_array(signatures[order], boundaries),
                "keys": to_binary_array(keys[order], boundaries),
            }
            yield pa.record_batch({"bucket": buckets[order[boundaries[:-1]]], **packed})

    def filter_shared(bucket: pa.Table) -> pa.Table:
        flagged_signatures, keys = (
            flatten_column(bucket[name], np.int64)[0] for name in ("marks", "keys")
        )
        order = np.argsort(flagged_signatures & ~FREE_BIT)
        flagged_signatures = flagged_signatures[order]
        keys = keys[order]
        signatures = flagged_signatures & ~FREE_BIT
        boundaries = run_boundaries(signatures)
        in_other_set = (flagged_signatures != signatures) | (
            keys != np.repeat(keys[boundaries[:-1]], np.diff(boundaries))
        )
        is_shared = np.repeat(
            np.logical_or.reduceat(in_other_set, boundaries[:-1]), np.diff(boundaries)
        )
        entries = pa.table({"mark": signatures[is_shared], "set_key": keys[is_shared]})
        return entries.group_by(entries.column_names, use_threads=False).aggregate([])

    bucketed = sketches.select("set_key", "marks").mapInArrow(
        bucket_signatures, "bucket bigint, marks binary, keys binary"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        filter_shared, "mark bigint, set_key bigint"
    )


def _select_probes(shared_signatures: DataFrame) -> DataFrame:
    """Drop each set's most frequent signatures and add ``home``, the minimum set key sharing any remaining one.

    A set with too few shared signatures has no probes left, which guarantees that it links to no other set.
    """
    signature_stats = shared_signatures.groupBy("mark").agg(
        count("*").alias("n_sets"), F.min("set_key").alias("lowest")
    )
    level = signature_level(col("mark"))
    frequency_window = Window.partitionBy("set_key", level).orderBy(
        desc("n_sets"), "mark"
    )
    return (
        join_lookup(
            shared_signatures, signature_stats, ["mark"], "inner", uses="n_sets"
        )
        .repartition("set_key")
        .withColumn("rank", dense_rank().over(frequency_window))
        .filter(col("rank") >= min_shared_signatures(level))
        .select(
            "mark",
            "set_key",
            F.min("lowest").over(Window.partitionBy("set_key")).alias("home"),
        )
    )


def _find_links(
    docs: DataFrame,
    sets: DataFrame,
    probes: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    """Return ``node``, ``parent`` and ``n_links`` for each linked set, with one row per tile or core it has links in."""
    cluster_assignments = probes.select("set_key", "home").distinct()
    candidate_sets = materialize(
        sets.join(cluster_assignments.hint("merge"), "set_key"), _NARROW_ROWS_PER_TASK
    )
    large_clusters = (
        candidate_sets.groupBy("home")
        .agg(*_group_size_aggregates(block_rows))
        .filter("n_blocks > 1")
    )
    matrix = materialize(
        _build_incidence_matrix(docs, candidate_sets, similarity), block_rows
    )
    matrix = _with_core_flag(
        matrix, LookupTable(large_clusters, ["home"], uses="n_sets"), similarity
    )

    size_bounds = [F.min("size").alias("least"), F.max("size").alias("most")]
    core_aggregates = [
        F.sum("copies").alias("n_documents"),
        F.min("node").alias("parent"),
    ]
    groups = LookupTable(
        matrix.groupBy(*_GROUP_KEY_COLUMNS).agg(
            *_group_size_aggregates(block_rows), *size_bounds, *core_aggregates
        ),
        _GROUP_KEY_COLUMNS,
        uses="n_sets",
    )
    groups_with_candidates = groups.table.join(
        _find_candidate_blocks(groups.table, probes, similarity).hint("merge"),
        _GROUP_KEY_COLUMNS,
        "left",
    )
    tile_links = _multiply_tiles(
        join_lookup(
            matrix, groups_with_candidates, _GROUP_KEY_COLUMNS, "inner", uses="n_sets"
        ),
        similarity,
    )
    core_rows = groups.join(matrix.filter("in_core").drop("grams"), "inner")
    core_links = core_rows.selectExpr(
        *_SET_KEY_COLUMNS, "node", "parent", "n_documents - copies AS n_links"
    )
    return materialize(tile_links.unionByName(core_links), _NARROW_ROWS_PER_TASK)


def _build_incidence_matrix(
    docs: DataFrame, candidate_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the candidates' matrix rows as packed ``grams``. Recomputing these few is cheaper than storing all rows."""

    @arrow_udf("binary")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [similarity.shingles(text.as_py()).tobytes() for text in texts], pa.binary()
        )

    texts = docs.select(row_key(), "text").selectExpr(
        "BIGINT(row_key.doc_id) AS node", "row_key.content", "text"
    )
    # Duplicate rows need only one text. The join reuses the partitioning from the deduplication.
    candidate_texts = texts.dropDuplicates(["node", "content"]).join(
        candidate_sets.hint("merge"), ["node", "content"]
    )
    return candidate_texts.select(
        *_SET_KEY_COLUMNS,
        "node",
        "copies",
        "size",
        "home",
        shingle_texts(_text_bytes()).alias("grams"),
    )


def _group_size_aggregates(block_rows: int) -> list[Column]:
    """Return aggregates for a group's set count and the number of blocks needed to meet the block size limits."""
    n_blocks = ceil(greatest(count("*") / block_rows, F.sum("size") / BLOCK_SHINGLES))
    return [count("*").alias("n_sets"), n_blocks.alias("n_blocks")]


def _with_core_flag(
    matrix: DataFrame, large_clusters: LookupTable, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``in_core``: whether a row is close to its cluster's consensus, the majority n-grams of one sample block."""

    def find_consensus(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            flatten_column(block["grams"], np.uint64)[0], return_counts=True
        )
        consensus = pa.array([shingles[2 * counts > len(block)].tobytes()])
        return (
            block.select(["home", "n_sets"])
            .slice(0, 1)
            .append_column("consensus", consensus)
        )

    @arrow_udf("boolean")
    def is_near_consensus(sets: pa.Array, consensus_sets: pa.Array) -> pa.Array:
        unpacked = (
            (np.frombuffer(shingles.as_py() or b"", np.uint64) for shingles in column)
            for column in (sets, consensus_sets)
        )
        return pa.array(map(similarity.within_half_distance, *unpacked), pa.bool_())

    if not large_clusters.n_rows:
        return matrix.withColumn("in_core", lit(False))
    first_blocks = (
        large_clusters.join(matrix, "inner")
        .filter(pmod("set_check", "n_blocks") == 0)
        .groupBy("home")
    )
    consensus_sets = first_blocks.applyInArrow(
        find_consensus, "home bigint, n_sets bigint, consensus binary"
    )
    with_consensus = join_lookup(matrix, consensus_sets, ["home"], uses="n_sets")
    return materialize(
        with_consensus.select(
            *matrix.columns, is_near_consensus("grams", "consensus").alias("in_core")
        )
    )


def _find_candidate_blocks(
    groups: DataFrame, probes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each group's candidate blocks, taken from groups that share a signature and pass the size filter."""
    left_groups = groups.select(*_GROUP_KEY_COLUMNS, "least", "most")
    right_groups = groups.select(
        [
            col(name).alias(f"other_{name}")
            for name in [*left_groups.columns, "n_blocks"]
        ]
    )
    cluster_signatures = probes.select("mark", "home").distinct()
    cluster_pairs = (
        cluster_signatures.join(
            cluster_signatures.toDF("mark", "other_home").hint("merge"), "mark"
        )
        .drop("mark")
        .distinct()
    )
    core_flags = explode(lit([False, True]))
    min_percent = similarity.min_percent
    return (
        cluster_pairs.withColumn("in_core", core_flags)
        .withColumn("other_in_core", core_flags)
        .filter("NOT (home = other_home AND in_core AND other_in_core)")
        .join(right_groups.hint("merge"), ["other_home", "other_in_core"])
        .join(left_groups.hint("merge"), _GROUP_KEY_COLUMNS)
        .filter(
            f"100 * most >= {min_percent} * other_least AND 100 * other_most >= {min_percent} * least"
        )
        .withColumn("number", explode(expr("sequence(0L, other_n_blocks - 1)")))
        .groupBy(*_GROUP_KEY_COLUMNS)
        .agg(
            collect_list(xxhash64("other_home", "other_in_core", "number")).alias(
                "partners"
            )
        )
    )


def _multiply_tiles(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def multiply_tile(tile: pa.Table) -> pa.Table:
        return _links_in_tile(tile, similarity)

    block_id = xxhash64(*_GROUP_KEY_COLUMNS, pmod("set_check", "n_blocks")).alias(
        "block"
    )
    exploded = rows.select(
        *_SET_KEY_COLUMNS,
        "node",
        "copies",
        "grams",
        block_id,
        explode("partners").alias("partner"),
    )
    tiles = exploded.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return tiles.groupBy("low", "high").applyInArrow(multiply_tile, _LINKS_SCHEMA)


def _links_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    nodes, copies, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    rows = np.flatnonzero(block_ids == low)
    columns = np.flatnonzero(block_ids == high)
    left, right = (
        IncidenceBlock(*flatten_column(tile["grams"].take(indices), np.uint64))
        for indices in (rows, columns)
    )
    is_link = overlap_counts(left, right) >= similarity.least_overlap(
        left.sizes[:, None], right.sizes
    )
    row_indices, column_indices = np.nonzero(
        np.triu(is_link, 1) if low == high else is_link
    )
    src = rows[row_indices]
    dst = columns[column_indices]

    n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    node_ids, node_indices = np.unique(nodes, return_inverse=True)
    parents = node_ids[
        min_reachable_nodes(len(node_ids), node_indices[src], node_indices[dst])[
            node_indices
        ]
    ]
    output_columns = {name: tile[name] for name in [*_SET_KEY_COLUMNS, "node"]} | {
        "parent": parents,
        "n_links": n_links.astype(np.int64),
    }
    return pa.table(output_columns).filter(n_links > 0)
