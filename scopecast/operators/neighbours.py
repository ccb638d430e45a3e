"""Exact k-nearest-neighbour join between two large tables, without a cross join.

The feature space is partitioned into cells with similar donor counts, and both tables are shuffled by cell.

1. Each query searches its own cell. The distance to its k-th match there becomes its search radius.
2. It is then routed to the few other cells whose bounding box is within that radius.

Sampling only determines the splits; the search covers every donor and query. The partition tree is sent to every
task, so the cell count is capped. Oversized cells are split into shards on the executors, and each subtree is sent
only to the tasks that process its cell. Shards with too many queries are hash-partitioned on a salt column, ``lane``.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from scopecast.functions.sql_text import array_sql, literal_array, quote
from scopecast.operators.joins import LookupTable
from scopecast.operators.kd_tree import Node, find_k_nearest, build_tree
from scopecast.operators.small import collect_bounded
from scopecast.session import materialize

DONORS_PER_CELL = 25_000
MAX_CELLS = 16_384
MAX_DONORS_PER_TASK = 100_000
MAX_QUERIES_PER_TASK = 20_000

_SAMPLES_PER_CELL = 32
_MIN_SAMPLE_SIZE = 2_000
_ROWS_PER_ROUTING_TASK = 500_000
_BLOCK_KEY = ("cell", "shard", "lane")


def find_nearest_neighbours(
    queries: DataFrame,
    donors: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find each query's ``k`` nearest donors by Euclidean distance; ties go to the lower donor key.

    The result has the query's key, ``peer_no`` (1-based), ``peer_id``, ``distance`` and the donor's ``carry``
    columns. Keys must be unique within each table, and features must not be null.
    """
    point_sql = f"{array_sql(map(quote, features))} AS point"
    donor_points = donors.selectExpr(
        f"{quote(key)} AS peer_id", *map(quote, carry), point_sql
    )
    index = _SpatialIndex(
        materialize(_limit_duplicate_points(donor_points, k)), len(features)
    )
    query_points = materialize(
        index.locate(queries.selectExpr(f"{quote(key)} AS query_id", point_sql))
    )

    first_pass = materialize(
        index.search(
            index.to_shards(query_points, "query_id").withColumn(
                "reach", lit(math.inf)
            ),
            k,
        )
    )
    shard_key = struct("cell", "shard")
    cell_probes = first_pass.select(
        "query_id",
        "point",
        "reach",
        shard_key.alias("home"),
        explode("nearby").alias("goal"),
    )
    shard_probes = index.to_shards(
        cell_probes.withColumnRenamed("goal", "cell"), "query_id"
    ).where(col("home") != shard_key)
    candidates = first_pass.unionByName(index.search(shard_probes, k)).select(
        "query_id", inline("matches")
    )
    distance_window = Window.partitionBy("query_id").orderBy("distance", "peer_id")
    return (
        candidates.withColumn("peer_no", F.row_number().over(distance_window))
        .where(col("peer_no") <= k)
        .select(
            col("query_id").alias(key),
            "peer_no",
            "peer_id",
            "distance",
            *map(quote, carry),
        )
    )


class _SpatialIndex:
    """Donors partitioned into spatial cells. The driver holds only cell splits, bounding boxes and sizes."""

    def __init__(self, donors: DataFrame, width: int):
        self.width = width
        self.tree = _build_partition_tree(donors, width)
        leaves = self.tree.leaves()
        self.n_cells = len(leaves)
        donors_with_cell = materialize(self.locate(donors))
        bbox_exprs = [
            expr(array_sql(f"{agg}(point[{axis}])" for axis in range(width)))
            for agg in ("min", "max")
        ]
        cell_stats = collect_bounded(
            donors_with_cell.groupBy("cell").agg(F.count("*"), *bbox_exprs),
            self.n_cells,
            "cells",
        )
        for cell, _, low, high in cell_stats:
            leaves[cell].low, leaves[cell].high = np.array(low), np.array(high)
        self.tree.enclose_leaves()
        self.crowded = [
            cell for cell, size, *_ in cell_stats if size > MAX_DONORS_PER_TASK
        ]
        self.subtrees = (
            _build_cell_subtrees(donors_with_cell.where(self._is_crowded()), width)
            if self.crowded
            else None
        )
        self.donors = self.to_shards(donors_with_cell, "peer_id")

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each row's ``point``."""
        tree, width = self.tree, self.width

        def add_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell_ids = np.zeros(batch.num_rows, np.int32)
                for leaf, indices in tree.homes(
                    _vectors_to_numpy(batch["point"], width), np.arange(batch.num_rows)
                ):
                    cell_ids[indices] = leaf.number
                yield batch.append_column("cell", pa.array(cell_ids))

        return df.mapInArrow(
            add_cell, StructType(list(df.schema)).add("cell", IntegerType())
        )

    def to_shards(self, rows: DataFrame, key: str) -> DataFrame:
        """Add each row's ``shard``. Rows with a ``reach`` (squared search radius) are replicated to all shards in range."""
        with_default_shard = rows.withColumn("shard", lit(0))
        if not self.crowded:
            return with_default_shard
        width = self.width
        leaves = self.tree.leaves()
        rows_to_route = rows.where(self._is_crowded())
        salts_per_cell = [0] * self.n_cells
        for cell, size in collect_bounded(
            rows_to_route.groupBy("cell").count(), self.n_cells, "cells"
        ):
            salts_per_cell[cell] = math.ceil(size / _ROWS_PER_ROUTING_TASK)
        n_salts = literal_array(salts_per_cell, "int")[col("cell")]

        def assign_shards(group: pa.Table, subtree: pa.Table) -> pa.Table:
            cell = leaves[group["cell"][0].as_py()]
            points = _vectors_to_numpy(group["point"], width)
            all_indices = np.arange(len(group))
            tree = Node.from_cuts(subtree["cuts"][0].as_py(), cell.low, cell.high)
            if "reach" in group.column_names:
                indices, shard_ids = _get_leaf_assignments(
                    tree.within(points, all_indices, group["reach"].to_numpy())
                )
            else:
                indices, shard_ids = _get_leaf_assignments(
                    tree.homes(points, all_indices)
                )
            return (
                group.drop_columns("lane")
                .take(indices)
                .append_column("shard", pa.array(shard_ids))
            )

        grouped_rows = rows_to_route.withColumn(
            "lane", pmod(F.hash(key), n_salts)
        ).groupBy("cell", "lane")
        grouped_subtrees = self.subtrees.withColumn(
            "lane", _explode_range(n_salts)
        ).groupBy("cell", "lane")
        routed = grouped_rows.cogroup(grouped_subtrees).applyInArrow(
            assign_shards, with_default_shard.schema
        )
        return materialize(with_default_shard.where(~self._is_crowded()).union(routed))

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Search each row's cell and shard, returning the top ``matches``, updated ``reach`` and ``nearby`` cells."""
        tree, width = self.tree, self.width
        probe_counts = LookupTable(
            probes.groupBy("cell", "shard").count(), ["cell", "shard"], uses="count"
        )
        n_salts = ceil(col("count") / MAX_QUERIES_PER_TASK).cast("int")
        salt = pmod(F.hash("query_id"), n_salts).alias("lane")
        queries = probe_counts.join(probes, "inner").select(
            "query_id", "point", "cell", "shard", "reach", salt
        )
        donors = (
            probe_counts.join(self.donors, "inner")
            .withColumn("lane", _explode_range(n_salts))
            .drop("count")
        )
        peer_schema = donors.drop("point", *_BLOCK_KEY).schema
        schema = (
            StructType(list(queries.drop("lane").schema))
            .add(
                "matches",
                ArrayType(StructType(list(peer_schema)).add("distance", DoubleType())),
            )
            .add("nearby", ArrayType(IntegerType()))
        )
        arrow_schema = to_arrow_schema(schema)

        def search_block(query_block: pa.Table, donor_block: pa.Table) -> pa.Table:
            points = _vectors_to_numpy(query_block["point"], width)
            sq_radii = query_block["reach"].to_numpy().copy()
            unbounded_idx = np.flatnonzero(np.isinf(sq_radii))
            donor_block = donor_block.sort_by("peer_id")
            query_idx, donor_idx, distances = find_k_nearest(
                points, _vectors_to_numpy(donor_block["point"], width), sq_radii, k
            )
            fields = [
                *(
                    donor_block[name].take(donor_idx).combine_chunks()
                    for name in peer_schema.names
                ),
                distances,
            ]
            matches = _build_list_array(
                len(points),
                query_idx,
                pa.StructArray.from_arrays(fields, [*peer_schema.names, "distance"]),
            )
            nearby_cells = _build_list_array(
                len(points),
                *_get_leaf_assignments(tree.within(points, unbounded_idx, sq_radii)),
            )
            passthrough_cols = query_block.select(
                ["query_id", "point", "cell", "shard"]
            ).columns
            return pa.table(
                [*passthrough_cols, sq_radii, matches, nearby_cells],
                schema=arrow_schema,
            )

        # Repartition explicitly: Spark sizes partitions by bytes and would put minutes of search into a single task.
        n_tasks = max(
            probes.sparkSession.sparkContext.defaultParallelism,
            probe_counts.n_rows // 2,
        )
        queries, donors = (
            df.repartition(n_tasks, *_BLOCK_KEY).groupBy(*_BLOCK_KEY)
            for df in (queries, donors)
        )
        return queries.cogroup(donors).applyInArrow(search_block, schema)

    def _is_crowded(self) -> Column:
        return expr(f"cell IN ({', '.join(map(str, self.crowded))})")


def _limit_duplicate_points(donors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` donors with the lowest keys at each distinct point; the rest can never be selected.

    No split can separate duplicate points. Spark applies this filter map-side, before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64("point"), "point").orderBy("peer_id")
    )
    return (
        donors.withColumn("copy_no", row_number)
        .where(col("copy_no") <= k)
        .drop("copy_no")
    )


def _build_partition_tree(donors: DataFrame, width: int) -> Node:
    """Build a k-d tree from a bounded sample, with up to about ``DONORS_PER_CELL`` donors per leaf."""
    n_donors = max(donors.count(), 1)
    n_cells = min(math.ceil(n_donors / DONORS_PER_CELL), MAX_CELLS)
    fraction = min(1.0, max(n_cells * _SAMPLES_PER_CELL, _MIN_SAMPLE_SIZE) / n_donors)
    sample = _vectors_to_numpy(
        donors.select("point").sample(fraction, seed=0).toArrow()["point"], width
    )
    return build_tree(sample, math.ceil(len(sample) / n_cells))[0]


def _build_cell_subtrees(donors: DataFrame, width: int) -> DataFrame:
    """Build a k-d tree from a sample of each cell on the executors, serialized in the ``cuts`` column."""

    def build_subtree(sample: pa.Table) -> pa.Table:
        tree, _ = build_tree(
            _vectors_to_numpy(sample["point"].drop_null(), width), _SAMPLES_PER_CELL
        )
        return pa.table({"cell": sample["cell"][:1], "cuts": [tree.cuts()]})

    sample = donors.where(
        pmod(xxhash64("peer_id"), DONORS_PER_CELL) < _SAMPLES_PER_CELL
    ).select("cell", "point")
    with_all_cells = sample.unionByName(
        donors.select("cell").distinct(), allowMissingColumns=True
    )
    return materialize(
        with_all_cells.groupBy("cell").applyInArrow(
            build_subtree, "cell int, cuts array<double>"
        )
    )


def _get_leaf_assignments(
    leaf_groups: Iterable[tuple[Node, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten (leaf, row indices) groups into parallel arrays of row indices and leaf numbers, sorted by row index."""
    pairs = (
        np.stack([indices, np.full(len(indices), leaf.number)])
        for leaf, indices in leaf_groups
    )
    indices, leaf_ids = np.hstack([np.empty((2, 0), int), *pairs])
    order = np.argsort(indices, kind="stable")
    return indices[order], leaf_ids[order].astype(np.int32)


def _build_list_array(
    n_rows: int, parent_indices: np.ndarray, values: pa.Array | np.ndarray
) -> pa.Array:
    """Group ``values`` into one Arrow list per row. ``parent_indices`` must be sorted."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(parent_indices, np.arange(n_rows + 1)), pa.int32()),
        values,
    )


def _explode_range(count: Column) -> Column:
    """Generate one row for each integer in ``[0, count)``."""
    return explode(when(count > 0, sequence(lit(0), count - 1)))


def _vectors_to_numpy(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
