"""Connected components labeled by minimum node id: in memory for small graphs, and on Spark for any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from scopecast.operators.joins import LookupTable
from scopecast.session import materialize

_EDGES_PER_TASK = 100_000


def min_reachable_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each node from 0 to ``n_nodes - 1``, return the minimum node reachable over the undirected edges."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node except each component's minimum. Requires ``node > parent``.

    In each iteration, a node keeps only its minimum parent, links its other parents to that one, and then points to
    its grandparent. The edge count never grows and path lengths halve, so the graph converges to stars in a few
    iterations. To handle skew, edges of high-degree nodes are aggregated before shuffles and salted in joins.
    """
    while True:
        edges = materialize(edges.select("node", "parent").distinct(), _EDGES_PER_TASK)
        endpoints = edges.union(edges.select("parent", lit(None)))
        node_stats = endpoints.groupBy("node").agg(
            F.min("parent").alias("lowest"),
            count("parent").alias("n_parents"),
            count("*").alias("n_edges"),
        )
        node_lookup = LookupTable(
            node_stats.filter(col("n_edges") > 1), ["node"], uses="n_edges"
        )
        if node_lookup.table.filter(col("n_parents") > 0).isEmpty():
            return edges.withColumnRenamed("parent", "component")
        with_min_parent = node_lookup.join(edges).select(
            col("node").alias("child"),
            coalesce("lowest", "parent").alias("kept"),
            col("parent").alias("node"),
        )
        is_min_parent = col("node") == col("kept")
        edges = node_lookup.join(with_min_parent).select(
            when(is_min_parent, col("child")).otherwise(col("node")).alias("node"),
            when(is_min_parent, coalesce("lowest", "node"))
            .otherwise(col("kept"))
            .alias("parent"),
        )
