"""K-means on sparse vectors stored as arrays of ``(position, value)``.

Centroids are initialized from a fixed-size sample. Lloyd's algorithm then runs on all rows, with one aggregation
per iteration, and needs only a few passes. MLlib's ``KMeans`` is not used because it fails when there are fewer
distinct vectors than clusters, and may leave a cluster empty.
"""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    concat,
    desc,
    inline,
    lit,
    struct,
)

from scopecast.functions.hashing import SEED
from scopecast.functions.sparse import squared_distances
from scopecast.models.solvers import NotConvergedError
from scopecast.operators.small import collect_sample, collect_bounded

# The fit has converged when every centroid is within this distance of its cluster's mean.
CENTRE_TOLERANCE = 1e-3
MAX_PASSES = 200
SEEDING_ROWS = 5_000

_SEEDING_TRIALS = 8
_SEEDING_STEPS = 20
# Squared distances below this threshold are treated as rounding error.
_SAME_POINT_TOLERANCE = 1e-14


def fit_centres(
    df: DataFrame, key_col: str, vector_col: str, width: int, k: int, seed: int = SEED
) -> np.ndarray:
    """Return the centroids of ``k`` non-empty clusters, largest cluster first.

    Returns fewer centroids if there are fewer than ``k`` distinct vectors.
    """
    sample = _to_dense_matrix(
        sorted(collect_sample(df, key_col, [vector_col], SEEDING_ROWS, seed)), width
    )
    if not len(sample):
        return sample
    centroids = _init_centres(sample, k, np.random.default_rng(seed))
    for _ in range(MAX_PASSES):
        assigned = assign_clusters(df, vector_col, centroids)
        sizes, sums = _cluster_totals(assigned, vector_col, centroids)
        non_empty = [
            cluster for cluster in np.argsort(-sizes, kind="stable") if sizes[cluster]
        ]
        means = sums[non_empty] / sizes[non_empty, None]
        # Reseed a missing cluster with the row farthest from its assigned centroid.
        farthest = assigned.filter(
            col("squared_distance") > _SAME_POINT_TOLERANCE
        ).orderBy(desc("squared_distance"), key_col)
        reseed_rows = farthest.select(vector_col).take(1) if len(non_empty) < k else []
        if (
            not reseed_rows
            and np.linalg.norm(means - centroids[non_empty], axis=1).max()
            <= CENTRE_TOLERANCE
        ):
            return centroids[non_empty]
        centroids = np.vstack([means, _to_dense_matrix(reseed_rows, width)])
    raise NotConvergedError(f"The clusters did not settle within {MAX_PASSES} passes.")


def assign_clusters(df: DataFrame, vector_col: str, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster_id`` and ``squared_distance`` for the nearest centroid. Ties go to the lowest cluster id."""
    min_distance = array_min("_distances")
    cluster_id = (array_position("_distances", min_distance) - 1).cast("int")
    return (
        df.withColumn("_distances", squared_distances(vector_col, centroids))
        .withColumns({"cluster_id": cluster_id, "squared_distance": min_distance})
        .drop("_distances")
    )


def _cluster_totals(
    assigned: DataFrame, vector_col: str, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's row count and vector sum. Counts come from summing a 1 appended to each vector."""
    n_clusters, width = centroids.shape
    count_entry = array(struct(lit(width).alias("position"), lit(1.0).alias("value")))
    entries = assigned.select("cluster_id", inline(concat(vector_col, count_entry)))
    totals = np.zeros((n_clusters, width + 1))
    sums = entries.groupBy("cluster_id", "position").sum("value")
    for cluster, position, value in collect_bounded(sums, totals.size, "cluster sums"):
        totals[cluster, position] = value
    return totals[:, -1], totals[:, :-1]


def _init_centres(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) on the sample, then refine with Lloyd iterations."""

    def distances_to(points: np.ndarray) -> np.ndarray:
        return (
            np.square(sample).sum(axis=1)[:, None]
            - 2 * sample @ points.T
            + np.square(points).sum(axis=1)
        )

    centroids = rng.choice(sample, 1)
    while (
        len(centroids) < k
        and (min_dists := distances_to(centroids).min(axis=1).clip(0)).max()
        > _SAME_POINT_TOLERANCE
    ):
        candidates = rng.choice(sample, _SEEDING_TRIALS, p=min_dists / min_dists.sum())
        costs = np.minimum(distances_to(candidates), min_dists[:, None]).sum(axis=0)
        centroids = np.vstack([centroids, candidates[costs.argmin()]])
    for _ in range(_SEEDING_STEPS):
        labels = distances_to(centroids).argmin(axis=1)
        centroids = np.array(
            [sample[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return centroids


def _to_dense_matrix(rows: list[Row], width: int) -> np.ndarray:
    matrix = np.zeros((len(rows), width))
    for dense_row, (entries,) in zip(matrix, rows, strict=True):
        for position, value in entries:
            dense_row[position] = value
    return matrix
