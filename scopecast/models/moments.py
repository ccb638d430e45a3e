"""Mergeable summaries (sufficient statistics) for linear models.

One pass over the data produces a summary per target and group, such as a fold or a country. These can be merged
into the summary of any training set made of those groups, so a full cross-validation across all penalties and
targets needs a single scan. A summary's size depends only on the number of features.

Each summary holds the triangular factor of a QR decomposition, computed by tree reduction (Demmel, Grigori, Hoemmen
and Langou, "Communication-optimal parallel and sequential QR and LU factorizations", 2012). Unlike a Gram matrix,
it keeps full precision on revenues of 1e11 and on nearly collinear scores.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StringType

from scopecast.functions.sql_text import quote
from scopecast.operators.small import CollectLimit, rows_to_arrow

TARGET = "target_name"
SUMMARY = "summary"

# Each group's summaries are merged in parallel across this many salt buckets, regardless of the input partition count.
# Above roughly a thousand features, fewer buckets are used to keep a group's total size within MAX_GROUP_BYTES.
SALT_BUCKETS = 32
MAX_GROUP_BYTES = 256 * 1024 * 1024
MAX_COLLECTED_GROUPS = CollectLimit(
    "spark.scopecast.maxSummaryGroups", 256, "summaries"
)

_SALT_COLUMN = "_lane"
_BLOCK_ROWS = 2048
_MERGE_EVERY = 8
_MAX_OPEN_GROUPS = 4096


class Moments(NamedTuple):
    """Summary statistics for the rows of a matrix. ``factor.T @ factor`` is the centred Gram matrix."""

    n_rows: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """Summarize a matrix with at least one row."""
        matrix = np.asfortranarray(matrix)
        low, high = matrix.min(axis=0), matrix.max(axis=0)
        mean = np.where(low == high, low, matrix.mean(axis=0))
        return cls(len(matrix), mean, low, high, _triangular_factor(matrix - mean))

    @classmethod
    def merge(cls, parts: Iterable["Moments | None"]) -> "Moments | None":
        """Merge partial summaries into one. ``None`` represents an empty summary."""
        parts = [part for part in parts if part is not None]
        if len(parts) < 2:
            return parts[0] if parts else None
        counts = np.array([part.n_rows for part in parts])
        means = np.array([part.mean for part in parts])
        low = np.min([part.low for part in parts], axis=0)
        high = np.max([part.high for part in parts], axis=0)
        mean = np.where(low == high, low, np.average(means, axis=0, weights=counts))
        mean_correction = np.sqrt(counts)[:, None] * (means - mean)
        factor = _triangular_factor(
            np.vstack([*(part.factor for part in parts), mean_correction])
        )
        return cls(int(counts.sum()), mean, low, high, factor)

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return self.low < self.high

    @property
    def variance(self) -> np.ndarray:
        """Each column's population variance; exactly 0 for a constant column."""
        return np.square(self.factor).sum(axis=0) / self.n_rows

    @property
    def scale(self) -> np.ndarray:
        """Each column's population standard deviation, or 1 for a constant column."""
        variance = self.variance
        return np.where(variance > 0, np.sqrt(variance), 1.0)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with 0 for entries involving a constant column."""
        standardized = self.factor / self.scale
        return np.clip(standardized.T @ standardized / self.n_rows, -1, 1)

    def columns(self, indices: Sequence[int]) -> "Moments":
        """Return the summary restricted to the columns at ``indices``."""
        indices = list(indices)
        return Moments(
            self.n_rows,
            self.mean[indices],
            self.low[indices],
            self.high[indices],
            self.factor[:, indices],
        )

    def to_bytes(self) -> bytes:
        """Serialize the summary as little-endian doubles: the row count, the column count, then the arrays."""
        parts = [
            [self.n_rows, len(self.mean)],
            self.mean,
            self.low,
            self.high,
            self.factor.ravel(),
        ]
        return np.concatenate(parts).astype("<f8").tobytes()

    @classmethod
    def from_bytes(cls, payload: bytes) -> "Moments":
        """Deserialize a summary from the output of ``to_bytes``."""
        values = np.frombuffer(payload, "<f8")
        rows = values[2:].reshape(-1, int(values[1]))
        return cls(int(values[0]), rows[0], rows[1], rows[2], rows[3:])


# Maps each target to summaries of disjoint groups, such as folds, that together cover the whole table.
PartialMoments = Mapping[str, Iterable[Moments]]


def summarize(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str] = (),
    by: Sequence[str] = (),
    sparse: Mapping[str, int] | None = None,
) -> DataFrame:
    """Aggregate rows with no missing values into at most ``SALT_BUCKETS`` summaries per target and ``by`` group.

    Summary columns are ordered as the features, the expanded ``{column: width}`` vectors in ``sparse``, then the
    target. A sparse column is an array of ``(position, value)``. If ``targets`` is empty, ``target_name`` is null.
    """
    features, targets, by, sparse = (
        list(features),
        list(targets),
        list(by),
        dict(sparse or {}),
    )
    cast_exprs = [
        f"CAST({quote(name)} AS DOUBLE) AS {quote(name)}" for name in features + targets
    ]
    input_df = df.selectExpr(*map(quote, by), *map(quote, sparse), *cast_exprs)
    schema = (
        input_df.schema[: len(by)].add(TARGET, StringType()).add(SUMMARY, BinaryType())
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            partial
            for batch in batches
            for partial in _summarize_batch(batch, features, sparse, targets, by)
        )
        return _merge_by_key(partials, arrow_schema)

    summary_bytes = 8 * (len(features) + sum(sparse.values()) + 1) ** 2
    n_salt_buckets = min(SALT_BUCKETS, max(1, MAX_GROUP_BYTES // summary_bytes))
    return merge_summaries(
        input_df.mapInArrow(summarize_partition, schema), by, n_salt_buckets
    )


def merge_summaries(
    summaries: DataFrame, by: Sequence[str] = (), lanes: int = SALT_BUCKETS
) -> DataFrame:
    """Merge the summaries of each target and ``by`` group into at most ``lanes`` rows, one per salt bucket."""
    keys = [*map(quote, by), TARGET]
    partials = summaries.select(*keys, SUMMARY)
    arrow_schema = to_arrow_schema(partials.schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        return _merge_by_key(
            ((row[:-1], Moments.from_bytes(row[-1])) for row in rows), arrow_schema
        )

    salted = (
        partials.withColumn(_SALT_COLUMN, spark_partition_id() % lanes)
        .repartition(*keys, _SALT_COLUMN)
        .drop(_SALT_COLUMN)
    )
    return salted.mapInArrow(merge_partition, partials.schema)


def collect_summaries(summaries: DataFrame) -> dict[tuple, Moments]:
    """Collect one merged summary per ``(*group, target)``, for at most ``MAX_COLLECTED_GROUPS`` groups."""
    partials_by_key = defaultdict(list)
    for *key, payload in MAX_COLLECTED_GROUPS.collect(summaries, SALT_BUCKETS):
        partials_by_key[tuple(key)].append(Moments.from_bytes(payload))
    return {key: Moments.merge(partials) for key, partials in partials_by_key.items()}


def feature_moments(
    df: DataFrame, features: Sequence[str], sparse: Mapping[str, int] | None = None
) -> Moments | None:
    """Summarize the features over rows with no missing feature values. Return ``None`` if there are no such rows."""
    return collect_summaries(summarize(df, features, sparse=sparse)).get((None,))


def target_moments(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    sparse: Mapping[str, int] | None = None,
    parts: PartialMoments | None = None,
) -> dict[str, Moments]:
    """Return a joint summary of the features and the target for each target that has complete rows.

    If ``parts`` provides precomputed summaries of ``df`` for the same features, they are merged and ``df`` is not read.
    """
    if parts is not None:
        return {
            target: Moments.merge(parts[target])
            for target in targets
            if target in parts
        }
    summaries = collect_summaries(summarize(df, features, targets, sparse=sparse))
    return {target: summaries[target,] for target in targets if (target,) in summaries}


def leave_one_out(
    parts: Sequence[Moments], base: Moments | None = None
) -> list[Moments | None]:
    """For each partial summary, return all the others merged with ``base``.

    Uses prefix and suffix merges instead of subtraction to avoid losing precision.
    """
    prefixes, suffixes = [base], [None]
    for left, right in zip(parts[:-1], parts[:0:-1], strict=True):
        prefixes.append(Moments.merge([prefixes[-1], left]))
        suffixes.append(Moments.merge([suffixes[-1], right]))
    return [Moments.merge([prefixes[i], suffixes[-1 - i]]) for i in range(len(parts))]


def design_names(
    names: Sequence[str], sparse: Mapping[str, int] | None = None
) -> list[str]:
    """Return the column names for ``design_matrix``."""
    return [
        *names,
        *[
            f"{name}[{position}]"
            for name, width in (sparse or {}).items()
            for position in range(width)
        ],
    ]


def design_matrix(
    batch: pa.RecordBatch, names: Sequence[str], sparse: Mapping[str, int] | None = None
) -> np.ndarray:
    """Build a dense matrix of the named columns (nulls as NaN), then each ``{column: width}`` vector in ``sparse``."""
    sparse = sparse or {}
    matrix = np.zeros((batch.num_rows, len(names) + sum(sparse.values())), order="F")
    for i, name in enumerate(names):
        matrix[:, i] = batch[name].to_numpy(zero_copy_only=False)
    offset = len(names)
    for name, width in sparse.items():
        positions, values = (
            field.to_numpy(zero_copy_only=False)
            for field in batch[name].flatten().flatten()
        )
        matrix[batch[name].value_parent_indices().to_numpy(), offset + positions] = (
            values
        )
        offset += width
    return matrix


def _triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the R factor of a QR decomposition. Tall matrices are processed in blocks that fit in the CPU cache."""
    if len(matrix) > _BLOCK_ROWS > 2 * matrix.shape[1]:
        starts = range(0, len(matrix), _BLOCK_ROWS)
        matrix = np.vstack(
            [
                np.linalg.qr(matrix[start : start + _BLOCK_ROWS], mode="r")
                for start in starts
            ]
        )
    return np.linalg.qr(matrix, mode="r")


def _row_groups(
    batch: pa.RecordBatch, by: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each group key in the batch with its row indices."""
    row_indices = np.arange(batch.num_rows)
    if not by:
        yield (), row_indices
        return
    keyed = pa.table({**{name: batch[name] for name in by}, "_row": row_indices})
    groups = keyed.group_by(by, use_threads=False).aggregate([("_row", "list")])
    for key, indices in zip(
        groups.select(by).to_pylist(), groups["_row_list"], strict=True
    ):
        yield tuple(key.values()), indices.values.to_numpy()


def _summarize_batch(
    batch: pa.RecordBatch,
    features: list[str],
    sparse: dict[str, int],
    targets: list[str],
    by: list[str],
) -> Iterator[tuple[tuple, Moments]]:
    """Yield summaries per group and target. Rows with every target, the common case, share one QR decomposition."""
    inputs = design_matrix(batch, features, sparse)
    labels = design_matrix(batch, targets)
    matrix = np.hstack([inputs, labels])
    width = inputs.shape[1]
    has_all_features = np.isfinite(inputs).all(axis=1)
    has_label = np.isfinite(labels)
    col_indices = {
        target: [*range(width), width + i] for i, target in enumerate(targets)
    } or {None: range(width)}
    for key, row_indices in _row_groups(batch, by):
        valid_rows = row_indices[has_all_features[row_indices]]
        has_all_labels = has_label[valid_rows].all(axis=1)
        if has_all_labels.any():
            shared_moments = Moments.of(matrix[valid_rows[has_all_labels]])
            yield from (
                ((*key, target), shared_moments.columns(indices))
                for target, indices in col_indices.items()
            )
        for i, target in enumerate(targets):
            partially_labelled_rows = valid_rows[
                ~has_all_labels & has_label[valid_rows, i]
            ]
            if len(partially_labelled_rows):
                yield (*key, target), Moments.of(
                    matrix[partially_labelled_rows][:, col_indices[target]]
                )


def _merge_by_key(
    pieces: Iterable[tuple[tuple, Moments]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Merge a stream of summaries by key in bounded memory, flushing early at ``_MAX_OPEN_GROUPS`` buffered keys."""
    pending = defaultdict(list)

    def flush() -> list[pa.RecordBatch]:
        rows = [
            (*key, Moments.merge(partials).to_bytes())
            for key, partials in pending.items()
        ]
        pending.clear()
        return rows_to_arrow(rows, schema).to_batches()

    for key, moments in pieces:
        pending[key].append(moments)
        if len(pending[key]) >= _MERGE_EVERY:
            pending[key] = [Moments.merge(pending[key])]
        if len(pending) >= _MAX_OPEN_GROUPS:
            yield from flush()
    yield from flush()
