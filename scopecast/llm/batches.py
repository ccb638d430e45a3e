"""Helpers for Arrow batches within a task. Batches are chunked by text size to keep derived arrays small."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
# Fixed overhead added to each row's size, so that long runs of empty texts are also split.
ROW_BYTES = 64


def rechunk(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into chunks of about ``max_bytes`` of ``text``, independent of the input batch boundaries."""

    def iter_chunk_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        base_offset = 0
        for batch in batches:
            offsets = base_offset + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
            )
            yield from split_by_label_runs(batch, offsets[:-1] // max_bytes)
            base_offset = offsets[-1]

    for _, slices in groupby(iter_chunk_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])


def split_by_label_runs(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(label, slice)`` for each run of consecutive rows with the same label."""
    for start, stop in pairwise(run_boundaries(labels)):
        yield int(labels[start]), batch.slice(start, stop - start)


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's data as a flat ``dtype`` array, along with the row offsets into it."""
    binary_array = column.cast(pa.large_binary())
    binary_array = (
        binary_array.combine_chunks()
        if isinstance(binary_array, pa.ChunkedArray)
        else binary_array
    )
    _, offsets_buffer, data_buffer = binary_array.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by slicing ``values`` at ``offsets``. Inverse of ``flatten_column``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )
