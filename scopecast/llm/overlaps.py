"""Count the columns shared by pairs of rows, as one tile of a sparse incidence matrix times its transpose."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from scopecast.llm.batches import lengths_to_offsets, concat_ranges, run_boundaries

# A column shared by more than this fraction of a tile's row pairs is cheaper to multiply in a dense panel.
DENSE_SHARE = 1 / 256
PANEL_CELLS = 1 << 22
PRODUCTS_PER_STEP = 1 << 21


class IncidenceBlock(NamedTuple):
    """A block of rows in CSR format: consecutive ``offsets`` delimit each row's distinct ``columns``."""

    columns: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of nonzero columns in each row."""
        return np.diff(self.offsets)


class _ByColumn(NamedTuple):
    """A block in CSC format: column ``c`` has ``counts[c]`` entries in ``rows``, starting at ``starts[c]``."""

    n_rows: int
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, columns: np.ndarray, n_columns: int) -> "_ByColumn":
        counts = np.bincount(columns, minlength=n_columns)
        rows = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(columns)]
        return cls(len(sizes), rows, lengths_to_offsets(counts), counts)

    def entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero entries of the given columns as row indices and positions within ``columns``."""
        counts = self.counts[columns]
        return self.rows[concat_ranges(self.starts[columns], counts)], np.repeat(
            np.arange(len(columns)), counts
        )

    def panel(self, columns: np.ndarray) -> np.ndarray:
        dense = np.zeros((self.n_rows, len(columns)), np.float32)
        dense[self.entries(columns)] = 1
        return dense


def overlap_counts(left: IncidenceBlock, right: IncidenceBlock) -> np.ndarray:
    """Return the exact overlap of every left row with every right row, accumulated over bounded column chunks."""
    unique_columns, column_indices = np.unique(
        np.concatenate([left.columns, right.columns]), return_inverse=True
    )
    left_csc = _ByColumn.of(
        left.sizes, column_indices[: len(left.columns)], len(unique_columns)
    )
    right_csc = _ByColumn.of(
        right.sizes, column_indices[len(left.columns) :], len(unique_columns)
    )
    overlaps = np.zeros((left_csc.n_rows, right_csc.n_rows), np.int64)
    pair_counts = left_csc.counts * right_csc.counts
    is_dense = pair_counts > DENSE_SHARE * overlaps.size

    dense_columns = np.flatnonzero(is_dense)
    panel_width = max(1, PANEL_CELLS // sum(overlaps.shape))
    for start in range(0, len(dense_columns), panel_width):
        columns = dense_columns[start : start + panel_width]
        overlaps += (left_csc.panel(columns) @ right_csc.panel(columns).T).astype(
            np.int64
        )

    sparse_columns = np.flatnonzero((pair_counts > 0) & ~is_dense)
    for start, stop in pairwise(
        run_boundaries(np.cumsum(pair_counts[sparse_columns]) // PRODUCTS_PER_STEP)
    ):
        left_rows, column_positions = left_csc.entries(sparse_columns[start:stop])
        right_rows, left_positions = right_csc.entries(
            sparse_columns[start:stop][column_positions]
        )
        np.add.at(
            overlaps.reshape(-1),
            left_rows[left_positions] * right_csc.n_rows + right_rows,
            1,
        )
    return overlaps
