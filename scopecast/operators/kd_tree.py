"""A small k-d tree over NumPy arrays, used by ``neighbours`` for spatial partitioning and per-task search.

See Friedman, Bentley and Finkel, "An algorithm for finding best matches in logarithmic expected time" (1977).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, count

import numpy as np

_DEFAULT_LEAF_SIZE = 256
_MAX_DEPTH = 64
# Matrix-product distances have rounding error, so candidates are selected with a tolerance and re-ranked exactly.
_TOLERANCE = 1e-9


@dataclass
class Node:
    """A k-d tree node: either a leaf or a binary split along one axis.

    ``span`` is the range of its points in the ordering returned by ``build_tree``. ``low`` and ``high`` are the
    corners of its bounding box, which is empty by default.
    """

    span: range
    axis: int = 0
    cut: float = 0.0
    children: tuple["Node", ...] = ()
    low: np.ndarray | float = np.inf
    high: np.ndarray | float = -np.inf
    number: int = 0

    def leaves(self) -> list["Node"]:
        """Return the leaves of this subtree, ordered by leaf number."""
        return [leaf for child in self.children for leaf in child.leaves()] or [self]

    def cuts(self) -> list[float]:
        """Serialize this subtree as a flat pre-order list of axes and split values. Leaves have axis -1."""
        child_splits = [value for child in self.children for value in child.cuts()]
        return [float(self.axis if self.children else -1), self.cut, *child_splits]

    @classmethod
    def from_cuts(
        cls, splits: Sequence[float], low: np.ndarray, high: np.ndarray
    ) -> "Node":
        """Deserialize the output of ``cuts``, deriving each bounding box from the root bounds and ancestor splits."""
        pairs, leaf_ids = batched(splits, 2), count()

        def build_node(low: np.ndarray, high: np.ndarray) -> Node:
            axis, split_value = next(pairs)
            if axis < 0:
                return cls(range(0), low=low, high=high, number=next(leaf_ids))
            axis_mask = np.arange(len(low)) == axis
            children = build_node(
                low, np.where(axis_mask, split_value, high)
            ), build_node(np.where(axis_mask, split_value, low), high)
            return cls(range(0), int(axis), split_value, children, low, high)

        return build_node(low, high)

    def enclose_leaves(self) -> None:
        """Expand each internal node's bounding box to enclose those of its leaves."""
        for child in self.children:
            child.enclose_leaves()
            self.low, self.high = np.minimum(self.low, child.low), np.maximum(
                self.high, child.high
            )

    def homes(
        self, points: np.ndarray, indices: np.ndarray, min_size: int = 0
    ) -> Iterator[tuple["Node", np.ndarray]]:
        """Group ``indices`` by the deepest node containing their point that was built from at least ``min_size`` points."""
        if not self.children:
            yield self, indices
            return
        right_mask = points[indices, self.axis] > self.cut
        for child, child_idx in zip(
            self.children, (indices[~right_mask], indices[right_mask]), strict=True
        ):
            if len(child_idx):
                yield from (
                    child.homes(points, child_idx, min_size)
                    if len(child.span) >= min_size
                    else [(self, child_idx)]
                )

    def within(
        self, points: np.ndarray, indices: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple["Node", np.ndarray]]:
        """Yield leaves with the ``indices`` of points whose squared distance to the leaf's box is at most ``sq_radii``."""
        nearest = np.minimum(np.maximum(points[indices], self.low), self.high)
        indices = indices[
            np.square(nearest - points[indices]).sum(axis=1)
            <= sq_radii[indices] * (1 + _TOLERANCE)
        ]
        if len(indices) and not self.children:
            yield self, indices
        elif len(indices):
            for child in self.children:
                yield from child.within(points, indices, sq_radii)


def build_tree(points: np.ndarray, leaf_size: int) -> tuple[Node, np.ndarray]:
    """Split recursively at the mean of the highest-variance axis. Return the root and point indices in leaf order."""
    order = np.arange(len(points))

    def build_node(start: int, stop: int, depth: int) -> Node:
        indices = order[start:stop]
        if len(indices) > leaf_size and depth < _MAX_DEPTH:
            axis = int(points[indices].var(axis=0).argmax())
            split_value = float(points[indices, axis].mean())
            right_mask = points[indices, axis] > split_value
            split_idx = stop - int(right_mask.sum())
            if start < split_idx < stop:
                order[start:stop] = np.concatenate(
                    [indices[~right_mask], indices[right_mask]]
                )
                children = build_node(start, split_idx, depth + 1), build_node(
                    split_idx, stop, depth + 1
                )
                return Node(range(start, stop), axis, split_value, children)
        return Node(range(start, stop))

    root = build_node(0, len(points), 0)
    for leaf_id, leaf in enumerate(root.leaves()):
        leaf.number = leaf_id
    return root, order


def find_k_nearest(
    queries: np.ndarray, donors: np.ndarray, sq_radii: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest donors within ``sq_radii``, which is tightened in place to the k-th match.

    Returns query indices, donor indices and distances, sorted by query. Ties go to the lower donor index.
    """
    query_idx, donor_idx = np.hstack(
        [np.empty((2, 0), int), *_iter_candidate_pairs(queries, donors, sq_radii, k)]
    )
    sq_dists = np.square(queries[query_idx] - donors[donor_idx]).sum(axis=1)
    order = np.lexsort((donor_idx, np.sqrt(sq_dists), query_idx))
    query_idx = query_idx[order]
    donor_idx = donor_idx[order]
    sq_dists = sq_dists[order]
    ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    sq_radii[query_idx[ranks == k - 1]] = sq_dists[ranks == k - 1]
    return query_idx[ranks < k], donor_idx[ranks < k], np.sqrt(sq_dists[ranks < k])


def _iter_candidate_pairs(
    queries: np.ndarray, donors: np.ndarray, sq_radii: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield (query index, donor index) pairs that form a superset of the nearest neighbours."""
    if not len(queries) or not len(donors):
        return
    tree, order = build_tree(donors, _DEFAULT_LEAF_SIZE)
    donors, all_indices = donors[order], np.arange(len(queries))
    for leaf in tree.leaves():
        leaf_points = donors[leaf.span.start : leaf.span.stop]
        leaf.low, leaf.high = leaf_points.min(axis=0), leaf_points.max(axis=0)
    tree.enclose_leaves()

    def scan_donors(indices: np.ndarray, span: range) -> np.ndarray:
        """Tighten the queries' search radii using the donors in ``span`` and return a mask of pairs still in range."""
        query_block = queries[indices]
        donor_block = donors[span.start : span.stop]
        query_sq_norms = np.square(query_block).sum(axis=1)
        donor_sq_norms = np.square(donor_block).sum(axis=1)
        sq_dists = (
            query_sq_norms[:, None] - 2 * query_block @ donor_block.T + donor_sq_norms
        )
        error_bound = _TOLERANCE * (query_sq_norms + donor_sq_norms.max())
        has_k_matches = (sq_dists < sq_radii[indices, None]).sum(axis=1) >= k
        if has_k_matches.any():
            sq_radii[indices[has_k_matches]] = (
                np.partition(sq_dists[has_k_matches], k - 1, axis=1)[:, k - 1]
                + error_bound[has_k_matches]
            )
        return sq_dists <= (sq_radii[indices] + error_bound)[:, None]

    for node, indices in tree.homes(
        queries, all_indices[np.isinf(sq_radii)], min_size=k
    ):
        scan_donors(indices, node.span[: _DEFAULT_LEAF_SIZE + k])
    for leaf, indices in tree.within(queries, all_indices, sq_radii):
        query_offsets, donor_offsets = np.nonzero(scan_donors(indices, leaf.span))
        yield np.stack([indices[query_offsets], order[leaf.span.start + donor_offsets]])
