"""NumPy kernels for nearest-neighbour search: k-d tree partitioning and local search within a task."""

import itertools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np

# Squared distances that are equal when rounded to this many decimals count as ties.
TIE_DECIMALS = 6

# Maximum number of queries compared with the points of one leaf in a single matrix product.
QUERY_BLOCK_SIZE = 512
LEAF_SIZE = 256


@dataclass(frozen=True)
class KDPartition:
    """A k-d tree partition of space. A node is a cell id or (dimension, threshold, left child, right child)."""

    root: int | tuple
    count: int

    @classmethod
    def around(cls, points: np.ndarray, points_per_cell: int) -> Self:
        """Build a partition by median splits on the highest-variance dimension until each cell is small enough."""
        count = 0

        def split(subset: np.ndarray) -> int | tuple:
            nonlocal count
            if len(subset) > points_per_cell and np.ptp(subset, axis=0).any():
                dimension = int(
                    np.where(
                        np.ptp(subset, axis=0) > 0, subset.var(axis=0), -1
                    ).argmax()
                )
                values = subset[:, dimension]
                threshold = float(
                    min(np.median(values), values[values < values.max()].max())
                )
                # Split midway to the next value so that points with a tied coordinate do not lie on the boundary.
                midpoint = (threshold + values[values > threshold].min()) / 2
                threshold = float(midpoint) if midpoint < values.max() else threshold
                return (
                    dimension,
                    threshold,
                    split(subset[values <= threshold]),
                    split(subset[values > threshold]),
                )
            count += 1
            return count - 1

        return cls(split(points), count)

    def refined(self, subpartitions: Mapping[int, Self]) -> Self:
        """Return a copy with the given cells replaced by their subpartitions and all cells renumbered."""
        cell_ids = itertools.count()

        def copy(node: int | tuple, subtrees: Mapping[int, Self]) -> int | tuple:
            if isinstance(node, int):
                return (
                    copy(subtrees[node].root, {})
                    if node in subtrees
                    else next(cell_ids)
                )
            dimension, threshold, left, right = node
            return dimension, threshold, copy(left, subtrees), copy(right, subtrees)

        return type(self)(copy(self.root, subpartitions), next(cell_ids))

    def within(
        self, points: np.ndarray, sq_radius: np.ndarray, radius_fraction: float = 1.0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points inside it or within `radius_fraction` of their radius."""
        stack = [(self.root, np.arange(len(points)), np.zeros(len(points)), {})]
        while stack:
            node, indices, sq_dist, bounds = stack.pop()
            if isinstance(node, int):
                yield node, indices
                continue
            dimension, threshold, left, right = node
            values = points[indices, dimension]
            low, high = bounds.get(dimension, (-np.inf, np.inf))
            # Squared distance to the far child: replace this dimension's term with the distance to the split plane.
            far_sq_dist = (
                sq_dist
                - (values - values.clip(low, high)) ** 2
                + (values - threshold) ** 2
            )
            for child, is_near, child_bounds in (
                (left, values <= threshold, (low, threshold)),
                (right, values > threshold, (threshold, high)),
            ):
                in_range = is_near | (
                    far_sq_dist < sq_radius[indices] * radius_fraction**2
                )
                if in_range.any():
                    child_sq_dist = np.where(is_near, sq_dist, far_sq_dist)[in_range]
                    stack.append(
                        (
                            child,
                            indices[in_range],
                            child_sq_dist,
                            {**bounds, dimension: child_bounds},
                        )
                    )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each point."""
        cells = np.zeros(len(points), dtype=np.int32)
        for cell, indices in self.within(points, np.zeros(len(points))):
            cells[indices] = cell
        return cells


@dataclass(frozen=True)
class Points:
    """A batch of points: ids, numeric coordinates and one integer code per categorical feature."""

    ids: np.ndarray
    numbers: np.ndarray
    codes: np.ndarray

    def __getitem__(self, indices: np.ndarray | slice) -> Self:
        return Points(self.ids[indices], self.numbers[indices], self.codes[indices])


def find_nearest_neighbors(
    queries: Points,
    references: Points,
    sq_radius: np.ndarray,
    k: int,
    penalty: float,
    radius_fraction: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's `k` nearest reference points within `sq_radius`, excluding itself, ordered by distance and id.

    Returns the pairs as query indices, reference indices and squared distances. Each query searches its own
    leaf first, which shrinks its radius, and then only the leaves within `radius_fraction` of that radius.
    """
    tree = KDPartition.around(references.numbers, LEAF_SIZE)
    indices_by_leaf = dict(
        tree.within(references.numbers, np.zeros(len(references.ids)))
    )
    query_leaves, sq_radius, pairs = (
        tree.locate(queries.numbers),
        sq_radius.copy(),
        [np.empty((2, 0), dtype=np.int64)],
    )

    def search_leaf(leaf: int, query_indices: np.ndarray) -> None:
        candidates = references[indices_by_leaf[leaf]]
        for start in range(0, len(query_indices), QUERY_BLOCK_SIZE):
            block = query_indices[start : start + QUERY_BLOCK_SIZE]
            rows, columns, sq_radius[block] = _find_candidate_pairs(
                queries[block], candidates, sq_radius[block], k, penalty
            )
            pairs.append(np.stack([block[rows], indices_by_leaf[leaf][columns]]))

    for leaf, indices in tree.within(queries.numbers, np.zeros(len(query_leaves))):
        search_leaf(leaf, indices)
    for leaf, indices in tree.within(queries.numbers, sq_radius, radius_fraction):
        search_leaf(leaf, indices[query_leaves[indices] != leaf])

    query_idx, ref_idx = np.concatenate(pairs, axis=1)
    mismatches = (queries.codes[query_idx] != references.codes[ref_idx]).sum(axis=1)
    sq_dist = ((queries.numbers[query_idx] - references.numbers[ref_idx]) ** 2).sum(
        axis=1
    ) + penalty * mismatches
    order = np.lexsort(
        (references.ids[ref_idx], sq_dist.round(TIE_DECIMALS), query_idx)
    )
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[rank < k]
    return query_idx[top_k], ref_idx[top_k], sq_dist[top_k]


def add_tie_tolerance(sq_dist: np.ndarray) -> np.ndarray:
    """Return a squared radius that also covers every distance tied with `sq_dist`."""
    return sq_dist * (1 + 1e-12) + 2 * 10.0**-TIE_DECIMALS


def _find_candidate_pairs(
    queries: Points, leaf: Points, sq_radius: np.ndarray, k: int, penalty: float
) -> tuple[np.ndarray, ...]:
    """Find candidate pairs in one leaf with a matrix product, allowing for rounding error, and shrink the radius."""
    centroid = leaf.numbers.mean(axis=0)
    left = queries.numbers - centroid
    right = leaf.numbers - centroid
    left_norms = (left * left).sum(axis=1)
    right_norms = (right * right).sum(axis=1)
    sq_dist = left @ (-2 * right.T)
    sq_dist += left_norms[:, None]
    sq_dist += right_norms
    mismatches = np.zeros(sq_dist.shape, dtype=np.uint16)
    for query_codes, leaf_codes in zip(queries.codes.T, leaf.codes.T):
        mismatches += query_codes[:, None] != leaf_codes
    sq_dist += penalty * mismatches
    sq_dist[queries.ids[:, None] == leaf.ids] = np.nan

    tolerance = 1e-13 * (left_norms + right_norms.max())
    exceeds_k = (sq_dist <= (sq_radius + tolerance)[:, None]).sum(axis=1) > k
    if exceeds_k.any():
        kth_sq_dist = np.partition(sq_dist[exceeds_k], k - 1, axis=1)[:, k - 1]
        sq_radius[exceeds_k] = np.minimum(
            sq_radius[exceeds_k], add_tie_tolerance(kth_sq_dist + tolerance[exceeds_k])
        )
    return *np.nonzero(sq_dist <= (sq_radius + tolerance)[:, None]), sq_radius
