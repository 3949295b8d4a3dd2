"""Feature binning and histogram-based split finding, shared by boosting and random forests on large training sets.

Each task aggregates its rows by leaf, feature and bin, and Spark merges the partial sums. A sum is a complex number
with the target in the real part and the weight in the imaginary part, so one addition accumulates both.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stayline.domain import LABEL_COL
from stayline.errors import ValidationError
from stayline.functions.batches import take_flat
from stayline.models.encoding import FEATURES_COL

# Rows per tree traversal block, small enough to stay in the CPU cache.
BLOCK_ROWS = 30_000

# Number of evenly spaced quantiles that summarise each feature within a partition.
SUMMARY_RANKS = 1_024

BinEdges = list[list[float]]

# A bitmask of the non-empty histogram cells, and the sums of those cells.
PackedSums = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TreeGrowthParams:
    """Tree growth parameters for one fit. `is_unordered` flags the categorical features."""

    max_depth: int
    min_leaf_weight: int
    n_candidates: int
    n_bins: int
    is_unordered: Sequence[bool]
    seed: int

    def draws(self, *stream_key: int) -> np.random.Generator:
        """Return a random generator determined only by the seed and `stream_key`."""
        return np.random.default_rng([self.seed % 2**64, len(stream_key), *stream_key])


class BinnedBlock(NamedTuple):
    """A block of bin indices (features by rows), labels and current log-odds. `place` seeds its random sampling."""

    place: tuple[int, int]
    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray | float = 0.0


class Tree(NamedTuple):
    """A decision tree stored as arrays indexed by node, with the root at index 0.

    Node i routes to `left[i]`, or to `left[i] + 1` for the bins whose bit is set in `right_bins[i]`. A leaf points
    to itself. `cover` is the total weight of a node's training rows, and `value` is its prediction.
    """

    feature: np.ndarray
    left: np.ndarray
    right_bins: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    depth: int

    def goes_right(self) -> np.ndarray:
        """Return a nodes-by-bins matrix with 1 where the bin routes to the right child and 0 elsewhere."""
        return np.unpackbits(self.right_bins.astype(np.uint8), axis=1)

    def thresholds(self, bin_edges: BinEdges) -> list[float]:
        """Return each numeric split's threshold: the largest value routed to the left child."""
        first_right_bins = self.goes_right().argmax(axis=1).tolist()
        return [
            bin_edges[feature][bin_idx - 1] if bin_idx else 0.0
            for feature, bin_idx in zip(self.feature.tolist(), first_right_bins)
        ]

    def leaves(self, bins: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index of every row, or only of the row indices in `rows`, in a compact unsigned dtype."""
        goes_right = self.goes_right()
        next_node = (
            self.left[:, None].astype(np.min_scalar_type(goes_right.size)) + goes_right
        )
        feature_offsets = self.feature.astype(np.intp) * bins.shape[1]
        root_bins = bins[self.feature[0]]
        rows, root_bins = (
            (np.arange(len(root_bins)), root_bins)
            if rows is None
            else (rows, take_flat(root_bins, rows))
        )
        node = take_flat(next_node, root_bins)
        for _ in range(self.depth - 1):
            flat_idx = take_flat(feature_offsets, node)
            flat_idx += rows
            node *= next_node.shape[1]
            node += take_flat(bins, flat_idx)
            node = take_flat(next_node, node)
        return node


class PartialTree(NamedTuple):
    """A partially grown tree, its open (still splittable) leaves, and the candidate features sampled for each."""

    number: int
    tree: Tree
    open_leaves: np.ndarray
    candidates: np.ndarray

    @property
    def n_slots(self) -> int:
        """Number of reachable `slots`: one per open leaf, plus one if any leaf is closed."""
        return min(len(self.open_leaves) + 1, (len(self.tree.left) + 1) // 2)

    def slots(self) -> np.ndarray:
        """Map each node to its index in `open_leaves`. All other nodes map to `len(open_leaves)`."""
        slots = np.full(len(self.tree.left), len(self.open_leaves))
        slots[self.open_leaves] = np.arange(len(self.open_leaves))
        return slots


def build_binned_blocks(
    rows: DataFrame, params: TreeGrowthParams
) -> tuple[RDD, BinEdges]:
    """Return an RDD of binned feature and label blocks, and each feature's upper edges for all bins but the last."""
    matrices_rdd = rows.select(
        F.array_append(vector_to_array(FEATURES_COL), F.col(LABEL_COL))
    ).rdd.mapPartitions(_iter_matrices)
    bin_edges = _compute_bin_edges(matrices_rdd, params)

    def bin_partition(
        partition_idx: int, matrices: Iterable[np.ndarray]
    ) -> Iterator[BinnedBlock]:
        for block_idx, matrix in enumerate(matrices):
            yield BinnedBlock(
                (partition_idx, block_idx),
                assign_bins(matrix, bin_edges),
                matrix[:, -1] == 1,
            )

    return matrices_rdd.mapPartitionsWithIndex(bin_partition), bin_edges


def assign_bins(matrix: np.ndarray, bin_edges: BinEdges) -> np.ndarray:
    """Convert a rows-by-features matrix to a features-by-rows matrix of bin indices."""
    bin_indices = [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, matrix.T)
    ]
    return np.array(bin_indices, np.min_scalar_type(max(map(len, bin_edges))))


def pack_sums(sums: np.ndarray) -> PackedSums:
    """Compress histogram sums by dropping empty cells, which are common in small leaves."""
    is_nonempty = sums.imag > 0
    return np.packbits(is_nonempty), sums.take(np.flatnonzero(is_nonempty))


def merge_packed_sums(partial_sums: Iterable[PackedSums], n_cells: int) -> np.ndarray:
    """Add the packed sums from several tasks into one flat dense array."""
    total = np.zeros(n_cells, complex)
    for bitmask, sums in partial_sums:
        np.add.at(
            total,
            np.flatnonzero(np.unpackbits(bitmask).view(bool)),
            sums.astype(complex),
        )
    return total


def init_partial_tree(tree_idx: int, params: TreeGrowthParams) -> PartialTree:
    """Create a tree with a single open leaf."""
    zero = np.zeros(1, np.int32)
    empty_bitmask = np.packbits(np.zeros((1, params.n_bins), bool), axis=1)
    return _sample_candidate_features(
        tree_idx,
        Tree(zero, zero, empty_bitmask, np.zeros(1), np.zeros(1), depth=0),
        zero,
        params,
    )


def compute_target_means(sums: np.ndarray) -> np.ndarray:
    """Return the mean target of each sum, or 0 if it is empty. Row weights must be at least 1."""
    return sums.real / np.maximum(sums.imag, 1)


def split_open_leaves(
    partial_tree: PartialTree, sums: np.ndarray, params: TreeGrowthParams
) -> PartialTree:
    """Split each open leaf to minimise squared error, given the sums by leaf, candidate feature and bin.

    Categories are first sorted by mean target, so that an ordered scan finds their optimal binary split.
    """
    tree_idx, tree, leaves, candidates = partial_tree
    histogram = sums.reshape(*candidates.shape, params.n_bins).copy()
    is_categorical = np.array(params.is_unordered)[candidates]
    bin_order = np.broadcast_to(np.arange(params.n_bins), histogram.shape).copy()
    category_sums = histogram[is_categorical]
    bin_order[is_categorical] = np.where(
        category_sums.imag > 0, compute_target_means(category_sums), np.inf
    ).argsort(kind="stable")
    histogram[is_categorical] = np.take_along_axis(
        category_sums, bin_order[is_categorical], axis=1
    )
    left_sums = histogram.cumsum(axis=2)
    right_sums = left_sums[:, :, -1:] - left_sums
    # Tasks send single-precision sums, so a difference below float32 epsilon can be rounding error between equal means.
    mean_diffs = np.abs(
        compute_target_means(left_sums) - compute_target_means(right_sums)
    )
    is_valid_split = (mean_diffs > np.finfo(np.float32).eps) & (
        np.minimum(left_sums.imag, right_sums.imag) >= params.min_leaf_weight
    )
    gains = (
        mean_diffs**2 * left_sums.imag * right_sums.imag * is_valid_split
    ).reshape(len(leaves), params.n_candidates * params.n_bins)

    slots = np.flatnonzero(gains.max(axis=1) > 0)
    best_candidate, split_bin = np.divmod(gains.argmax(axis=1)[slots], params.n_bins)
    child_sums = np.column_stack(
        [
            left_sums[slots, best_candidate, split_bin],
            right_sums[slots, best_candidate, split_bin],
        ]
    ).ravel()
    parents = leaves[slots]
    children = len(tree.left) + np.arange(len(child_sums), dtype=np.int32)
    new_tree = Tree(
        np.concatenate([tree.feature, np.zeros_like(children)]),
        np.concatenate([tree.left, children]),
        np.concatenate(
            [
                tree.right_bins,
                np.zeros((len(children), tree.right_bins.shape[1]), np.uint8),
            ]
        ),
        np.concatenate([tree.cover, child_sums.imag]),
        np.concatenate([tree.value, compute_target_means(child_sums)]),
        tree.depth + bool(len(slots)),
    )
    new_tree.cover[leaves], new_tree.value[leaves] = left_sums[
        :, 0, -1
    ].imag, compute_target_means(left_sums[:, 0, -1])
    new_tree.feature[parents], new_tree.left[parents] = (
        candidates[slots, best_candidate],
        children[::2],
    )
    new_tree.right_bins[parents] = np.packbits(
        bin_order[slots, best_candidate].argsort() > split_bin[:, None], axis=1
    )
    can_split = (child_sums.imag >= 2 * params.min_leaf_weight) & (
        new_tree.depth < params.max_depth
    )
    return _sample_candidate_features(tree_idx, new_tree, children[can_split], params)


def _sample_candidate_features(
    tree_idx: int, tree: Tree, leaves: np.ndarray, params: TreeGrowthParams
) -> PartialTree:
    """Sample the candidate split features for each open leaf."""
    n_features = len(params.is_unordered)
    permutations = (
        params.draws(tree_idx, tree.depth).random((len(leaves), n_features)).argsort()
    )
    candidates = np.sort(permutations[:, : params.n_candidates]).astype(
        np.min_scalar_type(n_features)
    )
    return PartialTree(tree_idx, tree, leaves, candidates)


def _iter_matrices(rows: Iterator[Row]) -> Iterator[np.ndarray]:
    while values := [row[0] for row in islice(rows, BLOCK_ROWS)]:
        yield np.array(values)


def _compute_bin_edges(matrices_rdd: RDD, params: TreeGrowthParams) -> BinEdges:
    """Compute one bin per category, and approximate quantile bins for numeric features with more values than bins."""

    def summarise_partition(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        if transposed := [matrix.T for matrix in matrices]:
            columns = (np.sort(np.concatenate(chunks)) for chunks in zip(*transposed))
            yield np.array(
                [
                    column[np.linspace(0, len(column) - 1, SUMMARY_RANKS, dtype=int)]
                    for column in columns
                ]
            )

    summaries = np.hstack(matrices_rdd.mapPartitions(summarise_partition).collect())
    bin_edges = []
    if not np.isfinite(summaries).all():
        raise ValidationError(
            "Training needs finite features, but some are NaN or infinite"
        )
    for summary, is_categorical in zip(summaries, params.is_unordered):
        values, counts = np.unique(
            np.arange(params.n_bins) if is_categorical else summary, return_counts=True
        )
        edges = values[:-1] / 2 + values[1:] / 2
        if len(values) > params.n_bins:
            # Cap each value's count at one full bin, so that a very frequent value leaves bins for the other values.
            cum_counts = np.minimum(counts, len(summary) / params.n_bins).cumsum()
            edge_indices = np.searchsorted(
                cum_counts, cum_counts[-1] * np.arange(1, params.n_bins) / params.n_bins
            )
            edges = np.unique(edges.take(edge_indices, mode="clip"))
        bin_edges.append(edges.tolist())
    return bin_edges
