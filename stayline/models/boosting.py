"""Gradient boosting at about one Spark job per tree, for fits where MLlib's one job per tree level is too slow.

Rows stay cached in their partitions, and only residual histograms are collected to the driver. Tree growth is
pipelined: each job starts a new tree, grows the in-progress trees by one level and completes the oldest.

Each split is the best one over all of its tree's rows, given the residuals of the trees completed so far. Splits near
the root therefore use stale residuals that omit the few preceding trees; leaf values always reflect all earlier trees.
The loss, step sizes and hyperparameter semantics match MLlib's `GBTClassifier`.
"""

import gc
import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.batches import list_array_to_matrix, take_flat
from stayline.models import histograms
from stayline.models.encoding import TREE_NULL_VALUE, FEATURES_COL
from stayline.models.histograms import (
    BinnedBlock,
    TreeGrowthParams,
    PackedSums,
    PartialTree,
    Tree,
)
from stayline.models.stages import FittedStage, learned_param
from stayline.models.trees import CATEGORICAL, LEAF, MAX_NODES, NUMERIC, Node

TREES_AT_ONCE = 8

# Residuals are quantised to multiples of this so that sums are exact and independent of task completion order.
RESIDUAL_UNIT = 2.0**-24

# Completed trees are added to the cached margins in batches. Margins are periodically recomputed to truncate lineage.
TREES_PER_UPDATE, UPDATES_PER_LINEAGE = 8, 16

# Partial trees share a pass over the rows as long as each feature's joint histogram has at most this many cells.
MAX_JOINT_CELLS = 6_144

# Above this partition count, histograms are pre-aggregated on the executors before being collected.
MAX_DIRECT_PARTITIONS = 48

# A worker with more GC-tracked objects than this has imported libraries since its last `gc.freeze()`.
MAX_COLLECTED_OBJECTS = 20_000


@dataclass(frozen=True)
class BoostingParams(TreeGrowthParams):
    """Boosting hyperparameters: number of trees, learning rate and row subsampling rate."""

    n_trees: int
    learning_rate: float
    row_share: float

    def step(self, number: int) -> float:
        """Return the log-odds a tree adds per unit of mean residual. Log-odds are twice MLlib's scores.

        The first tree fits labels of -1 and 1 without shrinkage. Later trees fit a gradient of four times the residual.
        """
        return 8 * self.learning_rate if number else 4


class BoostedTrees(FittedStage):
    """Adds an MLlib-style `probability` vector computed from the feature vector of a `TreeEncoderModel`."""

    cuts = learned_param(
        "cuts", "for each feature, the upper ends of all bins but the last"
    )
    tree_fields = learned_param("tree_fields", "the arrays and the depth of each tree")
    settings = learned_param("settings", "the settings of the fit, under MLlib's names")

    @property
    def n_trees(self) -> int:
        """The number of trees in the ensemble."""
        return len(self.getOrDefault(self.tree_fields))

    def trees(self) -> list[Tree]:
        """Return the trees in completion order, with values in log-odds."""
        return [
            Tree(*map(np.array, arrays), depth)
            for *arrays, depth in self.getOrDefault(self.tree_fields)
        ]

    def nodes(
        self, features: Sequence[str], levels: Mapping[str, Sequence[str]]
    ) -> Iterator[Node]:
        """Yield the nodes of all trees, with splits expressed on the encoder's input columns."""
        for tree_id, tree in enumerate(self.trees()):
            fields = [
                array.tolist()
                for array in (
                    tree.feature,
                    tree.left,
                    tree.goes_right(),
                    tree.cover,
                    tree.value,
                )
            ]
            thresholds = tree.thresholds(self.getOrDefault(self.cuts))
            for idx, (feature, left, goes_right, cover, value) in enumerate(
                zip(*fields)
            ):
                node_id, left_id, name = (
                    tree_id * MAX_NODES + idx,
                    tree_id * MAX_NODES + left,
                    features[feature],
                )
                if left == idx:
                    yield Node(
                        node_id,
                        idx == 0,
                        LEAF,
                        "",
                        0.0,
                        (),
                        False,
                        node_id,
                        node_id,
                        cover,
                        value,
                    )
                    continue
                split = (
                    NUMERIC,
                    name,
                    thresholds[idx],
                    (),
                    TREE_NULL_VALUE <= thresholds[idx],
                )
                if name in levels:
                    left_levels = [
                        level
                        for level, is_right in zip(levels[name], goes_right[1:])
                        if not is_right
                    ]
                    split = CATEGORICAL, name, 0.0, left_levels, not goes_right[0]
                yield Node(node_id, idx == 0, *split, left_id, left_id + 1, cover, 0.0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cuts = self.getOrDefault(self.cuts)
        trees = self.trees()

        @F.arrow_udf("double")
        def predict_probability(values: pa.Array) -> pa.Array:
            bins = histograms.assign_bins(list_array_to_matrix(values), cuts)
            return pa.array(
                _sigmoid(_add_tree_margins(np.zeros(len(values)), trees, bins))
            )

        scored_df = dataset.withColumn(
            "probability", predict_probability(vector_to_array(FEATURES_COL))
        )
        return scored_df.withColumn(
            "probability",
            array_to_vector(F.array(1 - F.col("probability"), "probability")),
        )


def fit_pipelined_boosting(
    rows: DataFrame, params: BoostingParams, settings: Mapping[str, object]
) -> BoostedTrees:
    """Fit boosted trees on the feature vectors and labels in `rows`. `settings` is stored as metadata only."""
    blocks, cuts = histograms.build_binned_blocks(rows, params)
    completed: list[Tree] = []
    partial_trees: list[PartialTree] = []
    with closing(_CachedBlocks(blocks, params)) as cache:
        while len(completed) < params.n_trees:
            # The first tree takes a full step, which changes the residuals too much to grow other trees concurrently.
            if len(partial_trees) < min(
                TREES_AT_ONCE if completed else 1, params.n_trees - len(completed)
            ):
                partial_trees.append(
                    histograms.init_partial_tree(
                        len(completed) + len(partial_trees), params
                    )
                )
            leaf_sums, *bin_sums = cache.sums(completed, partial_trees)
            partial_trees[0].tree.value[:] = histograms.compute_target_means(leaf_sums)
            partial_trees = [
                histograms.split_open_leaves(partial_tree, sums, params)
                for partial_tree, sums in zip(partial_trees, bin_sums)
            ]
            if not len(partial_trees[0].open_leaves):
                tree = partial_trees.pop(0).tree
                completed.append(
                    tree._replace(value=tree.value * params.step(len(completed)))
                )
    fields = [[np.asarray(field).tolist() for field in tree] for tree in completed]
    return BoostedTrees(
        cuts=cuts,
        tree_fields=fields,
        settings={**settings, "treesAtOnce": TREES_AT_ONCE},
    )


class _CachedBlocks:
    """Binned blocks cached on the executors, with margins (log-odds) updated as trees are completed."""

    def __init__(self, blocks: RDD, params: BoostingParams) -> None:
        self.start = self.latest = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.plan = params
        self.n_added = 0
        self.updates = []
        # Pickle the kernel once: its code ships with every task and is slower to serialise than the trees.
        self.kernel = cloudpickle.dumps(partial(_residual_sums_from_tuples, params))

    def sums(
        self, completed: Sequence[Tree], partial_trees: Sequence[PartialTree]
    ) -> list[np.ndarray]:
        """Aggregate `_compute_residual_sums` over all rows in one job, after applying the `completed` trees."""
        previous_rdd = self.latest
        params = self.plan
        kernel = self.kernel
        if len(completed) - self.n_added >= TREES_PER_UPDATE:
            self._update(completed)
        offsets = np.cumsum(
            [
                len(partial_trees[0].tree.left),
                *(
                    partial_tree.candidates.size * params.n_bins
                    for partial_tree in partial_trees
                ),
            ]
        )
        tree_tuples = [tuple(tree) for tree in completed[self.n_added :]]
        partial_tuples = [
            (tree_id, tuple(tree), *rest) for tree_id, tree, *rest in partial_trees
        ]
        sums_rdd = self.latest.mapPartitions(
            lambda blocks: pickle.loads(kernel)(tree_tuples, partial_tuples, blocks)
        )
        if (n_partitions := sums_rdd.getNumPartitions()) > MAX_DIRECT_PARTITIONS:
            grouped_rdd = sums_rdd.repartition(math.isqrt(n_partitions))
            sums_rdd = grouped_rdd.mapPartitions(
                lambda group: [
                    histograms.pack_sums(
                        histograms.merge_packed_sums(group, offsets[-1])
                    )
                ]
            )
        try:
            return np.split(
                histograms.merge_packed_sums(sums_rdd.collect(), offsets[-1]),
                offsets[:-1],
            )
        finally:
            if previous_rdd not in (self.latest, self.start):
                previous_rdd.unpersist()

    def close(self) -> None:
        """Unpersist the cached RDDs and destroy the broadcast variables."""
        self.latest.unpersist()
        self.start.unpersist()
        for broadcast_trees in self.updates:
            broadcast_trees.destroy()

    def _update(self, completed: Sequence[Tree]) -> None:
        source_rdd, n_applied = (
            (self.latest, self.n_added)
            if len(self.updates) % UPDATES_PER_LINEAGE
            else (self.start, 0)
        )
        broadcast_trees = source_rdd.context.broadcast(
            [tuple(tree) for tree in completed[n_applied:]]
        )

        def update_margins(block: BinnedBlock) -> BinnedBlock:
            return block._replace(
                margins=_add_tree_margins(
                    block.margins, map(Tree._make, broadcast_trees.value), block.bins
                )
            )

        self.latest, self.n_added = source_rdd.map(update_margins).persist(
            StorageLevel.MEMORY_AND_DISK
        ), len(completed)
        self.updates.append(broadcast_trees)


def _residual_sums_from_tuples(
    params: BoostingParams,
    trees: Sequence[tuple],
    partial_tuples: Sequence[tuple],
    blocks: Iterable[BinnedBlock],
) -> Iterator[PackedSums]:
    """Call `_compute_residual_sums` on trees passed as plain tuples, which pickle without their class definitions."""
    partial_trees = [
        PartialTree(tree_id, Tree(*tree), *rest)
        for tree_id, tree, *rest in partial_tuples
    ]
    return _compute_residual_sums(
        [Tree(*tree) for tree in trees], partial_trees, params, blocks
    )


def _compute_residual_sums(
    pending_trees: Sequence[Tree],
    partial_trees: Sequence[PartialTree],
    params: BoostingParams,
    blocks: Iterable[BinnedBlock],
) -> Iterator[PackedSums]:
    """Sum residuals by leaf for the oldest partial tree, then by open leaf, candidate feature and bin for each one."""
    _freeze_gc()
    leaf_sums = np.zeros(len(partial_trees[0].tree.left), complex)
    joint_histograms = [
        _JointHistogram(group, params)
        for group in _group_trees_by_pass(partial_trees, params)
    ]
    for block in blocks:
        errors = block.labels - _sigmoid(
            _add_tree_margins(block.margins, pending_trees, block.bins)
        )
        residuals = np.rint(errors / RESIDUAL_UNIT) * RESIDUAL_UNIT + 1j
        leaves = {
            partial_tree.number: partial_tree.tree.leaves(block.bins)
            for partial_tree in partial_trees
        }
        residuals_by_tree = dict.fromkeys(leaves, residuals)
        if params.row_share < 1:
            for tree_id in leaves:
                residuals_by_tree[tree_id] = residuals * (
                    params.draws(tree_id, *block.place).random(len(errors))
                    < params.row_share
                )
        np.add.at(
            leaf_sums,
            leaves[partial_trees[0].number],
            residuals_by_tree[partial_trees[0].number],
        )
        for histogram in joint_histograms:
            histogram.add(
                block.bins, leaves, residuals_by_tree[histogram.team[0].number]
            )

    bin_sums = {
        tree_id: sums
        for histogram in joint_histograms
        for tree_id, sums in histogram.by_sapling()
    }
    yield histograms.pack_sums(
        np.concatenate(
            [leaf_sums, *map(bin_sums.get, sorted(bin_sums))], dtype=np.complex64
        )
    )


def _freeze_gc() -> None:
    """Exclude a worker's long-lived objects from garbage collection.

    A full collection runs after every task. With pandas and Arrow loaded, it takes about as long as a short task.
    """
    if len(gc.get_objects()) > MAX_COLLECTED_OBJECTS:
        gc.collect()
        gc.freeze()


def _group_trees_by_pass(
    partial_trees: Sequence[PartialTree], params: BoostingParams
) -> list[list[PartialTree]]:
    """Group trees with open leaves to share a pass over the rows. With row subsampling, each gets its own group."""
    groups = []
    max_cells = MAX_JOINT_CELLS if params.row_share == 1 else 0
    for partial_tree in (
        partial_tree for partial_tree in partial_trees if len(partial_tree.open_leaves)
    ):
        for group in groups:
            if (
                math.prod(member.n_slots for member in [*group, partial_tree])
                * params.n_bins
                <= max_cells
            ):
                group.append(partial_tree)
                break
        else:
            groups.append([partial_tree])
    return groups


class _JointHistogram:
    """Residual sums indexed by feature, by the open leaf in each of several partial trees, and by bin.

    Each tree's histogram is obtained by marginalising over the other trees, so one addition per value updates them all.
    """

    def __init__(self, group: Sequence[PartialTree], params: BoostingParams) -> None:
        self.team = group
        self.sums = np.zeros(
            (
                len(params.is_unordered),
                *(partial_tree.n_slots for partial_tree in group),
                params.n_bins,
            ),
            complex,
        )

    def add(
        self, bins: np.ndarray, leaves: Mapping[int, np.ndarray], terms: np.ndarray
    ) -> None:
        """Accumulate a block of rows, given their leaf indices keyed by tree number."""
        offsets = 0
        offset_dtype = np.min_scalar_type(self.sums[0].size)
        for partial_tree, width in zip(self.team, self.sums.shape[2:]):
            offsets = (
                offsets
                + take_flat(
                    partial_tree.slots().astype(offset_dtype),
                    leaves[partial_tree.number],
                )
            ) * width
        for feature_sums, feature_bins in zip(self.sums.reshape(len(bins), -1), bins):
            np.add.at(feature_sums, (offsets + feature_bins).astype(np.intp), terms)

    def by_sapling(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each partial tree's number and its sums by open leaf, candidate feature and bin."""
        axes = range(1, len(self.team) + 1)
        for axis, partial_tree in zip(axes, self.team):
            marginal = self.sums.sum(
                axis=tuple(other for other in axes if other != axis)
            )
            yield partial_tree.number, marginal[
                partial_tree.candidates,
                np.arange(len(partial_tree.open_leaves))[:, None],
            ].ravel()


def _add_tree_margins(
    margins: np.ndarray | float, trees: Iterable[Tree], bins: np.ndarray
) -> np.ndarray | float:
    return sum((take_flat(tree.value, tree.leaves(bins)) for tree in trees), margins)


def _sigmoid(margins: np.ndarray | float) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))
