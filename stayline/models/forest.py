"""A class-balanced random forest, with efficient prediction when one feature at a time is permuted.

A permuted value only affects a tree if it flips a split on the row's original decision path. Each row therefore
traverses each tree once, and a permuted variant is only traced from the node where it diverges from that path.
"""

import math
import random
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from stayline.domain import LABEL_COL
from stayline.functions.batches import take_flat
from stayline.models import histograms
from stayline.models.classifiers import MAX_MLLIB_ROWS, TREE_BINS, TrainingSet
from stayline.models.encoding import FEATURES_COL, DesignModel
from stayline.models.histograms import (
    BinnedBlock,
    BinEdges,
    TreeGrowthParams,
    PackedSums,
    PartialTree,
    Tree,
)
from stayline.session import map_concurrently
from stayline.sources.scratch import create_scratch_folder

FOREST_DEPTH = 10

# MLlib caches one bootstrap count per row and tree, and every row updates the statistics of all trees in turn. Forests
# with more counts than this are fitted in small batches of trees, which run concurrently and fit in the CPU cache.
MAX_BOOTSTRAP_COUNTS = 10_000_000
GROVE_TREES = 15

# A row's bootstrap count is Poisson distributed. Indexing this quantile lookup table is a fast way to sample it.
BOOTSTRAP_COUNTS = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

# A vote margin below this per tree could be a rounding error, so those predictions are recomputed.
VOTE_TIE_TOLERANCE = 1e-9


class VotingTree(NamedTuple):
    """A decision tree stored as arrays indexed by node, with the root first.

    Node i routes values at or below its threshold to `children[2 * i + 1]` and all others to `children[2 * i]`. Leaves
    point to themselves. `votes` holds each node's class probabilities for labels 0 and 1.
    """

    term: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    votes: np.ndarray
    depth: int


def fit_forest(
    train: TrainingSet, design: DesignModel, n_trees: int, seed: int
) -> tuple[list[VotingTree], np.ndarray]:
    """Fit each tree on its own bootstrap sample of all rows, and return the trees and each term's impurity importance.

    The batches and their seeds depend only on the row count, tree count and `seed`, never on the number of cores.
    """
    if train.n_rows > MAX_MLLIB_ROWS:
        return _fit_from_histograms(train, design, n_trees, seed)
    spark = train.rows.sparkSession
    weighted_df = design.transform(train.rows).withColumn(
        "weight", train.class_weight()
    )
    batch_size = (
        n_trees if train.n_rows * n_trees <= MAX_BOOTSTRAP_COUNTS else GROVE_TREES
    )
    rng = random.Random(seed)
    # MLlib adds the partition index to the seed, so consecutive seeds would produce duplicate samples.
    batches = [
        (min(batch_size, n_trees - start), rng.getrandbits(62) if start else seed)
        for start in range(0, n_trees, batch_size)
    ]

    def fit_batch(batch: tuple[int, int]) -> tuple[list[VotingTree], np.ndarray]:
        estimator = RandomForestClassifier(
            featuresCol=FEATURES_COL,
            labelCol=LABEL_COL,
            weightCol="weight",
            maxDepth=FOREST_DEPTH,
        )
        model = estimator.setNumTrees(batch[0]).setSeed(batch[1]).fit(weighted_df)
        return extract_voting_trees(spark, model), model.featureImportances.toArray()

    subforests, importances = zip(*map_concurrently(spark, fit_batch, batches))
    # As within a batch, every tree with at least one split contributes equally to the importances.
    n_split_trees = np.array(
        [sum(tree.children[0] > 0 for tree in trees) for trees in subforests]
    )
    return [tree for trees in subforests for tree in trees], (
        n_split_trees / max(n_split_trees.sum(), 1)
    ) @ np.array(importances)


def extract_voting_trees(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[VotingTree]:
    """Extract the trees of a forest fitted on numeric terms. MLlib only exposes its nodes through a saved model."""
    path = f"{create_scratch_folder(spark, 'forest')}/model"
    forest.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = nodes_df.selectExpr(
        "treeID",
        "id",
        "bigint(greatest(split.featureIndex, 0)) as term",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0d) as threshold",
        "bigint(if(leftChild < 0, id, rightChild)) as above",
        "bigint(if(leftChild < 0, id, leftChild)) as below",
        *[
            f"nvl(try_divide(impurityStats[{n}], impurityStats[0] + impurityStats[1]), 0d) as vote_{n}"
            for n in (0, 1)
        ],
    ).toArrow()
    sorted_nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, ids, term, threshold, right, left, *votes = (
        column.to_numpy() for column in sorted_nodes.columns
    )
    children = np.column_stack([right, left])
    class_probs = np.column_stack(votes)
    depth = forest.getMaxDepth()
    indices_by_tree = np.split(np.arange(len(ids)), np.flatnonzero(ids == 0)[1:])
    return [
        VotingTree(
            term[idx], threshold[idx], children[idx].ravel(), class_probs[idx], depth
        )
        for idx in indices_by_tree
    ]


def convert_to_binned_trees(
    trees: Sequence[VotingTree], n_terms: int
) -> tuple[list[VotingTree], BinEdges]:
    """Return equivalent trees that split on compact bin indices, and the bin edges (one per distinct threshold)."""
    terms = np.concatenate([tree.term for tree in trees])
    thresholds = np.concatenate([tree.threshold for tree in trees])
    cuts = []
    bin_indices = np.zeros(len(terms), np.intp)
    for term in range(n_terms):
        edges, bin_indices[terms == term] = np.unique(
            thresholds[terms == term], return_inverse=True
        )
        cuts.append(edges.tolist())
    compact_indices = bin_indices.astype(np.min_scalar_type(max(map(len, cuts))))
    indices_by_tree = np.split(
        compact_indices, np.cumsum([len(tree.term) for tree in trees])[:-1]
    )
    return [
        tree._replace(threshold=indices)
        for tree, indices in zip(trees, indices_by_tree)
    ], cuts


def decisions(trees: Sequence[VotingTree], values: np.ndarray) -> np.ndarray:
    """Predict whether each row has label 1. As in MLlib, votes are summed in tree order and ties go to label 0."""
    rows = np.arange(len(values))
    votes = np.zeros((len(values), 2))
    for tree in trees:
        node = np.zeros_like(rows)
        for _ in range(tree.depth):
            node = tree.children[
                2 * node + (values[rows, tree.term[node]] <= tree.threshold[node])
            ]
        votes += tree.votes[node]
    return votes[:, 1] > votes[:, 0]


def predict_with_permuted_terms(
    trees: Sequence[VotingTree], original: np.ndarray, permuted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `decisions` for `original`, and those per row and term with only that value taken from `permuted`."""
    n_rows, n_terms = original.shape
    values = np.stack([original.T, permuted.T], axis=-1).ravel()
    margin = np.zeros(n_rows)
    margin_delta = np.zeros(original.size)
    for tree in trees:
        leaf, rows, cells, variant_leaf = _descend(tree, values, n_rows)
        node_margins = tree.votes[:, 1] - tree.votes[:, 0]
        leaf_margins = take_flat(node_margins, leaf)
        margin += leaf_margins
        np.add.at(
            margin_delta,
            cells,
            take_flat(node_margins, variant_leaf) - take_flat(leaf_margins, rows),
        )

    permuted_margin = margin[:, None] + margin_delta.reshape(n_terms, n_rows).T
    baseline_preds = margin > 0
    permuted_preds = permuted_margin > 0
    tolerance = VOTE_TIE_TOLERANCE * len(trees)
    if (is_near_tie := np.abs(margin) < tolerance).any():
        baseline_preds[is_near_tie] = decisions(trees, original[is_near_tie])
    is_permuted_near_tie = np.abs(permuted_margin) < tolerance
    for term in np.flatnonzero(is_permuted_near_tie.any(axis=0)):
        rows = np.flatnonzero(is_permuted_near_tie[:, term])
        permuted_preds[rows, term] = decisions(
            trees, np.where(np.arange(n_terms) == term, permuted[rows], original[rows])
        )
    return baseline_preds, permuted_preds


def _fit_from_histograms(
    train: TrainingSet, design: DesignModel, n_trees: int, seed: int
) -> tuple[list[VotingTree], np.ndarray]:
    """Fit a forest with MLlib's semantics in one job per level. For binary labels, MSE ranks splits as Gini does."""
    spark = train.rows.sparkSession
    n_terms = len(design.terms())
    n_candidates = math.ceil(math.sqrt(n_terms)) if n_trees > 1 else n_terms
    params = TreeGrowthParams(
        FOREST_DEPTH, 1, n_candidates, TREE_BINS, [False] * n_terms, seed
    )
    # Only the ratio of the class weights matters. This scale keeps every row well above the minimum leaf weight.
    class_weights = [2 * train.n_rows / train.sizes[label] for label in (0, 1)]
    blocks, cuts = histograms.build_binned_blocks(design.transform(train.rows), params)
    partial_trees = [
        histograms.init_partial_tree(tree_id, params) for tree_id in range(n_trees)
    ]
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while active_trees := {
            partial_tree.number: partial_tree
            for partial_tree in partial_trees
            if len(partial_tree.open_leaves)
        }:
            for partial_tree in _grow_next_level(
                spark, blocks, active_trees, class_weights, params
            ):
                partial_trees[partial_tree.number] = partial_tree
    finally:
        blocks.unpersist()
    trees = [_prune_tree(partial_tree.tree) for partial_tree in partial_trees]
    importances = sum(_impurity_importances(tree, n_terms) for tree in trees)
    return [_as_voting_tree(tree, cuts) for tree in trees], importances / (
        importances.sum() or 1
    )


def _grow_next_level(
    spark: SparkSession,
    blocks: RDD,
    active_trees: dict[int, PartialTree],
    class_weights: Sequence[float],
    params: TreeGrowthParams,
) -> list[PartialTree]:
    """Grow all active trees by one level in a single job, shuffling the per-partition counts by tree."""
    sc = spark.sparkContext
    tree_ids = list(active_trees)
    broadcast_trees = sc.broadcast(
        {
            tree_id: (tuple(tree), *rest)
            for tree_id, tree, *rest in active_trees.values()
        }
    )

    def split_leaves(keyed_counts: tuple[int, Iterable[PackedSums]]) -> PartialTree:
        partial_tree = _get_broadcast_tree(broadcast_trees, keyed_counts[0])
        counts = histograms.merge_packed_sums(
            keyed_counts[1], partial_tree.candidates.size * params.n_bins
        )
        negative = class_weights[0] * (counts.imag - counts.real)
        positive = class_weights[1] * counts.real
        return histograms.split_open_leaves(
            partial_tree, positive + 1j * (negative + positive), params
        )

    # With fewer partitions than cores, distribute the trees across several tasks per partition.
    n_groups = min(
        math.ceil(sc.defaultParallelism / blocks.getNumPartitions()), len(tree_ids)
    )
    count_fns = [
        partial(
            _count_labels,
            broadcast_trees,
            tree_ids[idx::n_groups],
            BOOTSTRAP_COUNTS,
            params,
        )
        for idx in range(n_groups)
    ]
    counts_rdd = sc.union([blocks.mapPartitions(count_fn) for count_fn in count_fns])
    try:
        return (
            counts_rdd.groupByKey(counts_rdd.getNumPartitions())
            .map(split_leaves)
            .collect()
        )
    finally:
        broadcast_trees.destroy()


def _get_broadcast_tree(shared: Broadcast, number: int) -> PartialTree:
    """Rebuild a tree from the broadcast, which holds plain tuples so executors can unpickle it without this package."""
    tree, *rest = shared.value[number]
    return PartialTree(number, Tree(*tree), *rest)


def _count_labels(
    broadcast_trees: Broadcast,
    tree_ids: Sequence[int],
    poisson_table: np.ndarray,
    params: TreeGrowthParams,
    partition: Iterable[BinnedBlock],
) -> Iterator[tuple[int, PackedSums]]:
    """Count the positive and total rows in each tree's bootstrap sample, by open leaf, candidate term and bin."""
    blocks = list(partition)
    for partial_tree in map(partial(_get_broadcast_tree, broadcast_trees), tree_ids):
        candidates = np.pad(partial_tree.candidates.T.astype(np.intp), [(0, 0), (0, 1)])
        counts = np.zeros(
            (len(candidates), candidates.shape[1] * params.n_bins), np.complex64
        )
        for block in blocks:
            n_rows = len(block.labels)
            quantile_idx = params.draws(partial_tree.number, *block.place).integers(
                len(poisson_table), size=n_rows, dtype=np.uint16
            )
            # Over a third of the rows are out-of-bag and can skip tree traversal.
            sample_counts = take_flat(poisson_table, quantile_idx)
            rows = np.flatnonzero(sample_counts > 0)
            slots = take_flat(
                partial_tree.slots(), partial_tree.tree.leaves(block.bins, rows)
            )
            increments = take_flat(sample_counts, rows) * (
                take_flat(block.labels, rows) + np.complex64(1j)
            )
            slot_offsets = slots * params.n_bins
            for sums, term_offsets in zip(counts, candidates * n_rows):
                np.add.at(
                    sums,
                    slot_offsets
                    + take_flat(block.bins, take_flat(term_offsets, slots) + rows),
                    increments,
                )
        leaf_counts = counts.reshape(len(candidates), -1, params.n_bins).swapaxes(0, 1)[
            :-1
        ]
        yield partial_tree.number, histograms.pack_sums(leaf_counts.ravel())


def _prune_tree(tree: Tree) -> Tree:
    """Collapse sibling leaves with the same prediction into their parent, as MLlib does."""
    nodes = np.arange(len(tree.left))
    left = tree.left.copy()
    predictions = tree.value > 0.5
    for _ in range(tree.depth):
        is_leaf = left == nodes
        parents = nodes[~is_leaf]
        left_child = left[~is_leaf]
        redundant = parents[
            is_leaf[left_child]
            & is_leaf[left_child + 1]
            & (predictions[left_child] == predictions[left_child + 1])
        ]
        left[redundant] = redundant
    return tree._replace(
        left=left, right_bins=tree.right_bins * (left != nodes)[:, None]
    )


def _impurity_importances(tree: Tree, n_terms: int) -> np.ndarray:
    is_split = tree.left != np.arange(len(tree.left))
    left = tree.left[is_split]
    right = tree.left[is_split] + 1
    gains = (tree.value[left] - tree.value[right]) ** 2 / (
        1 / tree.cover[left] + 1 / tree.cover[right]
    )
    return np.bincount(tree.feature[is_split], gains, n_terms) / (gains.sum() or 1)


def _as_voting_tree(tree: Tree, cuts: BinEdges) -> VotingTree:
    left = tree.left.astype(np.intp)
    children = np.column_stack([left + (left != np.arange(len(left))), left]).ravel()
    votes = np.column_stack([1 - tree.value, tree.value])
    return VotingTree(
        tree.feature.astype(np.intp),
        np.array(tree.thresholds(cuts)),
        children,
        votes,
        tree.depth,
    )


def _descend(
    tree: VotingTree, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each row's leaf, and the row, cell and leaf of each permuted variant that reaches a different leaf.

    A cell is a flat index into the terms-by-rows matrix. `values` interleaves each cell's original and permuted value.
    Row, cell and node indices are doubled during traversal, so adding a comparison result selects a value or a child.
    """
    term_offsets = (2 * n_rows * tree.term).repeat(2)
    threshold = tree.threshold.repeat(2)
    children = 2 * tree.children
    all_rows = np.arange(0, 2 * n_rows, 2)
    permuted = values[1:]
    node = np.zeros_like(all_rows)
    is_on_path = np.ones(len(values), dtype=bool)
    rows = cells = variant_node = all_rows[:0]
    for _ in range(tree.depth):
        value_idx = take_flat(term_offsets, variant_node)
        value_idx += rows
        value_idx += value_idx == cells
        variant_node += take_flat(values, value_idx) <= take_flat(
            threshold, variant_node
        )

        value_idx = take_flat(term_offsets, node) + all_rows
        node_threshold = take_flat(threshold, node)
        goes_left = take_flat(values, value_idx) <= node_threshold
        (diverging,) = (
            (goes_left != (take_flat(permuted, value_idx) <= node_threshold))
            & take_flat(is_on_path, value_idx)
        ).nonzero()
        branch = node + goes_left
        diverging_cells = take_flat(value_idx, diverging)
        is_on_path[diverging_cells] = False
        rows = np.concatenate([rows, diverging << 1])
        cells = np.concatenate([cells, diverging_cells])
        node = take_flat(children, branch)
        variant_node = take_flat(
            children, np.concatenate([variant_node, take_flat(branch, diverging) ^ 1])
        )
    return node >> 1, rows >> 1, cells >> 1, variant_node >> 1
