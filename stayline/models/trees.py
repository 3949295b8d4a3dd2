"""Scoring and exact per-row SHAP values for boosted trees stored as node tables.

The validated, size-limited model is serialised to the executors, which process rows in Arrow batches.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from stayline.domain import ID_COL
from stayline.errors import ModelError
from stayline.functions.batches import matrix_to_list_array, take_flat
from stayline.models.terms import numeric_features, text_features
from stayline.operators.bounded import collect_bounded
from stayline.session import compute_task_count

LEAF = "leaf"
NUMERIC = "numeric"
CATEGORICAL = "categorical"
MAX_NODES = 1_000_000
MAX_DEPTH = 200

# Up to this depth, there are few enough combinations of split outcomes to precompute a lookup table per leaf.
MAX_TABLED_DEPTH = 8

# Bounds on the work per attribution task, measured in node visits (rows x nodes).
MIN_TASK_VISITS = 10**7
MAX_TASK_VISITS = 2 * 10**9


class Node(NamedTuple):
    """A row of a node table. Numeric values <= `threshold` and categories in `left_levels` go to the left child."""

    node_id: int
    is_root: bool
    kind: str
    feature: str
    threshold: float
    left_levels: Sequence[str]
    null_left: bool
    left_id: int
    right_id: int
    cover: float
    leaf_value: float

    def goes_left(self, values: pa.Array) -> np.ndarray:
        """Return a boolean mask of the feature values that this split sends to the left child."""
        if self.kind == NUMERIC:
            numbers = values.to_numpy(zero_copy_only=False)
            return (
                ~(numbers > self.threshold)
                if self.null_left
                else numbers <= self.threshold
            )
        levels = [level for level in self.left_levels if level is not None] + [
            None
        ] * self.null_left
        return pc.is_in(values, pa.array(levels, values.type)).to_numpy(
            zero_copy_only=False
        )


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble that predicts log-odds as the sum of one leaf value per tree."""

    nodes: dict[int, Node]
    roots: Sequence[Node]
    features: Sequence[str]
    depth: int

    @classmethod
    def from_nodes(cls, nodes: Iterable[Node]) -> Self:
        """Build a model from nodes. Raises ModelError on unknown kinds, non-finite values or malformed trees."""
        sorted_nodes = sorted(nodes, key=lambda node: node.node_id)
        for node in sorted_nodes:
            if node.kind not in (LEAF, NUMERIC, CATEGORICAL):
                raise ModelError(
                    f"Node {node.node_id} has the unknown kind {node.kind!r}"
                )
            if None in node or not all(
                map(math.isfinite, (node.threshold, node.cover, node.leaf_value))
            ):
                raise ModelError(
                    f"Node {node.node_id} holds a null or a number that is not finite"
                )
        by_id = {node.node_id: node for node in sorted_nodes}
        if len(by_id) < len(sorted_nodes):
            raise ModelError("Broken tree: a node id occurs twice")

        roots = [node for node in sorted_nodes if node.is_root]
        unvisited, level, depth = (
            {node.node_id for node in sorted_nodes if not node.is_root},
            roots,
            0,
        )
        while children := [
            child
            for node in level
            if node.kind != LEAF
            for child in (node.left_id, node.right_id)
        ]:
            for child in children:
                if child not in unvisited:
                    raise ModelError(
                        f"Broken tree: node {child} is missing, is a root or has two parents"
                    )
                unvisited.remove(child)
            level, depth = [by_id[child] for child in children], depth + 1
        if unvisited:
            raise ModelError(f"Broken tree: no root leads to node {min(unvisited)}")
        if depth > MAX_DEPTH:
            raise ModelError(f"A tree is {depth} levels deep; the limit is {MAX_DEPTH}")
        return cls(
            by_id,
            roots,
            sorted({node.feature for node in sorted_nodes if node.kind != LEAF}),
            depth,
        )

    def check(self, rows: DataFrame) -> None:
        """Raise ModelError if a split feature is missing from `rows` or has the wrong type."""
        features_by_kind = {
            NUMERIC: numeric_features(rows),
            CATEGORICAL: text_features(rows),
        }
        for node in self.nodes.values():
            if node.kind != LEAF and node.feature not in features_by_kind[node.kind]:
                raise ModelError(
                    f"Node {node.node_id} tests the unknown {node.kind} feature {node.feature!r}"
                )

    def margins(self, rows: DataFrame) -> DataFrame:
        """Return the predicted log-odds for each row."""
        return self._apply(rows, [ID_COL], _predict_margins).select(
            ID_COL, F.col("result")[0].alias("margin")
        )

    def attributions(
        self,
        rows: DataFrame,
        keep: Sequence[str] = (ID_COL,),
        features: Sequence[str] = (),
    ) -> DataFrame:
        """Compute path-dependent SHAP values in log-odds (Lundberg et al. 2020), one row per input row and feature.

        A row's SHAP values plus `base_value` sum to its margin. Any `features` the model does not use get zeros.
        """
        shap_arrays = self.attribution_lists(rows, keep, features)
        base_value = math.fsum(self._expected_value(root) for root in self.roots)
        return shap_arrays.select(
            *keep, F.inline("attributions"), F.lit(base_value).alias("base_value")
        )

    def attribution_lists(
        self, rows: DataFrame, keep: Sequence[str], features: Sequence[str] = ()
    ) -> DataFrame:
        """Return SHAP values as one `attributions` array of (feature, shap_value) per row, with `features` first."""
        if any(node.cover <= 0 for node in self.nodes.values()):
            raise ModelError("Attributions need a positive cover on every node")
        names = list(dict.fromkeys([*features, *self.features]))
        kernel = (
            _shapley_values_by_lookup
            if self.depth <= MAX_TABLED_DEPTH
            else _shapley_values
        )
        shap_values = self._apply(
            self._spread(rows), keep, lambda model, batch: kernel(model, batch, names)
        )
        pairs = F.arrays_zip(
            F.lit(names).cast("array<string>").alias("feature"),
            F.col("result").alias("shap_value"),
        )
        return shap_values.select(*keep, pairs.alias("attributions"))

    def branches(self, node: Node) -> list[tuple[Node, float]]:
        """Return the left and right children of an internal node, each with its fraction of the training cover."""
        left = self.nodes[node.left_id]
        right = self.nodes[node.right_id]
        return [
            (child, child.cover / (left.cover + right.cover)) for child in (left, right)
        ]

    def _expected_value(self, node: Node) -> float:
        if node.kind == LEAF:
            return node.leaf_value
        return sum(
            fraction * self._expected_value(child)
            for child, fraction in self.branches(node)
        )

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by compute cost (rows x nodes), which is largely independent of the input size in bytes."""
        n_tasks = compute_task_count(
            rows.sparkSession,
            rows.count() * len(self.nodes),
            MIN_TASK_VISITS,
            MAX_TASK_VISITS,
        )
        return rows.repartition(n_tasks, ID_COL)

    def _apply(
        self,
        rows: DataFrame,
        keep: Sequence[str],
        kernel: Callable[[Self, pa.RecordBatch], np.ndarray],
    ) -> DataFrame:
        """Apply `kernel` to each Arrow batch and return the `keep` columns plus its output as the `result` array."""
        self.check(rows)
        keep_cols = list(keep)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.select(keep_cols).append_column(
                    "result", matrix_to_list_array(kernel(self, batch))
                )

        schema = StructType(
            [
                *rows.select(keep_cols).schema,
                StructField("result", ArrayType(DoubleType())),
            ]
        )
        return rows.select(*dict.fromkeys([*keep_cols, *self.features])).mapInArrow(
            process_batches, schema
        )


def parse_tree_models(tree_nodes: DataFrame) -> dict[str, TreeModel]:
    """Parse a node table into tree models keyed by model name."""
    nodes_by_model: dict[str, list[Node]] = {}
    for model, *fields in collect_bounded(
        tree_nodes.select("model", *Node._fields), MAX_NODES, "tree nodes"
    ):
        nodes_by_model.setdefault(model, []).append(Node(*fields))
    return {
        name: TreeModel.from_nodes(nodes_by_model[name])
        for name in sorted(nodes_by_model)
    }


def _predict_margins(model: TreeModel, batch: pa.RecordBatch) -> np.ndarray:
    """Predict log-odds for a batch. Each row follows one path per tree, and subtrees with no rows are skipped."""
    margins = np.zeros(batch.num_rows)
    stack = [(root, np.arange(batch.num_rows)) for root in reversed(model.roots)]
    while stack:
        node, rows = stack.pop()
        if node.kind == LEAF:
            margins[rows] += node.leaf_value
        elif len(rows):
            goes_left = node.goes_left(batch.column(node.feature).take(rows))
            stack += [
                (model.nodes[node.left_id], rows[goes_left]),
                (model.nodes[node.right_id], rows[~goes_left]),
            ]
    return margins[:, None]


def _shapley_values(
    model: TreeModel, batch: pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    """Compute exact SHAP values for a batch with one traversal per tree.

    If each feature is observed with probability t, a leaf's weight is a product with one factor per feature on
    its path: t if the row satisfies all of that feature's split conditions, plus (1 - t) times the fraction of
    training rows that do. A SHAP value is the integral over t of the feature's marginal contribution. The
    integrand is a polynomial, so Gauss-Legendre quadrature is exact with only a few points.
    """
    t, weights = _quadrature(model)
    shap_values = {name: np.zeros(batch.num_rows) for name in features}

    def factor_and_effect(
        fraction: float, passes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        factor = (1 - t) * fraction + t * passes
        return factor, weights * (passes - fraction) / factor

    def traverse(
        node: Node,
        path_weight: np.ndarray,
        path_splits: dict[str, tuple[float, np.ndarray]],
    ) -> np.ndarray:
        if node.kind == LEAF:
            return path_weight * node.leaf_value
        # Row state: 0 = failed an earlier split on this feature, 1 = fails this split, 2 = passes all of them.
        prev_fraction, prev_passes = path_splits.get(node.feature, (1.0, np.True_))
        prev_factor, prev_effect = factor_and_effect(
            prev_fraction, np.array([0.0, 1.0, 1.0])
        )
        goes_left = node.goes_left(batch.column(node.feature))
        total = 0.0
        for (child, fraction), branch_mask in zip(
            model.branches(node), (goes_left, ~goes_left)
        ):
            passes = prev_passes & branch_mask
            state = passes.astype(np.intp) + prev_passes
            factor, effect = factor_and_effect(
                prev_fraction * fraction, np.array([0.0, 0.0, 1.0])
            )
            child_weight = path_weight * (factor / prev_factor).take(state, axis=1)
            subtree_sum = traverse(
                child,
                child_weight,
                {**path_splits, node.feature: (prev_fraction * fraction, passes)},
            )
            shap_values[node.feature] += np.einsum(
                "pr,pr->r", subtree_sum, (effect - prev_effect).take(state, axis=1)
            )
            total += subtree_sum
        return total

    for root in model.roots:
        traverse(root, np.ones((len(t), batch.num_rows)), {})
    return np.array(list(shap_values.values())).reshape(len(features), batch.num_rows).T


class _LeafPath(NamedTuple):
    """A root-to-leaf path, encoded as bitmasks with one bit per tree level.

    `turns` marks the levels where the path goes left, and `row_turns` those where each row would. `tested` maps each
    feature on the path to the fraction of training rows that pass its splits and a bitmask of those splits' levels.
    """

    parent_id: int
    leaf_value: float
    turns: int
    row_turns: np.ndarray
    tested: dict[str, tuple[float, int]]


def _shapley_values_by_lookup(
    model: TreeModel, batch: pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    """Compute the same result as `_shapley_values` using lookup tables, for shallow trees.

    A leaf's contribution to a row's SHAP values depends only on which splits on its path the row fails. Contributions
    are precomputed for every such combination, vectorised over a tree's leaves, and looked up per row. Sibling leaves
    share one lookup. If the batch has no more rows than combinations, they are computed directly for each row.
    """
    t, weights = _quadrature(model)
    shap_values = np.zeros((len(features), batch.num_rows))
    feature_index = {name: i for i, name in enumerate(features)}
    all_masks = np.arange(2**model.depth, dtype=np.min_scalar_type(2**model.depth - 1))
    for root in (root for root in model.roots if root.kind != LEAF):
        paths = _get_leaf_paths(model, root, batch)
        if batch.num_rows <= len(all_masks):
            effects = _leaf_effects(
                paths, np.array([path.row_turns for path in paths]), t, weights
            )
            is_used = (
                np.arange(effects.shape[1])
                < np.array([len(path.tested) for path in paths])[:, None]
            )
            offsets = (
                np.array(
                    [feature_index[name] for path in paths for name in path.tested]
                )[:, None]
                * batch.num_rows
            )
            np.add.at(
                shap_values.ravel(),
                (offsets + np.arange(batch.num_rows)).ravel(),
                effects[is_used].ravel(),
            )
            continue
        lookup_tables = _leaf_effects(paths, all_masks[None], t, weights)
        for _, siblings in groupby(
            zip(paths, lookup_tables), lambda leaf: leaf[0].parent_id
        ):
            (path, *_), sibling_tables = zip(*siblings)
            row_masks = path.row_turns.astype(np.intp)
            for name, table in zip(path.tested, sum(sibling_tables)):
                shap_values[feature_index[name]] += take_flat(table, row_masks)
    return shap_values.T


def _get_leaf_paths(
    model: TreeModel, root: Node, batch: pa.RecordBatch
) -> list[_LeafPath]:
    """Return the paths from an internal node to each of its leaves. Sibling leaves are adjacent in the result."""
    paths = []
    stack = [
        (
            root,
            1,
            0,
            np.zeros(batch.num_rows, np.min_scalar_type(2**model.depth - 1)),
            {},
        )
    ]
    while stack:
        node, bit, path_mask, row_masks, path_splits = stack.pop()
        prev_fraction, level_mask = path_splits.get(node.feature, (1.0, 0))
        row_masks = row_masks + node.goes_left(batch.column(node.feature)).view(
            np.uint8
        ) * row_masks.dtype.type(bit)
        for (child, fraction), child_mask in zip(
            model.branches(node), (path_mask | bit, path_mask)
        ):
            path_state = (
                child_mask,
                row_masks,
                {
                    **path_splits,
                    node.feature: (prev_fraction * fraction, level_mask | bit),
                },
            )
            if child.kind == LEAF:
                paths.append(_LeafPath(node.node_id, child.leaf_value, *path_state))
            else:
                stack.append((child, 2 * bit, *path_state))
    return paths


def _leaf_effects(
    paths: Sequence[_LeafPath],
    row_masks: np.ndarray,
    t: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute SHAP contributions for the given left-branch bitmasks, indexed by leaf, split feature and row."""
    width = max(len(path.tested) for path in paths)
    # Pad shorter paths with splits that every row passes, since these contribute nothing.
    splits = (
        split
        for path in paths
        for split in [*path.tested.values(), *[(1.0, 0)] * (width - len(path.tested))]
    )
    fractions, level_masks = (
        np.array(column).reshape(len(paths), width, 1) for column in zip(*splits)
    )
    failed_levels = (
        row_masks ^ np.array([path.turns for path in paths], row_masks.dtype)[:, None]
    )
    passes = failed_levels[:, None] & level_masks.astype(row_masks.dtype) == 0

    fail_factor = fractions * (1 - t.T)
    pass_factor = fail_factor + t.T
    # In log space, the product of a path's factors reduces to a matrix multiplication.
    products = np.log(pass_factor / fail_factor).mT @ passes.astype(float)
    products += np.log(fail_factor).sum(axis=1)[:, :, None]
    np.exp(products, out=products)
    scale = np.array([path.leaf_value for path in paths])[:, None, None] * weights.T
    return np.where(
        passes,
        (scale * (1 - fractions) / pass_factor) @ products,
        (scale / (t.T - 1)) @ products,
    )


def _quadrature(model: TreeModel) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points on (0, 1) and their weights as column vectors, exact for the longest path."""
    points, weights = np.polynomial.legendre.leggauss(
        max(1, math.ceil(min(model.depth, len(model.features)) / 2))
    )
    return (points[:, None] + 1) / 2, weights[:, None] / 2
