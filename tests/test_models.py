"""Test classifier training, feature importance, model persistence and SHAP attributions."""

import itertools
import math
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stayline.errors import ModelError, ValidationError
from stayline.models import classifiers, importance, trees
from stayline.models.classifiers import BoostingSettings, TrainingSet
from stayline.models.encoding import DesignEncoder
from stayline.models.linear import LinearModel
from stayline.models.terms import Term
from stayline.models.trees import Node, TreeModel
from stayline.models.validation import SEARCH_GRIDS, sample_param_grid
from stayline.operators.bounded import create_literal_df
from stayline.operators.neighbours import (
    APPROXIMATE_SEARCH_RADIUS_RATIO,
    nearest_neighbours,
)
from stayline.queries import modelling
from tests.support import assert_same_rows, collect_by_key

STUMP = [
    Node(1, True, "numeric", "x", 0.5, [], True, 2, 3, 10.0, 0.0),
    Node(2, False, "leaf", "", 0.0, [], False, 2, 2, 4.0, -1.0),
    Node(3, False, "leaf", "", 0.0, [], False, 3, 3, 6.0, 1.0),
]


@pytest.fixture(scope="module")
def design(data) -> tuple[pd.DataFrame, np.ndarray]:
    long_df = (
        DesignEncoder()
        .fit(data.train_selected)
        .long_form(data.train_selected, "subscriber_id", "label")
    )
    wide_pdf = long_df.toPandas().pivot(
        index=["subscriber_id", "label"], columns="term", values="value"
    )
    return wide_pdf, wide_pdf.index.get_level_values("label").to_numpy()


def fit_reference_logistic(
    design_matrix: pd.DataFrame, labels: np.ndarray, weights: np.ndarray
) -> pd.Series:
    x = design_matrix.assign(intercept=1.0)
    penalty = np.diag((x.columns != "intercept").astype(float))
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x.to_numpy() @ beta))
        hessian = (x.to_numpy().T * weights * p * (1 - p)) @ x.to_numpy() + penalty
        beta -= np.linalg.solve(
            hessian, x.to_numpy().T @ (weights * (p - labels)) + penalty @ beta
        )
    return pd.Series(beta, x.columns)


def test_logistic_coefficients_minimise_l2_regularised_loss(spark, data_dir, design):
    expected = fit_reference_logistic(*design, np.ones(len(design[1])))
    actual = (
        modelling.logistic_model(spark, data_dir)
        .toPandas()
        .set_index("term")["coefficient"]
    )
    np.testing.assert_allclose(actual[expected.index], expected, atol=2e-4)


def test_coefficient_importance_balances_classes_and_scales_indicators(
    spark, data_dir, design
):
    design_matrix, labels = design
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    expected = fit_reference_logistic(
        (design_matrix - design_matrix.mean()) / design_matrix.std(ddof=0),
        labels,
        weights,
    ).drop("intercept")
    actual = (
        modelling.coefficient_importance(spark, data_dir)
        .toPandas()
        .set_index("term")
        .sort_values("rank")
    )
    np.testing.assert_allclose(
        actual["coefficient"][expected.index], expected, atol=2e-4
    )
    assert actual["abs_coefficient"].is_monotonic_decreasing


def test_single_class_training_set_produces_no_model(spark):
    train = TrainingSet.of(
        spark.range(9).selectExpr("id as subscriber_id", "id as x", "0 as label")
    )
    assert importance.coefficient_importance(train).isEmpty()
    assert_same_rows(importance.forest_importance(train, 3), [("x", 0.0, 0.0, 1, 3)])
    with pytest.raises(ValidationError):
        classifiers.fit_boosted(train, BoostingSettings())


def test_forest_ranks_signal_first_regardless_of_partitioning(spark):
    # Once a session has observed metrics, MLlib models that retain their training summary cannot be used for scoring.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    df = spark.range(2_000).selectExpr(
        "id as subscriber_id",
        "pmod(hash(id), 50) as noise",
        "id % 10 as signal",
        "1d as flat",
        "int(id % 10 > 6) as label",
    )
    importance_df = importance.forest_importance(TrainingSet.of(df), n_trees=10)
    actual = collect_by_key(importance_df, "term")
    assert actual["signal"].rank == 1 and actual[
        "signal"
    ].permutation_importance == pytest.approx(2 * 0.3 * 0.7, abs=0.02)
    assert (actual["flat"].rf_importance, actual["flat"].permutation_importance) == (
        0,
        0,
    )
    assert sum(row.rf_importance for row in actual.values()) == pytest.approx(1)
    assert_same_rows(
        importance.forest_importance(TrainingSet.of(df.repartition(5)), n_trees=10),
        importance_df,
    )


def test_models_and_approximate_neighbours_are_independent_of_parallelism(
    spark, monkeypatch
):
    feature_exprs = [f"pmod(hash(id, {i}), 1000) as x{i}" for i in range(8)]
    df = (
        spark.range(80_001)
        .selectExpr("id as subscriber_id", *feature_exprs)
        .selectExpr("*", "int(x0 + x1 + x2 > 1900) as label")
    )

    def run_with_parallelism(n_cores: int) -> list:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        train = TrainingSet.of(df.repartition(n_cores))
        subset_df = df.where("subscriber_id < 9000").repartition(n_cores)
        assert train.rows.rdd.getNumPartitions() == 3
        boosted_model = classifiers.fit_boosted(
            train, BoostingSettings(n_trees=2, max_depth=3, row_share=0.7)
        )
        result_dfs = (
            importance.forest_importance(train, n_trees=2, n_repeats=1),
            classifiers.score({"boosted": boosted_model}, subset_df),
            nearest_neighbours(subset_df, reach_share=APPROXIMATE_SEARCH_RADIUS_RATIO),
        )
        return [result_df.toArrow() for result_df in result_dfs]

    for actual, expected in zip(run_with_parallelism(2), run_with_parallelism(4)):
        assert_same_rows(actual, expected)


def test_models_round_trip_and_attributions_reconstruct_scores(spark, data, tmp_path):
    train = TrainingSet.of(data.train_selected)
    status_with_unknowns = F.when(F.col("subscriber_id") % 3 == 0, "unseen").when(
        F.col("subscriber_id") % 3 == 1, F.col("marital_status")
    )
    test_df = data.test_selected.withColumn("marital_status", status_with_unknowns)
    models = {
        "linear": classifiers.fit_logistic(train),
        "trees": classifiers.fit_boosted(
            train, BoostingSettings(n_trees=4, max_depth=-1, max_leaves=31)
        ),
    }
    scores_df = classifiers.score(models, test_df, ["subscriber_id"])
    for name, model in models.items():
        model.save(str(tmp_path / name))
    loaded_models = {name: PipelineModel.load(str(tmp_path / name)) for name in models}
    assert_same_rows(
        classifiers.score(loaded_models, test_df, ["subscriber_id"]), scores_df
    )
    assert all(tree.numNodes <= 2 * 31 - 1 for tree in models["trees"].stages[-1].trees)

    attributions_by_model = {
        "linear": classifiers.as_linear_model(loaded_models["linear"]).attributions(
            test_df, train.rows
        ),
        "trees": classifiers.as_tree_model(spark, loaded_models["trees"]).attributions(
            test_df
        ),
    }
    for name, attributions_df in attributions_by_model.items():
        log_odds = F.sum("shap_value") + F.max("base_value")
        reconstructed_df = attributions_df.groupBy("subscriber_id").agg(
            (1 / (1 + F.exp(-log_odds))).alias("p")
        )
        assert_same_rows(
            reconstructed_df, scores_df.where(F.col("model") == name).drop("model")
        )


def make_random_trees(n_trees: int, depth: int) -> list[Node]:
    rng = np.random.default_rng(4)
    nodes = []
    id_counter = itertools.count()

    def build_subtree(remaining_depth: int) -> Node:
        node_id = next(id_counter)
        node = Node(
            node_id,
            remaining_depth == depth,
            "leaf",
            "",
            0.0,
            [],
            False,
            node_id,
            node_id,
            float(rng.integers(1, 99)),
            rng.normal(),
        )
        if remaining_depth and rng.random() < 0.85:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            feature = str(rng.choice(list("wxyzg")))
            split_fields = (
                "categorical" if feature == "g" else "numeric",
                feature,
                float(rng.integers(3)),
                [str(rng.choice(["a", "b"]))],
            )
            node = Node(
                node_id,
                node.is_root,
                *split_fields,
                bool(rng.integers(2)),
                left.node_id,
                right.node_id,
                left.cover + right.cover,
                0.0,
            )
        nodes.append(node)
        return node

    for _ in range(n_trees):
        build_subtree(depth)
    return nodes


def coalition_value(model: TreeModel, node: Node, row: dict, coalition: tuple) -> float:
    if node.kind == "leaf":
        return node.leaf_value
    left = model.nodes[node.left_id]
    right = model.nodes[node.right_id]
    if node.feature not in coalition:
        return (
            sum(
                child.cover * coalition_value(model, child, row, coalition)
                for child in (left, right)
            )
            / node.cover
        )
    value = row[node.feature]
    if value is None:
        return coalition_value(model, left if node.null_left else right, row, coalition)
    goes_left = (
        value in node.left_levels
        if node.kind == "categorical"
        else value <= node.threshold
    )
    return coalition_value(model, left if goes_left else right, row, coalition)


def test_tree_attributions_match_brute_force_shapley_values(spark):
    model = TreeModel.from_nodes(make_random_trees(n_trees=5, depth=7))
    rng = np.random.default_rng(5)
    rows = [
        (key, *rng.choice([0, 1, 2, 3, None], 4), rng.choice(["a", "b", "c", None]))
        for key in range(12)
    ]
    df = create_literal_df(
        spark, rows, "subscriber_id long, w double, x double, y long, z int, g string"
    )
    coalitions = [
        coalition
        for size in range(6)
        for coalition in itertools.combinations("gwxyz", size)
    ]

    expected_attributions, expected_margins = [], []
    for row in df.collect():
        coalition_values = {
            coalition: sum(
                coalition_value(model, root, row, coalition) for root in model.roots
            )
            for coalition in coalitions
        }
        expected_margins.append((row.subscriber_id, coalition_values[tuple("gwxyz")]))
        for feature in "gwxyz":
            coalitions_without_feature = [
                coalition for coalition in coalitions if feature not in coalition
            ]
            weighted_contributions = [
                (
                    coalition_values[tuple(sorted([*coalition, feature]))]
                    - coalition_values[coalition]
                )
                / (5 * math.comb(4, len(coalition)))
                for coalition in coalitions_without_feature
            ]
            expected_attributions.append(
                (
                    row.subscriber_id,
                    feature,
                    sum(weighted_contributions),
                    coalition_values[()],
                )
            )
    assert_same_rows(model.attributions(df), expected_attributions)
    assert_same_rows(model.margins(df), expected_margins)


def test_lookup_table_attributions_match_per_row_computation(spark, monkeypatch):
    model = TreeModel.from_nodes(
        make_random_trees(n_trees=3, depth=trees.MAX_TABLED_DEPTH)
    )
    numeric_exprs = [
        f"nullif(pmod(hash(id, '{name}'), 5), 4) as {name}" for name in "wxyz"
    ]
    df = spark.range(300).selectExpr(
        "id as subscriber_id",
        *numeric_exprs,
        "array('a', 'b', 'c', null)[int(id % 4)] as g",
    )
    lookup_attributions = model.attributions(df).toArrow()
    monkeypatch.setattr(trees, "MAX_TABLED_DEPTH", 0)
    assert_same_rows(model.attributions(df), lookup_attributions)


def check_attribution_batch_sizes(n_rows: int, monkeypatch) -> list[int]:
    """Verify SHAP values for two trees plus a single leaf and return the batch size of each `_leaf_effects` call."""
    model = TreeModel.from_nodes(make_random_trees(n_trees=3, depth=8))
    rng = np.random.default_rng(5)
    columns = {name: rng.choice([0.0, 1.0, 2.0, 3.0, None], n_rows) for name in "wxyz"}
    batch = pa.record_batch({**columns, "g": rng.choice(["a", "b", "c", None], n_rows)})
    monkeypatch.setattr(
        trees, "_leaf_effects", leaf_effects_spy := Mock(wraps=trees._leaf_effects)
    )
    actual = trees._shapley_values_by_lookup(model, batch, model.features)
    np.testing.assert_allclose(
        actual, trees._shapley_values(model, batch, model.features), rtol=0, atol=1e-12
    )
    return [call.args[1].shape[1] for call in leaf_effects_spy.call_args_list]


def test_leaf_lookup_tables_are_built_in_one_call_per_tree(monkeypatch):
    assert check_attribution_batch_sizes(1_000, monkeypatch) == [256] * 2


def test_small_batch_attributions_skip_full_lookup_tables(monkeypatch):
    assert check_attribution_batch_sizes(50, monkeypatch) == [50] * 2


def test_stored_tree_attributions_sum_to_margins(spark, each_data_dir):
    grouped_attributions = modelling.tree_attributions(spark, each_data_dir).groupBy(
        "subscriber_id", "model"
    )
    margins_df = (
        modelling.stored_model_scoring(spark, each_data_dir)
        .where("model != 'stored_linear'")
        .drop("p")
    )
    assert_same_rows(
        grouped_attributions.agg(
            (F.sum("shap_value") + F.max("base_value")).alias("margin")
        ),
        margins_df,
    )


def test_leaf_only_model_has_margin_but_no_attributions(spark):
    model = TreeModel.from_nodes([STUMP[1]._replace(is_root=True)])
    df = spark.range(1).toDF("subscriber_id")
    assert_same_rows(model.margins(df), [(0, -1.0)])
    assert model.attributions(df).isEmpty()


@pytest.mark.parametrize(
    ("position", "damage"),
    [
        (0, {"kind": "oblique"}),
        (0, {"feature": "absent"}),
        (0, {"kind": "categorical"}),
        (0, {"threshold": math.nan}),
        (0, {"left_id": 9}),
        (0, {"left_id": 1}),
        (0, {"left_id": 3}),
        (0, {"is_root": False}),
        (1, {"leaf_value": math.inf}),
        (1, {"kind": "numeric", "feature": "x"}),
        (1, {"cover": 0.0}),
    ],
)
def test_malformed_trees_raise_model_error(spark, position, damage):
    nodes = [
        node._replace(**damage) if i == position else node
        for i, node in enumerate(STUMP)
    ]
    with pytest.raises(ModelError):
        TreeModel.from_nodes(nodes).attributions(
            spark.range(1).selectExpr("id as subscriber_id", "1d as x")
        )


@pytest.mark.parametrize(
    "damage",
    [
        {"kind": "spline"},
        {"feature": "absent"},
        {"kind": "indicator"},
        {"weight": math.nan},
    ],
)
def test_malformed_terms_raise_model_error(spark, damage):
    df = spark.range(1).selectExpr("id as subscriber_id", "3d as x")
    term = Term("x", "numeric", "x", "", -1.0, 2.0, 5.0)
    assert_same_rows(
        LinearModel([term, replace(term, spread=0.0)]).margins(df), [(0, 10.0)]
    )
    with pytest.raises(ModelError):
        LinearModel([replace(term, **damage)]).margins(df)


def test_sampled_hyperparameters_are_distinct_and_deterministic():
    for grid in SEARCH_GRIDS.values():
        candidates = sample_param_grid(grid)
        assert len(set(candidates)) == 30 and candidates == sample_param_grid(grid)
        assert all(
            getattr(settings, name) in values
            for settings in candidates
            for name, values in grid.items()
        )
    assert len(sample_param_grid({"n_trees": (1, 2, 2)})) == 2
