"""Tests for pipelined (staggered) gradient boosting, which replaces MLlib on large training sets."""

import gc
import pickle
import uuid
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from stayline.errors import ValidationError
from stayline.models import boosting, classifiers, histograms
from stayline.models.classifiers import (
    BoostingSettings,
    TrainingSet,
    fit_boosted,
    score,
)
from stayline.plans.fits import FittedModels
from tests.support import assert_same_rows

SETTINGS = BoostingSettings(n_trees=26, max_depth=4, min_leaf_rows=20)


@pytest.fixture(scope="module")
def train(spark) -> TrainingSet:
    """Build a three-partition training set with noisy labels.

    Each distinct feature value gets its own bin in both the pipelined trainer and MLlib.
    """
    df = spark.range(0, 3_000, numPartitions=3).selectExpr(
        "id as subscriber_id",
        "nullif(pmod(hash(id, 1), 20), 7) - 5 as x",
        "pmod(hash(id, 2), 12) as y",
        "array('a', 'b', 'c', 'd', null)[pmod(hash(id, 3), 5)] as plan",
    )
    label_expr = "int(nvl(x, 0) + y + if(plan in ('a', 'd'), 8, 0) + pmod(hash(subscriber_id, 4), 40) > 33) as label"
    labelled_df = df.selectExpr("*", label_expr)
    return TrainingSet(
        labelled_df, dict(labelled_df.groupBy("label").count().collect())
    )


@pytest.fixture
def large(monkeypatch) -> None:
    """Force pipelined boosting regardless of training set size."""
    monkeypatch.setattr(classifiers, "MAX_MLLIB_ROWS", 0)


@pytest.fixture(scope="module")
def fitted(spark, train) -> tuple[PipelineModel, int]:
    """Fit a model with pipelined boosting and return it with the number of Spark jobs run."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(classifiers, "MAX_MLLIB_ROWS", 0)
        patch.setattr(boosting, "UPDATES_PER_LINEAGE", 2)
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        model = fit_boosted(train, SETTINGS)
        sc.setLocalProperty("spark.jobGroup.id", None)
    return model, len(sc.statusTracker().getJobIdsForGroup(job_group))


def predict_probabilities(model: PipelineModel, train: TrainingSet) -> np.ndarray:
    return (
        score({"trees": model}, train.rows)
        .toPandas()
        .sort_values("subscriber_id")["p"]
        .to_numpy()
    )


def test_pipelined_fit_grows_full_depth_trees_in_about_one_job_each(fitted):
    model, n_jobs = fitted
    assert [tree.depth for tree in model.stages[-1].trees()] == [
        SETTINGS.max_depth
    ] * SETTINGS.n_trees
    assert SETTINGS.n_trees < n_jobs < 2 * SETTINGS.n_trees


@pytest.mark.parametrize(
    "limits",
    [{"max_depth": 3, "min_leaf_rows": 50}, {"max_depth": -1, "max_leaves": 7}],
)
def test_scores_match_mllib_when_trees_are_grown_sequentially(
    train, monkeypatch, limits
):
    settings = BoostingSettings(n_trees=3, column_share=1.0, **limits)
    expected = predict_probabilities(fit_boosted(train, settings), train)
    monkeypatch.setattr(classifiers, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(boosting, "TREES_AT_ONCE", 1)
    model = fit_boosted(train, settings)
    assert isinstance(model.stages[-1], boosting.BoostedTrees)
    np.testing.assert_allclose(predict_probabilities(model, train), expected, atol=1e-6)


def test_leaf_values_fit_residuals_of_all_rows_after_all_previous_trees(train, fitted):
    encoder, booster = fitted[0].stages
    rows = (
        encoder.transform(train.rows)
        .select(vector_to_array("features"), "label")
        .collect()
    )
    features, labels = map(np.array, zip(*rows))
    bins = histograms.assign_bins(features, booster.state()["cuts"])
    margins = np.zeros(len(rows))
    for tree_idx, tree in enumerate(booster.trees()):
        leaves = tree.leaves(bins)
        residuals = labels - 1 / (1 + np.exp(-margins))
        for leaf in np.unique(leaves):
            leaf_residuals = residuals[leaves == leaf]
            assert tree.cover[leaf] == len(leaf_residuals) >= SETTINGS.min_leaf_rows
            assert tree.value[leaf] == pytest.approx(
                (0.8 if tree_idx else 4) * leaf_residuals.mean(), abs=1e-6
            )
        margins += tree.value[leaves]


def test_pipelined_model_round_trips_and_shap_values_are_additive(
    spark, train, fitted, tmp_path
):
    df = train.rows.replace("b", None)
    scores_df = score({"trees": fitted[0]}, df, ["subscriber_id"])
    fitted[0].save(str(tmp_path / "trees"))
    loaded_model = PipelineModel.load(str(tmp_path / "trees"))
    assert_same_rows(score({"trees": loaded_model}, df, ["subscriber_id"]), scores_df)
    log_odds = F.sum("shap_value") + F.max("base_value")
    shap_by_subscriber = (
        classifiers.as_tree_model(spark, loaded_model)
        .attributions(df)
        .groupBy("subscriber_id")
    )
    assert_same_rows(
        shap_by_subscriber.agg((1 / (1 + F.exp(-log_odds))).alias("p")),
        scores_df.drop("model"),
    )
    metadata = (
        FittedModels({"trees": loaded_model}, {"trees": "1"}, [])
        .identities(spark)
        .first()
    )
    assert (
        metadata.n_trees,
        metadata.settings["maxDepth"],
        metadata.settings["treesAtOnce"],
    ) == (26, "4", "8")


def test_subsampled_trees_do_not_depend_on_aggregation_strategy(
    train, large, monkeypatch
):
    settings = BoostingSettings(n_trees=3, max_depth=2, row_share=0.7)
    direct_booster = fit_boosted(train, settings).stages[-1]
    monkeypatch.setattr(boosting, "MAX_DIRECT_PARTITIONS", 1)
    assert fit_boosted(train, settings).stages[-1].state() == direct_booster.state()
    sample_sizes = [tree.cover[0] for tree in direct_booster.trees()]
    assert (
        sample_sizes == pytest.approx([0.7 * train.n_rows] * 3, rel=0.05)
        and len(set(sample_sizes)) > 1
    )


def test_pipelined_fit_rejects_non_finite_features(train, large):
    df = train.rows.withColumn("y", F.expr("if(subscriber_id = 5, double('NaN'), y)"))
    with pytest.raises(ValidationError):
        fit_boosted(TrainingSet(df, train.sizes), SETTINGS)


def test_small_dataset_uses_pipelined_fit_above_mllib_level_limit(train, monkeypatch):
    assert (
        BoostingSettings(n_trees=700).n_levels
        > classifiers.MAX_MLLIB_LEVELS
        >= BoostingSettings().n_levels
    )
    monkeypatch.setattr(classifiers, "MAX_MLLIB_LEVELS", 3)
    model = fit_boosted(train, BoostingSettings(n_trees=2, max_depth=2))
    assert (
        isinstance(model.stages[-1], boosting.BoostedTrees)
        and classifiers.get_tree_count(model) == 2
    )


def make_partial_trees(
    n_bins: int = 32,
) -> tuple[
    boosting.BoostingParams, list[histograms.PartialTree], histograms.BinnedBlock
]:
    """Build partial trees of depth 7 down to 0 on random rows. The deeper trees include finalised leaves."""
    params = boosting.BoostingParams(
        8,
        10,
        2,
        n_bins,
        [False, True, False],
        1,
        n_trees=8,
        learning_rate=0.1,
        row_share=1.0,
    )
    rng, partial_trees = np.random.default_rng(2), []
    bins = rng.integers(n_bins, size=(3, 4_000), dtype=np.min_scalar_type(n_bins - 1))
    block = histograms.BinnedBlock(
        (0, 0), bins, rng.random(4_000) < bins.mean(axis=0) / n_bins
    )
    for tree_idx in range(8):
        partial_trees = [
            histograms.split_open_leaves(
                tree, reference_histogram_sums(tree, block, n_bins), params
            )
            for tree in partial_trees
        ]
        partial_trees.append(histograms.init_partial_tree(tree_idx, params))
    return params, partial_trees, block


def reference_histogram_sums(
    partial_tree: histograms.PartialTree, block: histograms.BinnedBlock, n_bins: int
) -> np.ndarray:
    tree = partial_tree.tree
    goes_right = partial_tree.tree.goes_right().tolist()
    sums = np.zeros((len(tree.left), len(block.bins), n_bins), complex)
    for row, label in zip(block.bins.T.tolist(), block.labels.tolist()):
        node = 0
        while tree.left[node] != node:
            node = tree.left[node] + goes_right[node][row[tree.feature[node]]]
        for feature_idx, bin_idx in enumerate(row):
            sums[node, feature_idx, bin_idx] += label - 0.5 + 1j
    return sums[partial_tree.open_leaves[:, None], partial_tree.candidates].ravel()


@pytest.mark.parametrize(("n_bins", "most_passes"), [(32, 4), (256, 8), (1_000, 8)])
def test_per_tree_histograms_are_computed_in_shared_passes(
    monkeypatch, n_bins, most_passes
):
    params, partial_trees, block = make_partial_trees(n_bins)
    expected = np.concatenate(
        [reference_histogram_sums(tree, block, n_bins) for tree in partial_trees]
    )
    with monkeypatch.context() as patch:
        patch.setattr(np, "add", add_spy := Mock(wraps=np.add))
        packed_sums = list(
            boosting._compute_residual_sums([], partial_trees, params, [block])
        )
    n_nodes = len(partial_trees[0].tree.left)
    np.testing.assert_array_equal(
        histograms.merge_packed_sums(packed_sums, n_nodes + len(expected))[n_nodes:],
        expected,
    )
    assert add_spy.at.call_count <= 1 + most_passes * len(block.bins)


def test_task_freezes_objects_to_reduce_gc_overhead():
    params, partial_trees, block = make_partial_trees()
    gc.unfreeze()
    n_tracked_before = len(gc.get_objects())
    try:
        list(boosting._compute_residual_sums([], partial_trees, params, [block]))
        n_frozen = gc.get_freeze_count()
        list(boosting._compute_residual_sums([], partial_trees, params, [block]))
        assert (
            len(gc.get_objects()) < n_tracked_before / 10
            and gc.get_freeze_count() <= n_frozen
        )
    finally:
        gc.unfreeze()


def test_task_code_is_serialised_once_and_excluded_from_tree_broadcast(
    spark, train, large, monkeypatch
):
    task_function_matches = []
    original_reducer = cloudpickle.Pickler.reducer_override

    def record_and_reduce(pickler, obj):
        task_function_matches.append(obj is boosting._compute_residual_sums)
        return original_reducer(pickler, obj)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", record_and_reduce)
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        broadcast_spy := Mock(wraps=spark.sparkContext.broadcast),
    )
    fit_boosted(train, BoostingSettings(n_trees=10, max_depth=2))
    assert sum(task_function_matches) == 1
    assert b"stayline" not in pickle.dumps(broadcast_spy.call_args.args)
