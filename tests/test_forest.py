"""Test batched and histogram-based random forest training, and prediction with one permuted feature."""

import pickle
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector

from stayline.models import forest, histograms, importance
from stayline.models.classifiers import TrainingSet
from stayline.models.encoding import DesignEncoder
from stayline.operators.bounded import create_literal_df
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def train(spark) -> TrainingSet:
    columns = [
        "id as subscriber_id",
        "pmod(hash(id), 50) as noise",
        "id % 10 as signal",
        "int(id % 10 > 6) as label",
    ]
    return TrainingSet.of(spark.range(600).selectExpr(*columns))


@pytest.fixture
def groves(monkeypatch) -> list[RandomForestClassificationModel]:
    """Force training in batches of up to two trees and record each fitted sub-forest."""
    subforests = []
    original_fit = RandomForestClassifier.fit

    def fit_and_record(estimator, df):
        subforests.append(subforest := original_fit(estimator, df))
        return subforest

    monkeypatch.setattr(forest, "MAX_BOOTSTRAP_COUNTS", 0)
    monkeypatch.setattr(forest, "GROVE_TREES", 2)
    monkeypatch.setattr(RandomForestClassifier, "fit", fit_and_record)
    return subforests


@pytest.mark.parametrize("n_trees", [2, 7])
def test_permuted_predictions_match_mllib_for_every_term(spark, tmp_path, n_trees):
    # Low-cardinality features and noisy labels produce repeated splits on a term along one path, and tied votes.
    rng = np.random.default_rng(1)
    original = rng.integers(6, size=(300, 4)).astype(float)
    permuted = np.roll(original, 1, axis=0)
    labels = (original[:, 0] + 4 * rng.random(300) > 4).astype(int).tolist()

    def make_features_df(values: np.ndarray):
        df = create_literal_df(
            spark, zip(values.tolist(), labels), "values array<double>, label int"
        )
        return df.withColumn("features", array_to_vector("values"))

    def predict_with_mllib(values: np.ndarray) -> list[bool]:
        return [
            row.prediction == 1
            for row in model.transform(make_features_df(values))
            .select("prediction")
            .collect()
        ]

    RandomForestClassifier(numTrees=n_trees, maxDepth=10, seed=3).fit(
        make_features_df(original)
    ).save(str(tmp_path / "forest"))
    model = RandomForestClassificationModel.load(str(tmp_path / "forest"))
    baseline_preds, permuted_preds = forest.predict_with_permuted_terms(
        forest.extract_voting_trees(spark, model), original, permuted
    )
    assert baseline_preds.tolist() == predict_with_mllib(original)
    for term in range(4):
        assert permuted_preds[:, term].tolist() == predict_with_mllib(
            np.where(np.arange(4) == term, permuted, original)
        )


def test_permutation_importance_does_not_call_model_transform(train, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "transform",
        lambda *_: pytest.fail("scored one by one"),
    )
    assert (
        collect_by_key(importance.forest_importance(train, n_trees=3), "term")[
            "signal"
        ].permutation_importance
        > 0.3
    )


def test_subforests_merge_into_full_forest(train, groves):
    trees, importances = forest.fit_forest(
        train, DesignEncoder().fit(train.rows), n_trees=5, seed=42
    )
    assert len(trees) == 5 and sorted(
        subforest.getNumTrees for subforest in groves
    ) == [1, 2, 2]
    assert len({subforest.getSeed() for subforest in groves}) == 3
    tree_importances = [
        tree.featureImportances.toArray()
        for subforest in groves
        for tree in subforest.trees
    ]
    np.testing.assert_allclose(
        importances, np.mean(tree_importances, axis=0), atol=1e-12
    )


@pytest.fixture
def large(monkeypatch) -> None:
    """Treat every training set as too large for MLlib."""
    monkeypatch.setattr(forest, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("grown by MLlib")
    )


def test_histogram_forest_ranks_signal_first_regardless_of_parallelism(
    spark, train, large, monkeypatch
):
    actual = collect_by_key(importance.forest_importance(train, n_trees=6), "term")
    assert actual["signal"].rank == 1 and actual[
        "signal"
    ].permutation_importance == pytest.approx(0.42, abs=0.04)
    assert actual["signal"].rf_importance == pytest.approx(1)
    assert (actual["noise"].rf_importance, actual["noise"].permutation_importance) == (
        0,
        0,
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    assert (
        collect_by_key(importance.forest_importance(train, n_trees=6), "term") == actual
    )


def test_histogram_tree_matches_mllib_without_bootstrap(spark, monkeypatch):
    columns = [
        "id as subscriber_id",
        "pmod(hash(id, 1), 20) as x",
        "pmod(hash(id, 2), 12) as y",
    ]
    label_expr = "int(x + y + pmod(hash(id, 3), 30) > 36) as label"
    df = spark.range(0, 3_000, numPartitions=3).selectExpr(*columns, label_expr)
    noisy_train = TrainingSet(df, dict(df.groupBy("label").count().collect()))
    encoder = DesignEncoder().fit(df)
    estimator = RandomForestClassifier(
        numTrees=1, maxDepth=4, bootstrap=False, weightCol="weight"
    )
    mllib_model = estimator.fit(
        encoder.transform(df).withColumn("weight", noisy_train.class_weight())
    )
    monkeypatch.setattr(forest, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(forest, "FOREST_DEPTH", 4)
    monkeypatch.setattr(
        forest, "BOOTSTRAP_COUNTS", np.ones_like(forest.BOOTSTRAP_COUNTS)
    )
    trees, importances = forest.fit_forest(noisy_train, encoder, n_trees=1, seed=42)
    np.testing.assert_allclose(
        importances, mllib_model.featureImportances.toArray(), atol=1e-9
    )
    values = np.array([row[0] for row in df.select(encoder.values()).collect()])
    assert (
        forest.decisions(trees, values)
        == forest.decisions(forest.extract_voting_trees(spark, mllib_model), values)
    ).all()


def test_binned_trees_match_unbinned_predictions(spark, large):
    columns = [
        "id as subscriber_id",
        "hash(id, 1) % 50 as x",
        "hash(id, 2) % 9 as y",
        "pmod(hash(id), 2) as label",
    ]
    noisy_train = TrainingSet.of(spark.range(600).selectExpr(*columns))
    trees, _ = forest.fit_forest(
        noisy_train, DesignEncoder().fit(noisy_train.rows), n_trees=4, seed=42
    )
    thresholds = np.concatenate([tree.threshold for tree in trees])
    boundary_values = np.concatenate(
        [thresholds, np.nextafter(thresholds, np.inf), [np.nan, np.inf, -np.inf] * 20]
    )
    original, permuted = np.random.default_rng(3).choice(boundary_values, (2, 500, 2))
    binned_trees, bin_edges = forest.convert_to_binned_trees(trees, 2)
    actual = forest.predict_with_permuted_terms(
        binned_trees,
        *(
            histograms.assign_bins(values, bin_edges).T
            for values in (original, permuted)
        ),
    )
    np.testing.assert_equal(
        actual, forest.predict_with_permuted_terms(trees, original, permuted)
    )
    assert binned_trees[0].threshold.itemsize == 1


def test_histogram_forest_broadcast_pickles_without_package_references(
    spark, train, large, monkeypatch
):
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        broadcast_spy := Mock(wraps=spark.sparkContext.broadcast),
    )
    importance.forest_importance(train, n_trees=2)
    assert broadcast_spy.called and b"stayline" not in pickle.dumps(
        [call.args for call in broadcast_spy.call_args_list]
    )


def test_bootstrap_counts_have_unit_mean_and_variance():
    assert (
        forest.BOOTSTRAP_COUNTS.mean(),
        forest.BOOTSTRAP_COUNTS.var(),
    ) == pytest.approx((1, 1), abs=1e-3)
