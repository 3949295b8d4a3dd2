"""Test that imputation, feature selection and encoding are fitted on training data only."""

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel

from stayline.domain import CATEGORICAL_FEATURES
from stayline.models.encoding import DesignEncoder
from stayline.models.preparation import FeaturePreprocessor, CorrelationFeatureSelector
from stayline.models.terms import numeric_features
from stayline.operators.bounded import create_literal_df
from stayline.plans.datasets import fit_preprocessing
from stayline.queries import training_data
from tests.support import assert_same_rows, collect_by_key

DEMOGRAPHICS_SCHEMA = "subscriber_id long, age double, gender string, marital_status string, customer_language string"


def test_imputation_uses_training_statistics_and_nulls_unseen_categories(spark):
    ages = [1, 2, 3, 10, None]
    genders = ["M", "F", "M", "F", None]
    train_df = create_literal_df(
        spark,
        [(i, age, genders[i], None, "Arabe") for i, age in enumerate(ages)],
        DEMOGRAPHICS_SCHEMA,
    )
    test_df = create_literal_df(
        spark,
        [(8, None, None, None, None), (9, 90, "U", "Veuf", "Arabe")],
        DEMOGRAPHICS_SCHEMA,
    )
    expected = [(8, 2.5, "F", None, None, 1), (9, 90.0, None, None, "Arabe", 0)]
    assert_same_rows(FeaturePreprocessor().fit(train_df).transform(test_df), expected)
    expected_for_empty_train = [
        (8, None, None, None, None, 1),
        (9, 90.0, None, None, None, 0),
    ]
    assert_same_rows(
        FeaturePreprocessor().fit(train_df.limit(0)).transform(test_df),
        expected_for_empty_train,
    )


def test_selector_ignores_correlations_with_dropped_features(spark):
    covariance = np.array([[1, -0.85, 0.5], [-0.85, 1, -0.85], [0.5, -0.85, 1]])
    pdf = pd.DataFrame(
        np.random.default_rng(3).multivariate_normal([0, 0, 0], covariance, 5_000),
        columns=list("abc"),
    )
    df = spark.createDataFrame(pdf.assign(flat=1.0, text="x", n_periods_observed=2))
    selector = CorrelationFeatureSelector().fit(df)
    assert selector.transform(df).columns == ["a", "c", "flat", "text"]
    decisions = collect_by_key(selector.decisions(spark), "feature")
    assert (decisions["b"].status, decisions["b"].dropped_by) == ("correlated", "a")
    assert decisions["b"].correlation < -0.8
    assert decisions["n_periods_observed"].status == "listed"


def test_feature_selection_matches_greedy_pandas_reference(spark, data):
    preprocessed_df = FeaturePreprocessor().fit(data.train).transform(data.train)
    feature_names = numeric_features(preprocessed_df)
    dropped = {}
    corr_matrix = preprocessed_df.select(feature_names).toPandas().corr()
    for i, first in enumerate(feature_names):
        for second in feature_names[i + 1 :]:
            if (
                first not in dropped
                and second not in dropped
                and abs(corr_matrix[first][second]) >= 0.8
            ):
                dropped[second] = (second, first, float(corr_matrix[first][second]))
    decisions_df = training_data.select_features(spark, data.data_dir, forest_trees=2)
    assert decisions_df.count() == 21 and dropped
    correlated_df = decisions_df.where("status = 'correlated'").select(
        "feature", "dropped_by", "correlation"
    )
    assert_same_rows(correlated_df, dropped.values())


def test_preprocessing_pipeline_save_load_round_trip(data, tmp_path):
    pipeline_model = fit_preprocessing(data.train)
    pipeline_model.save(str(tmp_path / "model"))
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(data.test),
        data.test_selected,
    )


def test_design_encoder_handles_constants_nulls_and_unseen_categories(spark):
    schema = "subscriber_id long, x double, flat double, void double, g string"
    train_df = create_literal_df(
        spark,
        [(1, 1, 0.1, None, "b"), (2, 3, 0.1, None, "a"), (3, None, 0.1, None, None)],
        schema,
    )
    test_df = create_literal_df(
        spark, [(8, 5, 2.1, None, "b"), (9, None, 0.1, None, "new")], schema
    )
    actual = DesignEncoder().fit(train_df).long_form(test_df, "subscriber_id")
    expected = [(8, "x", 3.0), (8, "flat", 2.0), (8, "void", 0.0), (8, "g_b", 1.0)]
    assert_same_rows(actual, expected + [(9, term, 0.0) for _, term, _ in expected])


def test_design_matrix_matches_pandas(spark, data):
    pdf = data.selected.toPandas().set_index("subscriber_id").sort_index()
    numeric_pdf = pdf[numeric_features(data.selected)]
    train_pdf = numeric_pdf[pdf["split"] == "train"]
    expected = ((numeric_pdf - train_pdf.mean()) / train_pdf.std(ddof=0)).join(
        pd.get_dummies(pdf[list(CATEGORICAL_FEATURES)], drop_first=True)
    )
    long_pdf = training_data.design_matrix(spark, data.data_dir).toPandas()
    wide_pdf = long_pdf.pivot(index="subscriber_id", columns="term", values="value")
    assert set(wide_pdf) == set(expected)
    np.testing.assert_allclose(
        wide_pdf[expected.columns], expected.astype(float), atol=1e-10
    )
