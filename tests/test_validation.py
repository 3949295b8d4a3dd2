"""Tests for recalibration, out-of-time validation, feature importance agreement and SHAP dependence."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stayline.errors import ModelError, ValidationError
from stayline.functions.tails import student_t_two_sided_p_value
from stayline.models.isotonic import IsotonicCalibrator, fit_isotonic_pools
from stayline.operators.bounded import create_literal_df
from stayline.operators.dependence import attribution_dependence
from stayline.operators.features import SnapshotSpec
from stayline.operators.sampling import stratified_split, stratified_split_by
from stayline.plans import out_of_time, rankings, recalibration
from tests.support import assert_same_rows, collect_by_key
from tests.test_end_to_end import SMALL_PRESETS

SCORES_SCHEMA = "subscriber_id long, model string, label int, p double"
SEPTEMBER = SnapshotSpec(date(2024, 9, 1))
DECEMBER = SnapshotSpec()


def reference_isotonic_pools(scores: pd.DataFrame) -> list[tuple]:
    pools = []
    for p, labels in scores.groupby("p")["label"]:
        pools.append((p, p, len(labels), int(labels.sum())))
        while (
            len(pools) > 1
            and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]
        ):
            (low, _, *left), (_, high, *right) = pools[-2:]
            pools[-2:] = [(low, high, left[0] + right[0], left[1] + right[1])]
    return [(*pool, pool[3] / pool[2]) for pool in pools]


@pytest.mark.usefixtures("many_partitions")
def test_distributed_isotonic_fit_matches_sequential_reference(spark):
    rng = np.random.default_rng(3)
    p = np.where(rng.random(6_000) < 1 / 3, 0.25, rng.random(6_000).round(3))
    models = rng.choice(["good", "good", "reversed"], 6_000)
    labels = rng.random(6_000) < np.where(models == "good", p**3, 1 - p)
    scores = pd.DataFrame({"model": models, "label": labels.astype(int), "p": p})
    expected = [
        (model, *pool)
        for model, group in scores.groupby("model")
        for pool in reference_isotonic_pools(group)
    ]
    assert_same_rows(
        fit_isotonic_pools(spark.createDataFrame(scores), fan_in=2), expected
    )


def test_calibration_interpolates_between_pools_and_clips_out_of_range_scores(
    spark, workspace
):
    train_rows = [
        (1, "m", 0, 0.2),
        (2, "m", 1, 0.4),
        (3, "m", 0, 0.6),
        (4, "m", 1, 0.8),
        (5, "m", 7, 0.9),
    ]
    train_rows += [(1, "tiny", 0, 0.0), (2, "tiny", 1, 1e-323), (1, "one", 1, 0.5)]
    workspace.write(
        recalibration.CORRECTIONS,
        fit_isotonic_pools(create_literal_df(spark, train_rows, SCORES_SCHEMA)),
    )
    expected = [
        ("m", 0.0, 0.0),
        ("m", 0.3, 0.25),
        ("m", 0.5, 0.5),
        ("m", 0.75, 0.875),
        ("m", 1.0, 1.0),
    ]
    expected += [
        ("tiny", 5e-324, 0.5),
        ("one", 0.1, 1.0),
        ("m", None, None),
        ("other", 0.5, None),
        (None, 0.5, None),
    ]
    scores_df = create_literal_df(
        spark, [row[:2] for row in expected], "model string, p double"
    )
    assert_same_rows(recalibration.apply_calibration(workspace, scores_df), expected)
    with pytest.raises(ModelError, match="order"):
        IsotonicCalibrator.from_pools(
            workspace.read(recalibration.CORRECTIONS).withColumn(
                "calibrated_p", -F.col("low")
            )
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, "lone", 1, 0.5), (1, "unlabelled", None, 0.5)]]
)
def test_models_without_training_rows_are_not_calibrated(spark, workspace, rows):
    metrics_df = recalibration.run_recalibration(
        workspace, create_literal_df(spark, rows, SCORES_SCHEMA)
    )
    assert_same_rows(
        metrics_df,
        [("lone", 0, 1, 0.25, None), ("unlabelled", 0, 0, None, None)][: len(rows)],
    )
    assert [
        row.calibrated_p for row in workspace.read(recalibration.SCORES).collect()
    ] == [None] * len(rows)


def test_recalibration_corrects_inflated_scores_and_preserves_train_base_rate(
    data, workspace
):
    inflated_df = data.main_scores.withColumn("p", F.col("p") ** 0.25)
    metrics = recalibration.run_recalibration(workspace, inflated_df).first()
    scores = workspace.read(recalibration.SCORES).toPandas().sort_values("p")
    train = scores[scores["split"] == "train"]
    assert (
        metrics.brier_after < metrics.brier_before / 2
        and scores["calibrated_p"].is_monotonic_increasing
    )
    assert train["calibrated_p"].mean() == pytest.approx(train["label"].mean())


def test_stratified_split_by_splits_each_group_independently(spark):
    df = spark.range(103).selectExpr(
        "id as subscriber_id", "int(id % 7 = 0) as label", "id < 45 as model"
    )
    group_splits = [
        stratified_split(df.where(F.col("model") == model), 0.35)
        for model in (False, True)
    ]
    assert_same_rows(
        stratified_split_by(df, ["model"], 0.35), group_splits[0].union(group_splits[1])
    )


def test_dependence_bins_ties_together_and_groups_non_numeric_rows_by_category(spark):
    numeric = [
        ("m", "f", float(value), "ignored", float(shap))
        for shap, value in enumerate([0, 0, 0, 5], start=-1)
    ]
    categorical = [
        ("m", "f", None, level, shap)
        for level, shap in [("a", 1.0), ("a", 2.0), ("A", 0.0), (None, -1.0)]
    ]
    schema = "model string, feature string, value_num double, value_str string, shap_value double"
    expected = [
        (3, None, 3, 0.0, 0.0, 0.0, -1.0, 0.0, 1.0, 1 / 3),
        (8, None, 1, 5.0, 5.0, 2.0, 2.0, 2.0, 2.0, 1.0),
        (None, "a", 2, None, None, 1.5, 1.0, 1.5, 2.0, 1.0),
        (None, "A", 1, None, None, 0.0, 0.0, 0.0, 0.0, 0.0),
        (None, None, 1, None, None, -1.0, -1.0, -1.0, -1.0, 0.0),
    ]
    df = create_literal_df(spark, numeric + categorical, schema)
    assert_same_rows(attribution_dependence(df).drop("model", "feature"), expected)
    assert attribution_dependence(df.limit(0)).isEmpty()


def test_september_model_generalizes_to_december_without_data_leakage(data, workspace):
    workspace.write("subscriber_static", data.subscribers)
    workspace.write("monthly_usage", data.panel)
    with pytest.raises(ValidationError, match="known only on 2024-11-30"):
        out_of_time.run_out_of_time(
            workspace, SEPTEMBER, SnapshotSpec(date(2024, 11, 29))
        )

    metrics = collect_by_key(
        out_of_time.run_out_of_time(workspace, SEPTEMBER, DECEMBER, SMALL_PRESETS),
        "snapshot_date",
    )
    scores = workspace.read(out_of_time.SCORES).toPandas()
    earlier, later = (
        scores[scores["snapshot_date"] == spec.day] for spec in (SEPTEMBER, DECEMBER)
    )
    train_ids = workspace.read(
        f"{out_of_time.OUTPUT_FOLDER}/training/train"
    ).toPandas()["subscriber_id"]
    assert len(metrics) == 2 and all(
        row.roc_auc > 0.6 and row.n_trees == 3 for row in metrics.values()
    )
    assert (
        scores["in_train"] == scores["subscriber_id"].isin(train_ids)
    ).all() and not earlier["in_train"].any()
    assert (
        len(earlier) == math.ceil(0.3 * (len(earlier) + len(train_ids)))
        and len(later) == data.population.count()
    )
    assert scores["p"].between(0, 1).all() and not workspace.has("train")

    censored_churn_date = F.expr(
        "if(churn_date > timestamp_ntz'2024-12-01', null, churn_date)"
    )
    overrides = {
        "churn_date": censored_churn_date,
        "last_call_date": F.col("first_call_date"),
    }
    workspace.write("subscriber_static", data.subscribers.withColumns(overrides))
    workspace.write(
        "monthly_usage", data.panel.where(F.col("period_date") < SEPTEMBER.day)
    )
    rerun = collect_by_key(
        out_of_time.run_out_of_time(workspace, SEPTEMBER, DECEMBER, SMALL_PRESETS),
        "snapshot_date",
    )
    assert rerun[SEPTEMBER.day].model_version == metrics[SEPTEMBER.day].model_version
    assert rerun[DECEMBER.day].n_positive == 0


# Two-sided critical values of Student's t-distribution, from published tables.
@pytest.mark.parametrize(
    ("t", "degrees", "tail"),
    [
        (12.7062047362, 1, 0.05),
        (4.3026527297, 2, 0.05),
        (-4.0321429836, 5, 0.01),
        (2.0738730679, 22, 0.05),
        (0, 7, 1),
    ],
)
def test_student_t_p_values_match_published_tables(t, degrees, tail):
    assert student_t_two_sided_p_value(t, degrees) == pytest.approx(tail, abs=1e-10)


def test_spearman_correlation_handles_ties_and_degenerate_cases():
    def compute_correlation(first: list, second: list) -> tuple:
        return rankings.spearman_correlation(pd.Series(first), pd.Series(second))

    # With two degrees of freedom, the two-sided p-value is 1 - |r|.
    assert compute_correlation([1, 2, 2, 9], [1, 3, 2, 4]) == pytest.approx(
        (0.9**0.5, 1 - 0.9**0.5)
    )
    assert compute_correlation([1, 2, 3], [9, 5, 1]) == (-1.0, 0.0)
    assert (
        compute_correlation([1, 1, 1], [1, 2, 3])
        == compute_correlation([1, 2], [1, 2])
        == (None, None)
    )


def test_importance_rankings_are_stored_and_compared_pairwise(data, workspace):
    workspace.write("train", data.train)
    pairs = collect_by_key(
        rankings.run_importance_agreement(workspace, n_trees=10), "method_1", "method_2"
    )
    rankings_pdf = workspace.read(rankings.RANKINGS).toPandas()
    values = rankings_pdf.pivot(index="term", columns="method", values="importance")
    assert sorted(pairs) == [
        ("coefficient", "impurity"),
        ("coefficient", "permutation"),
        ("impurity", "permutation"),
    ]
    assert "n_periods_observed" in values.index and values[
        "impurity"
    ].sum() == pytest.approx(1)
    for (first, second), row in pairs.items():
        assert row.terms == list(values.index)
        assert (row.values_1, row.values_2) == (
            list(values[first]),
            list(values[second]),
        )
        assert (
            row.spearman == pytest.approx(values.corr("spearman").at[first, second])
            and 0 <= row.p_value <= 1
        )
        assert row.shared_top == sorted(
            set(values[first].nlargest(5).index) & set(values[second].nlargest(5).index)
        )
    assert not workspace.has("train_selected")

    workspace.write("train", data.train.where("label = 0"))
    assert (
        rankings.run_importance_agreement(workspace).isEmpty()
        and workspace.read(rankings.RANKINGS).isEmpty()
    )
