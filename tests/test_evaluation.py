"""Tests for metrics, curves, thresholds, risk tiers and model votes on small score tables."""

import numpy as np
import pandas as pd
import pytest

from stayline.operators import evaluation, risk
from stayline.operators.bounded import create_literal_df
from stayline.queries import scoring
from tests.support import assert_same_rows, collect_by_key

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_scores(spark, **models):
    rows = [
        (key, name, label, p)
        for name, pairs in models.items()
        for key, (label, p) in enumerate(pairs)
    ]
    return create_literal_df(
        spark, rows, "subscriber_id long, model string, label int, p double"
    )


def test_classification_metrics_including_undefined_cases(spark):
    scores_df = make_scores(
        spark,
        example=[(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (None, 0.9), (2, 0.9)],
        tied=[(0, 0.5), (1, 0.5)],
        stayers=[(0, 0.9)],
        churners=[(1, 0.9)],
        unknown=[(None, 0.9)],
    )
    expected = [
        ("example", 4, 2, 0.5, 1.0, 2 / 3, 0.75, 5 / 6),
        ("tied", 2, 1, 0.0, 0.0, 0.0, 0.5, 0.5),
        ("stayers", 1, 0, 0.0, 0.0, 0.0, None, None),
        ("churners", 1, 1, 1.0, 1.0, 1.0, None, 1.0),
    ]
    assert_same_rows(
        evaluation.classification_metrics(evaluation.count_labels_by_score(scores_df)),
        expected,
    )
    assert_same_rows(
        evaluation.approx_ranking_metrics(scores_df),
        [(*row[:3], *row[6:]) for row in expected],
    )


def test_roc_curve_drops_intermediate_points_between_equal_steps(spark):
    counts_df = evaluation.count_labels_by_score(
        make_scores(
            spark, m=[(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (0, 0.5), (0, 0.4)]
        )
    )
    curve_df = evaluation.roc_curve(counts_df).select(
        "point_no", "threshold", "fp", "tp"
    )
    assert_same_rows(
        curve_df, [(0, None, 0, 0), (1, 0.9, 0, 1), (2, 0.7, 0, 3), (3, 0.4, 3, 3)]
    )


@pytest.mark.parametrize("n_points", [2, 149, 150, 151, 299, 1_234])
def test_downsampling_keeps_evenly_spaced_points(spark, n_points):
    curve_df = spark.range(n_points).selectExpr(
        "id as point_no", f"{n_points}L as n_points"
    )
    expected = {step * (n_points - 1) // 149 for step in range(150)}
    assert len(expected) == min(n_points, 150)
    assert_same_rows(
        evaluation.downsample_curve(curve_df).select("point_no"), zip(expected)
    )


def test_approximate_metrics_are_accurate_for_wide_and_narrow_score_ranges(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    probs = rng.beta(1, 6, 20_000)
    labels = (rng.random(20_000) < probs).astype(int)
    models = {
        "spread": probs,
        "crowded": 0.3 + probs * 1e-7,
        "tiny": probs * 1e-12,
        "vanishing": probs**60 * 1e-20,
    }
    scores_df = spark.createDataFrame(
        pd.concat(
            pd.DataFrame({"model": name, "label": labels, "p": p})
            for name, p in models.items()
        )
    )
    exact = collect_by_key(
        evaluation.classification_metrics(evaluation.count_labels_by_score(scores_df)),
        "model",
    )
    monkeypatch.delattr(evaluation, "SlicedOrder")
    estimates = collect_by_key(evaluation.approx_ranking_metrics(scores_df), "model")
    assert estimates.keys() == exact.keys()
    for name, row in estimates.items():
        assert (row.est_roc_auc, row.est_pr_auc) == pytest.approx(
            (exact[name].roc_auc, exact[name].pr_auc), abs=0.002
        )


def test_approximate_metrics_are_close_to_exact_on_sample_data(spark, each_data_dir):
    exact = collect_by_key(
        scoring.classification_metrics(spark, each_data_dir), "model"
    )
    for name, row in collect_by_key(
        scoring.approx_ranking_metrics(spark, each_data_dir), "model"
    ).items():
        assert tuple(row[1:]) == pytest.approx(
            (*exact[name][1:3], *exact[name][6:]), abs=0.005
        )


def test_threshold_sweep_uses_inclusive_thresholds(spark):
    at_threshold = [(1, pct / 100) for pct in range(101)]
    below_threshold = [(0, float(np.nextafter(pct / 100, 0))) for pct in range(1, 101)]
    sweep_df = evaluation.threshold_sweep(
        make_scores(spark, m=at_threshold + below_threshold)
    )
    assert_same_rows(
        sweep_df.select("threshold_pct", "tp", "fp"),
        [(pct, 101 - pct, 100 - pct) for pct in range(5, 96)],
    )


def test_cost_ties_select_lowest_threshold(spark):
    sweep_df = evaluation.threshold_sweep(make_scores(spark, m=[(0, 0.2), (1, 0.8)]))
    assert_same_rows(
        evaluation.select_min_cost_thresholds(sweep_df, [5]),
        [("m", 5, 0.21, 1, 0, 0, 1, 0)],
    )


def test_calibration_bins_are_closed_on_the_right(spark):
    bins_df = evaluation.calibration_table(
        make_scores(spark, m=[(0, 0.0), (0, 0.1), (1, 0.3), (1, 1.0)])
    )
    assert_same_rows(
        bins_df.select("bin_no", "n_rows", "brier"),
        [(0, 2, 0.125), (2, 1, 0.125), (9, 1, 0.125)],
    )


def test_tiers_and_flags_are_independent(spark):
    tiers_df = risk.with_risk_tiers(
        make_scores(spark, m=[(0, 0.17), (0, 0.18), (0, 0.2), (0, 0.5)])
    )
    expected = [("low", False), ("low", True), ("medium", True), ("high", True)]
    assert_same_rows(tiers_df.select("risk_tier", "is_flagged"), expected)


def test_tied_scores_are_ranked_by_id_across_partitions(spark):
    outreach_df = risk.build_outreach_lists(
        make_scores(spark, m=[(0, 0.18)] * 200 + [(0, 0.1), (0, 0.09)])
    )
    expected = [("balanced", key, key + 1, 200) for key in range(200)]
    expected += [("aggressive", key, key + 1, 201) for key in range(201)]
    assert_same_rows(
        outreach_df.select("preset", "subscriber_id", "rank", "n_flagged"), expected
    )


@pytest.mark.parametrize(
    ("search", "n_found", "n_exact"),
    [(" \t", 120, 0), (" 11\n", 11, 1), ("1%", 0, 0), ("1.", 0, 0)],
)
def test_search_text_is_matched_literally(spark, search, n_found, n_exact):
    matches_df = risk.find_subscribers(make_scores(spark, m=[(0, 0.5)] * 120), search)
    assert (matches_df.count(), matches_df.where("is_exact").count()) == (
        n_found,
        n_exact,
    )
