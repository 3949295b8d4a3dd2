"""Test exploratory statistics against textbook values and NumPy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stayline.domain import PANEL_MEASURES
from stayline.operators import correlation, distributions, segments
from stayline.operators.bounded import create_literal_df
from stayline.queries import exploration
from tests.support import assert_same_rows, collect_by_key


def test_skewness_is_bias_adjusted_and_handles_degenerate_input(spark):
    rows = [(1.0, 0.1, 1.0), (2.0, 0.1, 2.0), (3.0, 0.1, -1.0), (10.0, 0.1, None)]
    actual = collect_by_key(
        distributions.log1p_skew(
            create_literal_df(spark, rows, "a double, b double, c double"), "abc"
        ),
        "measure",
    )
    assert actual["a"].skew_before == pytest.approx(1.763633, abs=1e-6)
    assert (actual["b"].skew_before, actual["b"].skew_after) == (0, 0)
    assert (actual["c"].n_before, actual["c"].n_after, actual["c"].skew_after) == (
        3,
        2,
        None,
    )


def test_histograms_skip_all_zero_and_all_null_columns(spark):
    usage_df = create_literal_df(
        spark, [(0.0, 2.0, None)] * 3, "zero double, two double, empty double"
    )
    bins_df = distributions.histograms(usage_df, usage_df.columns, n_bins=2)
    assert_same_rows(
        bins_df, [("two", "raw", 0, 0.0, 1.0, 0), ("two", "raw", 1, 1.0, 2.0, 3)]
    )


def test_cramers_v_applies_yates_correction_and_keeps_undefined_rows(spark):
    cell_counts = {
        ("a", True): 30,
        ("a", False): 10,
        (None, True): 20,
        (None, False): 40,
    }
    rows = [
        (level, "same", outcome)
        for (level, outcome), n in cell_counts.items()
        for _ in range(n)
    ]
    subscribers_df = create_literal_df(
        spark, rows, "x string, constant string, is_churn boolean"
    )
    actual = collect_by_key(
        segments.cramers_v(subscribers_df, ["constant", "x"]), "feature"
    )
    assert tuple(actual["x"][1:]) == pytest.approx(
        (2, 15.041667, 0.387836, 1), abs=1e-6
    )
    assert tuple(actual["constant"][1:]) == (1, None, None, 2)
    assert_same_rows(
        segments.cramers_v(subscribers_df.where("is_churn"), ["x"]),
        [("x", 2, None, None, 1)],
    )
    assert_same_rows(
        segments.cramers_v(subscribers_df.limit(0), ["x"]), [("x", 0, None, None, 1)]
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=45_000)
    pdf = pd.DataFrame(
        {
            "a": base,
            "b": 1e6 + base + rng.normal(size=45_000) / 2,
            "c": rng.lognormal(0, 3, 45_000),
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf["flat_beside_a"] = np.where(pdf["a"].isna(), rng.normal(size=45_000), 0.1)
    pdf["void"] = np.nan
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(2)
    actual = collect_by_key(
        correlation.correlations(df, list(pdf)), "feature_1", "feature_2"
    )

    assert len(actual) == 10
    for (first, second), row in actual.items():
        complete_pairs = pdf[[first, second]].dropna()
        assert row.n_rows == len(complete_pairs)
        is_defined = complete_pairs.nunique().min() > 1
        assert row.correlation == (
            pytest.approx(np.corrcoef(complete_pairs.T)[0, 1], abs=1e-11)
            if is_defined
            else None
        )
        assert row.strong_rank == (1 if (first, second) == ("a", "b") else None)


def test_pca_projection_matches_numpy_svd(spark, data):
    means = (
        data.panel.toPandas()
        .groupby("subscriber_id")[list(PANEL_MEASURES)]
        .mean()
        .dropna()
    )
    standardised = ((means - means.mean()) / means.std(ddof=0)).to_numpy()
    _, singular_values, components = np.linalg.svd(standardised, full_matrices=False)
    actual = (
        exploration.pca_projection(spark, data.data_dir)
        .toPandas()
        .sort_values("subscriber_id")
    )
    for i, component in enumerate(components[:2]):
        signed_component = component * np.sign(component[np.abs(component).argmax()])
        np.testing.assert_allclose(
            actual[f"pc{i + 1}"], standardised @ signed_component, atol=1e-8
        )
        np.testing.assert_allclose(
            actual[f"pc{i + 1}_variance_pct"],
            100 * singular_values[i] ** 2 / (singular_values**2).sum(),
        )
    assert actual["is_churn"].isna().any()


def test_pca_projection_is_empty_with_one_complete_subscriber(spark):
    panel_df = create_literal_df(
        spark, [(1, 1.0, 2.0), (2, None, 3.0)], "subscriber_id long, a double, b double"
    )
    subscribers_df = create_literal_df(
        spark, [(1, True)], "subscriber_id long, is_churn boolean"
    )
    projection = correlation.compute_usage_pca(panel_df, subscribers_df, ["a", "b"])
    assert projection.scores.isEmpty() and projection.n_dropped == 1


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data):
    panel_pdf = data.panel.toPandas()
    estimates = exploration.approx_numeric_summary(spark, data.data_dir).collect()
    assert len(estimates) == 80
    for row in estimates:
        values = np.sort(panel_pdf[row.measure].dropna())
        ranks = np.flatnonzero(values == row.estimate) + 1
        assert row.n == len(values)
        assert np.abs(ranks - row.n * row.pct / 100).min() <= 0.001 * row.n + 1
