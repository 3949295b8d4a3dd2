"""Tests for survival curves, log-rank tests and the Cox model against textbook formulas."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayline.domain import CATEGORICAL_FEATURES
from stayline.models.hazards import fit_hazards, compute_tie_sums
from stayline.operators import survival
from stayline.operators.bounded import create_literal_df
from stayline.queries import lifetimes
from tests.support import assert_same_rows, collect_by_key

EXAMPLE_ROWS = [
    (1, 1, 1),
    (2, 1, 1),
    (2, 1, 0),
    (3, 0, 1),
    (4, 1, 1),
    (4, 0, 0),
    (5, 1, 0),
    (6, 0, 0),
]


def make_survival_rows(spark, rows):
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    return create_literal_df(
        spark, rows_with_ids, "subscriber_id long, duration long, event int, x double"
    )


@pytest.fixture(scope="module")
def sample(data) -> pd.DataFrame:
    attributes = ["age", *CATEGORICAL_FEATURES, "classe_anciennete"]
    return survival.filter_valid_lifetimes(
        survival.compute_lifetimes(data.subscribers, attributes)
    ).toPandas()


def test_lifetimes_are_censored_at_latest_event_across_subscribers(spark):
    days = [datetime(2024, 1, day, 12) for day in range(1, 12)]
    rows = [
        (1, True, days[0], days[3], None),
        (2, False, days[0], None, days[2]),
        (3, True, days[1], datetime(2024, 1, 2), None),
        (4, True, days[0], None, None),
        (5, False, None, None, days[10]),
    ]
    date_ddl = ", ".join(
        f"{name} timestamp_ntz"
        for name in ("date_activation", "churn_date", "last_call_date")
    )
    df = survival.compute_lifetimes(
        create_literal_df(
            spark, rows, f"subscriber_id long, is_churn boolean, {date_ddl}"
        )
    )
    assert_same_rows(
        survival.filter_valid_lifetimes(df), [(1, 3, 1, days[10]), (2, 10, 0, days[10])]
    )
    assert_same_rows(survival.censoring_summary(df), [(days[10], 2, 3)])


def test_kaplan_meier_example(spark):
    curve = collect_by_key(
        survival.kaplan_meier(make_survival_rows(spark, EXAMPLE_ROWS)), "duration"
    )
    assert tuple(curve[0]) == (0, 8, 0, 0, 1.0, 1.0, 1.0)
    assert tuple(curve[1]) == pytest.approx(
        (1, 8, 1, 0, 0.875, 0.387000, 0.981393), abs=1e-6
    )
    assert tuple(curve[6]) == pytest.approx(
        (6, 1, 0, 1, 0.234375, 0.013015, 0.615806), abs=1e-6
    )
    assert_same_rows(
        survival.kaplan_meier(make_survival_rows(spark, [(0, 1, 0)])),
        [(0, 1, 1, 0, 0.0, 0.0, 0.0)],
    )
    assert survival.kaplan_meier(make_survival_rows(spark, [])).isEmpty()


def test_logrank_example_and_undefined_cases(spark):
    x = F.col("x").cast("string")
    segments = {
        "x": x,
        "one": F.lit("a"),
        "none": F.lit(None).cast("string"),
        "calm": F.when(F.col("event") == 0, x),
    }
    results = collect_by_key(
        survival.logrank_tests(make_survival_rows(spark, EXAMPLE_ROWS), segments),
        "segment",
    )
    assert tuple(results["x"][1:]) == pytest.approx(
        (2, 8, 5, 2.294118, 0.129865), abs=1e-6
    )
    assert tuple(results["one"][1:]) == (1, 8, 5, None, None)
    assert tuple(results["none"][1:]) == (0, 0, 0, None, None)
    assert tuple(results["calm"][1:]) == (2, 3, 0, None, None)


@pytest.mark.usefixtures("many_partitions")
def test_logrank_matches_reference_implementation(spark, data_dir, sample):
    results = collect_by_key(lifetimes.logrank_tests(spark, data_dir), "segment")
    for segment in ("gender", "marital_status", "classe_anciennete"):
        pdf = sample.dropna(subset=segment)
        indicators = pd.get_dummies(pdf[segment]).to_numpy(float)
        excess_events = 0.0
        covariance = 0.0
        for day in pdf.loc[pdf["event"] == 1, "duration"].unique():
            at_risk = indicators[pdf["duration"] >= day].sum(axis=0)
            observed = indicators[(pdf["duration"] == day) & (pdf["event"] == 1)].sum(
                axis=0
            )
            n = at_risk.sum()
            d = observed.sum()
            share = at_risk / at_risk.sum()
            excess_events += observed - d * share
            covariance += (
                d * (n - d) / max(n - 1, 1) * (np.diag(share) - np.outer(share, share))
            )
        assert results[segment].statistic == pytest.approx(
            excess_events @ np.linalg.pinv(covariance, rtol=1e-10) @ excess_events,
            rel=1e-9,
        )


@given(st.integers(1, 5_000), st.floats(1, 1e6))
def test_tie_sums_match_direct_summation(d, ratio):
    u = d * ratio / (d * ratio - np.arange(d))
    actual = np.concatenate(
        compute_tie_sums(np.array([d * ratio]), np.array([float(d)]))
    )
    np.testing.assert_allclose(
        actual, [np.log(u).sum(), u.sum(), (u * u).sum()], rtol=1e-12, atol=1e-10
    )


def test_cox_model_example(spark):
    (row,) = (
        fit_hazards(make_survival_rows(spark, [*EXAMPLE_ROWS, (9, 1, None)]), ["x"], [])
        .coefficients()
        .collect()
    )
    assert row.converged
    assert (row.coef, row.std_error) == pytest.approx((1.568929, 1.175075), abs=1e-6)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 0, 1), (2, 0, 2)],
        [(1, 1, 3), (2, 1, 3), (3, 0, 3)],
        [(1, 1, 3), (2, 1, 2), (3, 1, 1), (4, 0, 0)],
    ],
    ids=["empty", "no events", "constant covariate", "perfectly ordered"],
)
def test_cox_model_does_not_converge_without_unique_finite_mle(spark, rows):
    model = fit_hazards(make_survival_rows(spark, rows), ["x"], [])
    assert not model.converged
    assert model.individual_survival().count() == 3 * sum(
        event == 0 for _, event, _ in rows
    )


def test_cox_model_does_not_converge_when_category_has_no_events(spark):
    df = make_survival_rows(spark, EXAMPLE_ROWS).withColumn(
        "g", F.when(F.col("duration") == 3, "rare")
    )
    assert not fit_hazards(df, ["x"], ["g"]).converged


@pytest.mark.usefixtures("many_partitions")
def test_cox_model_matches_reference_implementation(spark, data_dir, sample):
    pdf = sample.dropna(subset="age").sort_values("subscriber_id")
    design = pd.get_dummies(
        pdf[["age", *CATEGORICAL_FEATURES]].fillna("Missing"), drop_first=True
    ).astype(float)
    fit = (
        lifetimes.cox_fit(spark, data_dir)
        .toPandas()
        .set_index("term")
        .loc[design.columns]
    )
    x = (design - design.mean()).to_numpy()
    duration = pdf["duration"].to_numpy()
    event = pdf["event"].to_numpy() == 1
    risk = np.exp(x @ fit["coef"].to_numpy())

    gradient = x[event].sum(axis=0)
    information = 0.0
    increments = {}
    for day in np.unique(duration[event]):
        tied = event & (duration == day)
        increments[day] = tied.sum() / risk[duration >= day].sum()
        for tie_index in range(tied.sum()):
            weights = risk * ((duration >= day) - tied * tie_index / tied.sum())
            weights /= weights.sum()
            gradient -= weights @ x
            information += (x.T * weights) @ x - np.outer(weights @ x, weights @ x)
    assert fit["converged"].all()
    np.testing.assert_allclose(np.linalg.solve(information, gradient), 0, atol=1e-9)
    np.testing.assert_allclose(
        fit["std_error"], np.sqrt(np.linalg.inv(information).diagonal()), rtol=1e-8
    )

    predictions = (
        lifetimes.individual_survival(spark, data_dir)
        .where("days_ahead = 365")
        .toPandas()
        .sort_values("subscriber_id")
    )
    baseline = (np.array(list(increments)) <= duration[~event, None] + 365) @ np.array(
        list(increments.values())
    )
    np.testing.assert_allclose(predictions["relative_hazard"], risk[~event], rtol=1e-9)
    np.testing.assert_allclose(
        predictions["survival"], np.exp(-baseline * risk[~event]), rtol=1e-9
    )


def test_survival_study_returns_ranked_hazard_ratios(spark, each_data_dir):
    ratios = lifetimes.survival_study(spark, each_data_dir).orderBy("rank").collect()
    assert [row.rank for row in ratios] == list(range(1, 13))
    assert [abs(row.coef) for row in ratios] == sorted(
        (abs(row.coef) for row in ratios), reverse=True
    )
    assert all(row.ratio_lower <= row.hazard_ratio <= row.ratio_upper for row in ratios)
