"""Tests for queries against hand-computed results for six synthetic subscribers covering boundary cases."""

import logging
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from stayline.queries import (
    explaining,
    exploration,
    lifetimes,
    quality,
    scoring,
    training_data,
)
from stayline.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, collect_by_key

JULY, NOVEMBER, DECEMBER = (date(2024, month, 1) for month in (7, 11, 12))
LONG_AGO = "01JAN2020:00:00:00.000"

TABLES = {
    "churn_status": [
        (
            "subscriber_id",
            "churn",
            "date_activation",
            "churn_date",
            "last_call_date",
            "classe_anciennete",
        ),
        *[
            (
                1,
                "Yes",
                LONG_AGO,
                "27JAN2025:00:00:00.000",
                "30NOV2024:12:00:00.000",
                "0 to 3 Months",
            )
        ]
        * 2,
        (
            2,
            "Yes",
            LONG_AGO,
            "28JAN2025:00:00:00.000",
            "01DEC2024:00:00:00.000",
            "0 to 3 Months",
        ),
        (3, " yes ", LONG_AGO, "30NOV2024:12:00:00.000", None, "3 to 6 months"),
        (
            4,
            "Yes",
            LONG_AGO,
            "01NOV2024:23:59:00.000",
            "01DEC2024:12:00:00.000",
            "3 to 6 Months",
        ),
        (
            5,
            "No",
            LONG_AGO,
            "27JAN2025:00:00:00.000",
            "01JUL2024:00:00:00.000",
            "0 to 3 Months",
        ),
        (6, "Yes", LONG_AGO),
    ],
    "sociodemo": [
        ("subscriber_id", "age", "gender"),
        (1, 17, "F"),
        (2, 18, "F"),
        (3, 59.5, "f"),
        (4, 60),
        (5, 150),
    ],
    "monthly_agg": [
        (
            "subscriber_id",
            "period_id",
            "recharge_amount",
            "number_of_recharges",
            "mou_onnet",
        ),
        (1, "202407", 10, 1, 0),
        (2, "202407", 20, None, 5),
        (3, "202412", 30),
        (4, "202411", None, 0),
        (5, "202411", 50, 2, 1),
        (5, "202412", 60, 2, 1),
        (9, "202407", 99, 1, 50_000),
    ],
    "backtest_scores": [
        ("model", "subscriber_id", "label", "p"),
        *[
            ("gbt_deep", *row)
            for row in [
                (1, 1, 0.5),
                (2, 0, 0.5),
                (3, 1, 0.2),
                (4, 0, 0.18),
                (5, None, 0.1),
            ]
        ],
        *[("gbt_shallow", *row) for row in [(1, 1, 0.1), (2, 0, 0.7), (3, 1, 0.9)]],
        *[("logistic", *row) for row in [(1, 1, 0.9), (2, 0, 0.6)]],
    ],
    "backtest_attributions": [
        ("subscriber_id", "model", "feature", "shap_value"),
        (1, "gbt_deep", "age", 0.3),
        (1, "gbt_deep", "gender", -0.6),
        (2, "gbt_deep", "age", -0.3),
        (1, "gbt_shallow", "age", 0.6),
        (1, "logistic", "gender_F", 0.4),
        (1, "logistic", "gender_M", -0.1),
    ],
    "feature_catalogue": [
        ("feature", "short_label", "note"),
        ("age", "Age", "often missing"),
    ],
}


def write_tables(folder, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        header, *rows = tables.get(name, [()])
        records = [dict(zip(header, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("tables"), TABLES)
    return lambda query: query(spark, folder)


def test_age_buckets_start_at_18_and_60_and_categories_are_case_sensitive(run):
    result_df = (
        run(exploration.churn_rate_by_segment)
        .where("segment in ('age_bucket', 'gender')")
        .drop("segment")
    )
    ages = [
        ("Under 18", 1, 1, 1.0),
        ("18-60", 2, 2, 1.0),
        ("Over 60", 1, 1, 1.0),
        (None, 2, 1, 0.5),
    ]
    genders = [("F", 2, 2, 1.0), ("f", 1, 1, 1.0), (None, 3, 2, 2 / 3)]
    assert_same_rows(result_df, [(*row, True) for row in ages + genders])


def test_churn_rate_by_tenure_drops_unknown_classes_and_keeps_empty_classes(run):
    expected = [
        (1, 3, 75.0, 2 / 3),
        (2, 1, 25.0, 1.0),
        *[(order, None, None, None) for order in (3, 4, 5)],
    ]
    assert_same_rows(
        run(exploration.churn_rate_by_tenure).drop("classe_anciennete"), expected
    )


def test_churn_counts_include_only_dated_churners_and_break_ties_by_earliest_date(run):
    assert_same_rows(
        run(exploration.churn_by_month), [(NOVEMBER, 2), (date(2025, 1, 1), 2)]
    )
    dates = [
        datetime(2024, 11, 1, 23, 59),
        datetime(2024, 11, 30, 12),
        datetime(2025, 1, 27),
        datetime(2025, 1, 28),
    ]
    expected = [
        (churn_date, rank, 1, 5, 4, 0.8)
        for rank, churn_date in enumerate(dates, start=1)
    ]
    assert_same_rows(run(exploration.churn_date_concentration), expected)


def test_inactivity_rounds_down_and_null_rows_keep_class_quartiles(run):
    churners = [
        (key, True, days, -0.5, 0.0, 0.0)
        for key, days in {1: 0, 2: 0, 3: None, 4: -1, 6: None}.items()
    ]
    assert_same_rows(
        run(exploration.inactivity_by_class),
        [*churners, (5, False, 153, 153.0, 153.0, 153.0)],
    )


def test_pre_churn_trend_covers_days_0_to_210_inclusive(run):
    aligned_df = run(exploration.event_aligned_usage).select(
        "subscriber_id", "days_before_churn"
    )
    assert_same_rows(aligned_df, [(1, 210), (2, 211), (3, -1), (4, 0)])
    expected = [(0, 1, None, 0.0, None, 0.0, 0.0), (210, 1, 10.0, 1.0, 0.0, 0.0, 1.0)]
    assert_same_rows(run(exploration.pre_churn_trend), expected)


def test_cohorts_ignore_unknown_ids_and_keep_post_churn_months(run):
    df = run(exploration.cohort_baseline).select(
        "period_date", "recharge_amount_no_churn", "recharge_amount_churn"
    )
    assert_same_rows(
        df, [(JULY, None, 15.0), (NOVEMBER, 50.0, None), (DECEMBER, 60.0, 30.0)]
    )


def test_missingness_counts_nulls_introduced_by_cleaning(run):
    stats = collect_by_key(run(exploration.missingness), "column_name")
    assert [stats[name][2:4] for name in ("age", "churn_date", "recharge_amount")] == [
        (2, 33.33),
        (2, 33.33),
        (1, 14.29),
    ]
    assert (
        stats["age"].rank + 1 == stats["churn_date"].rank
        and "data_trafic_volume" not in stats
    )


def test_label_audit_counts_duplicates_and_non_churner_dates(run):
    shares = {"date_activation": 1.0, "churn_date": 5 / 6, "last_call_date": 4 / 6}
    assert_same_rows(
        run(quality.label_date_audit),
        [(name, 6, 1, share, 1.0) for name, share in shares.items()],
    )


def test_leak_free_recency_ignores_december_usage_and_last_call_date(run):
    expected = [
        (1, None, 91, 0, False),
        (2, JULY, 91, 91, True),
        (5, NOVEMBER, 1, 91, False),
        (6, None, 91, 91, False),
    ]
    assert_same_rows(run(training_data.leak_free_recency), expected)


def test_pr_curve_groups_tied_scores(run):
    expected = [
        (0, None, 0.0, 1.0),
        (1, 0.5, 0.5, 0.5),
        (2, 0.2, 1.0, 2 / 3),
        (3, 0.18, 1.0, 0.5),
    ]
    assert_same_rows(
        run(scoring.pr_curve).where("model = 'gbt_deep'").drop("model"), expected
    )


def test_threshold_is_inclusive_and_false_negative_costs_five(run):
    expected = [
        ("gbt_deep", 0, 2, 0, 2, 2),
        ("gbt_shallow", 0, 1, 1, 1, 6),
        ("logistic", 0, 1, 0, 1, 1),
    ]
    assert_same_rows(run(scoring.confusion_cost).drop("threshold"), expected)


def test_best_model_per_metric_includes_ties(run):
    best_values = {"recall": 1.0, "f1": 2 / 3, "roc_auc": 1.0, "pr_auc": 1.0}
    untied = [(metric, "logistic", value, 1) for metric, value in best_values.items()]
    tied = [("precision", model, 0.5, 2) for model in ("logistic", "gbt_shallow")]
    assert_same_rows(run(scoring.best_model_per_metric), untied + tied)


def test_soft_voting_requires_all_models_and_uses_exclusive_threshold(run):
    assert_same_rows(run(scoring.soft_voting), [(1, 0.5, 0), (2, 0.6, 1)])


def test_risk_tiers_include_lower_bounds_and_empty_tiers_are_kept(run):
    deep = [
        ("gbt_deep", tier, n, 20.0 * n, 5, 0.296)
        for tier, n in {"low": 2, "medium": 1, "high": 2}.items()
    ]
    logistic = [
        ("logistic", tier, n, 50.0 * n, 2, 0.75)
        for tier, n in {"low": 0, "medium": 0, "high": 2}.items()
    ]
    assert_same_rows(
        run(scoring.portfolio_overview).where("model != 'gbt_shallow'"), deep + logistic
    )


def test_global_drivers_sum_one_hot_attributions_before_taking_absolute_values(run):
    age = ("Age", "often missing")
    gender = ("gender", None)
    expected = [
        ("gbt_deep", "age", 1, 0.3, False, *age),
        ("gbt_deep", "gender", 2, 0.3, False, *gender),
        ("gbt_shallow", "age", 1, 0.6, False, *age),
        ("logistic", "gender", 1, 0.3, True, *gender),
    ]
    assert_same_rows(run(explaining.global_drivers), expected)


def test_ensemble_attributions_treat_missing_features_as_zero(run):
    assert_same_rows(
        run(explaining.ensemble_attributions),
        [(1, "age", 0.3, 2), (1, "gender", -0.1, 2)],
    )


@pytest.mark.parametrize(
    ("query", "figures"),
    [
        (quality.clean_demographics, ["age_nulled=1", "customer_language_recoded=0"]),
        (
            quality.clean_usage,
            ["mou_onnet_above_limit=1", "data_trafic_volume_above_limit=0"],
        ),
        (lifetimes.survival_table, ["n_dropped=1"]),
        (lifetimes.cox_fit, ["n_without_age=1"]),
        (
            exploration.pca_projection,
            ["n_dropped=6", "pca loadings: recharge_amount=", "pca score ranges"],
        ),
        (training_data.build_snapshot, ["n_rows=4, label_rate=0.5"]),
        (
            training_data.split_train_test,
            ["train: n_rows=2, label_rate=0.5", "test: n_rows=2, label_rate=0.5"],
        ),
        (
            training_data.prepare_features,
            ["medians={'age': 1", "'gender': 'F'", "'customer_language': ['Missing']"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "figures"),
)
def test_queries_log_metrics(run, caplog, query, figures):
    with caplog.at_level(logging.INFO, "stayline"):
        run(query)
    assert [
        metric for metric in figures if metric not in caplog.text
    ] == [], caplog.text


def test_all_duplicate_keys_and_raw_labels_are_reported(
    spark, tmp_path, workspace, caplog
):
    tables = {
        "churn_status": [
            ("subscriber_id", "churn"),
            *[(key % 50, f"label {key}") for key in range(100)],
        ],
        "monthly_agg": [
            ("subscriber_id", "period_id"),
            *[(key % 50, "202407") for key in range(100)],
        ],
    }
    folder = write_tables(tmp_path, tables)
    for query in (
        quality.subscriber_static,
        quality.monthly_usage,
        quality.label_date_audit,
    ):
        query(spark, folder, reports=workspace)
    for name, is_conflict in {
        "subscriber_static": True,
        "monthly_usage": False,
    }.items():
        report_df = workspace.read(f"repeated_keys/{name}").select(
            "subscriber_id", "n_rows", "is_conflict"
        )
        assert_same_rows(report_df, [(key, 2, is_conflict) for key in range(50)])
        assert f"repeated_keys/{name}: n_rows=50, path={workspace.root}" in caplog.text
    assert workspace.read("raw_labels").count() == 100
