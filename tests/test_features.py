"""Test point-in-time correctness of feature snapshots and exact stratified sampling."""

import hashlib
import math
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayline.domain import PANEL_MEASURES
from stayline.operators import features, sampling
from stayline.operators.bounded import create_literal_df
from stayline.operators.features import SnapshotSpec
from stayline.plans.datasets import run_backfill
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_file_mtimes,
    get_physical_plan,
)

NOW = datetime(2024, 12, 1)
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)
LONG_AGO = NOW - 400 * DAY


def make_subscribers(spark, rows):
    date_fields = ", ".join(
        f"{name} timestamp_ntz"
        for name in ("date_activation", "churn_date", "last_call_date")
    )
    schema = f"subscriber_id long, {date_fields}, age double, gender string, marital_status string, customer_language string"
    return create_literal_df(
        spark, [(*row, None, None, None, None) for row in rows], schema
    )


def make_panel(spark, rows):
    schema = ", ".join(
        [
            "subscriber_id long, period_date date",
            *(f"{name} double" for name in PANEL_MEASURES),
        ]
    )
    return create_literal_df(
        spark,
        [(key, date(2024, month, 1), *[value] * 16) for key, month, value in rows],
        schema,
    )


def test_snapshot_population_label_and_recency_boundaries(spark):
    rows = [
        (1, NOW, None, NOW - DAY),
        (2, NOW + SECOND, None, None),
        (3, None, None, None),
        (4, LONG_AGO, NOW, None),
        (5, LONG_AGO, NOW + SECOND, NOW),
        (6, LONG_AGO, NOW + 90 * DAY, NOW - 200 * DAY),
        (7, LONG_AGO, NOW + 90 * DAY + SECOND, NOW - SECOND),
    ]
    actual = features.snapshot(
        make_subscribers(spark, rows), make_panel(spark, []), SnapshotSpec()
    )
    expected = [(1, 0, 1, 0), (5, 1, 91, 400), (6, 1, 91, 400), (7, 0, 0, 400)]
    assert_same_rows(
        actual.select("subscriber_id", "label", "days_since_last_call", "tenure_days"),
        expected,
    )


def test_deltas_compare_two_latest_months_of_active_population(spark):
    subscribers_df = make_subscribers(
        spark,
        [(key, LONG_AGO, None, None) for key in (1, 2, 3)] + [(4, LONG_AGO, NOW, None)],
    )
    panel_df = make_panel(
        spark,
        [
            (1, 7, 3.0),
            (1, 8, 9.0),
            (2, 10, 9.0),
            (2, 8, -4.0),
            (4, 11, 5.0),
            (3, 12, 5.0),
        ],
    )
    actual = collect_by_key(
        features.snapshot(subscribers_df, panel_df, SnapshotSpec(window_days=180)),
        "subscriber_id",
    )
    assert [actual[key].mou_onnet_delta for key in (1, 2, 3)] == pytest.approx(
        [-math.log(10), math.log(10), 0]
    )
    assert [actual[key].n_periods_observed for key in (1, 2, 3)] == [2, 2, 0]
    assert (
        actual[1].number_of_recharges_mean,
        actual[1].recharge_amount_sum,
    ) == pytest.approx((6, math.log(13)))


@pytest.mark.parametrize("window_days", [10, 90])
def test_deltas_are_zero_with_fewer_than_two_months(spark, window_days):
    subscribers_df = make_subscribers(spark, [(1, LONG_AGO, None, None)])
    panel_df = make_panel(spark, [(1, 9, 3.0), (1, 11, 9.0)])
    spec = SnapshotSpec(window_days=window_days)
    assert_same_rows(
        features.period_deltas(subscribers_df, panel_df, spec), [(1, *[0.0] * 5)]
    )


def test_backfill_prunes_partitions_and_overwrites_only_target_date(data, workspace):
    workspace.write("subscriber_static", data.subscribers)
    panel_df = workspace.write("monthly_usage", data.panel, ["period_date"])
    assert "PartitionFilters" in get_physical_plan(
        features.window_features(data.population, panel_df, data.spec)
    )

    october_spec = SnapshotSpec(date(2024, 10, 1))
    n_rows = run_backfill(workspace, [october_spec, data.spec]).count()
    december_mtimes = get_file_mtimes(
        workspace.path("snapshots/snapshot_date=2024-12-01")
    )
    snapshots_df = run_backfill(workspace, [october_spec])
    assert snapshots_df.count() == n_rows
    assert (
        get_file_mtimes(workspace.path("snapshots/snapshot_date=2024-12-01"))
        == december_mtimes
    )
    assert_same_rows(
        snapshots_df.filter(F.col("snapshot_date") == data.spec.day), data.snapshot
    )


@given(st.integers(1, 10**13), st.integers(1, 10**13))
def test_quotas_are_exact_and_proportional(n_retained, n_churned):
    quotas = sampling.allocate_proportional_quotas({0: n_retained, 1: n_churned}, 0.3)
    n = n_retained + n_churned
    assert sum(quotas.values()) == (3 * n + 9) // 10
    assert abs(quotas[1] * n - sum(quotas.values()) * n_churned) * 2 <= n


def test_quota_remainder_tie_breaks_to_lower_label():
    assert sampling.allocate_proportional_quotas({1: 5, 0: 5}, 0.3) == {0: 2, 1: 1}


@pytest.mark.parametrize("n_rows", [0, 1, 7, 30_000])
def test_stratified_split_samples_each_class_in_hash_order(spark, n_rows):
    df = spark.range(n_rows, numPartitions=5).selectExpr(
        "id - 3 as subscriber_id", "int(id % 7 = 1) as label"
    )
    keys_by_label = {
        label: [key - 3 for key in range(n_rows) if (key % 7 == 1) == label]
        for label in (0, 1)
    }
    quotas = sampling.allocate_proportional_quotas(
        {label: len(keys) for label, keys in keys_by_label.items() if keys}, 0.3
    )
    expected = []
    for label, quota in quotas.items():
        expected += sorted(
            keys_by_label[label],
            key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest(),
        )[:quota]
    assert_same_rows(
        sampling.filter_split(sampling.stratified_split(df), "test").select(
            "subscriber_id"
        ),
        zip(expected),
    )
