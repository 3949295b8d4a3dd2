"""Tests for audit edge cases that the sample tables do not cover."""

from datetime import datetime

import pytest

from stayline.operators import audit
from stayline.operators.bounded import create_literal_df
from stayline.plans.audit import run_audit
from stayline.queries import quality
from stayline.sources.schemas import RAW_KEYS, RAW_SOURCES
from stayline.sources.tables import read_raw_tables
from tests.support import assert_same_rows, collect_by_key, table

RAW_TIMESTAMP = "01JAN2020:00:00:00.000"


@pytest.fixture
def empty_sources(spark):
    return {name: table(spark, name, []) for name in RAW_SOURCES}


def test_timestamp_detection_requires_parse_rate_above_80_percent(spark):
    rows = [(RAW_TIMESTAMP, RAW_TIMESTAMP, "", 202407)] * 4 + [
        ("x", RAW_TIMESTAMP, None, 202413),
        ("", "x", "", None),
    ]
    sources = {
        "t": create_literal_df(
            spark,
            rows,
            "borderline string, `odd.name` string, blank string, PERIODE int",
        )
    }
    expected = [
        ("odd.name", "timestamp", 5, datetime(2020, 1, 1)),
        ("PERIODE", "period", 4, datetime(2024, 7, 1)),
    ]
    assert_same_rows(
        audit.date_column_profile(sources).select(
            "column_name", "kind", "n_parsed", "latest"
        ),
        expected,
    )


def test_audits_return_summary_rows_for_empty_tables(empty_sources):
    lifecycle_df = empty_sources["churn_status"]
    usage_df = empty_sources["monthly_agg"]
    assert_same_rows(
        audit.table_profile(empty_sources).select("n_rows", "n_null"), [(0, 0)] * 42
    )
    assert_same_rows(
        audit.value_profile(empty_sources).select("n_rows", "total"), [(0, None)] * 42
    )
    assert_same_rows(
        audit.date_column_profile(empty_sources).select("n_parsed", "share_parsed"),
        [(0, None)] * 2,
    )
    assert_same_rows(
        audit.duplicate_keys(empty_sources, RAW_KEYS).drop("source"),
        [(0, 0, 0, 0, None, 0)] * 4,
    )
    assert_same_rows(
        audit.key_overlap(empty_sources).drop("source"), [(0, 0, 0, 0.0)] * 4
    )
    assert_same_rows(
        audit.approx_key_overlap(empty_sources).drop("source"), [(0, 0, 0)] * 4
    )
    assert_same_rows(
        audit.chronology_violations(lifecycle_df).select("n_both", "violation_share"),
        [(0, None)] * 5,
    )
    assert_same_rows(
        audit.lifecycle_gaps(lifecycle_df, usage_df).select("n", "p50"), [(0, None)] * 4
    )


def test_duplicate_keys_treats_nan_and_empty_strings_as_null(spark):
    rows = [
        {"subscriber_id": 1, "age": float("nan")},
        {"subscriber_id": 1, "gender": ""},
        {"subscriber_id": 1, "age": 3},
    ]
    sources = {"sociodemo": table(spark, "sociodemo", [*rows, {"subscriber_id": 2}])}
    assert_same_rows(
        audit.duplicate_keys(sources, RAW_KEYS), [("sociodemo", 4, 1, 3, 2, 0.75, 2)]
    )


def test_numeric_tenure_columns_are_summarised_per_class(spark):
    df = create_literal_df(
        spark,
        [("Yes", 1), ("Yes", 2), ("No", 3), (None, 10)],
        "churn string, Nb_Jours int",
    )
    summary_df = audit.tenure_numbers({"churn_status": df}).select(
        "population", "n", "p50"
    )
    assert_same_rows(
        summary_df, [("all", 4, 2.5), ("churn", 2, 1.5), ("no_churn", 2, 6.5)]
    )


def test_approx_key_overlap_is_close_to_exact(spark, data_root):
    input_dir = f"{data_root}/sf0.1"
    exact, approx = (
        collect_by_key(query(spark, input_dir), "source")
        for query in (quality.key_overlap, quality.approx_key_overlap)
    )
    for source, row in approx.items():
        assert row.est_ids == pytest.approx(exact[source].n_ids, rel=0.02)
        assert row.est_shared == pytest.approx(exact[source].n_shared, rel=0.03)
        assert row.est_shared <= min(row.est_ids, approx["churn_status"].est_ids)


def test_audit_writes_example_rows(data_dir, workspace):
    run_audit(read_raw_tables(workspace.spark, data_dir), workspace)
    for source, key_cols in RAW_KEYS.items():
        example_df = workspace.read(f"audit/examples/repeated_key_{source}")
        assert (
            2 <= example_df.count() <= 5
            and example_df.select(*key_cols).distinct().count() == 1
        )
    assert_same_rows(
        workspace.read("audit/examples/missing_id").select("subscriber_id"),
        [(None,)] * 5,
    )
