"""Test date parsing, date arithmetic, deterministic random numbers and p-values."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stayline.functions.dates import elapsed_days, parse_period, parse_timestamp
from stayline.functions.draws import deterministic_uniform
from stayline.functions.tails import chi_square_p_value, normal_two_sided_p_value
from stayline.operators.bounded import create_literal_df


def evaluate_expression(spark, expression, values, value_type="string"):
    return [
        row[0]
        for row in create_literal_df(spark, zip(values), f"x {value_type}")
        .select(expression)
        .collect()
    ]


def test_parse_timestamp_handles_mixed_case_and_dst_gap(spark):
    cases = {
        "01JAN2020:00:00:00.000": datetime(2020, 1, 1),
        "1jan2020:1:2:3.5": datetime(2020, 1, 1, 1, 2, 3, 500_000),
        "29Feb2024:23:59:59.000250": datetime(2024, 2, 29, 23, 59, 59, 250),
        "10MAR2024:02:30:00.0": datetime(2024, 3, 10, 2, 30),
        "10OCT1582:00:00:00.0": datetime(1582, 10, 10),
    }
    assert evaluate_expression(spark, parse_timestamp("x"), cases) == list(
        cases.values()
    )


def test_malformed_timestamps_are_null(spark):
    # Deliberately corrupted values, made up for this test.
    malformed = [
        "31FEB2020:00:00:00.000",
        "00JAN2020:00:00:00.000",
        "01JAN2020:00:00:00",
        " 01JAN2020:00:00:00.000",
        "01JAN2020:00:00:00.000\n",
        "01ANF2020:00:00:00.000",
        "01JAN2020:24:00:00.000",
        "01JAN2020:00:00:60.000",
        "01JAN2020:00:00:00.1234567",
        "01JAN0000:00:00:00.000",
        "2020-01-01",
        "",
        None,
    ]
    assert evaluate_expression(spark, parse_timestamp("x"), malformed) == [None] * len(
        malformed
    )


def test_parse_period_accepts_only_supported_formats(spark):
    valid = ["202407", "2024/07", "2024/7", "20247", "20/24/07"]
    assert set(evaluate_expression(spark, parse_period("x"), valid)) == {
        date(2024, 7, 1)
    }
    invalid = [
        "202413",
        "202400",
        "202407.0",
        "2024-07",
        " 202407",
        "202407\n",
        "2024",
        "",
        None,
    ]
    assert set(evaluate_expression(spark, parse_period("x"), invalid)) == {None}
    assert evaluate_expression(spark, parse_period("x"), [202412], "int") == [
        date(2024, 12, 1)
    ]


def test_elapsed_days_round_down(spark):
    start = datetime(2024, 3, 9, 2, 30)
    hour_offsets = [0, 12, 23.99, 24, 48, -0.01, -12, -24, -25]
    days_expr = elapsed_days(F.lit(start.isoformat()).cast("timestamp_ntz"), F.col("x"))
    end_times = [start + timedelta(hours=offset) for offset in hour_offsets]
    assert evaluate_expression(spark, days_expr, end_times, "timestamp_ntz") == [
        0,
        0,
        0,
        1,
        2,
        -1,
        -1,
        -1,
        -2,
    ]


def test_deterministic_samples_are_uniform_and_uncorrelated(spark):
    samples_df = spark.range(20_000).select(
        deterministic_uniform(1, "a", "id").alias("a"),
        deterministic_uniform(1, "b", "id").alias("b"),
    )
    min_value, max_value, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b")
    ).first()
    assert 0 <= min_value < 0.001 and 0.999 < max_value < 1
    assert abs(mean - 0.5) < 0.01 and abs(correlation) < 0.03


@pytest.mark.parametrize(
    ("degrees", "critical"),
    [(1, 3.841459), (2, 5.991465), (5, 11.070498), (100, 124.342113)],
)
def test_chi_square_p_value_at_five_percent_critical_values(degrees, critical):
    assert chi_square_p_value(critical, degrees) == pytest.approx(0.05, rel=1e-5)
    assert chi_square_p_value(0.0, degrees) == 1.0
    assert chi_square_p_value(1e6, degrees) == 0.0


def test_normal_two_sided_p_value():
    assert normal_two_sided_p_value(-1.959964) == pytest.approx(0.05, rel=1e-6)
