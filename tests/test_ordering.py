"""Test range-partitioned ranks, running totals, exact percentiles, and broadcast and salted joins."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stayline.errors import SizeLimitError
from stayline.operators import bounded
from stayline.operators.bounded import (
    broadcast_if_small,
    collect_bounded,
    join_lookup,
    create_literal_df,
)
from stayline.operators.ordering import SLICE_COL, SlicedOrder, top_n_per_group
from stayline.operators.quantiles import summarise_groups
from tests.support import assert_same_rows, collect_by_key, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    values = np.where(rng.random(3_000) < 0.4, 7.0, rng.lognormal(1, 2, 3_000).round(2))
    groups = rng.choice(["hot", "cold", "rare"], 3_000, p=[0.9, 0.098, 0.002])
    return pd.DataFrame(
        {
            "id": np.arange(3_000),
            "g": groups,
            "value": values,
            "amount": rng.integers(0, 9, 3_000),
        }
    )


def test_ranks_and_running_totals_span_range_partitions(spark, skewed):
    ordered = SlicedOrder.by_range(
        spark.createDataFrame(skewed), ["g"], [F.desc("value"), "id"]
    )
    assert (
        ordered.rows.groupBy(SLICE_COL).count().agg(F.max("count")).first()[0]
        < len(skewed) / 4
    )

    sort_key = F.struct(-F.col("value"), "id")
    actual = (
        ordered.with_next("next_id", F.col("id"), sort_key)
        .with_running_totals("amount")
        .with_rank("rank")
        .result()
    )
    expected = []
    for _, group in skewed.sort_values(
        ["value", "id"], ascending=[False, True]
    ).groupby("g"):
        ids = group["id"].tolist()
        running_totals = group["amount"].cumsum().tolist()
        expected += zip(
            ids,
            range(1, len(ids) + 1),
            running_totals,
            [running_totals[-1]] * len(ids),
            [*ids[1:], None],
        )
    assert_same_rows(
        actual.select("id", "rank", "amount_running", "amount_total", "next_id"),
        expected,
    )


def test_summary_matches_numpy_and_keeps_empty_groups(spark, skewed):
    edge_cases_df = create_literal_df(
        spark, [("single", 4.0), ("empty", None)], "g string, value double"
    )
    values_df = spark.createDataFrame(skewed[["g", "value"]]).union(edge_cases_df)
    groups_df = create_literal_df(
        spark, zip(["hot", "cold", "rare", "single", "empty"]), "g string"
    )
    percentiles = (0, 1, 25, 50, 99, 100)
    actual = collect_by_key(summarise_groups(values_df, groups_df, percentiles), "g")
    for name, group in skewed.groupby("g")["value"]:
        expected = [
            len(group),
            group.mean(),
            group.std(),
            group.min(),
            *np.percentile(group, percentiles),
            group.max(),
        ]
        assert list(actual[name][1:]) == pytest.approx(expected)
    assert tuple(actual["single"][1:]) == (1, 4.0, None, *[4.0] * 8)
    assert tuple(actual["empty"][1:]) == (0, *[None] * 10)


def test_top_n_per_group_applies_limit_before_shuffle(spark, skewed):
    top_df = top_n_per_group(spark.createDataFrame(skewed), ["g"], ["id"], 2)
    assert "Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df.select("id"), zip(skewed.groupby("g").head(2)["id"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("max_rows", [1, 100])
def test_broadcast_and_salted_lookup_joins_match_plain_join(
    spark, skewed, monkeypatch, how, max_rows
):
    monkeypatch.setattr(bounded, "HOT_KEY_ROWS", len(skewed) // 4)
    df = spark.createDataFrame(skewed)
    lookup_df = create_literal_df(
        spark, [("hot", 1), ("rare", 2), ("unused", 3)], "g string, extra int"
    )
    joined_df = join_lookup(df, lookup_df, ["g"], how, max_rows)
    assert ("_salt" in get_physical_plan(joined_df)) == (max_rows == 1)
    assert_same_rows(joined_df, df.join(lookup_df, "g", how))


@pytest.mark.usefixtures("no_broadcasts", "many_partitions")
def test_salted_join_salts_only_hot_keys_and_spreads_duplicates_across_partitions(
    spark,
):
    lookup_df = spark.range(50_000).selectExpr("int(id) as key", "-id as extra")
    assert "_salt" not in get_physical_plan(
        bounded.salted_join(spark.range(50_000).toDF("key"), lookup_df, ["key"])
    )
    skewed_df = spark.range(0, 64_000, 1, 32).selectExpr("if(id % 2 = 0, 7, id) as key")
    joined_pdf = (
        bounded.salted_join(skewed_df, lookup_df, ["key"], "left")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        len(joined_pdf) == 64_000
        and (joined_pdf["extra"] == -joined_pdf["key"]).sum() == 32_000 + 25_000
    )
    assert joined_pdf[joined_pdf["key"] == 7].groupby("task").size().max() < 12_000


@pytest.mark.parametrize(
    ("n_chars", "fits"), [(5, True), (5_000, True), (500_000, False)]
)
def test_wide_rows_are_collected_only_within_broadcast_limit(
    spark, monkeypatch, n_chars, fits
):
    rows = [(1, "x" * n_chars), (2, None), (None, "y")]
    lookup_df = create_literal_df(spark, rows, "size int, `a.b` string")
    collected_tables = []
    original_to_arrow = type(lookup_df).toArrow

    def collect_and_record(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(type(lookup_df), "toArrow", collect_and_record)
    broadcast_df = broadcast_if_small(lookup_df, max_rows=99)
    assert max(table.nbytes for table in collected_tables) <= 10_000
    assert (broadcast_df is not None) == fits
    if fits:
        assert_same_rows(broadcast_df, lookup_df)


def test_wide_structs_with_non_nullable_fields_can_be_broadcast(spark):
    lookup_df = spark.range(3).selectExpr(
        "struct(id, repeat('x', 1000) as text) as pair"
    )
    assert_same_rows(broadcast_if_small(lookup_df), lookup_df)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(6), 5, "rows")
