"""Test that key-based filtering is exact on every code path and does not shuffle text or payload columns."""

import re

import pytest
from pyspark.sql import functions as F

from stayline.llm import sifting, simhash, warc
from tests.llm.samples import make_documents, prose, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan


def get_shuffled_columns(df) -> set[str]:
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("wanted", ["id % 3 = 0", "id % 3 > 0", "false", "true"])
def test_chained_filters_are_exact(spark, wanted):
    df = spark.range(60_000).selectExpr("id", "'extra' as key", "id as row")
    result_df = sifting.filter_by_verdict(
        df, F.struct("id"), df.union(df).selectExpr("struct(id)", wanted)
    )
    assert "row" not in get_shuffled_columns(result_df)
    assert_same_rows(result_df, df.filter(wanted))


def test_falls_back_to_join_above_max_filter_keys(spark, monkeypatch):
    monkeypatch.setattr(sifting, "MAX_FILTER_KEYS", 10)
    df = with_conflicting_columns(spark.range(300).toDF("n"))
    assert_same_rows(
        sifting.filter_by_verdict(df, F.col("n"), df.selectExpr("n", "n % 3 > 0")),
        df.filter("n % 3 > 0"),
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_deduplication_does_not_shuffle_text(spark):
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents(spark, [prose(doc_id % 40, 60) for doc_id in range(60)])
    )
    assert not get_shuffled_columns(deduplicated_df)
    assert_same_rows(deduplicated_df.select("doc_id"), zip(range(40)))


@pytest.mark.usefixtures("no_broadcasts")
def test_archiving_scans_pages_twice_and_does_not_shuffle_payloads(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    pages = spark.range(900).selectExpr(
        "id as page_id", "'u' as url", "string(id % 600) as html"
    )
    records = warc.pages_to_records(pages.mapInArrow(count_rows, pages.schema))
    assert not get_shuffled_columns(records)
    assert [row.record_type for row in records.collect()].count(
        "revisit"
    ) == 300 and rows_read.value == 2 * 900
