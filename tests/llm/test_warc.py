"""Test WARC round trips, filter pushdown and corruption handling. Pages, URLs and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from stayline.errors import SourceError, ValidationError
from stayline.llm import queries, warc, warc_format
from stayline.llm.warc_source import SCHEMA, WarcReader
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

PAGES_SCHEMA = "page_id long, url string, html string"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n\tline\r\nX-Note: again\r\n"
    b"Content-Length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\nContent-Type: application/http\r\n"
    b"Content-Length: 29\r\n\r\nHTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://b.example/\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def expected_inventory(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    rows = []
    for page_id, payload in payloads:
        original_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=page_id,
        )
        type_and_ref = (
            ("revisit", original_id)
            if original_id != page_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return rows


def read_locally(path, *filters) -> list[dict]:
    reader = WarcReader(str(path), StructType.fromDDL(SCHEMA), 2**20)
    assert list(reader.pushFilters(list(filters))) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize(
    ("compression", "min_revisit_bytes"), [("gzip", 0), ("none", 2)]
)
def test_edge_case_pages_round_trip(spark, tmp_path, compression, min_revisit_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        THIRD_PARTY_RECORDS[1].decode(),
        "é" * 3_000_000,
    ]
    pages = [
        (i - 3, [None, "http://a.example/\r\nWARC-Type: x"][i % 2], text)
        for i, text in enumerate(texts)
    ]
    pages += [pages[0], pages[-2], (None, None, "x"), (None, None, "alone")]
    records = warc.pages_to_records(
        with_conflicting_columns(create_literal_df(spark, pages, PAGES_SCHEMA)),
        min_revisit_bytes=min_revisit_bytes,
    )
    warc.write_warc(
        records.coalesce(2), str(tmp_path / "a b"), compression, file_bytes=2_000
    )

    stored_records = warc.read_warc(spark, str(tmp_path / "a b")).toArrow()
    inventory = warc.build_page_inventory(spark.createDataFrame(stored_records))
    assert_same_rows(
        inventory.drop("url"), expected_inventory(pages, min_revisit_bytes)
    )
    assert set(stored_records["target_uri"].to_pylist()) == {
        "about:blank",
        "http://a.example/%0D%0AWARC-Type: x",
    }
    assert not any(
        row["payload"]
        for row in stored_records.to_pylist()
        if row["record_type"] == "revisit"
    )
    contents = [path.read_bytes() for path in (tmp_path / "a b").iterdir()]
    uncompressed = map(gzip.decompress, contents) if compression == "gzip" else contents
    assert len(contents) > 2 and all(
        content.startswith(b"WARC/1.1\r\n") for content in uncompressed
    )


def test_pages_are_restored_from_their_archives(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["<p>hot</p>"] * 300,
        *["é" * 1_000_000] * 2,
    ]
    pages = [
        (page_id, f"http://a.example/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    pages += [pages[4], pages[-1], (None, "http://b.example/", "x")]
    warc.write_warc(
        warc.pages_to_records(create_literal_df(spark, pages, PAGES_SCHEMA)).coalesce(
            2
        ),
        str(tmp_path),
    )
    restored_df = warc.records_to_pages(warc.read_warc(spark, str(tmp_path)))
    assert_same_rows(
        restored_df, [(page_id, url, html or "") for page_id, url, html in pages]
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_revisits_of_missing_and_ambiguous_responses(spark):
    rows = [
        ("response", "<urn:p:1>", None, b"a"),
        ("response", "<urn:p:1>", None, b"b"),
        ("request", None, None, b"c"),
    ]
    rows += [
        ("revisit", "<urn:p:2>", "<urn:p:1>", b""),
        ("revisit", "<urn:p:3>", "<urn:p:9>", b""),
    ]
    rows += [("revisit", None, None, None), (None, None, None, None)]
    records = create_literal_df(
        spark,
        rows,
        "record_type string, record_id string, refers_to string, payload binary",
    )
    records = records.selectExpr(
        "*", "'u' as target_uri", "'extra' as html", "'extra' as url"
    )
    expected = [(1, "a"), (1, "b"), (2, "b"), (3, None), (None, None)]
    assert_same_rows(warc.records_to_pages(records).drop("url"), expected)
    assert warc.records_to_pages(records.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "packed",
    [
        b"".join,
        lambda records: b"".join(map(gzip.compress, records)),
        lambda records: gzip.compress(b"".join(records)),
    ],
)
def test_reads_third_party_archives(spark, tmp_path, packed):
    (tmp_path / "other.warc.gz").write_bytes(packed(THIRD_PARTY_RECORDS))
    info, response, request = read_locally(tmp_path)
    assert (dict(info["headers"])["x-note"], info["payload"], info["target_uri"]) == (
        "folded line",
        b"hi",
        None,
    )
    assert (response["http_head"], response["payload"]) == (
        "HTTP/1.1 200 OK",
        b"WARC/1.0\r\n",
    )
    assert read_locally(tmp_path, datasource.EqualTo(("record_type",), "request")) == [
        request
    ]


def test_filter_pushdown_matches_sql_semantics(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records = warc.read_warc(spark, str(tmp_path), payloads=False)
    in_memory_df = spark.createDataFrame(records.toArrow())
    conditions = [
        "not target_uri like '%a.ex%' and content_length < 9",
        "record_type in ('warcinfo', 'x') and target_uri is null",
    ]
    for condition in conditions:
        pushdown_df = warc.read_warc(spark, str(tmp_path), condition, payloads=False)
        assert "Condition : (SPARK_PARTITION_ID() >= 0)\n" in get_physical_plan(
            pushdown_df
        )
        assert get_physical_plan(pushdown_df).count(") Filter") == 1
        assert_same_rows(pushdown_df, in_memory_df.filter(condition))
    assert_same_rows(
        *[
            df.filter(conditions[0]).union(df.filter(conditions[1]))
            for df in (records, in_memory_df)
        ]
    )
    assert records.count() == 3


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    valid_record = warc_format.serialize_record(
        {"WARC-Type": "response"}, b"page", True
    )
    corrupt_record = bytearray(
        warc_format.serialize_record(
            {"WARC-Type": "resource"}, random.Random(1).randbytes(200_000), True
        )
    )
    corrupt_record[100_000] ^= 1
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    assert [
        row["payload"]
        for row in read_locally(
            tmp_path, datasource.EqualTo(("record_type",), "response")
        )
    ] == [b"page"]
    with pytest.raises(zlib.error):
        read_locally(tmp_path)


@pytest.mark.parametrize("compress", [True, False])
@pytest.mark.parametrize("n_bytes", [30, 500])
def test_truncated_archive_raises_even_if_payload_is_skipped(compress, n_bytes):
    content = warc_format.serialize_record(
        {"WARC-Type": "resource"}, random.Random(1).randbytes(900), compress
    )
    with pytest.raises(ValidationError):
        list(warc_format.read_records(io.BufferedReader(io.BytesIO(content[:n_bytes]))))


def test_files_are_grouped_into_partitions_by_size(spark, tmp_path):
    for name, size in {
        "a.warc": 300,
        "b.warc": 60,
        "c.warc": 30,
        "d.warc": 30,
        "e.warc.open": 5,
        "notes": 5,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(str(tmp_path), StructType.fromDDL(SCHEMA), 100).partitions()
    assert [[path[-6] for path in partition.paths] for partition in partitions] == [
        ["a"],
        ["b", "c"],
        ["d"],
    ]
    with pytest.raises(SourceError):
        read_locally(tmp_path / "absent")


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_once(batches):
        yield from (
            pa.record_batch({"payload": [b"x" * 50] * len(batch)}) for batch in batches
        )
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    warc.write_warc(
        spark.range(0, 21_000, 1, 1).mapInArrow(fail_once, "payload binary"),
        str(tmp_path),
        "none",
    )
    assert len(read_locally(tmp_path)) == 21_000


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write_warc(
        warc.pages_to_records(create_literal_df(spark, [], PAGES_SCHEMA)),
        str(tmp_path / "new"),
    )
    assert warc.read_warc(spark, str(tmp_path / "new")).isEmpty()


def test_inventory_matches_reference_on_sample_pages(spark, each_data_dir):
    pages = (
        queries.read_corpus_table(spark, each_data_dir, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
    assert_same_rows(
        queries.archived_pages(spark, each_data_dir).drop("url"),
        expected_inventory(pages),
    )
