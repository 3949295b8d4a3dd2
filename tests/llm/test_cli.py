"""Tests for the corpus operators' command-line interface."""

from collections import defaultdict

import pytest

from stayline.llm import cli, queries, warc
from stayline.operators.bounded import create_literal_df
from tests.support import assert_same_rows


@pytest.fixture
def tables(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture
def result_of(spark, tables, tmp_path, capsys):
    def run_command(*command: str):
        cli.main([*command, "--tables", tables, "--workspace", str(tmp_path / "out")])
        return spark.read.parquet(capsys.readouterr().out.strip())

    return run_command


@pytest.mark.parametrize(
    ("command", "job"),
    [
        ("licences", queries.document_licences),
        ("fingerprints", queries.document_anchors),
    ],
)
def test_job_writes_full_result_to_printed_path(spark, tables, result_of, command, job):
    assert_same_rows(result_of(command), job(spark, tables))


def test_sequences_preserve_all_document_tokens(result_of):
    pieces_by_doc = defaultdict(dict)
    for _, tokens, pieces in result_of("sequences", "--capacity", "256").collect():
        assert len(tokens) <= 256
        for doc_id, start, n_tokens, offset in pieces:
            pieces_by_doc[doc_id][start] = tokens[offset : offset + n_tokens]
    reassembled = {
        doc_id: [token for start in sorted(parts) for token in parts[start]]
        for doc_id, parts in pieces_by_doc.items()
    }
    assert reassembled == dict(
        result_of("tokenize").filter("size(tokens) > 0").collect()
    )


def test_archive_persists_all_pages_as_warc(spark, tables, result_of, tmp_path):
    pages = queries.read_corpus_table(spark, tables, "pages")
    archive_dir = str(tmp_path / "crawl")
    assert result_of("archive", "--archives", archive_dir).count() == pages.count()
    restored = warc.records_to_pages(warc.read_warc(spark, archive_dir))
    assert_same_rows(restored.drop("url"), pages.drop("url").fillna({"html": ""}))


def test_url_rules_are_loaded_from_file(result_of, tmp_path):
    (tmp_path / "rules.txt").write_text("# all of one top-level domain\n\nblock com\n")
    verdicts = result_of("urls", "--rules", str(tmp_path / "rules.txt")).collect()
    assert {(row.host.endswith(".com"), row.verdict) for row in verdicts} == {
        (True, "block"),
        (False, "allow"),
    }


def test_urls_command_normalizes_hosts_before_matching(spark, tmp_path, capsys):
    # The URLs and the username are synthetic.
    urls = [
        f"https://{host}/ads/x"
        for host in ("example.com:443", "u@example.com", "example.com.", "EXAMPLE.com")
    ]
    create_literal_df(spark, enumerate(urls), "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    (tmp_path / "rules.txt").write_text("block example.com/ads/")
    cli.main(
        [
            "urls",
            f"--rules={tmp_path}/rules.txt",
            f"--tables={tmp_path}",
            f"--workspace={tmp_path}/out",
        ]
    )
    assert_same_rows(
        spark.read.parquet(capsys.readouterr().out.strip()).select("verdict"),
        [("block",)] * 4,
    )


def test_job_requires_directory_arguments():
    with pytest.raises(SystemExit):
        cli.main(["licences"])


def test_documents_verify_against_saved_manifest(result_of, tmp_path):
    proofs = result_of("manifest", "--manifest", str(tmp_path / "manifest"))
    verdicts = result_of("verify", "--manifest", str(tmp_path / "manifest"))
    assert_same_rows(
        verdicts.filter("verified").select("doc_id", "leaf", "subroot", "root"),
        proofs.drop("proof"),
    )
