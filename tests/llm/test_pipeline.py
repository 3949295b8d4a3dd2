"""End-to-end tests of the corpus pipeline on handcrafted cases. The toxic text is synthetic."""

import pytest

import corpus_pipeline
from stayline.llm import packing, queries
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import prose, count_tokens, with_conflicting_columns
from tests.llm.test_packing import assert_valid_packing

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture
def folder(spark, tmp_path):
    def write_tables(docs: list[tuple], labels: list[tuple]) -> str:
        with_conflicting_columns(
            create_literal_df(spark, docs, DOCUMENTS_SCHEMA)
        ).coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
        create_literal_df(spark, labels, "doc_id long, toxic int").coalesce(
            1
        ).write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_drops_only_its_target_rows(spark, folder, workspace):
    clean = [
        (doc_id, prose(doc_id, 200, lang), lang, f"s{doc_id % 5}")
        for doc_id, lang in enumerate(["aa", "bb"] * 30)
    ]
    clean += [(60, prose(60, 30_000), None, None)]
    toxic = [
        (doc_id, f"{prose(doc_id, 200)} stupid idiot", "aa", "s0")
        for doc_id in range(100, 120)
    ]
    unknown_language = [
        (200, None, "aa", "s0"),
        (201, "", None, "s0"),
        (202, "12 + 3", "aa", "s0"),
        (203, "ξένη γραφή", None, "s1"),
    ]
    duplicates = [
        clean[0],
        (300, clean[1][1], "bb", "s4"),
        (301, f"{clean[60][1]} kami", "aa", "s4"),
    ]
    labels = [(doc_id, 0) for doc_id in range(40)] + [
        (doc_id, 1) for doc_id in range(100, 112)
    ]

    pieces = corpus_pipeline.run(
        spark, folder(clean + toxic + unknown_language + duplicates, labels), workspace
    ).collect()
    for (stage_name, _), expected_rows in zip(
        corpus_pipeline.STAGES,
        [clean + unknown_language + duplicates, clean + duplicates, clean],
    ):
        expected = with_conflicting_columns(
            create_literal_df(spark, expected_rows, DOCUMENTS_SCHEMA)
        )
        assert sorted(workspace.read(stage_name).collect()) == sorted(
            expected.collect()
        )
        assert workspace.read(stage_name).columns == expected.columns
    assert_valid_packing(pieces, packing.DEFAULT_CAPACITY)
    assert sum(piece.n_tokens for piece in pieces) == sum(
        count_tokens([text for _, text, *_ in clean])
    )


def test_corpus_with_few_files_is_repartitioned_without_changing_result(
    spark, folder, workspace, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    docs = [
        (doc_id, prose(doc_id % 70, 50), "aa", f"s{doc_id % 5}") for doc_id in range(80)
    ]
    tables_dir = folder(docs, [(doc_id, 0) for doc_id in range(40)])
    baseline = corpus_pipeline.run(spark, tables_dir).collect()
    monkeypatch.setattr(queries, "MIN_TASK_DOCUMENTS", 10)
    assert sorted(
        corpus_pipeline.run(spark, tables_dir, workspace).collect()
    ) == sorted(baseline)
    assert 2 * len(workspace.read("language_id").inputFiles()) > min(n_cores, 8)


def test_remaining_near_duplicates_are_packed_into_separate_sequences(spark):
    docs = [
        (doc_id, f"{prose(1, 30)} {prose(doc_id, 1)}", "aa", f"s{doc_id}")
        for doc_id in range(3)
    ]
    pieces = corpus_pipeline.pack_sequences(
        spark, create_literal_df(spark, docs, DOCUMENTS_SCHEMA), ""
    ).collect()
    assert (
        sum(piece.n_tokens for piece in pieces) < packing.DEFAULT_CAPACITY
        and len({row.bin_id for row in pieces}) == 3
    )


def test_empty_corpus_produces_empty_output(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).isEmpty()
