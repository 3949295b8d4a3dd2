"""Test comparing each document with its edited text and with the next document."""

import hashlib

from pyspark.sql import functions as F

from stayline.llm.revisions import compare_edit_similarity
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def test_edge_case_and_duplicate_rows_are_paired_with_wraparound(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 50_000)]),
        *((doc_id, prose(doc_id, 30)) for doc_id in range(100, 500)),
    ]
    rows += [rows[-1], rows[-1], (300, "same id"), (None, "no id")]
    docs = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA)
    ).withColumns(dict.fromkeys(["slice", "own"], F.lit(1)))
    sorted_rows = [(doc_id, text or "") for doc_id, text in rows]
    sorted_rows.sort(key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    expected = [
        (doc_id, len(text), hashlib.sha256(next_text.encode()).hexdigest(), True)
        for (doc_id, text), (_, next_text) in zip(
            sorted_rows, sorted_rows[1:] + sorted_rows[:1]
        )
    ]
    result_df = compare_edit_similarity(docs, lambda _, next_text: next_text)
    assert_same_rows(
        result_df.selectExpr(
            "doc_id", "n_chars", "edited_sha256", "near_edited = near_next"
        ),
        expected,
    )
    assert compare_edit_similarity(docs.limit(0), lambda text, _: text).isEmpty()


def test_prepending_text_preserves_anchors_but_shifts_positions(spark):
    docs = create_literal_df(
        spark, [(doc_id, prose(doc_id, 300)) for doc_id in range(3)], DOCUMENTS_SCHEMA
    )
    for row in compare_edit_similarity(
        docs, lambda text, _: F.concat(F.lit("A title "), F.upper(text))
    ).collect():
        assert row.near_edited > 0.98 and row.aligned_edited == row.near_next == 0
