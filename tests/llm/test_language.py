"""Tests for word segmentation, Viterbi decoding, language spans and held-out accuracy."""

import itertools
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm import language, queries, viterbi
from stayline.llm.words import unicode_alphabet
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_column_values,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, get_physical_plan

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [(prose(seed, 80, lang), lang) for lang in SYLLABLES for seed in range(10)]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    ignored_rows = [(None, "dd"), ("123", "ee"), (prose(1, 80), None), *EXAMPLES[:3]]
    return language.fit_language_model(
        with_conflicting_columns(
            create_literal_df(spark, EXAMPLES + ignored_rows, LABELLED_SCHEMA)
        )
    )


def test_words_split_at_non_letters_script_changes_and_text_boundaries():
    words = unicode_alphabet().words(
        pa.array(["🧠Abc", "", "\u0301de\u0301f9ABCабв", "\u0301"])
    )
    spellings = [words.spellings()[entry] for entry in words.entry]
    assert list(zip(words.row, words.start, spellings)) == [
        (0, 1, "abc"),
        (2, 1, "de\u0301f"),
        (2, 6, "abc"),
        (2, 9, "абв"),
    ]


@pytest.mark.parametrize("block_steps", [1, 2, 4, 512])
@pytest.mark.parametrize("penalty", [0.0, 1.5, 100.0])
def test_viterbi_path_scores_match_brute_force(penalty, block_steps):
    lengths = np.array([3, 0, 6, 1, 6, 4])
    scores = np.random.default_rng(3).normal(size=(lengths.sum(), 3))
    scores[4, :2] = -np.inf
    split_indices = lengths.cumsum()[:-1]
    decoded = viterbi.viterbi_decode(scores, lengths, penalty, block_steps)
    for step_scores, labels in zip(
        np.split(scores, split_indices), np.split(decoded, split_indices)
    ):

        def score_path(path, step_scores=step_scores) -> float:
            return sum(
                step_scores[range(len(path)), path]
            ) - penalty * np.count_nonzero(np.diff(path))

        paths = itertools.product(range(3), repeat=len(step_scores))
        assert score_path(list(labels)) == pytest.approx(
            max(score_path(list(path)) for path in paths)
        )


def reference_best_path_score(scores: np.ndarray) -> float:
    """Compute the optimal path score one word at a time in pure Python."""
    totals = [0.0] * scores.shape[1]
    for step in scores.tolist():
        switch_score = max(totals) - language.SWITCH_PENALTY
        totals = [
            max(total, switch_score) + score for total, score in zip(totals, step)
        ]
    return max(totals)


def test_long_sequence_decodes_optimally_with_bounded_overhead():
    rng = np.random.default_rng(5)
    scores = rng.integers(-5, 1, (400_000, 4)).astype(np.float32)
    scores[100_000:105_000] = 0

    def time_decode(lengths: list[int]) -> float:
        start = time.thread_time()
        viterbi.viterbi_decode(scores, np.array(lengths), language.SWITCH_PENALTY)
        return time.thread_time() - start

    assert min(time_decode([400_000]) for _ in range(3)) < 3 * min(
        time_decode([1_000] * 400) for _ in range(3)
    )
    labels = viterbi.viterbi_decode(
        scores, np.array([400_000]), language.SWITCH_PENALTY
    )
    n_switches = np.count_nonzero(np.diff(labels))
    assert scores[range(400_000), labels].sum(
        dtype=float
    ) - language.SWITCH_PENALTY * n_switches == reference_best_path_score(scores)
    assert len(set(labels[100_000:105_000])) == 1


def test_sample_document_spans_are_optimal_paths(spark, each_data_dir):
    docs = queries.read_corpus_table(spark, each_data_dir, "documents")
    alphabet = unicode_alphabet()
    fitted_model = language.fit_language_model(
        docs.filter("crc32(string(doc_id)) % 5 > 0")
    )
    predictions = collect_by_key(
        queries.document_languages(spark, each_data_dir), "doc_id"
    )
    for doc in docs.filter(docs.text.rlike(r"\p{L}")).collect():
        words = alphabet.words(pa.array([doc.text]))
        row = predictions[doc.doc_id]
        scores, is_known = fitted_model.word_scores(words, alphabet)
        path_score = -language.SWITCH_PENALTY * (len(row.spans) - 1)
        lang_scores = dict.fromkeys(fitted_model.languages, 0.0)
        for start, end, lang in row.spans:
            in_span = (words.start >= start) & (words.start < end)
            totals = scores[in_span].sum(axis=0, dtype=float)
            span_score = totals[fitted_model.languages.index(lang)]
            path_score += span_score
            lang_scores[lang] += (
                words.length[in_span & is_known].sum()
                / np.exp(totals - span_score).sum()
                / words.length.sum()
            )
        assert path_score == pytest.approx(reference_best_path_score(scores), abs=1e-2)
        assert (row.lang_pred, row.score) == (
            max(lang_scores, key=lang_scores.get),
            pytest.approx(max(lang_scores.values())),
        )


def test_splits_mixed_language_text_into_spans_but_ignores_loanwords(spark, model):
    parts = [
        prose(50, 30, "aa"),
        prose(51, 60, "bb"),
        prose(52, 1, "cc"),
        prose(53, 10, "aa"),
    ]
    loanword_text = f"{prose(54, 20, 'aa')} {prose(55, 1, 'bb')} {prose(56, 20, 'aa')}"
    mixed_pred, loanword_pred = collect_column_values(
        make_documents(spark, [" ".join(parts), loanword_text]),
        language.detect_language(spark, "text", model),
    )
    assert [
        (" ".join(parts)[start:end], lang) for start, end, lang in mixed_pred.spans
    ] == list(zip(parts, ["aa", "bb", "cc", "aa"]))
    letter_counts = [len(part.replace(" ", "")) for part in parts]
    assert (mixed_pred.lang, mixed_pred.score) == (
        "bb",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )
    assert (loanword_pred.lang, len(loanword_pred.spans)) == ("aa", 1)


def test_detect_language_handles_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, "ξένη γραφή", prose(7, 60_000, "bb"), "ka" * 400_000]
    predictions = collect_column_values(
        make_documents(spark, texts), language.detect_language(spark, "text", model)
    )
    assert model.languages == tuple(SYLLABLES)
    for text, (lang, score, spans) in zip(texts, predictions):
        assert 0 <= score <= 1
        assert (
            lang in model.languages
            if any(map(str.isalpha, text or ""))
            else (lang, score, spans) == ("und", 0, [])
        )
    assert [(row.lang, round(row.score)) for row in predictions[-3:]] == [
        ("aa", 0),
        ("bb", 1),
        ("aa", 1),
    ]


def test_filter_keeps_rows_in_requested_languages_unchanged(spark, model):
    docs = make_documents(
        spark, [prose(1, 20, "aa"), prose(2, 20, "bb"), None, "?!", "ξένη γραφή"]
    )
    docs = docs.union(docs)
    assert_same_rows(
        language.filter_by_language(docs, model), docs.filter("doc_id < 2")
    )
    assert_same_rows(
        language.filter_by_language(docs, model, ["bb"]), docs.filter("doc_id = 1")
    )


def test_empty_training_set_yields_undetermined_language(spark):
    empty_model = language.fit_language_model(
        create_literal_df(spark, [], LABELLED_SCHEMA)
    )
    docs = make_documents(spark, ["some words"])
    assert collect_column_values(
        docs, language.detect_language(spark, "text", empty_model)
    ) == [("und", 0.0, [])]
    assert language.filter_by_language(docs.limit(0), empty_model).isEmpty()


def test_training_sample_ignores_row_order_and_duplicates(spark):
    training_dfs = [
        create_literal_df(spark, rows, LABELLED_SCHEMA)
        for rows in (EXAMPLES, EXAMPLES[::-1] * 3)
    ]
    first, second = (
        language.fit_language_model(df, max_texts_per_language=2) for df in training_dfs
    )
    np.testing.assert_array_equal(first.log_probabilities, second.log_probabilities)


def test_held_out_accuracy_on_sample_documents(spark, each_data_dir):
    docs = collect_by_key(
        queries.read_corpus_table(spark, each_data_dir, "documents"), "doc_id"
    )
    result = queries.document_languages(spark, each_data_dir)
    predictions = collect_by_key(result, "doc_id")
    assert {doc_id: row.held_out for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in docs
    }
    held_out_ids = [
        doc_id
        for doc_id, row in predictions.items()
        if row.held_out and docs[doc_id].lang and docs[doc_id].text
    ]
    is_correct = [
        predictions[doc_id].lang_pred == docs[doc_id].lang for doc_id in held_out_ids
    ]
    assert np.mean(is_correct) > 0.97
    assert "Exchange" not in get_physical_plan(result)
