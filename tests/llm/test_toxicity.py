"""Test the toxicity classifier chain. The abusive words and texts are synthetic test data."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayline.errors import SizeLimitError, SourceError
from stayline.llm import chains, queries, toxicity
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_column_values,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_PHRASES = ["you IDIOT!", "such trash", "grokla", "grokle", "groklu"]


@pytest.fixture(scope="module")
def examples(spark) -> tuple:
    texts = [
        f"{prose(doc_id, 30)} {TOXIC_PHRASES[doc_id % 5] if doc_id % 4 == 0 else ''}"
        for doc_id in range(400)
    ] + [None]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 0),
        (999, 1),
    ]
    docs = make_documents(spark, texts)
    return docs.union(docs.limit(9)), with_conflicting_columns(
        create_literal_df(spark, labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def chain(examples) -> toxicity.ToxicityChain:
    return toxicity.fit_toxicity_chain(*examples)


def reference_chain_probabilities(
    chain: toxicity.ToxicityChain, text: str | None
) -> list[float | None]:
    """Compute the chain's probabilities for one text in pure Python."""
    words = re.findall(r"[^\W\d_]+", (text or "").lower())
    stems = [
        f"{word[:length]}-"
        for word in set(words)
        for length in (3, 4, 5, 6)
        if len(word) >= length
    ]
    counts = Counter([*set(words), *stems, *map(" ".join, set(pairwise(words)))])
    probabilities = []
    for intercept, weights, chain_weights in zip(
        chain.intercepts, chain.term_weights.T, chain.earlier_weights.T
    ):
        log_odds = intercept + sum(
            weight * math.log2(1 + counts[term])
            for term, weight in zip(chain.terms, weights)
        )
        log_odds += sum(
            weight * (p or 0) for weight, p in zip(chain_weights, probabilities)
        )
        probabilities.append(
            None if math.isnan(log_odds) else 1 / (1 + math.exp(-log_odds))
        )
    return probabilities


def test_infers_abuse_categories_and_generalizes_to_unseen_word_forms(spark, chain):
    texts = [
        f"{prose(900, 30)} {suffix}"
        for suffix in ("You idiot.", "Such trash", "groklom", "")
    ]
    scores = [
        row.asDict()
        for row in collect_column_values(
            make_documents(spark, texts), toxicity.score(spark, "text", chain)
        )
    ]
    category_by_term = {
        term: name for name, terms in chain.kinds.items() for term in terms
    }
    categories = [category_by_term[term] for term in ("idiot", "trash", "grokl-")]
    assert (
        sorted(categories) == list(chain.kinds) == ["kind_1", "kind_2", "kind_3"]
        and categories[2] == "kind_1"
    )
    predicted_labels = [
        {name for name, p in row.items() if (p or 0) > 0.5} for row in scores
    ]
    assert predicted_labels == [
        *({category, "toxic"} for category in categories),
        set(),
    ]
    assert all(
        [name for name, p in row.items() if p is None] == ["kind_4", "kind_5", "kind_6"]
        for row in scores
    )


def test_bigram_context_disambiguates_words(spark):
    # The toxic and benign "garbage" phrases have the same words, so only word order distinguishes them.
    phrases = [
        "collector you garbage",
        "garbage collector you",
        *["you collector"] * 10,
    ]
    texts = [
        f"{prose(doc_id, 10)} {phrases[doc_id % 12]} {prose(-doc_id, 10)}"
        for doc_id in range(480)
    ]
    labels = create_literal_df(
        spark, [(doc_id, int(doc_id % 12 == 0)) for doc_id in range(480)], LABELS_SCHEMA
    )
    model = toxicity.fit_toxicity_chain(make_documents(spark, texts), labels)
    unseen_texts = [
        "The garbage collector frees memory.",
        "Go away, you garbage!",
        "garbage",
        "collector",
    ]
    scores = collect_column_values(
        make_documents(spark, unseen_texts).coalesce(1),
        toxicity.score(spark, "text", model),
    )
    assert scores[0].toxic < 0.1 and scores[1].toxic > 0.9
    assert [list(row) for row in scores] == [
        pytest.approx(reference_chain_probabilities(model, text))
        for text in unseen_texts
    ]


def test_fit_ignores_unmatched_labels_and_raises_above_max_terms(spark, examples):
    docs, labels = examples
    unmatched_labels = with_conflicting_columns(
        spark.range(1_000, 50_000).selectExpr("id as doc_id", "int(id % 2) as toxic")
    )
    baseline, model = (
        toxicity.fit_toxicity_chain(docs, df, max_examples=300)
        for df in (labels, labels.union(unmatched_labels))
    )
    assert baseline.terms == model.terms and len(baseline.terms) > 10
    np.testing.assert_array_equal(baseline.term_weights, model.term_weights)
    with pytest.raises(SizeLimitError):
        toxicity.fit_toxicity_chain(docs, labels, max_terms=10)


def test_scores_match_reference_on_sample_documents(spark, data_dir):
    docs, labels = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_chain(docs, labels)
    expected = []
    for doc in docs.collect():
        *category_scores, overall_score = reference_chain_probabilities(model, doc.text)
        expected.append(
            (doc.doc_id, overall_score >= 0.5, overall_score, *category_scores)
        )
    assert_same_rows(queries.toxicity_scores(spark, data_dir), expected)
    assert model.earlier_weights[:, -1].any()


def test_drop_toxic_scans_full_text_and_keeps_edge_case_documents(spark, chain):
    long_text = prose(5, 200_000)
    docs = make_documents(spark, [f"{long_text} idiot", long_text, *EDGE_CASE_TEXTS])
    docs = docs.union(docs.filter("doc_id > 1"))
    assert_same_rows(toxicity.drop_toxic(docs, chain), docs.filter("doc_id > 0"))
    assert toxicity.drop_toxic(docs.limit(0), chain).isEmpty()


def test_downstream_classifier_trains_on_out_of_fold_probabilities():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 30))
    folds = np.arange(200) % 4
    targets = (features[:, :2] + rng.normal(size=(200, 1)) > 0).astype(int)
    intercepts, weights, chain_weights = chains.fit_classifier_chain(
        chains.SparseMatrix.of(features), targets, folds
    )

    def fit_logistic_regression(design: np.ndarray, target: np.ndarray) -> np.ndarray:
        coefs = prior = np.append(chains.PRIOR_LOG_ODDS, np.zeros(design.shape[1] - 1))
        for _ in range(5_000):
            errors = 1 / (1 + np.exp(-design @ coefs)) - target
            coefs = coefs - 0.01 * (
                design.T @ errors + chains.L2_PENALTY * (coefs - prior)
            )
        return coefs

    design = np.column_stack([np.ones(200), features])
    out_of_fold_probs = np.zeros(200)
    for held_out in (folds == fold for fold in range(4)):
        out_of_fold_probs[held_out] = 1 / (
            1
            + np.exp(
                -design[held_out]
                @ fit_logistic_regression(design[~held_out], targets[~held_out, 0])
            )
        )
    expected = fit_logistic_regression(
        np.column_stack([design, out_of_fold_probs]), targets[:, 1]
    )
    np.testing.assert_allclose(
        [intercepts[1], *weights[:, 1], chain_weights[0, 1]], expected, atol=1e-3
    )
    assert not np.tril(chain_weights).any()


def test_explicit_category_labels_replace_inferred_categories(spark):
    docs = make_documents(
        spark, [("zork", "blip", "fine")[doc_id % 3] for doc_id in range(90)]
    )
    labels = [(doc_id, doc_id % 3 == 0, doc_id % 3 < 2) for doc_id in range(90)]
    model = toxicity.fit_toxicity_chain(
        docs,
        create_literal_df(spark, labels, "doc_id long, spam boolean, bad boolean"),
        ["spam", "bad"],
    )
    scores = collect_column_values(docs.limit(3), toxicity.score(spark, "text", model))
    assert np.round(scores).tolist() == [[1, 1], [0, 1], [0, 0]]


def test_learns_stem_from_few_examples_without_flagging_its_language(spark):
    word_forms = " ".join(
        f"grokl{suffix}" for suffix in ("a", "e", "u", "om", "ish", "ers")
    )
    texts = [
        f"{prose(doc_id, 40, 'bb')} {word_forms * (doc_id < 3)}"
        for doc_id in range(100)
    ]
    texts += [
        f"{prose(doc_id, 40)} {'idiot' * (doc_id < 130)}" for doc_id in range(100, 200)
    ]
    labels = create_literal_df(
        spark,
        [(doc_id, int(doc_id < 3 or 100 <= doc_id < 130)) for doc_id in range(200)],
        LABELS_SCHEMA,
    )
    model = toxicity.fit_toxicity_chain(make_documents(spark, texts), labels)
    unseen_texts = [
        f"{prose(900, 40, 'bb')} grokli groklan grokly",
        prose(901, 5_000),
        prose(902, 40, "bb"),
    ]
    assert_same_rows(
        toxicity.drop_toxic(make_documents(spark, unseen_texts), model).select(
            "doc_id"
        ),
        [(1,), (2,)],
    )


def test_stems_replace_word_forms_in_vocabulary(chain):
    assert {term for term in chain.terms if term.startswith("gro")} == {
        "gro-",
        "grok-",
        "grokl-",
    }


def test_examples_without_words_produce_empty_vocabulary(spark):
    model = toxicity.fit_toxicity_chain(
        make_documents(spark, [None, "12 ?"]),
        create_literal_df(spark, [(0, 0), (1, 1)], LABELS_SCHEMA),
    )
    assert not model.terms and not model.kinds


def test_empty_labels_flag_nothing_and_missing_label_column_raises(spark):
    docs = make_documents(spark, ["idiot"])
    labels = create_literal_df(spark, [], LABELS_SCHEMA)
    assert (
        toxicity.drop_toxic(docs, toxicity.fit_toxicity_chain(docs, labels)).count()
        == 1
    )
    with pytest.raises(SourceError):
        toxicity.fit_toxicity_chain(docs, labels.drop("toxic"))


def test_held_out_accuracy_on_sample_documents(spark, data_root):
    docs, labels = (
        queries.read_corpus_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_chain(docs, labels.filter("doc_id % 4 > 0"))
    held_out = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    flagged = (
        toxicity.score(spark, "text", model)["toxic"] >= toxicity.THRESHOLD
    ).cast("int")
    flag_rates = dict(
        held_out.select("toxic", flagged.alias("flagged"))
        .groupBy("toxic")
        .agg(F.avg("flagged"))
        .collect()
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.005, flag_rates


def test_small_training_set_generalizes_to_non_english_documents(spark, data_root):
    docs, labels = (
        queries.read_corpus_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_chain(
        docs, labels.filter("doc_id % 4 > 0"), max_examples=500
    )
    held_out = docs.filter("lang != 'en'").join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    flagged = (
        toxicity.score(spark, "text", model)["toxic"] >= toxicity.THRESHOLD
    ).cast("int")
    flag_rates = dict(
        held_out.select("toxic", flagged.alias("flagged"))
        .groupBy("toxic")
        .agg(F.avg("flagged"))
        .collect()
    )
    assert flag_rates[1] > 0.7 and flag_rates[0] < 0.01, flag_rates
