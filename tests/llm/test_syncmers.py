"""Test closed syncmer extraction against a reference implementation, plus positional matching."""

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from stayline.llm import syncmers
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_column_values,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

PAIRS_SCHEMA = "doc_id long, a string, b string"


def hash_ngram(words: list[str]) -> int:
    """Reproduce Spark's xxhash64 over the per-word hashes, seeding each step with the running hash."""
    running_hash = 42
    for word in words:
        running_hash = xxhash.xxh64_intdigest(
            xxhash.xxh64_intdigest(word.encode(), 42).to_bytes(8, "little"),
            running_hash,
        )
    return running_hash - 2**64 * (running_hash >> 63)


def reference_anchors(text: str | None, k: int, s: int) -> tuple[list[int], list[int]]:
    words = re.findall(syncmers.WORD_PATTERN, (text or "").lower(), re.ASCII)
    smer_hashes = [hash_ngram(words[i : i + s]) for i in range(len(words) - s + 1)]
    positions = [
        i
        for i in range(len(words) - k + 1)
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ]
    if words and not positions:
        return [0], [hash_ngram(words)]
    return positions, [hash_ngram(words[i : i + k]) for i in positions]


@pytest.mark.parametrize(("k", "s"), [(5, 2), (3, 1), (2, 1)])
def test_anchors_match_reference(spark, k, s):
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose(n_words, n_words) for n_words in (3, 4, 5, 5, 6, 7, 300, 50_000)],
    ]
    actual = collect_column_values(
        make_documents(spark, texts), syncmers.extract_anchors("text", k, s)
    )
    assert [tuple(anchors) for anchors in actual] == [
        reference_anchors(text, k, s) for text in texts
    ]
    positions = actual[-1].positions
    assert max(b - a for a, b in zip(positions, positions[1:])) <= k - s
    assert len(positions) / 50_000 == pytest.approx(2 / (k - s + 1), abs=0.02)


def test_similarity_with_and_without_positional_alignment(spark):
    text = prose(1, 400)
    rows = [
        (text, text.upper()),
        (text, f"shifted {text}"),
        (text, prose(2, 400)),
        (None, ""),
        (None, text),
    ]
    pairs = create_literal_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], PAIRS_SCHEMA
    )
    pairs = pairs.select(
        "doc_id", *[syncmers.extract_anchors(column).alias(column) for column in "ab"]
    )
    a, b = F.col("a"), F.col("b")
    similarity_cols = [
        F.round(metric(a, b), 1)
        for metric in (syncmers.likeness, syncmers.aligned_likeness)
    ]
    result_df = pairs.select(
        "doc_id", *similarity_cols, syncmers.digest(a) == syncmers.digest(b)
    )
    expected = [
        (1.0, 1.0, True),
        (1.0, 0.0, False),
        (0.0, 0.0, False),
        (1.0, 1.0, True),
        (0.0, 0.0, False),
    ]
    assert_same_rows(result_df, [(doc_id, *row) for doc_id, row in enumerate(expected)])


def test_moved_passages_are_located_in_both_texts(spark):
    first, second = prose(1, 60), prose(2, 80)
    row = (
        1,
        f"{prose(3, 10)} {first} {prose(4, 20)} {second}",
        f"{second} {prose(5, 35)} {first}",
    )
    rows = [
        row,
        row,
        (2, None, first),
        (3, "too short", "too short"),
        (None, first, first),
        (4, "la " * 900, "la " * 500),
    ]
    pairs = with_conflicting_columns(create_literal_df(spark, rows, PAIRS_SCHEMA))
    passages = syncmers.find_shared_passages(pairs, "doc_id", "a", "b")
    actual = sorted(
        (row.doc_id, row.right_start - row.left_start, row.left_start, row.n_words)
        for row in passages.collect()
    )
    assert [row[:2] for row in actual] == [(1, -90), (1, 105), (4, 0)]
    for (*_, start, length), (expected_start, expected_length) in zip(
        actual, [(90, 80), (10, 60), (0, 500)]
    ):
        assert (
            0 <= start - expected_start <= 2
            and 0 <= expected_start + expected_length - start - length <= 2
        )
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(passages))
    assert syncmers.find_shared_passages(pairs.limit(0), "doc_id", "a", "b").isEmpty()


def test_smers_must_be_shorter_than_kmers(spark):
    with pytest.raises(ValueError):
        syncmers.extract_anchors("text", 3, 3)
