"""Tests for best-fit bin packing against a brute-force reference, and for the packing invariants."""

import random
from collections import Counter, defaultdict

import pytest

from stayline.llm import packing, queries
from stayline.llm.tokenizing import Tokenizer
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    count_tokens,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, get_physical_plan

SIZED_SCHEMA = "doc_id long, n long, source string, family long"
TOKENIZED_SCHEMA = "doc_id long, ids array<int>, source string, family long"


def assert_valid_packing(pieces: list, capacity: int) -> int:
    """Assert that no bin has gaps, overflow or source/cluster conflicts, and return the bin count."""
    bins = defaultdict(list)
    for piece in sorted(
        (piece for piece in pieces if piece.n_tokens),
        key=lambda piece: piece.bin_offset,
    ):
        assert (
            piece.bin_offset
            == sum(other.n_tokens for other in bins[piece.bin_id])
            <= capacity - piece.n_tokens
        )
        for column in ("source", "cluster"):
            assert piece[column] is None or piece[column] not in [
                other[column] for other in bins[piece.bin_id]
            ]
        bins[piece.bin_id].append(piece)
    return len(bins)


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_picks_fullest_compatible_bin(seed):
    rng = random.Random(seed)
    items = [
        (rng.randint(1, 20), rng.choice([0, 0, 1, 2, 3, None]), rng.randint(0, 60))
        for _ in range(300)
    ]
    bins, expected = [], []
    for size, source, cluster in items:
        loads = [sum(item[0] for item in bin_items) for bin_items in [*bins, []]]
        is_compatible = [
            all(
                (source is None or s != source) and c != cluster
                for _, s, c in bin_items
            )
            for bin_items in [*bins, []]
        ]
        best_bin = max(
            (
                i
                for i, load in enumerate(loads)
                if is_compatible[i] and load + size <= 20
            ),
            key=loads.__getitem__,
        )
        bins += [[]] if best_bin == len(bins) else []
        bins[best_bin].append((size, source, cluster))
        expected.append((best_bin, loads[best_bin]))
    assert packing.pack_best_fit(*zip(*items), 20) == expected


def test_packing_skips_conflicting_bins(spark):
    rows = [(1, 8, "a", 1), (2, 7, "b", 2), (3, 6, "c", 3), (4, 2, "a", 2)]
    pieces = packing.pack_documents(
        create_literal_df(spark, rows, SIZED_SCHEMA), "n", 10, cluster="family"
    )
    assert_same_rows(
        pieces.select("doc_id", "bin_id", "bin_offset"),
        [(1, 0, 0), (2, 1, 0), (3, 2, 0), (4, 2, 6)],
    )


def test_packing_preserves_tokens_of_edge_case_rows(spark):
    rows = [
        (1, 25, "a", 1),
        (2, 20, None, None),
        (3, 0, "a", 1),
        (4, None, "a", 1),
        (5, -3, None, 1),
    ]
    rows += [(None, 3, None, None)] * 3 + [(6, 4, "b", 2)] * 2
    docs = with_conflicting_columns(create_literal_df(spark, rows, SIZED_SCHEMA))
    pieces = packing.pack_documents(docs, "n", 10, cluster="family").collect()
    assert_valid_packing(pieces, 10)
    expected = [
        (1, 0, 0, 10),
        (1, 1, 10, 10),
        (1, 2, 20, 5),
        (2, 0, 0, 10),
        (2, 1, 10, 10),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
    ]
    expected += [(5, 0, 0, 0)] + [(None, 0, 0, 3)] * 3 + [(6, 0, 0, 4)] * 2
    assert Counter(piece[:4] for piece in pieces) == Counter(expected)
    assert {piece.doc_id for piece in pieces if piece.bin_id is None} == {3, 4, 5}
    assert packing.pack_documents(docs.limit(0), "n", source=None).isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_skewed_source_and_cluster_are_distributed_across_shards(spark):
    docs = spark.range(3_000).selectExpr(
        "id as doc_id",
        "1 + pmod(hash(id), 100) as n",
        "if(id % 3 = 0, -1, id % 20) as source",
        "if(id < 1000, 0, id) as family",
    )
    pieces = packing.pack_documents(
        docs, "n", 100, cluster="family", pieces_per_shard=500
    ).collect()
    assert (
        sum(piece.n_tokens for piece in pieces)
        / (100 * assert_valid_packing(pieces, 100))
        > 0.9
    )
    assert_same_rows(
        packing.pack_documents(
            docs.repartition(3), "n", 100, cluster="family", pieces_per_shard=500
        ),
        pieces,
    )


def test_sequences_concatenate_piece_tokens_in_order(spark):
    rows = [
        (1, [1] * 8, "a", 1),
        (2, [2] * 7, "b", 2),
        (3, [3] * 6, "c", 3),
        (4, [4, 5], "a", 2),
    ]
    result = packing.pack_sequences(
        create_literal_df(spark, rows, TOKENIZED_SCHEMA), "ids", 10, cluster="family"
    )
    expected = [
        (0, [1] * 8, [1], [0]),
        (1, [2] * 7, [2], [0]),
        (2, [3] * 6 + [4, 5], [3, 4], [0, 6]),
    ]
    assert_same_rows(
        result.select("bin_id", "tokens", "pieces.id", "pieces.bin_offset"), expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_and_long_documents_round_trip_through_sequences(spark):
    rows = [
        (1, list(range(50_003)), "a", 1),
        (2, [], "a", 1),
        (3, None, None, None),
        (4, [7, None], None, 1),
    ]
    rows += [(None, [1, 2, 3], None, None), (None, [4, 5, 6], None, None)] + [
        (5, [8, 9], "b", 2)
    ] * 300
    docs = with_conflicting_columns(create_literal_df(spark, rows, TOKENIZED_SCHEMA))
    bins = packing.pack_sequences(
        docs, "ids", 100, cluster="family", pieces_per_shard=200
    ).collect()
    actual = Counter()
    for _, tokens, pieces in bins:
        assert len(tokens) == sum(piece.n_tokens for piece in pieces) <= 100
        assert [piece.id for piece in pieces].count(5) <= 1
        actual.update(
            (doc_id, start, *tokens[offset : offset + n_tokens])
            for doc_id, start, n_tokens, offset in pieces
        )
    expected = [
        (doc_id, start, *ids[start : start + 100])
        for doc_id, ids, *_ in rows
        for start in range(0, len(ids or ()), 100)
    ]
    assert actual == Counter(expected)
    repartitioned_result = packing.pack_sequences(
        docs.repartition(3), "ids", 100, cluster="family", pieces_per_shard=200
    )
    assert collect_by_key(repartitioned_result, "bin_id") == {
        row.bin_id: row for row in bins
    }
    assert packing.pack_sequences(docs.limit(0), "ids").isEmpty()


@pytest.mark.parametrize(("n_distinct", "n_shuffles"), [(500, 1), (490, 2)])
def test_only_duplicate_rows_need_second_token_shuffle(spark, n_distinct, n_shuffles):
    docs = spark.range(500).selectExpr(
        f"id % {n_distinct} as doc_id", "sequence(1, 30) as ids"
    )
    result = packing.pack_sequences(docs, "ids", 100, source=None, pieces_per_shard=200)
    assert get_physical_plan(result).count("Arguments: hashpartitioning") == n_shuffles
    assert sum(len(row.tokens) for row in result.collect()) == 500 * 30


def test_sample_documents_are_fully_packed_and_match_reference(spark, each_data_dir):
    pieces = queries.packed_sequences(spark, each_data_dir).collect()
    token_counts = Counter()
    assert_valid_packing(pieces, packing.DEFAULT_CAPACITY)
    for piece in pieces:
        token_counts[piece.doc_id] += piece.n_tokens
    docs = queries.read_corpus_table(spark, each_data_dir, "documents").collect()
    lengths = count_tokens([doc.text for doc in docs])
    assert dict(token_counts) == {
        doc.doc_id: length for doc, length in zip(docs, lengths)
    }

    clusters = dict(
        queries.near_duplicate_groups(spark, each_data_dir)
        .drop("fingerprint")
        .collect()
    )
    reference_pieces = [
        (
            min(length - start, packing.DEFAULT_CAPACITY),
            doc.doc_id,
            start,
            {doc.source, clusters[doc.doc_id]} - {None},
        )
        for doc, length in zip(docs, lengths)
        for start in range(0, length, packing.DEFAULT_CAPACITY)
    ]
    loads = [0] * len(reference_pieces)
    bin_keys = [set() for _ in reference_pieces]
    expected = set()
    for size, doc_id, start, conflict_keys in sorted(
        reference_pieces, key=lambda piece: (-piece[0], *piece[1:3])
    ):
        candidate_bins = (
            i
            for i, load in enumerate(loads)
            if load + size <= packing.DEFAULT_CAPACITY
            and not bin_keys[i] & conflict_keys
        )
        best_bin = max(candidate_bins, key=loads.__getitem__)
        expected.add((doc_id, start, best_bin, loads[best_bin]))
        loads[best_bin] += size
        bin_keys[best_bin] |= conflict_keys
    assert {
        (row.doc_id, row.start, row.bin_id, row.bin_offset)
        for row in pieces
        if row.n_tokens
    } == expected


def test_sharding_increases_bin_count_by_less_than_one_percent(spark):
    docs = spark.range(16_000).selectExpr(
        "id as doc_id", "1 + pmod(hash(id), 700) as n", "id % 20 as source"
    )

    def count_bins(pieces_per_shard: int) -> int:
        return (
            packing.pack_documents(docs, "n", pieces_per_shard=pieces_per_shard)
            .select("bin_id")
            .distinct()
            .count()
        )

    assert count_bins(packing.PIECES_PER_SHARD) < 1.01 * count_bins(16_000)


def test_token_counts_match_sentencepiece_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 100_000), "ka" * 5_000]
    stats = packing.compute_document_stats(
        make_documents(spark, texts).selectExpr("*", "'s' as source"),
        Tokenizer.load(spark),
    )
    assert_same_rows(stats.select("doc_id", "n_tokens"), enumerate(count_tokens(texts)))
