"""Test top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm import queries, top_k
from stayline.llm.vectors import quantize
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, assert_scalable_plan

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return results


@pytest.mark.parametrize("n_rows", [1, 2, 3, 4, 5, 9, 300])
@pytest.mark.parametrize("spread", [0, 1, 50])
def test_top_candidates_are_exact_including_ties(n_rows, spread):
    rng = np.random.default_rng(n_rows)
    k = min(3, n_rows)
    weights, vectors = (
        rng.integers(-spread, spread + 1, (size, 6)).astype(float)
        for size in (70, n_rows)
    )
    pairs = [
        pair
        for batch in top_k.iter_top_candidates(weights, top_k.SortedLists(vectors), k)
        for pair in zip(*batch)
    ]
    expected_indices = np.argsort(-weights @ vectors.T, axis=1, kind="stable")[:, :k]
    assert sorted(pairs) == sorted(
        (query, candidate)
        for query, row in enumerate(expected_indices)
        for candidate in row
    )


def test_scan_stops_early_when_no_unseen_vector_can_reach_top_k():
    vectors = np.random.default_rng(1).integers(-9, 10, (1_000, 4)).astype(float)
    vectors[77] = [90, -90, 90, 90]
    sorted_lists = top_k.SortedLists(vectors)
    ((_, candidates),) = top_k.iter_top_candidates(
        np.array([[1.0, -1, 1, 1]]), sorted_lists, 1
    )
    assert (
        candidates.tolist() == [77]
        and sorted_lists.stretches[0].unread.sum() == vectors.size / 4
    )


@pytest.mark.parametrize("large", [256_000, 2**40, 2**55])
def test_outlier_component_widens_bounds_only_for_affected_pairs(large):
    matrix = np.random.default_rng(4).integers(-50, 51, (2_000, 16))
    matrix[3, 0] = matrix[1_500, 5] = large
    table = pa.table({"id": range(2_000), "vector": matrix.tolist()})
    hits = top_k.ShardIndex(table, 5, skip_own_id=True).hits(table[:40]).to_pandas()
    top_hits = (
        hits.sort_values(["query_id", "score", "id"], ascending=[True, False, True])
        .groupby("query_id")
        .head(5)
    )
    expected = brute_force_top_k(dict(enumerate(matrix.tolist())), list(range(40)), 5)
    assert top_hits.to_numpy().tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]
    assert hits[hits["query_id"] != 3].groupby("query_id").size().max() <= 6


def test_each_shard_is_sorted_once_regardless_of_query_count(
    spark, tmp_path, monkeypatch
):
    log_path = tmp_path / "sorts"
    original_sorted_lists = top_k.SortedLists

    def log_and_sort(matrix):
        with log_path.open("a") as file:
            file.write(f"{len(matrix)}\n")
        return original_sorted_lists(matrix)

    monkeypatch.setattr(top_k, "SortedLists", log_and_sort)
    df = spark.range(25_000).selectExpr("id as vec_id", "array(id, -id % 7) as vector")
    assert (
        top_k.search_top_k(
            df, df.where("vec_id < 90"), 1, max_block_values=1_000
        ).count()
        == 25_000
    )
    shard_sizes = list(map(int, log_path.read_text().split()))
    assert len(shard_sizes) == 3 and sum(shard_sizes) == 90


def test_search_matches_brute_force_with_multiple_blocks_and_duplicate_vectors(spark):
    matrix = np.random.default_rng(2).integers(-20, 21, (300, 8))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), start=-50))
    df = with_conflicting_columns(
        create_literal_df(spark, vectors.items(), VECTORS_SCHEMA)
    )
    result_df = top_k.search_top_k(
        df.where("vec_id % 2 = 0"), df, 5, max_block_values=800
    )
    assert_scalable_plan(result_df)
    assert_same_rows(result_df, brute_force_top_k(vectors, list(vectors)[::2], 5))


def test_search_handles_edge_case_vectors(spark):
    vectors = {1: [3, 1], 2: [], 3: [1, 1, 7], 4: [2**31 + 1, 5], 5: [2**31 + 3, -1]}
    ignored_rows = [(None, [1]), (6, None), (7, [1, None]), (1, [3, 1]), (1, [2, 9])]
    df = create_literal_df(spark, [*vectors.items(), *ignored_rows], VECTORS_SCHEMA)
    assert_same_rows(
        top_k.search_top_k(df, df, 9), brute_force_top_k(vectors, list(vectors), 9)
    )
    assert (
        top_k.search_top_k(df, df.limit(0), 3).isEmpty()
        and top_k.search_top_k(df.limit(0), df, 3).isEmpty()
    )
    overflow_df = create_literal_df(spark, [(1, [2**62, 2**62])], VECTORS_SCHEMA)
    assert_same_rows(
        top_k.search_top_k(overflow_df, overflow_df, 1, skip_own_id=False),
        [(1, 1, 1, 2**63 - 1)],
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [([0.999, -0.001],), ([math.nan],), ([-math.inf],), ([1.0, None],), (None,)]
    result_df = create_literal_df(spark, rows, "v array<float>").select(quantize("v"))
    assert_same_rows(result_df, [([255, -1],), *[(None,)] * 4])


def test_nearest_vectors_match_brute_force_on_sample_embeddings(spark, each_data_dir):
    rows = (
        queries.read_corpus_table(spark, each_data_dir, "embeddings")
        .dropna(subset="embedding")
        .collect()
    )
    valid_rows = [
        row
        for row in rows
        if all(x is not None and math.isfinite(x) for x in row.embedding)
    ]
    vectors = {
        row.vec_id: [math.floor(256 * x) for x in row.embedding] for row in valid_rows
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert_same_rows(queries.nearest_vectors(spark, each_data_dir), expected)
