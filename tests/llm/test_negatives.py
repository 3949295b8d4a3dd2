"""Tests for the cover tree invariants, and for hard negative mining against a brute-force reference."""

import numpy as np
import pytest

from stayline.llm import negatives, queries
from stayline.llm.cover_tree import (
    ANGLE_TOLERANCE,
    BASE,
    Branch,
    CoverTree,
    ScoreWindows,
)
from stayline.llm.statements import HARD_NEGATIVES_SQL
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, assert_scalable_plan

LABELLED_SCHEMA = "vec_id long, vector array<long>, label string"


def brute_force_triplets(rows: list[tuple], anchors: list[tuple]) -> list[tuple]:
    triplets = []
    for anchor_id, anchor_vector, anchor_label in anchors:
        scored = [
            (
                min(sum(a * b for a, b in zip(anchor_vector, vector)), 2**63 - 1),
                vec_id,
                label,
            )
            for vec_id, vector, label in rows
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for positive_score, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][:5]:
            hard_negatives = [
                row
                for row in ranked
                if row[2] != anchor_label
                and 30 * positive_score <= 100 * row[0] <= 90 * positive_score
            ][:10]
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (score, vec_id, _) in enumerate(hard_negatives, 1)
            ]
    return triplets


def make_clustered_vectors(
    n_rows: int, n_dims: int, n_clusters: int = 40, noise: int = 6
) -> np.ndarray:
    rng = np.random.default_rng(n_rows)
    centres = rng.integers(-100, 101, (n_clusters, n_dims))
    return centres[rng.integers(0, n_clusters, n_rows)] + rng.integers(
        -noise, noise + 1, (n_rows, n_dims)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation():
    tree = CoverTree(make_clustered_vectors(1_500, 5), leaf_points=4)

    def pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.arccos((tree.sphere[left] @ tree.sphere[right].T).clip(-1, 1))

    def validate_and_get_depth(branch: Branch) -> int:
        separations = pairwise_angles(branch.centres, branch.centres)[
            np.triu_indices(len(branch.centres), 1)
        ]
        assert (separations > BASE**branch.level - ANGLE_TOLERANCE).all()
        for child, centre in enumerate(branch.centres):
            members = branch.members(np.array([child]))
            assert (
                pairwise_angles(centre, members).max()
                <= branch.radii[child]
                <= BASE**branch.level + 2 * ANGLE_TOLERANCE
            )
            if subtree := branch.inner.get(child):
                assert (
                    subtree.centres[0] == centre
                    and subtree.level < branch.level
                    and set(subtree.points) == set(members)
                )
        return 1 + max(map(validate_and_get_depth, branch.inner.values()), default=0)

    assert (
        len(tree.root.centres) == 1
        and sorted(tree.root.points) == list(range(1_500))
        and validate_and_get_depth(tree.root) > 4
    )


@pytest.mark.parametrize(("width", "noise"), [(1, 3), (3, 0), (8, 6), (40, 300)])
@pytest.mark.parametrize("leaf_points", [1, 30])
def test_search_returns_exact_top_k_per_score_window(width, noise, leaf_points):
    matrix = np.vstack(
        [make_clustered_vectors(600, width, noise=noise), np.zeros((2, width), int)]
    )
    anchors = matrix[-30:]
    scores = anchors @ matrix.T
    lows, highs = (
        np.quantile(scores, quantiles, axis=1).T.astype(int)
        for quantiles in ([0, 0.2, 0.9], [1, 0.21, 0.8])
    )
    windows = ScoreWindows(lows, highs, 4)
    CoverTree(matrix, leaf_points).search(
        anchors, windows, lambda anchor, point: (anchor + point) % 3 > 0
    )
    expected = []
    for anchor, window_idx in np.ndindex(lows.shape):
        ranked = np.argsort(-scores[anchor], kind="stable")
        low, high = lows[anchor, window_idx], highs[anchor, window_idx]
        candidates = [
            point
            for point in ranked
            if (anchor + point) % 3 and low <= scores[anchor, point] <= high
        ]
        expected += [
            (anchor, window_idx, point, scores[anchor, point])
            for point in candidates[:4]
        ]
    assert list(zip(*windows.found())) == expected


def test_search_prunes_nodes_outside_score_window():
    matrix = make_clustered_vectors(20_000, 16)
    tree = CoverTree(matrix)
    self_score = matrix[:1] @ matrix[:1].T
    tree.search(
        matrix[:1],
        ScoreWindows(self_score * 3 // 10, self_score * 9 // 10, 10),
        lambda anchor, _: anchor == 0,
    )
    assert 0 < tree.n_verified < len(matrix) / 5


def test_sharded_mining_handles_label_skew_and_duplicate_vectors(spark):
    matrix = make_clustered_vectors(450, 6, n_clusters=8, noise=40)
    matrix[::3] = matrix[0]
    rows = [
        (i - 50, vector, "hot" if i % 2 else f"l{i % 14}")
        for i, vector in enumerate(matrix.tolist())
    ]
    df = with_conflicting_columns(create_literal_df(spark, rows, LABELLED_SCHEMA))
    result = negatives.mine_hard_negatives(
        df.filter("vec_id % 5 = 0"), df, max_shard_values=3_000
    )
    assert_scalable_plan(result)
    assert_same_rows(result, brute_force_triplets(rows, rows[::5]))


def test_mining_handles_edge_case_vectors_and_window_boundaries(spark):
    rows = [
        (1, [1], "a"),
        (2, [10, 4], "a"),
        (3, [], "a"),
        (4, [-10], "a"),
        (5, [1], "alone"),
    ]
    rows += [(10 + i, [score], "b") for i, score in enumerate([2, 3, 9, 10, 0, -5])]
    rows += [
        (20, [2**31 + 1, 1], "c"),
        (21, [2**31 + 3, 5], "c"),
        (22, [2**30, 7], "d"),
        (23, [2**62], "c"),
    ]
    ignored_rows = [
        (None, [5], "b"),
        (30, None, "b"),
        (31, [5, None], "b"),
        (32, [5], None),
        rows[0],
        (2, [9], "b"),
    ]
    df = create_literal_df(spark, rows + ignored_rows, LABELLED_SCHEMA)
    expected = brute_force_triplets(rows, rows)
    assert [row for row in expected if row[0] == 1] == [
        (1, 2, 1, 12, 10, 9),
        (1, 2, 2, 11, 10, 3),
        (1, 3, 1, 14, 0, 0),
    ]
    assert_same_rows(negatives.mine_hard_negatives(df, df), expected)
    assert (
        negatives.mine_hard_negatives(df, df.limit(0)).isEmpty()
        and negatives.mine_hard_negatives(df.limit(0), df).isEmpty()
    )


def test_hard_negatives_on_sample_embeddings_match_reference_sql(spark, each_data_dir):
    assert_same_rows(
        queries.hard_negatives(spark, each_data_dir),
        run_corpus_sql(HARD_NEGATIVES_SQL, each_data_dir),
    )
