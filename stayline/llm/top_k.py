"""Exact top-k inner product search using the no-random-access (NRA) algorithm of Fagin, Lotem and Naor.

Each vector dimension is stored as a list of (candidate, value). Query weights can have either sign, so lists are sorted
by descending magnitude. No unread value is larger in magnitude than the next one in its list, which gives a lower and
an upper bound for every score. The scan stops for a query once no other candidate's upper bound reaches the lower
bounds of its current top k. Only then are the top-k vectors fetched to compute their exact scores.

Candidates are partitioned into shards of bounded size. Each shard's lists are sorted once and reused for all queries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm import vectors
from stayline.operators.ordering import top_n_per_group
from stayline.sources.scratch import checkpoint

# Fractions of each list after which the bounds are checked. With dense vectors, they rarely separate before the first.
SCAN_DEPTHS = (3 / 4, 15 / 16, 63 / 64, 1)

# The number of queries scanned together, and the chunk size (in vector components) for updating their remaining pairs.
QUERY_BATCH_SIZE = 32
MAX_VALUES_PER_UPDATE = 2**19

HITS_SCHEMA = pa.schema(dict.fromkeys(["query_id", "id", "score"], pa.int64()))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector: str = "vector",
    skip_own_id: bool = True,
    max_block_values: int = vectors.MAX_SHARD_VALUES,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `query_id`, one-based `rank`, the id and `score`.

    Both inputs need an integer id and an integer array; other columns are ignored. Ties go to the smaller id. Rows with
    a null id, vector or component are dropped, and duplicate ids keep the largest vector. Shorter vectors are
    zero-padded. Scores are exact, but are clamped to the bigint range. If either input is empty, the result is empty.
    """

    def build_index(shard: pa.Table) -> vectors.SearchFn:
        return ShardIndex(shard, max(k, 1), skip_own_id).hits

    candidates = checkpoint(vectors.select_valid_vectors(candidates, id_column, vector))
    n_shards = vectors.compute_shard_count(candidates, max_block_values)
    replicated_queries = vectors.replicate_to_all_shards(
        vectors.select_valid_vectors(queries, id_column, vector), n_shards
    )
    hits = vectors.search_shards(
        replicated_queries,
        vectors.assign_shard(candidates, n_shards),
        n_shards,
        build_index,
        HITS_SCHEMA,
    )
    top_hits = top_n_per_group(hits, ["query_id"], [F.desc("score"), "id"], k)
    return top_hits.select("query_id", "rank", F.col("id").alias(id_column), "score")


class ScanBlock(NamedTuple):
    """One block of the scan over all sorted lists.

    `entries` holds the values read in this block, by candidate and list. `unread` masks the values still unread after
    it, and `frontier` holds the largest unread magnitude in each list.
    """

    entries: np.ndarray
    unread: np.ndarray
    frontier: np.ndarray


class SortedLists:
    """The per-dimension sorted lists of one shard, split into scan blocks."""

    def __init__(self, matrix: np.ndarray):
        values = matrix.astype(float)
        dims = np.arange(matrix.shape[1])
        order = np.argsort(-np.abs(values.T), axis=1).T
        self.norms = vectors.norms(matrix)
        self.stretches = []
        start, unread = 0, np.ones(values.shape)
        for stop in sorted(
            {int(np.ceil(depth * len(values))) for depth in SCAN_DEPTHS}
        ):
            block_indices = (order[start:stop], dims)
            entries = np.zeros(values.shape)
            unread = unread.copy()
            entries[block_indices], unread[block_indices] = values[block_indices], 0
            frontier = (
                np.abs(values[order[stop], dims])
                if stop < len(values)
                else np.zeros(len(dims))
            )
            self.stretches.append(ScanBlock(entries, unread, frontier))
            start = stop


def iter_top_candidates(
    weights: np.ndarray, lists: SortedLists, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """After each scan block, yield the indices of the newly resolved queries and of their top `k` candidates.

    Candidates whose bounds still overlap those of the top `k` once the lists are exhausted are yielded too.
    """
    weights, (first_block, *remaining_blocks) = weights.astype(float), lists.stretches
    query_norms = vectors.norms(weights)
    scores = weights @ first_block.entries.T
    margin = (np.abs(weights) * first_block.frontier) @ first_block.unread.T
    if query_norms.max() * lists.norms.max() >= vectors.EXACT_IN_DOUBLES:
        margin += _rounding_error_bound(
            np.outer(query_norms, lists.norms), weights.shape[1]
        )
    query_idx, candidate_idx = np.nonzero(
        _can_reach_top_k(scores - margin, scores + margin, k)
    )
    scores = scores[query_idx, candidate_idx]

    # From here on, track only unpruned (query, candidate) pairs and add newly read entries to their partial scores.
    for block in remaining_blocks:
        is_resolved = np.bincount(query_idx)[query_idx] <= k
        yield query_idx[is_resolved], candidate_idx[is_resolved]
        query_idx = query_idx[~is_resolved]
        candidate_idx = candidate_idx[~is_resolved]
        scores = scores[~is_resolved]
        if not len(query_idx):
            return
        margin = _rounding_error_bound(
            query_norms[query_idx] * lists.norms[candidate_idx], weights.shape[1]
        )
        for chunk in np.array_split(
            np.arange(len(query_idx)),
            len(query_idx) * weights.shape[1] // MAX_VALUES_PER_UPDATE + 1,
        ):
            chunk_weights = weights[query_idx[chunk]]
            scores[chunk] += np.vecdot(
                chunk_weights, block.entries[candidate_idx[chunk]]
            )
            margin[chunk] += (
                np.abs(chunk_weights) * block.unread[candidate_idx[chunk]]
            ) @ block.frontier
        order, rank = vectors.rank_within_groups(
            query_idx, scores - margin, candidate_idx
        )
        kth_idx = order[np.arange(len(order)) - rank + k - 1]
        bound_gap = (scores + margin) - (scores - margin)[kth_idx]
        keep = (bound_gap > 0) | (
            (bound_gap == 0) & (candidate_idx <= candidate_idx[kth_idx])
        )
        query_idx = query_idx[keep]
        candidate_idx = candidate_idx[keep]
        scores = scores[keep]
    yield query_idx, candidate_idx


class ShardIndex:
    """A search index over one shard's candidates, ordered by id and reusable across queries."""

    def __init__(self, candidates: pa.Table, k: int, skip_own_id: bool):
        matrix = vectors.vectors_to_matrix(candidates["vector"])
        retained_rows = vectors.limit_duplicate_rows(matrix, k + skip_own_id)
        self._ids = candidates["id"].to_numpy()[retained_rows]
        self._matrix = matrix[retained_rows]
        self._lists = SortedLists(self._matrix)
        self._k = min(k + skip_own_id, len(retained_rows))
        self._skip_own_id = skip_own_id

    def hits(self, queries: pa.Table) -> pa.Table:
        """Return at least this shard's top k candidates for each query, with exact scores."""
        weights = vectors.vectors_to_matrix(queries["vector"], self._matrix.shape[1])
        matches = []
        for start in range(0, len(weights), QUERY_BATCH_SIZE):
            batch = weights[start : start + QUERY_BATCH_SIZE]
            matches += [
                (start + query_idx, hit_idx)
                for query_idx, hit_idx in iter_top_candidates(
                    batch, self._lists, self._k
                )
            ]
        query_idx, hit_idx = np.concatenate(matches, axis=1)
        query_ids = queries["id"].to_numpy()[query_idx]
        ids = self._ids[hit_idx]
        hits = pa.table(
            [
                query_ids,
                ids,
                vectors.exact_inner_products(weights[query_idx], self._matrix[hit_idx]),
            ],
            HITS_SCHEMA,
        )
        return hits.filter(query_ids != ids) if self._skip_own_id else hits


def _can_reach_top_k(lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Return a query-by-candidate mask of the candidates that can still reach the top k.

    Ties go to the earlier candidate, so one that can at best tie must come before the k-th.
    """
    kth_lower = np.partition(lower, -k, axis=1)[:, [-k]]
    can_reach = upper >= kth_lower
    tied_rows = np.flatnonzero(np.count_nonzero(upper == kth_lower, axis=1) > k)
    meets_cutoff = lower[tied_rows] >= kth_lower[tied_rows]
    can_reach[tied_rows] &= (upper[tied_rows] > kth_lower[tied_rows]) | (
        meets_cutoff.cumsum(axis=1) - meets_cutoff < k
    )
    return can_reach


def _rounding_error_bound(norm_products: np.ndarray, n_dims: int) -> np.ndarray:
    """Return the maximum float64 rounding error of a score bound, which is 0 while all sums are integers below 2^53."""
    return np.where(
        norm_products < vectors.EXACT_IN_DOUBLES,
        0,
        norm_products * (n_dims + 8) * 2.0**-51,
    )
