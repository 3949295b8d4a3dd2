"""Shared utilities for exact vector search: quantization, exact inner products and sharded search."""

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayline.llm import batches
from stayline.session import compute_task_count

# Bounds on the number of vector components per shard. The minimum applies only if there is enough data.
MAX_SHARD_VALUES = 2**21
MIN_SHARD_VALUES = 2**16

# An inner product is exact in float64 and int64, respectively, if the product of the two norms is below these limits.
EXACT_IN_DOUBLES = 2.0**52
EXACT_IN_INTEGERS = 2.0**62
LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1

SearchFn = Callable[[pa.Table], pa.Table]


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x). Return null if the vector or any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, **extra: str
) -> DataFrame:
    """Select `id`, `vector` and the `extra` columns, drop rows with nulls, and keep the largest row per id."""
    columns = [
        F.col(id_column).cast("bigint"),
        F.col(vector_column).cast("array<bigint>"),
        *extra.values(),
    ]
    valid = (
        df.select(*columns)
        .toDF("id", "vector", *extra)
        .dropna()
        .where(F.forall("vector", lambda x: x.isNotNull()))
    )
    return (
        valid.groupBy("id")
        .agg(F.max(F.struct("vector", *extra)).alias("row"))
        .select("id", "row.*")
    )


def compute_shard_count(
    candidates: DataFrame, max_shard_values: int = MAX_SHARD_VALUES
) -> int:
    """Return the number of shards. Vectors count as at least 32 components, which bounds the rows per shard."""
    n_rows, width = candidates.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(32))
    ).first()
    return compute_task_count(
        candidates.sparkSession, n_rows * width, MIN_SHARD_VALUES, max_shard_values
    )


def assign_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Add a `shard` column by hashing the id, so that duplicate vectors are distributed evenly."""
    return df.withColumn("shard", F.pmod(F.hash("id"), F.lit(n_shards)))


def replicate_to_all_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Replicate each row once per `shard`."""
    return df.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))


def search_shards(
    queries: DataFrame,
    candidates: DataFrame,
    n_shards: int,
    indexer: Callable[[pa.Table], SearchFn],
    schema: pa.Schema,
) -> DataFrame:
    """Run each query against the candidates with the same `shard` and return the hits with the given `schema`.

    Each task reads a shard's candidates first and calls `indexer` once to build a search function, then streams the
    queries through it. Candidates are shuffled once, nothing is broadcast, and no task holds all queries in memory.
    """

    def search_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        search, indexed_shard = None, None
        for (shard, is_query), group in groupby(
            _iter_shard_batches(partition), key=lambda item: item[0]
        ):
            shard_batches = (batch for _, batch in group)
            if not is_query:
                search = indexer(pa.Table.from_batches(shard_batches).sort_by("id"))
                indexed_shard = shard
            elif shard == indexed_shard:
                for batch in shard_batches:
                    yield from search(pa.table(batch)).to_batches()

    combined = candidates.withColumn("is_query", F.lit(False))
    combined = combined.unionByName(
        queries.withColumn("is_query", F.lit(True)), allowMissingColumns=True
    )
    partitioned = combined.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "is_query"
    )
    return partitioned.mapInArrow(search_partition, from_arrow_schema(schema))


def vectors_to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors into an int64 matrix, zero-padded or truncated to `width` (default: the longest vector)."""
    column = vectors.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), max(sizes.max(), width or 1)), np.int64)
    matrix[batches.parent_indices(sizes), batches.local_indices(sizes)] = (
        column.flatten().to_numpy()
    )
    return matrix[:, :width]


def norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.square(matrix, dtype=float).sum(axis=1))


def exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, clipped to the bigint range. Only pairs that may overflow use Python ints."""
    scores = (left * right).sum(axis=1)
    is_large = norms(left) * norms(right) >= EXACT_IN_INTEGERS
    scores[is_large] = (
        (left[is_large].astype(object) * right[is_large])
        .sum(axis=1)
        .clip(LOWEST_SCORE, HIGHEST_SCORE)
    )
    return scores


def rank_within_groups(
    groups: np.ndarray, scores: np.ndarray, tiebreak: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices by group, descending score and `tiebreak`, and each sorted entry's 0-based group rank."""
    order = np.lexsort((-tiebreak, scores, -groups))[::-1]
    return order, np.arange(len(order)) - np.searchsorted(groups[order], groups[order])


def limit_duplicate_rows(matrix: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first `max_copies` occurrences of each row. Later duplicates cannot reach the top k."""
    row_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    group_ids = np.unique(row_bytes, return_inverse=True)[1]
    order, rank = rank_within_groups(
        group_ids, np.zeros(len(matrix)), np.arange(len(matrix))
    )
    return np.sort(order[rank < max_copies])


def _iter_shard_batches(
    partition: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in filter(len, partition):
        keys = 2 * batch["shard"].to_numpy().astype(np.int64) + batch[
            "is_query"
        ].to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(keys, prepend=-1)), len(keys)]
        ):
            yield divmod(keys[start], 2), batch[start:stop]
