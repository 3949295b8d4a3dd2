"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Two documents conflict if they share a source or a duplicate cluster: a sequence should mix sources, and must not
let a model copy one near-duplicate from another.

Pieces are hash-partitioned into shards of bounded size, which spreads a skewed source or cluster evenly, and each
shard is packed independently. The result does not depend on row order or parallelism. `pack_documents` computes bin
assignments and shuffles only ids and lengths; `pack_sequences` also fills the bins with tokens, which it writes once
and shuffles once.
"""

import bisect
import math
from collections import Counter
from collections.abc import Callable, Hashable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline.llm.batches import (
    to_list_array,
    apply_text_kernel,
    sizes_to_offsets,
    parent_indices,
)
from stayline.llm.sifting import filter_by_verdict
from stayline.llm.simhash import SKETCH_FIELDS, compute_sketch_batch
from stayline.llm.tokenizing import Tokenizer
from stayline.sources.scratch import checkpoint
from stayline.sources.workspace import Workspace

DEFAULT_CAPACITY = 1024
PIECES_PER_SHARD = 4096
SEQUENCE_COLUMNS = ["bin_id", "tokens", "pieces"]


def compute_document_stats(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's `doc_id`, `source`, `n_tokens` and SimHash sketch, using a single Python UDF pass."""

    def compute_batch_stats(texts: pa.Array) -> pa.StructArray:
        sketches = pa.RecordBatch.from_struct_array(compute_sketch_batch(texts))
        return sketches.append_column(
            "n_tokens", tokenizer.counts(texts)
        ).to_struct_array()

    stats = apply_text_kernel(
        "text", compute_batch_stats, f"{SKETCH_FIELDS}, n_tokens int"
    )
    return docs.select("doc_id", "source", stats.alias("measures")).select(
        "doc_id", "source", "measures.*"
    )


def pack_documents(
    docs: DataFrame,
    length: Column | str,
    capacity: int = DEFAULT_CAPACITY,
    source: Column | str | None = "source",
    cluster: Column | str | None = None,
    id_column: str = "doc_id",
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Split documents into pieces and assign the pieces to bins.

    Returns one row per piece with the id, `piece`, `start`, `n_tokens`, `bin_id`, `bin_offset`, `source` and `cluster`.
    Only documents longer than `capacity` are split, into full pieces plus a remainder, and no tokens are dropped.
    Piece number `piece` covers `n_tokens` tokens from document offset `start` and begins at `bin_offset` in its bin.
    Pieces are placed longest first, then by id, each into the non-conflicting bin with the least free space that fits
    it. Ties go to the older bin. Bin ids are unique but not consecutive.

    A null source or cluster never conflicts. A document with a null, zero or negative length gets one row with no
    tokens and a null bin. Duplicate rows and null ids are packed normally. Other columns are ignored, and empty input
    returns no rows.
    """
    input_df = checkpoint(
        _select_packing_columns(
            docs,
            id_column,
            F.greatest(length, F.lit(0)).cast("bigint"),
            source,
            cluster,
        )
    )
    pieces = _split_into_pieces(input_df, F.col("content"), capacity).drop("content")
    null_bin_columns = dict.fromkeys(
        ["bin_id", "bin_offset"], F.lit(None).cast("bigint")
    )
    empty_pieces = pieces.filter(F.col("n_tokens") == 0).withColumns(null_bin_columns)
    piece_counts = pieces.filter(F.col("n_tokens") > 0).groupBy(*pieces.columns).count()
    packed_pieces = _pack_shards(
        piece_counts,
        capacity,
        _compute_shard_count(pieces, pieces_per_shard),
        lambda shard: shard,
        empty_pieces.schema,
    )
    return packed_pieces.unionByName(empty_pieces).select(
        F.col("id").alias(id_column),
        "piece",
        "start",
        "n_tokens",
        "bin_id",
        "bin_offset",
        "source",
        "cluster",
    )


def pack_sequences(
    docs: DataFrame,
    tokens: Column | str,
    capacity: int = DEFAULT_CAPACITY,
    source: Column | str | None = "source",
    cluster: Column | str | None = None,
    id_column: str = "doc_id",
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack token arrays into sequences, using the same rules as `pack_documents`.

    Returns one row per bin with `bin_id`, the unpadded `tokens`, and `pieces`. `pieces` lists the `id`, `start`,
    `n_tokens` and `bin_offset` of each piece in order, as needed to build an attention mask. Null and empty arrays are
    skipped, and empty input returns no bins. Duplicate rows and null ids are packed normally. Other columns are ignored.
    """
    pieces = _split_into_pieces(
        _select_packing_columns(docs, id_column, tokens, source, cluster),
        F.array_size("content"),
        capacity,
    )
    pieces = pieces.withColumn(
        "content", F.slice("content", F.col("start") + 1, "n_tokens")
    )
    piece_metadata = F.struct(
        "id", "start", "n_tokens", F.lit(0).cast("bigint").alias("bin_offset")
    )
    schema = (
        pieces.select(F.lit(0).cast("bigint"), "content", F.array(piece_metadata))
        .toDF(*SEQUENCE_COLUMNS)
        .schema
    )
    # The digest is a sort tiebreaker for pieces that differ only in their tokens.
    pieces = pieces.withColumn("digest", F.xxhash64("content"))
    # Parquet stores each token in only as many bits as the vocabulary needs; a checkpoint would use 32.
    stored_pieces = Workspace.temporary(docs.sparkSession, "packing").write(
        "pieces", pieces
    )
    return _pack_shards(
        _deduplicate_with_counts(stored_pieces),
        capacity,
        _compute_shard_count(stored_pieces, pieces_per_shard),
        _assemble_bins,
        schema,
    )


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int]]:
    """Pack items in the given order using best fit, and return each item's bin index and offset."""
    bins_by_free_space: list[tuple[int, int]] = []
    source_masks: list[int] = []
    cluster_masks: list[int] = []
    placements = []
    for size, source_bit, cluster_bit in zip(
        sizes, _assign_conflict_bits(sources), _assign_conflict_bits(clusters)
    ):
        # Binary search for the tightest bin that fits, then scan forward past any conflicting bins.
        for position in range(
            bisect.bisect_left(bins_by_free_space, (size, 0)), len(bins_by_free_space)
        ):
            free_space, bin_index = bins_by_free_space[position]
            if not (
                source_masks[bin_index] & source_bit
                or cluster_masks[bin_index] & cluster_bit
            ):
                del bins_by_free_space[position]
                break
        else:
            free_space = capacity
            bin_index = len(source_masks)
            source_masks.append(0)
            cluster_masks.append(0)
        source_masks[bin_index] |= source_bit
        cluster_masks[bin_index] |= cluster_bit
        placements.append((bin_index, capacity - free_space))
        if free_space > size:
            bisect.insort(bins_by_free_space, (free_space - size, bin_index))
    return placements


def _assign_conflict_bits(values: Sequence[Hashable]) -> list[int]:
    """Map each repeated value to its own bit. Nulls and values that occur once cannot conflict and map to 0."""
    repeated_values = [
        value for value, n in Counter(values).items() if n > 1 and value is not None
    ]
    bit_by_value = {value: 1 << index for index, value in enumerate(repeated_values)}
    return [bit_by_value.get(value, 0) for value in values]


def _select_packing_columns(
    docs: DataFrame,
    id_column: str,
    content: Column | str,
    *conflict_keys: Column | str | None,
) -> DataFrame:
    """Select the `id`, `content`, `source` and `cluster` columns, using null for any conflict key that is None."""
    conflict_columns = [
        F.lit(None).cast("string") if key is None else key for key in conflict_keys
    ]
    return docs.select(id_column, content, *conflict_columns).toDF(
        "id", "content", "source", "cluster"
    )


def _split_into_pieces(df: DataFrame, length: Column, capacity: int) -> DataFrame:
    length = F.coalesce(length, F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(capacity))
    n_tokens = F.least(length - F.col("start"), F.lit(capacity)).alias("n_tokens")
    exploded_df = df.select("*", F.posexplode(starts).alias("piece", "start"))
    return exploded_df.select(
        "id", "piece", "start", n_tokens, "source", "cluster", "content"
    )


def _compute_shard_count(pieces: DataFrame, pieces_per_shard: int) -> int:
    return max(math.ceil(pieces.count() / pieces_per_shard), 1)


def _deduplicate_with_counts(pieces: DataFrame) -> DataFrame:
    """Return distinct non-empty pieces with their `count`. Tokens are shuffled only for pieces with a repeated hash."""
    pieces, piece_hash = pieces.filter(F.col("n_tokens") > 0), F.xxhash64(
        *pieces.drop("content").columns
    )
    hash_counts = checkpoint(pieces.groupBy(piece_hash.alias("identity")).count())
    unique_df, duplicates_df = (
        filter_by_verdict(
            pieces, piece_hash, hash_counts.selectExpr("identity", f"count {condition}")
        )
        for condition in ("= 1", "> 1")
    )
    return unique_df.withColumn("count", F.lit(1)).union(
        duplicates_df.groupBy(*pieces.columns).count()
    )


def _pack_shards(
    piece_counts: DataFrame,
    capacity: int,
    n_shards: int,
    postprocess: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Shard the pieces, assign their `bin_id` and `bin_offset`, and apply `postprocess` to each packed shard."""
    columns = piece_counts.drop("count").columns
    sort_keys = [
        ("n_tokens", "descending"),
        *[(name, "ascending") for name in columns if name != "content"],
    ]

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = (
            shard.drop_columns(["shard", "copies"])
            .take(parent_indices(shard["copies"].to_numpy()))
            .sort_by(sort_keys)
        )
        placements = pack_best_fit(
            *(shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")),
            capacity,
        )
        bin_ids = [bin_index * n_shards + key[0].as_py() for bin_index, _ in placements]
        return postprocess(
            shard.append_column("bin_id", [bin_ids]).append_column(
                "bin_offset", [[offset for _, offset in placements]]
            )
        )

    # Distribute duplicate rows evenly across shards, round-robin.
    sharded_df = piece_counts.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.least("count", F.lit(n_shards)) - 1))
    ).select(
        *columns,
        (
            (F.pmod(F.xxhash64(*columns), F.lit(n_shards)) + F.col("turn")) % n_shards
        ).alias("shard"),
        F.ceil((F.col("count") - F.col("turn")) / n_shards).alias("copies"),
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, schema.toNullable())


def _assemble_bins(packed_pieces: pa.Table) -> pa.Table:
    """Concatenate one shard's pieces into bins. Running in the packing task avoids another shuffle of all tokens."""
    packed_pieces = packed_pieces.sort_by(
        [("bin_id", "ascending"), ("bin_offset", "ascending")]
    )
    bin_boundaries = np.append(
        np.flatnonzero(packed_pieces["bin_offset"].to_numpy() == 0), len(packed_pieces)
    )
    tokens = to_list_array(
        sizes_to_offsets(packed_pieces["n_tokens"].to_numpy())[bin_boundaries],
        packed_pieces["content"].combine_chunks().flatten(),
    )
    piece_metadata = (
        packed_pieces.select(["id", "start", "n_tokens", "bin_offset"])
        .to_struct_array()
        .combine_chunks()
    )
    return pa.table(
        [
            packed_pieces["bin_id"].take(bin_boundaries[:-1]),
            tokens,
            to_list_array(bin_boundaries, piece_metadata),
        ],
        SEQUENCE_COLUMNS,
    )
