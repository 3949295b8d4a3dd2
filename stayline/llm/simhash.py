"""Near-duplicate detection with SimHash.

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the similarity search,
so any number of exact copies costs the same to search as a single document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.values import quoted
from stayline.llm import batches
from stayline.llm.components import connected_components
from stayline.llm.hamming import find_spanning_edges
from stayline.llm.hashing import xxh64_ranges
from stayline.llm.sifting import filter_by_verdict
from stayline.operators.bounded import salted_join
from stayline.operators.ordering import top_n_per_group
from stayline.sources.scratch import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SKETCH_FIELDS = "fingerprint bigint, n_words bigint, least_hash bigint"

SPACE, TAB, CARRIAGE_RETURN = 0x20, 0x09, 0x0D


def compute_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the SimHash of a text as a bigint. A bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A shingle is `shingle_words` consecutive words
    joined by spaces, and duplicate shingles all count. Shorter texts form one shingle; null or blank text returns 0.
    The full text is hashed at once, which takes about 30 times its size in Python worker memory.
    """
    return compute_sketch(text, shingle_words)["fingerprint"]


def compute_sketch(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a struct of a text's `fingerprint`, `n_words` and `least_hash`, all computed in a single pass.

    `least_hash` is a MinHash: two texts share it with probability equal to the Jaccard similarity of their shingles.
    """
    return batches.apply_text_kernel(
        text, lambda texts: compute_sketch_batch(texts, shingle_words), SKETCH_FIELDS
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints match if their Hamming distance is at most `max_distance`, and matches are transitive. Null and empty
    texts match each other. Duplicate rows are preserved. Rows with a null id match as usual, but `component_id` is
    only null if the component has no other id. Other columns are ignored, and empty input returns no rows.
    """
    fingerprinted = docs.select(
        id_column, compute_fingerprint(text_column, shingle_words).alias("fingerprint")
    )
    return with_component_ids(fingerprinted, max_distance, id_column)


def with_component_ids(
    fingerprinted: DataFrame,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add or replace `component_id` (see `find_near_duplicates`) on rows with an id and a non-null `fingerprint`.

    Other columns are passed through to avoid joining them back by id. They are shuffled, so drop text columns first.
    """
    payload = F.struct(*map(quoted, fingerprinted.drop("component_id").columns))
    rows = checkpoint(fingerprinted.select("fingerprint", payload.alias("row")))
    clustered = _cluster_fingerprints(
        rows, F.min(F.col("row")[id_column]), max_distance
    )
    component_ids = clustered.groupBy("root").agg(F.min("first").alias("component_id"))
    component_lookup = salted_join(
        clustered.drop("first"), component_ids, ["root"]
    ).drop("root")
    return salted_join(rows, component_lookup, ["fingerprint"]).select(
        "row.*", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicates` component: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text, then by a hash of the other columns. Empty input returns no rows.
    Rows are selected using ids and fingerprints, so texts are only shuffled for kept rows that occur more than once.
    """
    row_key = F.struct(
        F.isnull(id_column).alias("is_unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("h"),
    )
    rows = docs.select(
        row_key.alias("identity"),
        compute_fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    rows = checkpoint(rows.groupBy("identity", "fingerprint").count())
    components = _cluster_fingerprints(rows, F.min("identity"), max_distance).groupBy(
        "root"
    )
    joined = rows.join(
        components.agg(F.min("first").alias("identity")), "identity", "left"
    )
    keep_counts = checkpoint(
        joined.selectExpr("identity", "if(root is null, 0, count) as n_kept")
    )
    unique, duplicated = (
        filter_by_verdict(
            docs, row_key, keep_counts.selectExpr("identity", f"n_kept {condition}")
        )
        for condition in ("= 1", "> 1")
    )

    tiebreaker = F.xxhash64(
        F.to_json(
            F.struct(*[quoted(name) for name in docs.columns if name != text_column])
        )
    )
    candidates = duplicated.select(
        F.struct(*map(quoted, docs.columns)), row_key, tiebreaker
    ).toDF("row", "identity", "rest")
    return unique.union(
        top_n_per_group(candidates, ["identity"], ["rest"], 1).select("row.*")
    )


def _cluster_fingerprints(
    rows: DataFrame, agg_expr: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with `agg_expr` as `first` and its component's smallest one as `root`."""
    nodes = checkpoint(rows.groupBy("fingerprint").agg(agg_expr.alias("first")))
    roots = connected_components(
        checkpoint(find_spanning_edges(nodes, max_distance))
    ).withColumnRenamed("node", "fingerprint")
    return nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def compute_sketch_batch(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> pa.StructArray:
    """Compute the sketches of an Arrow batch of texts. This is the kernel behind `compute_sketch`."""
    # Normalize whitespace to exactly one space after each word, so that each shingle is a contiguous byte range.
    data, text_offsets = batches.to_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), "", " ")
    )
    is_space = (data == SPACE) | ((data >= TAB) & (data <= CARRIAGE_RETURN))
    is_word_end = is_space & ~np.roll(is_space, 1)
    normalized = np.where(is_space, np.uint8(SPACE), data)[is_word_end | ~is_space]
    word_offsets = np.append(0, np.flatnonzero(normalized == SPACE) + 1)

    first_word = np.searchsorted(np.flatnonzero(is_word_end), text_offsets)
    n_words = np.diff(first_word)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    row = batches.parent_indices(n_shingles)
    start = first_word[row] + batches.local_indices(n_shingles)
    stop = np.minimum(start + shingle_words, first_word[row + 1])

    hashes = xxh64_ranges(
        normalized.tobytes(), word_offsets[start], word_offsets[stop] - 1, HASH_SEED
    )

    # Building a histogram per byte takes 8 passes over the hashes, instead of 64 when counting each bit.
    bit_table = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = [
        np.bincount(row * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        for byte in hash_bytes
    ]
    is_set = (
        2 * np.hstack([histogram @ bit_table for histogram in histograms])
        > n_shingles[:, None]
    )
    fingerprints = np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
    min_hashes = np.zeros(len(texts), np.int64)
    min_hashes[n_words > 0] = np.minimum.reduceat(
        hashes.view("<i8"), batches.sizes_to_offsets(n_shingles)[:-1][n_words > 0]
    )
    return batches.to_struct_array(
        fingerprint=fingerprints, n_words=n_words, least_hash=min_hashes
    )
