"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer is a sequence of k consecutive words. It is a closed syncmer if its s-mer (s consecutive words) with the
smallest hash is the first or the last one. Unlike minimizer selection, this depends on nothing outside the k-mer, so a
passage yields the same anchors wherever it appears. About 2 / (k - s + 1) of all k-mers are anchors, and every passage
of 2k - s - 1 words contains at least one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.expressions import let

K_WORDS = 5
S_WORDS = 2

# Thai, Lao, Myanmar, Khmer, kana and ideographs are written without spaces, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u9fff"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"

ANCHORS_TYPE = "struct<positions: array<int>, hashes: array<bigint>>"


def extract_anchors(text: Column | str, k: int = K_WORDS, s: int = S_WORDS) -> Column:
    """Return a text's fingerprint as a struct of its anchors' zero-based word `positions` and their `hashes`.

    Case and the amount of whitespace are ignored. Ties for the smallest s-mer favor the first or last one. A text with
    words but no syncmer gets a single anchor that hashes the whole text. Null texts and texts without words have no
    anchors.
    """
    if not 0 < s < k:
        raise ValueError("s must lie between 0 and k")

    def hash_ngrams(words: Column, starts: Column, size: int) -> Column:
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *[F.get(words, start + offset) for offset in range(size)]
            ),
        )

    def ngram_starts(words: Column, size: int) -> Column:
        return F.sequence(F.lit(0), F.size(words) - size)

    def is_closed_syncmer(smer_hashes: Column, start: Column) -> Column:
        first, *middle, last = (
            F.get(smer_hashes, start + offset) for offset in range(k - s + 1)
        )
        return (
            F.least(first, last) <= F.least(*middle, *middle[:1])
            if middle
            else F.lit(True)
        )

    def find_syncmers(words: Column) -> Column:
        smer_hashes = hash_ngrams(words, ngram_starts(words, s), s)
        return let(
            smer_hashes,
            lambda hashes: F.filter(
                ngram_starts(words, k), lambda start: is_closed_syncmer(hashes, start)
            ),
        )

    def build_fingerprint(words: Column, positions: Column) -> Column:
        return (
            F.when(
                F.size(positions) > 0,
                _build_anchors_struct(positions, hash_ngrams(words, positions, k)),
            )
            .when(
                F.size(words) > 0,
                _build_anchors_struct(F.array(F.lit(0)), F.array(F.xxhash64(words))),
            )
            .otherwise(_build_anchors_struct(F.array(), F.array()))
        )

    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    return let(
        F.transform(tokens, lambda word: F.xxhash64(word)),
        lambda words: let(
            F.when(F.size(words) >= k, find_syncmers(words)),
            lambda starts: build_fingerprint(words, starts),
        ),
    )


def digest(fingerprint: Column) -> Column:
    """Hash a whole fingerprint, including anchor order and positions, to 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(F.xxhash64(fingerprint)), 16, "0"))


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor sets, ignoring positions, or 1 if both are empty."""
    return _jaccard_similarity(left["hashes"], right["hashes"])


def aligned_likeness(left: Column, right: Column) -> Column:
    """Return the same similarity as `likeness`, but match anchors only at the same position in both texts."""
    positional_hashes = [
        F.zip_with(side["positions"], side["hashes"], lambda pos, h: F.xxhash64(pos, h))
        for side in (left, right)
    ]
    return _jaccard_similarity(*positional_hashes)


def find_shared_passages(
    pairs: DataFrame,
    pair_id: str,
    left: Column | str,
    right: Column | str,
    k: int = K_WORDS,
    s: int = S_WORDS,
) -> DataFrame:
    """Find the passages shared by each pair of texts.

    Returns the pair id, `left_start`, `right_start`, `n_words` and `n_anchors`. Anchors are joined on their hash, and
    overlapping or adjacent matches with the same position offset are chained into a passage. The n-th occurrence of a
    repeated anchor matches only the n-th occurrence on the other side, which keeps the join size linear.

    Input rows are deduplicated and other columns are ignored. A pair with a null id or fewer than k words on either
    side has no passages.
    """
    texts = pairs.select(pair_id, left, right).toDF("id", "left", "right").distinct()

    def explode_anchors(side: str) -> DataFrame:
        fingerprints = texts.filter(
            F.regexp_count(side, F.lit(WORD_PATTERN)) >= k
        ).select("id", extract_anchors(side, k, s).alias("found"))
        anchors = fingerprints.select(
            "id",
            F.inline(F.arrays_zip("found.positions", "found.hashes")).alias(
                side, "hash"
            ),
        )
        return anchors.withColumn(
            "occurrence",
            F.row_number().over(Window.partitionBy("id", "hash").orderBy(side)),
        )

    matches = explode_anchors("left").join(
        explode_anchors("right"), ["id", "hash", "occurrence"]
    )
    matches = matches.withColumn("shift", F.col("right") - F.col("left"))
    shift_window = Window.partitionBy("id", "shift").orderBy("left")
    is_gap = F.col("left") - F.lag("left").over(shift_window) > k
    chains = matches.withColumn("is_gap", is_gap).withColumn(
        "chain", F.count_if("is_gap").over(shift_window)
    )
    passages = chains.groupBy("id", "shift", "chain").agg(
        F.min("left").alias("left_start"),
        F.min("right").alias("right_start"),
        (F.max("left") - F.min("left") + k).alias("n_words"),
        F.count("*").alias("n_anchors"),
    )
    return passages.drop("shift", "chain").withColumnRenamed("id", pair_id)


def _build_anchors_struct(positions: Column, hashes: Column) -> Column:
    return F.struct(positions, hashes).cast(ANCHORS_TYPE)


def _jaccard_similarity(left: Column, right: Column) -> Column:
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))
