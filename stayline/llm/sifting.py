"""Filter wide rows by precomputed per-key flags without shuffling the rows.

The smaller of the keep and drop key sets is broadcast: directly if it is small enough, otherwise as a Bloom filter.
Because all keys are known, the filter's false positives can be enumerated, and that much smaller set is handled
recursively as a Bloom filter cascade (Larisch et al. 2017). The result is exact. The rows only fall back to a salted
shuffle join when the key set exceeds `MAX_FILTER_KEYS`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.values import quoted
from stayline.operators.bounded import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    salted_join,
)
from stayline.sources.scratch import checkpoint

# Each Bloom filter is a table of 64-bit words, at most 32 MB in total, with a false positive rate of about 0.5%.
KEYS_PER_WORD, BITS_PER_KEY = 4, 5
MAX_FILTER_KEYS = 2**24


def filter_by_verdict(rows: DataFrame, key: Column, verdicts: DataFrame) -> DataFrame:
    """Return the unchanged rows whose non-null `key` is flagged true in `verdicts`.

    `verdicts` must have two columns: the key of every row and a boolean keep flag. It is scanned several times, so it
    should be cached or checkpointed.
    """
    verdicts = verdicts.toDF("key", "is_wanted")
    counts = {False: 0, True: 0} | dict(verdicts.groupBy("is_wanted").count().collect())
    minority = counts[True] <= counts[False]
    if not counts[minority]:
        return rows.limit(0) if minority else rows
    members, non_members = (
        verdicts.filter(F.col("is_wanted") == flag).select("key")
        for flag in (minority, not minority)
    )
    keyed = rows.select(
        F.struct(*map(quoted, rows.columns)).alias("row"), key.alias("key")
    )
    joined, is_member = _build_membership_filter(
        keyed, members, counts[minority], non_members
    )
    return joined.filter(is_member == minority).select("row.*")


def _build_membership_filter(
    rows: DataFrame,
    members: DataFrame,
    n_members: int,
    non_members: DataFrame,
    level: int = 0,
) -> tuple[DataFrame, Column]:
    """Return `rows` with lookup columns joined on, and a predicate that distinguishes `members` from `non_members`."""
    if not n_members:
        return rows, F.lit(False)
    marker_column = f"mark_{level}"
    lookup = members.distinct().withColumn(marker_column, F.lit(True))
    if n_members > MAX_FILTER_KEYS:
        return salted_join(rows, lookup, ["key"], "left"), F.isnotnull(marker_column)
    if (
        n_members <= MAX_BROADCAST_ROWS
        and (broadcast_lookup := broadcast_if_small(lookup)) is not None
    ):
        return rows.join(broadcast_lookup, "key", "left"), F.isnotnull(marker_column)

    hash_sql = f"xxhash64({level}, key)"
    word_index = F.expr(
        f"shiftrightunsigned({hash_sql}, 32) % {n_members // KEYS_PER_WORD + 1}"
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
            for i in range(BITS_PER_KEY)
        )
    )
    bloom_filter = F.broadcast(
        checkpoint(
            members.groupBy(word_index.alias("word")).agg(
                F.bit_or(mask).alias(marker_column)
            )
        )
    )
    might_contain = F.col(marker_column).bitwiseAND(mask).eqNullSafe(mask)

    def join_filter(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("word", word_index)
            .join(bloom_filter, "word", "left")
            .drop("word")
        )

    false_positives = checkpoint(
        join_filter(non_members).filter(might_contain).select("key").distinct()
    )
    joined, is_false_positive = _build_membership_filter(
        join_filter(rows), false_positives, false_positives.count(), members, level + 1
    )
    return joined, might_contain & ~is_false_positive
