"""Exact, reproducible splits, folds and samples.

All operations order rows by a seeded hash of the subscriber ID, so assignments do not depend on
input order, file layout or cluster size. Input rows must have unique IDs.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.domain import ID_COL, LABEL_COL, SEED, SPLIT_COL
from stayline.functions.draws import shuffle_key
from stayline.operators.bounded import collect_bounded, join_lookup
from stayline.operators.ordering import SlicedOrder, top_n_per_group

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.3
N_FOLDS = 5
SAMPLE_SIZE = 150

# Hashes are uniform, so their first three hex digits split any class into 4,096 buckets of similar size.
PREFIX_DIGITS = 3
MAX_CLASSES = 64

QuotaFunction = Callable[[Mapping[int, int]], Mapping[int, int]]


def allocate_proportional_quotas(
    class_sizes: Mapping[int, int], fraction: float
) -> dict[int, int]:
    """Allocate `fraction` of all rows, rounded up, across classes by largest remainder. Ties go to the lower label."""
    n_rows = sum(class_sizes.values())
    sample_size = math.ceil(Fraction(str(fraction)) * n_rows)
    quotas = {
        label: sample_size * size // n_rows for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(sample_size * class_sizes[label] % n_rows), label),
    )
    for label in labels_by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_sample_predicate(
    df: DataFrame, quota_func: QuotaFunction, seed: int | str
) -> Column:
    """Build a predicate that selects an exact quota of rows per label, taking the first rows in hash order.

    `quota_func` maps the class sizes to the number of rows to sample from each class. A histogram of hash
    prefixes identifies the bucket containing each cutoff, and only that bucket is ranked to find the cutoff row.
    This avoids sorting or shuffling the full dataset.
    """
    hash_key = shuffle_key(F.col(ID_COL), seed)
    hashed_df = df.select(LABEL_COL, ID_COL, hash_key.alias("draw")).withColumn(
        "prefix", F.substring("draw", 1, PREFIX_DIGITS)
    )
    bucket_counts = hashed_df.groupBy(LABEL_COL, "prefix").count()
    histogram = sorted(
        collect_bounded(bucket_counts, MAX_CLASSES * 16**PREFIX_DIGITS, "label ranges")
    )
    class_sizes: dict[int, int] = {}
    for label, _, count in histogram:
        class_sizes[label] = class_sizes.get(label, 0) + count

    remaining = dict(quota_func(class_sizes))
    cutoff_rank = F.lit(None)
    for label, prefix, count in histogram:
        if 0 < remaining[label] <= count:
            is_cutoff_bucket = (F.col(LABEL_COL) == label) & (F.col("prefix") == prefix)
            cutoff_rank = F.when(is_cutoff_bucket, remaining[label]).otherwise(
                cutoff_rank
            )
        remaining[label] -= count

    rank_in_bucket = F.row_number().over(
        Window.partitionBy(LABEL_COL, "prefix").orderBy("draw", ID_COL)
    )
    ranked_df = hashed_df.filter(cutoff_rank.isNotNull()).withColumn(
        "place", rank_in_bucket
    )
    is_sampled = F.lit(False)
    for cutoff in ranked_df.filter(F.col("place") == cutoff_rank).collect():
        is_within_cutoff = (hash_key < cutoff.draw) | (
            (hash_key == cutoff.draw) & (F.col(ID_COL) <= cutoff[ID_COL])
        )
        is_sampled |= (F.col(LABEL_COL) == cutoff[LABEL_COL]) & is_within_cutoff
    return is_sampled


def stratified_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a `split` column ('train' or 'test'), using exact quotas to preserve the class distribution in both."""
    _validate_test_fraction(test_fraction)
    is_test = stratified_sample_predicate(
        df, lambda sizes: allocate_proportional_quotas(sizes, test_fraction), seed
    )
    return df.withColumn(SPLIT_COL, F.when(is_test, TEST).otherwise(TRAIN))


def stratified_split_by(
    df: DataFrame,
    by: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Apply a stratified split per group (e.g. per model), for any number of groups. `by` keys must be non-null."""
    _validate_test_fraction(test_fraction)
    fraction = Fraction(str(test_fraction))
    group_window = Window.partitionBy(*by)
    class_sizes = df.groupBy(*by, LABEL_COL).agg(
        F.count("*").cast("decimal(19, 0)").alias("size")
    )
    base_quotas = (
        class_sizes.withColumn("n", F.sum("size").over(group_window))
        .withColumn(
            "wanted",
            F.expr(
                f"({fraction.numerator} * n + {fraction.denominator - 1}) div {fraction.denominator}"
            ),
        )
        .withColumn("whole", F.expr("wanted * size div n"))
    )
    remainder_rank = F.row_number().over(
        group_window.orderBy(F.expr("wanted * size % n").desc(), LABEL_COL)
    )
    quota = F.col("whole") + (
        remainder_rank <= F.col("wanted") - F.sum("whole").over(group_window)
    ).cast("int")
    ranked_df = join_lookup(
        _with_random_rank(df, by, seed),
        base_quotas.select(*by, LABEL_COL, quota.alias("_quota")),
        [*by, LABEL_COL],
    )
    return ranked_df.select(
        *df.columns,
        F.when(F.col("_place") <= F.col("_quota"), TEST)
        .otherwise(TRAIN)
        .alias(SPLIT_COL),
    )


def filter_split(split_df: DataFrame, split_name: str) -> DataFrame:
    """Return the train or test rows, without the split column."""
    return split_df.filter(F.col(SPLIT_COL) == split_name).drop(SPLIT_COL)


def assign_stratified_folds(
    df: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add `fold`, assigned round-robin in hash order per label, so each label's fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    fold = ((F.col("_place") - 1) % n_folds).cast("int")
    return _with_random_rank(df, [], seed).select(*df.columns, fold.alias("fold"))


def sample_fixed_size(
    df: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return the first `size` rows in hash order, numbered by `draw_no`. Smaller samples are prefixes of larger ones."""
    return top_n_per_group(
        df, [], [shuffle_key(F.col(ID_COL), seed), ID_COL], size, "draw_no"
    )


def _with_random_rank(df: DataFrame, by: Sequence[str], seed: int) -> DataFrame:
    """Add `_place`, the row's 1-based rank in hash order within its group and label."""
    hashed_df = df.withColumn("_draw", shuffle_key(F.col(ID_COL), seed))
    ordered = SlicedOrder.by_prefix(
        hashed_df,
        [*by, LABEL_COL],
        ["_draw", ID_COL],
        F.substring("_draw", 1, PREFIX_DIGITS),
    )
    return ordered.with_rank("_place").result()


def _validate_test_fraction(test_fraction: float) -> None:
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
