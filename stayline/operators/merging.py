"""Deduplication and one-to-one joins of cleaned sources.

Exact duplicates are collapsed to one row. A key with conflicting rows is rejected entirely, since there is
no way to tell which version is correct. Both rules and the join run as a single aggregation: a key is
consistent when its minimum and maximum row hashes are equal. The aggregation buffer has a fixed size, so
partial aggregation reduces a hot key (such as a pooled account with a third of all rows) to one row per
task before the only shuffle. Null keys match each other without special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.domain import BUNDLE_REVENUE_COL, PANEL_KEY, SUBSCRIBER_KEY
from stayline.errors import ValidationError
from stayline.operators.bounded import (
    HOT_KEY_ROWS,
    MAX_HOT_KEYS,
    N_SALT_BUCKETS,
    broadcast_if_small,
)

MAIN, EXTRA = "main", "extra"
MATCH_STATUS_COLUMNS = tuple(
    f"{side}_{suffix}" for side in (MAIN, EXTRA) for suffix in ("rows", "kept")
)

# Cleaned columns that are excluded from both the merged tables and conflict detection.
MERGE_EXCLUDED_COLUMNS = ("msisdn", "period_id")


def hash_columns(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the column values and their null flags.

    Hashes are only compared within a key, so the probability of missing a conflict is 2^-64.
    """
    return F.xxhash64(*columns, *map(F.isnull, columns))


def get_value_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the non-key columns that a cleaned source contributes to a merged table."""
    return [name for name in df.columns if name not in (*key, *MERGE_EXCLUDED_COLUMNS)]


def outer_join_sources(
    main: DataFrame, extra: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Full outer join the sources, returning one row per key with the columns of both.

    `<side>_rows` is the key's row count on that side; `<side>_kept` is true if those rows exist and do not conflict.
    The extra side's columns are null unless `extra_kept` is true.
    """
    sides = {MAIN: main} if extra is None else {MAIN: main, EXTRA: extra}
    unioned, aggregates = None, []
    for side, df in sides.items():
        columns, hash_col = get_value_columns(df, key), f"{side}_fingerprint"
        hashed = df.select(*key, *columns, hash_columns(columns).alias(hash_col))
        unioned = (
            hashed
            if unioned is None
            else unioned.unionByName(hashed, allowMissingColumns=True)
        )
        is_consistent = F.coalesce(F.min(hash_col) == F.max(hash_col), F.lit(False))
        aggregates += [
            (F.max(name) if side == MAIN else F.when(is_consistent, F.max(name))).alias(
                name
            )
            for name in columns
        ]
        aggregates += [
            F.count(hash_col).alias(f"{side}_rows"),
            is_consistent.alias(f"{side}_kept"),
        ]
    return unioned.groupBy(*key).agg(*aggregates)


def select_merged_rows(joined: DataFrame) -> DataFrame:
    """Select the `outer_join_sources` rows with a consistent main side, filling missing bundle revenue with 0."""
    merged = joined.filter(F.col(f"{MAIN}_kept")).drop(*MATCH_STATUS_COLUMNS)
    return (
        merged.fillna({BUNDLE_REVENUE_COL: 0.0})
        if BUNDLE_REVENUE_COL in merged.columns
        else merged
    )


def deduplicate_by_key(cleaned: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a single cleaned source, dropping keys with conflicting rows."""
    return select_merged_rows(outer_join_sources(cleaned, None, key))


def build_subscriber_table(
    lifecycle: DataFrame, demographics: DataFrame, strict: bool = False
) -> DataFrame:
    """Left join cleaned lifecycle data with demographics, returning one row per subscriber."""
    return _merge_sources(lifecycle, demographics, SUBSCRIBER_KEY, strict)


def build_usage_panel(
    usage: DataFrame, bundles: DataFrame, strict: bool = False
) -> DataFrame:
    """Left join cleaned usage with bundle revenue, returning one row per subscriber and month."""
    return _merge_sources(usage, bundles, PANEL_KEY, strict)


def find_duplicate_keys(joined: DataFrame, key: Sequence[str], side: str) -> DataFrame:
    """Return the `outer_join_sources` keys that are duplicated on `side`, flagging those whose rows conflict."""
    duplicates = joined.filter(F.col(f"{side}_rows") > 1)
    return duplicates.select(
        *key,
        F.col(f"{side}_rows").alias("n_rows"),
        (~F.col(f"{side}_kept")).alias("is_conflict"),
    )


def find_duplicates_on_either_side(joined: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key and match status columns of `outer_join_sources` for keys duplicated on either side."""
    return joined.filter(F.greatest(f"{MAIN}_rows", f"{EXTRA}_rows") > 1).select(
        *key, *MATCH_STATUS_COLUMNS
    )


def require_no_duplicate_keys(joined: DataFrame, key: Sequence[str]) -> None:
    """Raise `ValidationError` if either side of `outer_join_sources` has a duplicate key, even with identical rows."""
    example = find_duplicates_on_either_side(joined, key).select(*key).first()
    if example is not None:
        raise ValidationError(
            f"Sources must hold each key once, but {example.asDict()} repeats"
        )


def find_conflicting_rows(
    cleaned: DataFrame, joined: DataFrame, key: Sequence[str], side: str
) -> DataFrame:
    """Return the distinct rows on `side` that were rejected because their key has conflicting rows.

    The source is scanned once. It is shuffled (once) only if there are too many rejected keys to broadcast.
    """
    # Use a struct for a null-safe join: unlike separate columns, null struct fields compare equal.
    join_key = F.struct(*key).alias("_key")
    conflicts = (
        find_duplicate_keys(joined, key, side)
        .filter("is_conflict")
        .select(join_key, "n_rows")
    )
    rows = cleaned.select(join_key, *key, *get_value_columns(cleaned, key))
    if (broadcast_conflicts := broadcast_if_small(conflicts)) is not None:
        return (
            rows.join(broadcast_conflicts, "_key", "left_semi").drop("_key").distinct()
        )

    hot_keys = (
        conflicts.filter(F.col("n_rows") >= HOT_KEY_ROWS)
        .orderBy(F.desc("n_rows"), "_key")
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = F.broadcast(
        hot_keys.select("_key", F.lit(N_SALT_BUCKETS).alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = rows.join(salt_counts, "_key", "left").withColumn(
        "_salt", F.pmod(F.hash(*rows.columns), n_salts)
    )
    salted_keys = conflicts.join(salt_counts, "_key", "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_rows.join(salted_keys, ["_key", "_salt"], "left_semi")
        .select(rows.columns[1:])
        .distinct()
    )


def require_unique_key(
    df: DataFrame, key: Sequence[str], table_name: str, required: Sequence[str] = ()
) -> None:
    """Raise `ValidationError` if the table has a duplicate key or a null in a `required` column."""
    has_null = F.array_contains(F.array(F.lit(False), *map(F.isnull, required)), True)
    key_stats = df.groupBy(*key).agg(
        F.count("*").alias("n_rows"), F.max(has_null).alias("is_incomplete")
    )
    example = key_stats.filter((F.col("n_rows") > 1) | F.col("is_incomplete")).first()
    if example is not None:
        problem = (
            f"a null in one of {list(required)}"
            if example.is_incomplete
            else "a repeated key"
        )
        raise ValidationError(f"{table_name} has {problem}: {dict(zip(key, example))}")


def _merge_sources(
    main: DataFrame, extra: DataFrame, key: Sequence[str], strict: bool
) -> DataFrame:
    joined = outer_join_sources(main, extra, key)
    if strict:
        require_no_duplicate_keys(joined, key)
    return select_merged_rows(joined)
