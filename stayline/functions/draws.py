"""Deterministic, hash-based pseudo-random values.

Each value is a hash of the seed and the row key. Unlike `rand()`, it does not depend on
partitioning, so task retries and reruns on another cluster produce the same results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def shuffle_key(key: Column, seed: int | str) -> Column:
    """Return the MD5 hex digest of `seed:key`. Sorting by it gives a random order that other tools can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def deterministic_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform double in [0, 1). Different salts give independent values for the same row."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols), 11
    ) / float(2**53)
