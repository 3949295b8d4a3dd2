"""Size-bounded helpers for collecting, broadcasting and joining small datasets."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from stayline.errors import SizeLimitError
from stayline.functions.values import quoted

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_PUSHDOWN_IDS = 10_000
N_SALT_BUCKETS = 1024

# Keys with at least HOT_KEY_ROWS rows are salted, limited to the MAX_HOT_KEYS most frequent.
HOT_KEY_ROWS, MAX_HOT_KEYS = 10_000, 10_000
HOT_KEY_SAMPLE_FRACTION = 0.01


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise `SizeLimitError` instead of truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(f"More than {limit:,} {description}")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and reads it without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Return the data with a broadcast hint if it fits the row and byte limits, otherwise None.

    Row size is estimated by casting the row to a string. For rows over the per-row byte budget, tasks send only the
    size, and a second pass fetches the data once the total is known to fit. Otherwise `df` is evaluated only once.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    row_budget = MAX_BROADCAST_BYTES // (max_rows + 1)
    masked_cols = [
        F.when(
            row_bytes <= row_budget, F.col(quoted(field.name)).cast(field.dataType)
        ).alias(f"_{i}")
        for i, field in enumerate(df.schema.toNullable())
    ]
    head = (
        df.select(*masked_cols, row_bytes.alias("size")).limit(max_rows + 1).toArrow()
    )
    sizes = head["size"].to_numpy()
    if head.num_rows > max_rows or sizes.sum() > MAX_BROADCAST_BYTES:
        return None
    table = (
        df.toArrow()
        if (sizes > row_budget).any()
        else head.drop_columns("size").rename_columns(df.columns)
    )
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema))


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with one row per join key.

    Uses a broadcast join if the lookup table is small enough, and a salted join otherwise.
    """
    broadcast_df = broadcast_if_small(lookup_df, max_rows)
    return (
        salted_join(rows, lookup_df, keys, how)
        if broadcast_df is None
        else rows.join(broadcast_df, list(keys), how)
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts hot keys to spread their rows across tasks. Other keys are joined as usual.

    Hot keys are detected by sampling, which affects partitioning but never the result. The salt includes the
    input partition id, so exact duplicates are spread out too.
    """
    key_hash = F.xxhash64(
        *[F.col(quoted(name)).try_cast(rows.schema[name].dataType) for name in keys]
    )
    key_counts = (
        rows.select(key_hash.alias("key"))
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys_df = key_counts.where(
        F.col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE_FRACTION
    ).orderBy(F.desc("count"), "key")
    if not (hot_hashes := [row.key for row in hot_keys_df.take(MAX_HOT_KEYS)]):
        return rows.join(lookup_df, list(keys), how)
    is_hot = key_hash.isin(hot_hashes)
    salt = F.when(
        is_hot,
        F.pmod(
            F.hash(F.spark_partition_id(), *map(quoted, rows.columns)),
            F.lit(N_SALT_BUCKETS),
        ),
    ).otherwise(0)
    salted_lookup_df = lookup_df.withColumn(
        "_salt",
        F.explode(
            F.sequence(F.lit(0), F.when(is_hot, N_SALT_BUCKETS - 1).otherwise(0))
        ),
    )
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def semi_join_with_pushdown(
    rows: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left semi-join `rows` to `filter_df`, pushing the first key down to the scan if it has few distinct integer ids.

    The pushed-down predicate lets the scan skip most of a table that is sorted by that key.
    """
    if isinstance(rows.schema[keys[0]].dataType, IntegralType):
        ids = (
            filter_df.select(keys[0])
            .dropna()
            .distinct()
            .limit(MAX_PUSHDOWN_IDS + 1)
            .toArrow()
            .column(0)
            .to_pylist()
        )
        if len(ids) <= MAX_PUSHDOWN_IDS:
            rows = rows.where(
                f"{quoted(keys[0])} in ({', '.join(map(str, ids)) or 'null'})"
            )
    return rows.join(filter_df.select(*keys), list(keys), "left_semi")
