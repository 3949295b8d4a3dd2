"""Minority class oversampling for mixed numeric and categorical features (SMOTE-NC, Chawla et al. 2002)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.domain import ID_COL, LABEL_COL, SEED
from stayline.errors import ValidationError
from stayline.functions.draws import deterministic_uniform
from stayline.functions.values import quoted
from stayline.models.terms import ROW_KEY, feature_columns, numeric_features
from stayline.operators.bounded import salted_join
from stayline.operators.neighbours import N_NEIGHBOURS, nearest_neighbours
from stayline.operators.sampling import stratified_sample_predicate
from stayline.session import run_concurrently
from stayline.sources.scratch import checkpoint

# Approximate upper bound on the synthetic rows that one task generates from a single base row.
COPIES_PER_BLOCK = 1_000


def count_rows_by_label(rows: DataFrame) -> dict[int, int]:
    """Return the row counts for labels 0 and 1. Raises ValidationError on any other label."""
    n_rows, *counts = rows.agg(
        F.count("*"),
        F.count_if(F.col(LABEL_COL) == 0),
        F.count_if(F.col(LABEL_COL) == 1),
    ).first()
    if sum(counts) != n_rows:
        raise ValidationError(
            f"{n_rows - sum(counts):,} rows have a label other than 0 or 1"
        )
    return dict(enumerate(counts))


def get_minority_label(label_counts: dict[int, int]) -> int:
    """Return the label with fewer rows, or 1 on a tie."""
    return 0 if label_counts[0] < label_counts[1] else 1


def filter_minority_rows(train: DataFrame) -> DataFrame:
    """Return the rows of the minority class."""
    return train.filter(
        F.col(LABEL_COL) == get_minority_label(count_rows_by_label(train))
    )


def oversample(
    train: DataFrame, k: int = N_NEIGHBOURS, seed: int = SEED, reach_share: float = 1.0
) -> DataFrame:
    """Return all training rows plus enough synthetic minority rows to balance the classes.

    Numeric features are interpolated by a random fraction (`gap`) between a minority row (`base_id`) and one of
    its nearest neighbours. Categorical features take the mode of those neighbours. Each minority row is used as a
    base equally often, to within one, and selects its neighbours round-robin from a random offset. No rows are
    added if there are fewer than two minority rows.
    """
    features = feature_columns(train)
    numeric_cols = numeric_features(train)
    original = train.select(
        F.col(ID_COL).alias("base_id"),
        F.lit(0).alias("copy_no"),
        F.lit(False).alias("is_synthetic"),
        LABEL_COL,
        F.lit(None).cast("bigint").alias("neighbour_id"),
        F.lit(None).cast("double").alias("gap"),
        *[
            F.col(name).cast("double") if name in numeric_cols else name
            for name in features
        ],
    )
    label_counts = count_rows_by_label(train)
    minority_label = get_minority_label(label_counts)
    if label_counts[minority_label] < 2 or label_counts[0] == label_counts[1]:
        return original

    # Checkpoint the minority rows because sampling, the neighbour search and the joins all reuse them.
    minority = checkpoint(train.filter(F.col(LABEL_COL) == minority_label))
    copies_per_row, remainder = divmod(
        label_counts[1 - minority_label] - label_counts[minority_label],
        label_counts[minority_label],
    )
    has_extra_copy, pairs = run_concurrently(
        train.sparkSession,
        lambda: stratified_sample_predicate(
            minority, lambda _: {minority_label: remainder}, f"{seed}:bases"
        ),
        lambda: checkpoint(nearest_neighbours(minority, k, reach_share, seed)),
    )
    # Among many identical rows, the first few are neighbours of all the others, so salt the join to handle the skew.
    neighbours = minority.select(
        F.col(ID_COL).alias("neighbour_id"),
        F.struct(ID_COL, *features).alias("neighbour"),
    )
    sorted_by_rank = F.sort_array(F.collect_list(F.struct("rank", "neighbour")))[
        "neighbour"
    ]
    neighbour_lists = (
        salted_join(pairs, neighbours, ["neighbour_id"])
        .groupBy(ID_COL)
        .agg(sorted_by_rank.alias("nearby"))
    )
    base_rows = minority.join(neighbour_lists, ID_COL).withColumns(
        {
            name: _array_mode(F.col("nearby")[name])
            for name in features
            if name not in numeric_cols
        }
    )

    start_offset = (
        deterministic_uniform(seed, "neighbour", ID_COL) * F.size("nearby")
    ).cast("int")
    neighbour_index = (start_offset + F.col("copy_no")) % F.size("nearby")
    samples = _copies(
        base_rows, copies_per_row + has_extra_copy.cast("int"), copies_per_row + 1
    ).withColumns(
        {
            "partner": F.get("nearby", neighbour_index),
            "gap": deterministic_uniform(seed, "gap", ID_COL, "copy_no"),
        }
    )
    synthetic = samples.select(
        F.col(ID_COL).alias("base_id"),
        "copy_no",
        F.lit(True).alias("is_synthetic"),
        LABEL_COL,
        F.col(f"partner.{ID_COL}").alias("neighbour_id"),
        "gap",
        *[
            _interpolate_feature(name) if name in numeric_cols else name
            for name in features
        ],
    )
    return original.unionByName(synthetic)


def drop_provenance(balanced: DataFrame) -> DataFrame:
    """Reduce `oversample` output to features and label, with a hashed surrogate key instead of subscriber ids."""
    return balanced.select(
        F.xxhash64("base_id", "copy_no").alias(ROW_KEY),
        *feature_columns(balanced),
        LABEL_COL,
    )


def _copies(base_rows: DataFrame, n_copies: Column, max_copies: int) -> DataFrame:
    """Replicate each row with a 1-based `copy_no`. Large copy counts are first split into blocks and repartitioned."""
    blocks = base_rows.withColumns(
        {"n_copies": n_copies, "first_copy": F.lit(1)}
    ).filter("n_copies > 0")
    if max_copies > COPIES_PER_BLOCK:
        block_starts = F.explode(
            F.sequence(F.lit(1), "n_copies", F.lit(COPIES_PER_BLOCK))
        )
        blocks = blocks.withColumn("first_copy", block_starts).repartition(
            ID_COL, "first_copy"
        )
    last_copy = F.least(F.col("first_copy") + COPIES_PER_BLOCK - 1, "n_copies")
    return blocks.withColumn("copy_no", F.explode(F.sequence("first_copy", last_copy)))


def _interpolate_feature(name: str) -> Column:
    column = quoted(name)
    return F.expr(
        f"double({column}) + gap * (double(partner.{column}) - double({column})) as {column}"
    )


def _array_mode(values: Column) -> Column:
    """Return the most frequent element of an array, or the smallest such element on a tie."""

    def to_sort_key(value: Column) -> Column:
        return F.struct(
            (-F.size(F.filter(values, lambda other: other.eqNullSafe(value)))),
            value.alias("value"),
        )

    return F.array_min(F.transform(values, to_sort_key))["value"]
