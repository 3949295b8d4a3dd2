"""Feature importance rankings. They are for reporting only and never affect feature selection."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.domain import ID_COL, LABEL_COL, SEED
from stayline.functions.batches import list_array_to_matrix
from stayline.functions.draws import deterministic_uniform
from stayline.models.classifiers import TrainingSet, as_linear_model, fit_logistic
from stayline.models.encoding import DesignEncoder
from stayline.models.forest import (
    VotingTree,
    fit_forest,
    convert_to_binned_trees,
    predict_with_permuted_terms,
)
from stayline.models.histograms import BinEdges, assign_bins
from stayline.operators.bounded import create_literal_df
from stayline.session import compute_task_count

FOREST_TREES = 300
PERMUTATION_REPEATS = 5

# Approximate size of the random blocks within which values are permuted, and the maximum rows scored per task.
PERMUTATION_BLOCK_ROWS = 1_000
MAX_TASK_ROWS = 500_000

# Rows per prediction batch, small enough for their bin indices to stay in the CPU cache.
PREDICTION_BATCH_ROWS = 5_000


def coefficient_importance(train: TrainingSet) -> DataFrame:
    """Rank terms by absolute coefficient in a class-balanced logistic regression with all terms standardised."""
    terms = []
    if train.has_both_labels:
        terms = as_linear_model(
            fit_logistic(train, balance_classes=True, scale_indicators=True)
        ).terms[1:]
    ranked_terms = sorted(terms, key=lambda term: (-abs(term.weight), term.term))
    rows = [
        (term.term, term.weight, abs(term.weight), rank)
        for rank, term in enumerate(ranked_terms, start=1)
    ]
    schema = "term string, coefficient double, abs_coefficient double, rank int"
    return create_literal_df(train.rows.sparkSession, rows, schema)


def forest_importance(
    train: TrainingSet,
    n_trees: int = FOREST_TREES,
    n_repeats: int = PERMUTATION_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Rank terms by permutation importance: the drop in a class-balanced random forest's training accuracy.

    Each term's share of the forest's impurity decrease is also reported.
    """
    encoder = DesignEncoder().fit(train.rows)
    term_names = [term.term for term in encoder.terms()]
    impurity, accuracy_drops = [0.0] * len(term_names), {}
    if train.has_both_labels:
        forest, impurity_shares = fit_forest(train, encoder, n_trees, seed)
        impurity = impurity_shares.tolist()
        encoded_df = train.rows.select(
            ID_COL, LABEL_COL, encoder.values().alias("values")
        )
        accuracy_drops = _compute_accuracy_drops(
            *convert_to_binned_trees(forest, len(term_names)),
            encoded_df,
            train.n_rows,
            n_repeats,
            seed,
        )

    order = sorted(
        range(len(term_names)),
        key=lambda i: (-accuracy_drops.get(i, 0.0), term_names[i]),
    )
    rows = [
        (term_names[i], impurity[i], accuracy_drops.get(i, 0.0), rank, n_trees)
        for rank, i in enumerate(order, start=1)
    ]
    schema = "term string, rf_importance double, permutation_importance double, rank int, n_trees int"
    return create_literal_df(train.rows.sparkSession, rows, schema)


def _compute_accuracy_drops(
    forest: Sequence[VotingTree],
    bin_edges: BinEdges,
    encoded_df: DataFrame,
    n_rows: int,
    n_repeats: int,
    seed: int,
) -> dict[int, float]:
    """Return the mean accuracy drop from permuting each term, keyed by its index in the `values` column.

    For each repeat, rows are assigned to random blocks and ordered randomly. Each row takes its permuted values
    from the next row, wrapping around at the end of the block. This cyclic permutation needs only one Spark
    shuffle for all terms. One traversal of each tree then scores a row and all its permuted variants.
    """
    spark = encoded_df.sparkSession
    n_blocks = math.ceil(n_rows / PERMUTATION_BLOCK_ROWS)
    partitioned_df = (
        encoded_df.withColumn(
            "repeat", F.explode(F.sequence(F.lit(1), F.lit(n_repeats)))
        )
        .withColumn(
            "block",
            F.floor(deterministic_uniform(seed, "block", ID_COL, "repeat") * n_blocks),
        )
        .repartition(
            compute_task_count(
                spark, n_rows * n_repeats, PERMUTATION_BLOCK_ROWS, MAX_TASK_ROWS
            ),
            "repeat",
            "block",
        )
    )
    block_window = Window.partitionBy("repeat", "block").orderBy(
        deterministic_uniform(seed, "ring", ID_COL, "repeat"), ID_COL
    )
    permuted_values = F.coalesce(
        F.lead("values").over(block_window), F.first("values").over(block_window)
    ).alias("lent")
    broadcast_trees = spark.sparkContext.broadcast([tuple(tree) for tree in forest])

    def compute_batch_drops(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            rows.slice(offset, PREDICTION_BATCH_ROWS)
            for rows in batches
            for offset in range(0, len(rows), PREDICTION_BATCH_ROWS)
        ):
            is_positive = batch[LABEL_COL].to_numpy() == 1
            original_bins, permuted_bins = (
                assign_bins(list_array_to_matrix(batch[name]), bin_edges).T
                for name in ("values", "lent")
            )
            baseline_preds, permuted_preds = predict_with_permuted_terms(
                [VotingTree(*tree) for tree in broadcast_trees.value],
                original_bins,
                permuted_bins,
            )
            drops = (baseline_preds == is_positive).sum() - (
                permuted_preds == is_positive[:, None]
            ).sum(axis=0)
            yield pa.record_batch({"at": np.arange(len(drops)), "fall": drops})

    drops_df = partitioned_df.select(LABEL_COL, "values", permuted_values).mapInArrow(
        compute_batch_drops, "at long, fall long"
    )
    try:
        return dict(
            drops_df.groupBy("at").agg(F.sum("fall") / (n_rows * n_repeats)).collect()
        )
    finally:
        broadcast_trees.destroy()
