"""Cross-validation with per-fold oversampling, and random hyperparameter search.

Synthetic rows are generated only from each fold's training rows. Oversampling before the split would leak
holdout rows into the training data through interpolation with their neighbours.
"""

import itertools
import random
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.domain import GBT_DEEP, GBT_SHALLOW, LABEL_COL, SEED
from stayline.functions.values import union_all
from stayline.models.classifiers import (
    UNLIMITED_DEPTH,
    BoostingSettings,
    TrainingSet,
    fit_logistic,
    score,
)
from stayline.operators.evaluation import (
    METRICS,
    classification_metrics,
    count_labels_by_score,
)
from stayline.operators.sampling import N_FOLDS, assign_stratified_folds
from stayline.session import map_concurrently
from stayline.sources.scratch import checkpoint
from stayline.sources.workspace import Workspace

NO_BALANCING, SMOTE_NC = "none", "smotenc"
N_SEARCH_CANDIDATES = 30

ParamGrid = Mapping[str, Sequence[float]]
Learner = Callable[[TrainingSet], PipelineModel]

# Random search space, keyed by BoostingSettings field.
_COMMON_GRID = {
    "n_trees": (200, 300, 500, 700),
    "max_depth": (3, 4, 6, 8),
    "learning_rate": (0.01, 0.03, 0.05, 0.1),
    "row_share": (0.7, 0.85, 1.0),
    "column_share": (0.7, 0.85, 1.0),
}
SEARCH_GRIDS: Mapping[str, ParamGrid] = {
    GBT_SHALLOW: {**_COMMON_GRID, "min_leaf_rows": (1, 3, 5)},
    GBT_DEEP: {
        **_COMMON_GRID,
        "max_depth": (3, 4, 6, 8, UNLIMITED_DEPTH),
        "max_leaves": (15, 31, 63, 127),
    },
}


def sample_param_grid(
    grid: ParamGrid, n_samples: int = N_SEARCH_CANDIDATES, seed: int = SEED
) -> list[BoostingSettings]:
    """Sample `n_samples` distinct parameter combinations, or all of them if the grid is smaller."""
    combinations = list(dict.fromkeys(itertools.product(*grid.values())))
    sampled = random.Random(seed).sample(
        combinations, min(n_samples, len(combinations))
    )
    return [BoostingSettings(**dict(zip(grid, combination))) for combination in sampled]


def score_holdout(
    name: str, learner: Learner, training_set: TrainingSet, holdout: DataFrame
) -> DataFrame:
    """Fit on `training_set` and return (label, model, p) for `holdout`. With only one class, predict that class."""
    if not training_set.has_both_labels:
        return holdout.select(
            LABEL_COL,
            F.lit(name).alias("model"),
            F.lit(float(training_set.sizes[1] > 0)).alias("p"),
        )
    return score({name: learner(training_set)}, holdout, keep=[LABEL_COL])


def cross_validate(
    train: DataFrame,
    candidates: Mapping[str, tuple[str, Learner]],
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    reach_share: float = 1.0,
) -> DataFrame:
    """Return each candidate's metrics, averaged over the stratified folds where they are defined.

    A candidate is a (balancing method, learner) pair. Each fold is balanced once per method and reused across
    learners, and all holdout scores are evaluated together. `reach_share` is passed to the nearest-neighbour search
    in every fold.
    """
    methods = sorted({method for method, _ in candidates.values()})
    if unknown := set(methods) - {NO_BALANCING, SMOTE_NC}:
        raise ValueError(f"Unknown balancing methods {sorted(unknown)}")
    spark = train.sparkSession
    # Every fold scans this table several times, so write it to Parquet to benefit from column pruning.
    with_folds = Workspace.temporary(spark, "folds").write(
        "rows", assign_stratified_folds(train, n_folds, seed)
    )

    def score_fold(task: tuple[str, int]) -> DataFrame:
        method, fold = task
        fold_train = with_folds.filter(F.col("fold") != fold)
        holdout = with_folds.filter(F.col("fold") == fold)
        rows = (
            TrainingSet.oversampled(fold_train, seed, reach_share)
            if method == SMOTE_NC
            else TrainingSet.of(fold_train)
        )

        def score_model(name: str) -> DataFrame:
            scored = score_holdout(name, candidates[name][1], rows, holdout)
            return checkpoint(scored.withColumn("fold", F.lit(fold)))

        return union_all(
            map_concurrently(
                spark,
                score_model,
                [name for name in candidates if candidates[name][0] == method],
            )
        )

    # Folds run concurrently. Submit the oversampled ones first because they take longest.
    tasks = itertools.product(
        sorted(methods, key=lambda method: method != SMOTE_NC), range(n_folds)
    )
    scores = union_all(map_concurrently(spark, score_fold, tasks))
    fold_metrics = classification_metrics(
        count_labels_by_score(scores, by=["model", "fold"])
    )
    means = [F.avg(name).alias(name) for name in METRICS]
    return fold_metrics.groupBy(F.col("model").alias("candidate")).agg(
        F.sum("n_rows").alias("n_evaluated"), *means
    )


def compare_balancing_methods(
    train: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED, reach_share: float = 1.0
) -> DataFrame:
    """Cross-validate a logistic regression baseline with and without oversampling."""
    candidates = {method: (method, fit_logistic) for method in (NO_BALANCING, SMOTE_NC)}
    metrics = cross_validate(train, candidates, n_folds, seed, reach_share)
    return metrics.withColumnRenamed("candidate", "method").drop("pr_auc")
