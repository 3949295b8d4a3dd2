"""Classifiers: a regularised logistic regression baseline and two gradient-boosted tree presets."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.domain import GBT_DEEP, GBT_SHALLOW, ID_COL, LABEL_COL, SEED
from stayline.errors import ValidationError
from stayline.functions.values import sum_columns, explode_records, record
from stayline.models import trees
from stayline.models.boosting import (
    TREES_AT_ONCE,
    BoostedTrees,
    BoostingParams,
    fit_pipelined_boosting,
)
from stayline.models.encoding import (
    TREE_NULL_VALUE,
    FEATURES_COL,
    DesignEncoder,
    TreeEncoder,
)
from stayline.models.linear import LinearModel, sigmoid
from stayline.models.stages import FittedStage, learned_param
from stayline.models.terms import INTERCEPT, ROW_KEY, Term, feature_columns
from stayline.operators.balancing import (
    count_rows_by_label,
    oversample,
    drop_provenance,
)
from stayline.operators.bounded import collect_bounded
from stayline.session import compute_partition_count
from stayline.sources.scratch import checkpoint, create_scratch_folder

LOGISTIC_MAX_ITERATIONS = 2_000
LOGISTIC_TOLERANCE = 1e-7

UNLIMITED_DEPTH, MLLIB_MAX_DEPTH = -1, 30
TREE_BINS = 32

# Training scans the data hundreds of times, so partitions should be neither too small nor too large.
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 1_000_000

# MLlib's tree estimators are too slow above this row count. Trees are then fitted with `histograms`, provided that no
# task has to hold more than `MAX_HISTOGRAM_CELLS` cells at once.
MAX_MLLIB_ROWS = 100_000
MAX_HISTOGRAM_CELLS = 4_000_000

# MLlib's boosting runs one job per tree level, so it is too slow above this many levels regardless of row count.
MAX_MLLIB_LEVELS = 4_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters of a gradient-boosted tree model.

    MLlib grows trees level by level and has no leaf limit. `max_leaves` is enforced by requiring every leaf
    to hold at least about 1 / `max_leaves` of a tree's rows.
    """

    n_trees: int = 500
    max_depth: int = 8
    learning_rate: float = 0.1
    row_share: float = 1.0
    column_share: float = 0.7
    min_leaf_rows: int = 1
    max_leaves: int | None = None

    @property
    def depth_limit(self) -> int:
        """The effective maximum tree depth."""
        return MLLIB_MAX_DEPTH if self.max_depth == UNLIMITED_DEPTH else self.max_depth

    @property
    def n_levels(self) -> int:
        """The maximum number of levels across all trees. Each level takes one pass over the data."""
        return self.n_trees * min(self.depth_limit, self.max_leaves or self.depth_limit)

    @property
    def widest_level(self) -> int:
        """The maximum number of nodes split at a single tree level."""
        return min(2**self.depth_limit, self.max_leaves or 2**self.depth_limit) // 2


# A depth of 7 caps the main model at 128 leaves without the minimum leaf fraction that `max_leaves` would impose.
BOOSTING_PRESETS = {
    GBT_SHALLOW: BoostingSettings(),
    GBT_DEEP: BoostingSettings(max_depth=7, min_leaf_rows=20),
}


@dataclass(frozen=True)
class TrainingSet:
    """Features and label with deterministic partitioning and ordering, plus the row count of each class.

    MLlib samples and aggregates per partition. Repartitioning and sorting by key makes a
    fit independent of the input file layout.
    """

    rows: DataFrame
    sizes: Mapping[int, int]

    @classmethod
    def of(cls, train: DataFrame) -> Self:
        """Build a training set from original rows (keyed by id) or oversampled rows (keyed by row key)."""
        class_counts = count_rows_by_label(train)
        n_partitions = compute_partition_count(
            sum(class_counts.values()), MIN_TASK_ROWS, MAX_TASK_ROWS
        )
        key_col = ID_COL if ID_COL in train.columns else ROW_KEY
        df = train.select(key_col, *feature_columns(train), LABEL_COL)
        return cls(
            checkpoint(
                df.repartition(n_partitions, key_col).sortWithinPartitions(key_col)
            ),
            class_counts,
        )

    @classmethod
    def oversampled(
        cls, train: DataFrame, seed: int = SEED, reach_share: float = 1.0
    ) -> Self:
        """Build a training set from the original rows plus synthetic rows that balance the classes."""
        return cls.of(
            checkpoint(
                drop_provenance(oversample(train, seed=seed, reach_share=reach_share))
            )
        )

    @property
    def n_rows(self) -> int:
        """The total row count."""
        return sum(self.sizes.values())

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes have at least one row."""
        return min(self.sizes.values()) > 0

    def require_both_labels(self) -> None:
        """Raise `ValidationError` if either class is empty."""
        if not self.has_both_labels:
            raise ValidationError(
                f"Training needs rows of both labels, but the class sizes are {self.sizes}"
            )

    def class_weight(self) -> Column:
        """Return sample weights that give both classes the same total weight and sum to the row count."""
        weights = [self.n_rows / (2 * max(self.sizes[label], 1)) for label in (0, 1)]
        return F.when(F.col(LABEL_COL) == 0, weights[0]).otherwise(weights[1])


class LogisticModel(FittedStage):
    """Adds an MLlib-style `probability` vector from weighted terms, using column expressions on the input features."""

    terms = learned_param(
        "terms", "the intercept, then every term with its scaling and coefficient"
    )
    penalty = learned_param(
        "penalty", "weight of half the squared coefficients against the mean loss"
    )
    iterations = learned_param("iterations", "how many steps the optimiser took")

    def linear_model(self) -> LinearModel:
        """Return the underlying linear model of the log-odds."""
        return LinearModel([Term(**fields) for fields in self.getOrDefault(self.terms)])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = dataset.withColumn(
            "probability", sigmoid(self.linear_model().margin())
        )
        return scored_df.withColumn(
            "probability",
            array_to_vector(F.array(1 - F.col("probability"), "probability")),
        )


def fit_logistic(
    train: TrainingSet, balance_classes: bool = False, scale_indicators: bool = False
) -> PipelineModel:
    """Fit an L2-regularised logistic regression with an unpenalised intercept.

    The objective is the summed logistic loss plus half the sum of squared coefficients.
    """
    train.require_both_labels()
    design = DesignEncoder(scale_indicators).fit(train.rows)
    # MLlib averages the loss, so regParam = 1 / n is equivalent. The penalty applies without further standardisation.
    estimator = LogisticRegression(
        featuresCol=FEATURES_COL,
        labelCol=LABEL_COL,
        weightCol="weight",
        regParam=1 / train.n_rows,
        standardization=False,
        maxIter=LOGISTIC_MAX_ITERATIONS,
        tol=LOGISTIC_TOLERANCE,
    )
    weight = train.class_weight() if balance_classes else F.lit(1.0)
    model = estimator.fit(design.transform(train.rows).withColumn("weight", weight))
    terms = [Term(INTERCEPT, INTERCEPT, weight=model.intercept)]
    terms += [
        replace(term, weight=w)
        for term, w in zip(design.terms(), model.coefficients.toArray().tolist())
    ]
    fit_metadata = {
        "penalty": estimator.getRegParam(),
        "iterations": model.summary.totalIterations,
    }
    return PipelineModel(
        [LogisticModel(terms=[asdict(term) for term in terms], **fit_metadata)]
    )


def fit_boosted(
    train: TrainingSet, settings: BoostingSettings, seed: int = SEED
) -> PipelineModel:
    """Fit gradient-boosted trees, treating string features as unordered categoricals.

    Small fits use MLlib. Fits with many rows or tree levels use `fit_pipelined_boosting`, which runs far fewer jobs.
    """
    train.require_both_labels()
    encoder = TreeEncoder().fit(train.rows)
    estimator = GBTClassifier(
        featuresCol=FEATURES_COL,
        labelCol=LABEL_COL,
        maxIter=settings.n_trees,
        maxDepth=settings.depth_limit,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=(
            "all" if settings.column_share == 1 else str(settings.column_share)
        ),
        minInstancesPerNode=settings.min_leaf_rows,
        minWeightFractionPerNode=(
            settings.row_share / (settings.max_leaves + 0.5)
            if settings.max_leaves
            else 0.0
        ),
        maxBins=max(
            [
                TREE_BINS,
                *(len(levels) + 1 for levels in encoder.state()["levels"].values()),
            ]
        ),
        seed=seed,
    )
    encoded_df = encoder.transform(train.rows)
    features = encoder.state()["features"]
    levels = encoder.state()["levels"]
    n_cells = (
        TREES_AT_ONCE * settings.widest_level * len(features) * estimator.getMaxBins()
    )
    is_small = train.n_rows <= MAX_MLLIB_ROWS and settings.n_levels <= MAX_MLLIB_LEVELS
    if is_small or not 0 < n_cells <= MAX_HISTOGRAM_CELLS:
        return PipelineModel([encoder, estimator.fit(encoded_df)])

    params = BoostingParams(
        n_trees=settings.n_trees,
        max_depth=settings.depth_limit,
        learning_rate=settings.learning_rate,
        row_share=settings.row_share,
        n_candidates=math.ceil(settings.column_share * len(features)),
        min_leaf_weight=max(
            settings.min_leaf_rows,
            math.ceil(estimator.getMinWeightFractionPerNode() * train.n_rows),
        ),
        n_bins=estimator.getMaxBins(),
        is_unordered=[name in levels for name in features],
        seed=seed,
    )
    mllib_params = {
        param.name: estimator.getOrDefault(param)
        for param in estimator.params
        if estimator.isSet(param)
    }
    return PipelineModel(
        [encoder, fit_pipelined_boosting(encoded_df, params, mllib_params)]
    )


def get_tree_count(model: PipelineModel) -> int | None:
    """Return the number of trees in a model from `fit_boosted`, or None if the model is not tree-based."""
    classifier = model.stages[-1]
    return (
        classifier.n_trees
        if isinstance(classifier, BoostedTrees)
        else getattr(classifier, "getNumTrees", None)
    )


def score(
    models: Mapping[str, PipelineModel],
    rows: DataFrame,
    keep: Sequence[str] = (ID_COL, LABEL_COL),
    ensemble: str | None = None,
) -> DataFrame:
    """Return the positive-class probability `p` for every row and model, in a single pass over the data.

    If `ensemble` is given, the unweighted mean of the models' probabilities is added under that model name.
    """
    scored_df = rows
    score_cols = {name: f"_p{position}" for position, name in enumerate(models)}
    for name, model in models.items():
        scored_df = model.transform(scored_df).select(
            *scored_df.columns,
            vector_to_array("probability")[1].alias(score_cols[name]),
        )
    scores = {name: F.col(column) for name, column in score_cols.items()}
    if ensemble:
        scores[ensemble] = sum_columns(scores.values()) / len(models)
    return scored_df.select(
        *keep, explode_records(record(model=name, p=p) for name, p in scores.items())
    )


def as_linear_model(model: PipelineModel) -> LinearModel:
    """Return the terms and coefficients of a model from `fit_logistic`, with the intercept first."""
    return model.stages[-1].linear_model()


def as_tree_model(spark: SparkSession, model: PipelineModel) -> trees.TreeModel:
    """Convert a model from `fit_boosted` to a `TreeModel` over the original columns, with leaf values in log-odds.

    MLlib only exposes its nodes through a saved model. Its probability is the sigmoid of twice the weighted sum
    of the trees, so leaf values are doubled.
    """
    encoder, classifier = model.stages
    features = encoder.state()["features"]
    levels = encoder.state()["levels"]
    if isinstance(classifier, BoostedTrees):
        return trees.TreeModel.from_nodes(classifier.nodes(features, levels))
    path = f"{create_scratch_folder(spark, 'trees')}/model"
    tree_weights = classifier.treeWeights
    classifier.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData")

    nodes = []
    for tree_id, data in collect_bounded(nodes_df, trees.MAX_NODES, "tree nodes"):
        node_id, left_id, right_id = (
            tree_id * trees.MAX_NODES + local_id
            for local_id in (data.id, data.leftChild, data.rightChild)
        )
        leaf_value = 2 * tree_weights[tree_id] * data.prediction
        node = trees.Node(
            node_id,
            data.id == 0,
            trees.LEAF,
            "",
            0.0,
            (),
            False,
            node_id,
            node_id,
            data.rawCount,
            leaf_value,
        )
        if data.leftChild >= 0:
            feature, split = (
                features[data.split.featureIndex],
                data.split.leftCategoriesOrThreshold,
            )
            node = node._replace(
                feature=feature, left_id=left_id, right_id=right_id, leaf_value=0.0
            )
            if feature in levels:
                left_levels = [
                    levels[feature][int(index) - 1] for index in split if index > 0
                ]
                node = node._replace(
                    kind=trees.CATEGORICAL,
                    left_levels=left_levels,
                    null_left=0 in split,
                )
            else:
                node = node._replace(
                    kind=trees.NUMERIC,
                    threshold=split[0],
                    null_left=TREE_NULL_VALUE <= split[0],
                )
        nodes.append(node)
    return trees.TreeModel.from_nodes(nodes)
