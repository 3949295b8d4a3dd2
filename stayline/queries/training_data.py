"""Feature engineering, labelling, train/test splits, feature selection and class balancing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.domain import ID_COL, LABEL_COL, SNAPSHOT_DATE_COL, SPLIT_COL
from stayline.models.encoding import DesignEncoder
from stayline.models.importance import FOREST_TREES
from stayline.models.preparation import FeaturePreprocessor
from stayline.models.terms import numeric_features, text_features
from stayline.operators import features, redundancy, sampling
from stayline.operators.balancing import filter_minority_rows
from stayline.operators.neighbours import (
    APPROXIMATE_SEARCH_RADIUS_RATIO,
    nearest_neighbours,
)
from stayline.plans import datasets
from stayline.plans.figures import log_metrics
from stayline.plans.merge import PANEL, SUBSCRIBERS
from stayline.plans.monitoring import run_drift
from stayline.queries.inputs import QueryInputs

BACKFILL_SPECS = tuple(
    features.SnapshotSpec(date(2024, month, 1), window_days=180)
    for month in (10, 11, 12)
)


def horizon_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each active subscriber by whether they churn within 90 days."""
    return QueryInputs(spark, data_dir).population.select(ID_COL, LABEL_COL)


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each active subscriber's usage over the 90 days before the snapshot date."""
    inputs = QueryInputs(spark, data_dir)
    return features.window_features(inputs.population, inputs.panel, inputs.spec)


def period_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active subscriber's month-over-month change in five usage measures."""
    inputs = QueryInputs(spark, data_dir)
    return features.period_deltas(inputs.population, inputs.panel, inputs.spec)


def leak_free_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the snapshot's recency feature with recency computed only from data known before the snapshot date."""
    inputs = QueryInputs(spark, data_dir)
    return features.leak_free_recency(inputs.population, inputs.usage, inputs.spec)


def build_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged tables, then use them to build, write and return the snapshot."""
    inputs = QueryInputs(spark, data_dir)
    return datasets.run_snapshot(
        inputs.workspace(
            "snapshot", {SUBSCRIBERS.name: inputs.subscribers, PANEL.name: inputs.panel}
        )
    )


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshots for three dates with a 180-day lookback window, for out-of-time validation."""
    inputs = QueryInputs(spark, data_dir)
    workspace = inputs.workspace(
        "backfill", {SUBSCRIBERS.name: inputs.subscribers, PANEL.name: inputs.panel}
    )
    return datasets.run_backfill(workspace, BACKFILL_SPECS)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    reference_spec: features.SnapshotSpec = BACKFILL_SPECS[0],
    current_spec: features.SnapshotSpec = BACKFILL_SPECS[-1],
) -> DataFrame:
    """Measure each feature's drift between two snapshot dates using the population stability index (PSI)."""
    inputs = QueryInputs(spark, data_dir)
    workspace = inputs.workspace(
        "drift", {SUBSCRIBERS.name: inputs.subscribers, PANEL.name: inputs.panel}
    )
    snapshots = datasets.run_backfill(workspace, [reference_spec, current_spec])
    return run_drift(
        workspace,
        *(
            snapshots.filter(F.col(SNAPSHOT_DATE_COL) == spec.day)
            for spec in (reference_spec, current_spec)
        )
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot's stratified 70/30 split and return each subscriber's train/test assignment."""
    inputs = QueryInputs(spark, data_dir)
    return datasets.run_split(inputs.workspace("split", {"snapshot": inputs.snapshot}))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the subscribers in the training set to five stratified folds."""
    return sampling.assign_stratified_folds(
        sampling.filter_split(QueryInputs(spark, data_dir).split_labels, sampling.TRAIN)
    )


def fixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample of 150 test subscribers used in both the risk and model comparison reports."""
    test_df = sampling.filter_split(
        QueryInputs(spark, data_dir).split_labels, sampling.TEST
    )
    return sampling.sample_fixed_size(test_df).select(ID_COL, "draw_no", LABEL_COL)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the snapshot's missing values from the training set and log the fitted preprocessor state."""
    inputs = QueryInputs(spark, data_dir)
    preprocessor = FeaturePreprocessor().fit(inputs.train)
    log_metrics("preparation", preprocessor.state())
    imputed_df = preprocessor.transform(inputs.split)
    return imputed_df.select(
        ID_COL, SPLIT_COL, *imputed_df.drop(ID_COL, SPLIT_COL).columns
    )


def select_features(
    spark: SparkSession, data_dir: str, forest_trees: int = FOREST_TREES
) -> DataFrame:
    """Select features, write the train, test and importance tables, and return each feature's selection status."""
    inputs = QueryInputs(spark, data_dir)
    return datasets.run_selection(
        inputs.workspace("selection", {"train": inputs.train, "test": inputs.test}),
        forest_trees,
    )


def feature_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's variance inflation and most rank-correlated feature on the imputed training set."""
    train_df = QueryInputs(spark, data_dir).train
    imputed_df = FeaturePreprocessor().fit(train_df).transform(train_df)
    return redundancy.feature_redundancy(imputed_df, numeric_features(imputed_df))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the linear models' standardised, one-hot encoded design matrix, with one row per subscriber and term."""
    inputs = QueryInputs(spark, data_dir)
    return (
        DesignEncoder()
        .fit(inputs.train_selected)
        .long_form(inputs.selected, ID_COL, SPLIT_COL)
        .select(ID_COL, "term", SPLIT_COL, "value")
    )


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each minority-class training row."""
    return nearest_neighbours(
        filter_minority_rows(QueryInputs(spark, data_dir).train_selected)
    )


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `minority_neighbours` by skipping cells near the edge of each row's search radius."""
    minority_df = filter_minority_rows(QueryInputs(spark, data_dir).train_selected)
    return nearest_neighbours(minority_df, reach_share=APPROXIMATE_SEARCH_RADIUS_RATIO)


def balance_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the balanced training set and the balancing comparison, and return each row with its provenance."""
    inputs = QueryInputs(spark, data_dir)
    balanced_df = datasets.run_balancing(
        inputs.workspace("balancing", {"train_selected": inputs.train_selected})
    )
    numerics = F.array(*numeric_features(balanced_df)).alias("numerics")
    provenance_cols = (
        "base_id",
        "copy_no",
        "is_synthetic",
        LABEL_COL,
        "neighbour_id",
        "gap",
    )
    return balanced_df.select(*provenance_cols, numerics, *text_features(balanced_df))
