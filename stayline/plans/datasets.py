"""Jobs that build training data from the merged tables: snapshot, split, feature selection and class balancing."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from stayline.domain import ID_COL, LABEL_COL, SEED, SNAPSHOT_DATE_COL, SPLIT_COL
from stayline.models.classifiers import TrainingSet
from stayline.models.importance import FOREST_TREES, forest_importance
from stayline.models.preparation import FeaturePreprocessor, CorrelationFeatureSelector
from stayline.models.validation import compare_balancing_methods
from stayline.operators.balancing import oversample, drop_provenance
from stayline.operators.features import SnapshotSpec, snapshot
from stayline.operators.sampling import (
    TEST,
    TEST_FRACTION,
    TRAIN,
    filter_split,
    stratified_split,
)
from stayline.plans.figures import log_metrics, log_label_distribution
from stayline.plans.merge import PANEL, SUBSCRIBERS
from stayline.session import map_concurrently, run_concurrently
from stayline.sources.scratch import checkpoint
from stayline.sources.workspace import Workspace

PREPROCESSING_MODEL_PATH = "models/preparation"
PREPROCESSING_METADATA_PATH = f"{PREPROCESSING_MODEL_PATH}/_learned.json"


def run_snapshot(
    workspace: Workspace, spec: SnapshotSpec = SnapshotSpec()
) -> DataFrame:
    """Overwrite `snapshot` with the features and labels for one date."""
    snapshot_df = workspace.write(
        "snapshot",
        snapshot(workspace.read(SUBSCRIBERS.name), workspace.read(PANEL.name), spec),
    )
    log_label_distribution(f"snapshot {spec.day}", snapshot_df)
    return snapshot_df


def run_backfill(workspace: Workspace, specs: Sequence[SnapshotSpec]) -> DataFrame:
    """Write one `snapshots` partition per date, leaving other partitions unchanged, and return the full table."""
    if len({spec.day for spec in specs}) < len(specs):
        raise ValueError("Each snapshot date can be built only once per run")
    subscribers = workspace.read(SUBSCRIBERS.name)
    panel = workspace.read(PANEL.name)

    def write_snapshot(spec: SnapshotSpec) -> None:
        workspace.write_partition(
            "snapshots", snapshot(subscribers, panel, spec), SNAPSHOT_DATE_COL, spec.day
        )

    map_concurrently(workspace.spark, write_snapshot, specs)
    return workspace.read("snapshots")


def run_split(
    workspace: Workspace, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Overwrite `train` and `test` from the stored snapshot, and return each subscriber's split assignment."""
    split_df = stratified_split(workspace.read("snapshot"), test_fraction, seed)

    def write_split(split_name: str) -> None:
        log_label_distribution(
            split_name, workspace.write(split_name, filter_split(split_df, split_name))
        )

    map_concurrently(workspace.spark, write_split, (TRAIN, TEST))
    return split_df.select(ID_COL, LABEL_COL, SPLIT_COL)


def fit_preprocessing(train_df: DataFrame) -> PipelineModel:
    """Fit the imputation values, category vocabularies and feature selection on the training data."""
    return Pipeline(stages=[FeaturePreprocessor(), CorrelationFeatureSelector()]).fit(
        train_df
    )


def run_selection(workspace: Workspace, forest_trees: int = FOREST_TREES) -> DataFrame:
    """Overwrite `train_selected` and `test_selected`, save the fitted pipeline, and return the selection decisions.

    The feature importance report trains a forest of `forest_trees` trees. Pass 0 to skip it.
    """
    pipeline_model = fit_preprocessing(workspace.read(TRAIN))
    preprocessor, selector = pipeline_model.stages
    log_metrics("preparation", preprocessor.state())
    decisions = selector.decisions(workspace.spark)

    def write_train_outputs() -> None:
        train_df = workspace.write(
            "train_selected", pipeline_model.transform(workspace.read(TRAIN))
        )
        if forest_trees:
            workspace.write_csv(
                "selection/forest_importance",
                forest_importance(TrainingSet.of(train_df), forest_trees),
            )

    run_concurrently(
        workspace.spark,
        write_train_outputs,
        lambda: workspace.write(
            "test_selected", pipeline_model.transform(workspace.read(TEST))
        ),
        lambda: workspace.write_csv("selection/decisions", decisions),
        lambda: pipeline_model.write()
        .overwrite()
        .save(workspace.path(PREPROCESSING_MODEL_PATH)),
    )
    workspace.write_note(
        PREPROCESSING_METADATA_PATH,
        {**preprocessor.state(), "dropped": sorted(selector.state()["dropped"])},
    )
    return decisions


def run_balancing(
    workspace: Workspace,
    compare: bool = True,
    seed: int = SEED,
    reach_share: float = 1.0,
) -> DataFrame:
    """Overwrite `train_balanced`, and return the balanced rows with their provenance columns.

    If `compare` is set, also write a cross-validated comparison with and without oversampling.
    """
    train_df = workspace.read("train_selected")
    log_label_distribution("before balancing", train_df)

    def write_balanced() -> DataFrame:
        balanced_df = checkpoint(
            oversample(train_df, seed=seed, reach_share=reach_share)
        )
        log_label_distribution(
            "after balancing",
            workspace.write("train_balanced", drop_provenance(balanced_df)),
        )
        return balanced_df

    def write_comparison() -> None:
        workspace.write_csv(
            "balancing/comparison",
            compare_balancing_methods(train_df, seed=seed, reach_share=reach_share),
        )

    return (
        run_concurrently(workspace.spark, write_balanced, write_comparison)[0]
        if compare
        else write_balanced()
    )
