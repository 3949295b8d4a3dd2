"""Out-of-time validation of the main model.

A random split trains and tests on the same date, and the standard snapshot's recency feature leaks future calls; both
inflate the metrics. Here recency is derived only from billed call minutes, all fitting uses the earlier snapshot, and
the later snapshot is only scored.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.domain import ID_COL, LABEL_COL, MAIN_MODEL, SNAPSHOT_DATE_COL
from stayline.errors import ValidationError
from stayline.models.classifiers import BOOSTING_PRESETS, score
from stayline.models.terms import numeric_features
from stayline.operators.evaluation import classification_metrics, count_labels_by_score
from stayline.operators.features import SnapshotSpec, leak_free_snapshot
from stayline.operators.sampling import TEST, TRAIN
from stayline.plans import datasets
from stayline.plans.fits import Presets, load_or_fit
from stayline.plans.merge import PANEL, SUBSCRIBERS
from stayline.plans.training import prepared_for
from stayline.session import run_concurrently
from stayline.sources.workspace import Workspace

OUTPUT_FOLDER = "out_of_time"
SCORES = f"{OUTPUT_FOLDER}/scores"
METRICS_BY_DATE = f"{OUTPUT_FOLDER}/metrics"


def run_out_of_time(
    workspace: Workspace,
    earlier: SnapshotSpec,
    later: SnapshotSpec,
    presets: Presets = BOOSTING_PRESETS,
) -> DataFrame:
    """Train on the earlier snapshot, write the scores for both dates, and return metrics and settings per date.

    The earlier date is evaluated on its test split and the later date on all subscribers active then; `in_train` flags
    those in the training split. Outputs go under `out_of_time/`, so the workspace's own tables and models are
    unaffected. Raises if the earlier snapshot's label horizon ends after the later date.
    """
    if (horizon_end := earlier.day + timedelta(earlier.horizon_days)) > later.day:
        raise ValidationError(
            f"The labels of {earlier.day} are known only on {horizon_end}, after {later.day}"
        )
    spark = workspace.spark
    subscribers = workspace.read(SUBSCRIBERS.name)
    panel = workspace.read(PANEL.name)
    train_workspace = Workspace(
        spark, workspace.path(f"{OUTPUT_FOLDER}/training"), workspace.model_root
    )
    _, later_df = run_concurrently(
        spark,
        lambda: train_workspace.write(
            "snapshot", leak_free_snapshot(subscribers, panel, earlier)
        ),
        lambda: leak_free_snapshot(subscribers, panel, later),
    )
    datasets.run_split(train_workspace)
    datasets.run_selection(train_workspace, forest_trees=0)
    datasets.run_balancing(train_workspace, compare=False)
    fitted_models = load_or_fit(train_workspace, [MAIN_MODEL], presets)

    prepared_df = prepared_for(
        fitted_models, train_workspace, train_workspace.read(TEST).unionByName(later_df)
    )
    numerics = F.array(
        *[F.col(name).cast("double") for name in numeric_features(prepared_df)]
    )
    scored_df = score(
        fitted_models.models,
        prepared_df.withColumn("numerics", numerics),
        [SNAPSHOT_DATE_COL, ID_COL, LABEL_COL, "numerics"],
    )
    train_ids = train_workspace.read(TRAIN).select(
        ID_COL, F.lit(True).alias("in_train")
    )
    scores = workspace.write(
        SCORES, scored_df.join(train_ids, ID_COL, "left").fillna({"in_train": False})
    )
    metrics = classification_metrics(
        count_labels_by_score(scores, [SNAPSHOT_DATE_COL, "model"])
    )
    return workspace.write(
        METRICS_BY_DATE, metrics.join(fitted_models.identities(spark), "model")
    )
