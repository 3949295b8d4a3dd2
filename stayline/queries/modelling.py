"""Model training, comparison, scoring and explanation.

Models are trained at full size by default. Within a Spark application, queries reuse any classifier that has
already been fitted on the same rows with the same hyperparameters.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.domain import ENSEMBLE_MEMBERS, ID_COL, LABEL_COL, SNAPSHOT_DATE_COL
from stayline.functions.values import union_all
from stayline.models import importance, validation
from stayline.models.classifiers import (
    BOOSTING_PRESETS,
    TrainingSet,
    as_linear_model,
    fit_logistic,
)
from stayline.models.linear import LinearModel, sigmoid
from stayline.models.trees import parse_tree_models
from stayline.operators.bounded import join_lookup, create_literal_df
from stayline.operators.features import SnapshotSpec
from stayline.operators.ordering import top_n_per_group
from stayline.operators.sampling import N_FOLDS, SAMPLE_SIZE
from stayline.plans import out_of_time, rankings, reports, training, tuning
from stayline.plans.fits import Presets
from stayline.plans.merge import PANEL, SUBSCRIBERS
from stayline.queries.inputs import QueryInputs
from stayline.sources.scratch import get_application_folder
from stayline.sources.workspace import Workspace

STORED_LINEAR_MODEL = "stored_linear"

# The latest month start whose 90-day labels are fully observed by the default snapshot date.
EARLIER_DATE = date(2024, 9, 1)


def forest_importance(
    spark: SparkSession, data_dir: str, n_trees: int = importance.FOREST_TREES
) -> DataFrame:
    """Rank the selected features by permutation and impurity importance in a class-balanced random forest."""
    return importance.forest_importance(
        TrainingSet.of(QueryInputs(spark, data_dir).train_selected), n_trees
    )


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the selected features by standardised coefficient in a class-balanced logistic regression."""
    return importance.coefficient_importance(
        TrainingSet.of(QueryInputs(spark, data_dir).train_selected)
    )


def importance_agreement(
    spark: SparkSession, data_dir: str, n_trees: int = importance.FOREST_TREES
) -> DataFrame:
    """Measure pairwise agreement between the impurity, permutation and logistic coefficient rankings."""
    inputs = QueryInputs(spark, data_dir)
    return rankings.run_importance_agreement(
        inputs.workspace("rankings", {"train": inputs.train}), n_trees
    )


def balancing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a logistic regression with and without oversampling."""
    return validation.compare_balancing_methods(
        QueryInputs(spark, data_dir).train_selected
    )


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularised logistic baseline's coefficients, or no rows if the training set lacks either class."""
    train = TrainingSet.of(QueryInputs(spark, data_dir).train_selected)
    terms = as_linear_model(fit_logistic(train)).terms if train.has_both_labels else []
    rows = [(term.term, term.weight, train.n_rows) for term in terms]
    return create_literal_df(
        spark, rows, "term string, coefficient double, n_train long"
    )


def tune_boosted_models(
    spark: SparkSession,
    data_dir: str,
    n_draws: int = validation.N_SEARCH_CANDIDATES,
    n_folds: int = N_FOLDS,
    grids: Mapping[str, validation.ParamGrid] = validation.SEARCH_GRIDS,
    ledger_folder: str | None = None,
) -> DataFrame:
    """Tune both boosted models by random search, refit and test the best candidates, and return one row per candidate.

    Fits already in the trial log (`ledger_folder`) are skipped. The default log is scoped to the Spark application.
    """
    trial_log_dir = ledger_folder or get_application_folder(spark, "search")
    return tuning.run_tuning(
        _create_tuning_workspace(QueryInputs(spark, data_dir)),
        n_draws,
        n_folds,
        grids,
        ledger_folder=trial_log_dir,
    )


def short_boosted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first two `tune_boosted_models` candidates on two folds with full tree counts: 10 fits instead of 302."""
    return tune_boosted_models(spark, data_dir, n_draws=2, n_folds=2)


def resumable_search(
    spark: SparkSession,
    data_dir: str,
    n_draws: int = validation.N_SEARCH_CANDIDATES,
    n_folds: int = N_FOLDS,
    grids: Mapping[str, validation.ParamGrid] = validation.SEARCH_GRIDS,
    ledger_folder: str | None = None,
    max_fits: int | None = None,
    keep_share: float = 1.0,
) -> DataFrame:
    """Resume the search for up to `max_fits` fits and return the trial log: one row per completed candidate and fold.

    If `keep_share` is below 1, only that fraction of the candidates advances after each fold.
    """
    workspace = _create_tuning_workspace(QueryInputs(spark, data_dir))
    trial_log_dir = ledger_folder or get_application_folder(spark, "search")
    options = {
        "ledger_folder": trial_log_dir,
        "max_fits": max_fits,
        "keep_share": keep_share,
    }
    tuning.run_tuning(workspace, n_draws, n_folds, grids, **options)
    return workspace.read(tuning.TRIALS).drop("seconds")


def out_of_time_validation(
    spark: SparkSession,
    data_dir: str,
    train_date: date = EARLIER_DATE,
    validation_date: date = SnapshotSpec.day,
    presets: Presets = BOOSTING_PRESETS,
) -> DataFrame:
    """Train the main model on the `train_date` snapshot without temporal leakage and return scores for both dates."""
    inputs = QueryInputs(spark, data_dir)
    workspace = inputs.workspace(
        "validation", {SUBSCRIBERS.name: inputs.subscribers, PANEL.name: inputs.panel}
    )
    metrics = out_of_time.run_out_of_time(
        workspace, SnapshotSpec(train_date), SnapshotSpec(validation_date), presets
    )
    metrics_by_date = metrics.select(SNAPSHOT_DATE_COL, "n_trees", "roc_auc", "pr_auc")
    scores = join_lookup(
        workspace.read(out_of_time.SCORES), metrics_by_date, [SNAPSHOT_DATE_COL]
    )
    return scores.select(
        SNAPSHOT_DATE_COL,
        ID_COL,
        LABEL_COL,
        "in_train",
        "n_trees",
        "numerics",
        "p",
        "roc_auc",
        "pr_auc",
    )


def train_and_compare_models(
    spark: SparkSession, data_dir: str, presets: Presets = BOOSTING_PRESETS
) -> DataFrame:
    """Fit four classifiers from scratch on the balanced training set, save them and return their test metrics."""
    return training.run_training(
        _create_training_workspace(QueryInputs(spark, data_dir)), presets, refit=True
    )


def trained_model_calibration(
    spark: SparkSession, data_dir: str, presets: Presets = BOOSTING_PRESETS
) -> DataFrame:
    """Write the four models' test set calibration and return it with their minimum-cost thresholds."""
    return training.run_calibration(
        _create_training_workspace(QueryInputs(spark, data_dir)), presets
    ).drop("settings")


def batch_scoring(
    spark: SparkSession, data_dir: str, presets: Presets = BOOSTING_PRESETS
) -> DataFrame:
    """Save and reload the four models, then score every active subscriber with each."""
    inputs = QueryInputs(spark, data_dir)
    return training.run_scoring(
        inputs.trained_workspace(ENSEMBLE_MEMBERS, presets), inputs.split
    )


def export_risk_report(
    spark: SparkSession, data_dir: str, presets: Presets = BOOSTING_PRESETS
) -> DataFrame:
    """Write the retention team's risk report, then read back and return its customer records."""
    inputs = QueryInputs(spark, data_dir)
    sections = reports.run_risk_report(
        _create_training_workspace(inputs),
        inputs.catalogue,
        inputs.table("phrase_book"),
        presets,
    )
    return top_n_per_group(
        sections["customers"], [], [F.desc("p"), ID_COL], SAMPLE_SIZE
    ).select(
        ID_COL,
        "rank",
        "p",
        "risk_tier",
        F.col("top_factors.feature").alias("top_features"),
        F.col("top_factors.shap_value").alias("top_impacts"),
        "explanation",
        *[
            sections["overview"].select(name).scalar().alias(name)
            for name in ("total_customers", "avg_probability")
        ],
    )


def export_model_comparison(
    spark: SparkSession, data_dir: str, presets: Presets = BOOSTING_PRESETS
) -> DataFrame:
    """Write the model comparison report, then read it back and return one row per customer and model."""
    inputs = QueryInputs(spark, data_dir)
    sections = reports.run_comparison_report(
        _create_training_workspace(inputs), inputs.catalogue, presets
    )
    predictions = sections["customers"].select(
        "*", F.explode("predictions").alias("model", "prediction")
    )
    return predictions.select(
        ID_COL,
        "model",
        "prediction.p",
        "prediction.threshold",
        "prediction.predicted_class",
        "votes_churn",
        "all_agree",
        F.col("prediction.top_factors.feature").alias("top_features"),
        sections["meta"].select("test_set_size").scalar().alias("test_set_size"),
    )


def stored_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every active subscriber with the imported linear and tree models."""
    inputs = QueryInputs(spark, data_dir)
    models = {
        STORED_LINEAR_MODEL: LinearModel.from_table(inputs.table("linear_terms")),
        **parse_tree_models(inputs.table("tree_nodes")),
    }
    margins = union_all(
        model.margins(inputs.snapshot).withColumn("model", F.lit(name))
        for name, model in models.items()
    )
    return margins.select(
        ID_COL, "model", "margin", sigmoid(F.col("margin")).alias("p")
    )


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imported tree models' exact Shapley values for every active subscriber."""
    inputs = QueryInputs(spark, data_dir)
    empty_df = create_literal_df(
        spark,
        [],
        f"{ID_COL} long, model string, feature string, shap_value double, base_value double",
    )
    models = parse_tree_models(inputs.table("tree_nodes"))
    attribution_dfs = [
        model.attributions(inputs.snapshot).withColumn("model", F.lit(name))
        for name, model in models.items()
    ]
    return union_all([empty_df, *attribution_dfs])


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imported linear model's attributions per active subscriber, with the training set as background."""
    inputs = QueryInputs(spark, data_dir)
    return LinearModel.from_table(inputs.table("linear_terms")).attributions(
        inputs.split, inputs.train
    )


def _create_training_workspace(inputs: QueryInputs) -> Workspace:
    return inputs.workspace(
        "training",
        {
            "train_balanced": inputs.train_balanced,
            "test_selected": inputs.test_selected,
        },
    )


def _create_tuning_workspace(inputs: QueryInputs) -> Workspace:
    return inputs.workspace(
        "tuning",
        {
            "train_selected": inputs.train_selected,
            "test_selected": inputs.test_selected,
        },
    )
