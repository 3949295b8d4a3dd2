"""Model evaluation and risk queries over the backtest score log."""

from pyspark.sql import DataFrame, SparkSession

from stayline.domain import DECISION_THRESHOLD, ENSEMBLE_MEMBERS, ID_COL, SPLIT_COL
from stayline.operators import evaluation, risk, voting
from stayline.operators.bounded import join_lookup
from stayline.operators.ordering import SlicedOrder
from stayline.plans import recalibration
from stayline.plans.scores import run_threshold_study
from stayline.queries.inputs import QueryInputs
from stayline.sources.scratch import checkpoint
from stayline.sources.workspace import Workspace

VOTING_MODELS = (*ENSEMBLE_MEMBERS, "forest")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact recall, precision, F1, ROC AUC and average precision for each model."""
    return evaluation.classification_metrics(_compute_score_steps(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and average precision from a histogram of bounded size."""
    return evaluation.approx_ranking_metrics(QueryInputs(spark, data_dir).scores)


def best_model_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best models for each metric."""
    return evaluation.best_model_per_metric(classification_metrics(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each model."""
    return evaluation.roc_curve(_compute_score_steps(spark, data_dir)).drop("n_points")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve for each model."""
    return evaluation.pr_curve(_compute_score_steps(spark, data_dir)).drop("n_points")


def curve_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC and precision-recall curves to 150 points."""
    return evaluation.build_downsampled_curves(_compute_score_steps(spark, data_dir))


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reliability table and Brier score for each model."""
    return evaluation.calibration_table(QueryInputs(spark, data_dir).scores)


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calibrated churn probabilities with each model's held-out Brier score before and after calibration."""
    workspace = Workspace.temporary(spark, "recalibration")
    calibration_metrics = recalibration.run_recalibration(
        workspace, QueryInputs(spark, data_dir).scores
    )
    scores = join_lookup(
        workspace.read(recalibration.SCORES), calibration_metrics, ["model"]
    )
    return scores.select(
        ID_COL, "model", SPLIT_COL, "p", "calibrated_p", "brier_before", "brier_after"
    )


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored mapping from score ranges to churn rates used by `recalibrate_scores`."""
    workspace = Workspace.temporary(spark, "recalibration")
    recalibration.run_recalibration(workspace, QueryInputs(spark, data_dir).scores)
    return workspace.read(recalibration.CORRECTIONS)


def confusion_cost(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix and cost at the given decision threshold."""
    return evaluation.confusion_at_threshold(
        QueryInputs(spark, data_dir).scores, threshold
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and costs at 91 thresholds."""
    return evaluation.threshold_sweep(QueryInputs(spark, data_dir).scores)


def threshold_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write calibration and cost curves, and return each model's minimum-cost threshold for three cost ratios."""
    return run_threshold_study(
        Workspace.temporary(spark, "thresholds"), QueryInputs(spark, data_dir).scores
    )


def soft_voting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average three models' scores into an equally weighted ensemble score."""
    return voting.soft_vote(QueryInputs(spark, data_dir).scores)


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each subscriber a risk tier and decision flag from the main model's score."""
    return risk.with_risk_tiers(
        QueryInputs(spark, data_dir).main_scores.select(ID_COL, "p")
    )


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the subscriber count, mean score and risk tier distribution for each model."""
    return risk.portfolio_overview(QueryInputs(spark, data_dir).scores)


def top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-risk flagged subscribers for each model."""
    return risk.get_top_risk_scores(QueryInputs(spark, data_dir).scores)


def subscriber_lookup(
    spark: SparkSession, data_dir: str, search: str = " 77 "
) -> DataFrame:
    """Return all scores for subscribers whose ID contains the search text."""
    return risk.find_subscribers(QueryInputs(spark, data_dir).scores, search)


def model_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four models' votes for each subscriber, using each model's minimum-cost threshold."""
    scores = checkpoint(QueryInputs(spark, data_dir).scores.drop("scored_at"))
    return voting.model_votes(scores, voting.own_thresholds(scores, VOTING_MODELS))


def agreement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often the four models agree, split three to one, or tie."""
    return voting.agreement_summary(model_votes(spark, data_dir), len(VOTING_MODELS))


def model_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscribers for whom the two boosted models predict different classes."""
    boosted_models = list(voting.BOOSTED_PAIR.values())
    latest_scores = QueryInputs(spark, data_dir).scores
    scores = checkpoint(
        latest_scores.filter(latest_scores.model.isin(boosted_models)).drop("scored_at")
    )
    return voting.disagreements(scores, voting.own_thresholds(scores, boosted_models))


def _compute_score_steps(spark: SparkSession, data_dir: str) -> SlicedOrder:
    return evaluation.count_labels_by_score(QueryInputs(spark, data_dir).scores)
