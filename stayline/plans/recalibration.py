"""Fit, save and apply isotonic calibrators that convert inflated scores into churn probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.domain import ID_COL, LABEL_COL, SEED, SPLIT_COL
from stayline.models.isotonic import IsotonicCalibrator, fit_isotonic_pools
from stayline.operators.evaluation import filter_labelled
from stayline.operators.sampling import (
    TEST,
    TEST_FRACTION,
    TRAIN,
    filter_split,
    stratified_split_by,
)
from stayline.sources.scratch import checkpoint
from stayline.sources.workspace import Workspace

CORRECTIONS = "recalibration/corrections"
SCORES = "recalibration/scores"
GAINS = "recalibration/gains"


def run_recalibration(
    workspace: Workspace,
    scores: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a calibrator per model, calibrate all scores, and return the Brier scores on held-out rows.

    `scores` has one row per subscriber and model. Each model's labelled rows are split, stratified by label. The
    calibrator is fitted on the training split, and the Brier score before and after calibration is computed on the test
    split. Unlabelled rows are calibrated but not used for fitting or evaluation.
    """
    raw_scores = checkpoint(scores.select(ID_COL, "model", LABEL_COL, "p"))
    labelled_df = checkpoint(
        stratified_split_by(filter_labelled(raw_scores), ["model"], test_fraction, seed)
    )
    workspace.write(CORRECTIONS, fit_isotonic_pools(filter_split(labelled_df, TRAIN)))

    unlabelled_df = raw_scores.filter(
        F.col(LABEL_COL).isNull() | ~F.col(LABEL_COL).isin(0, 1)
    )
    calibrated_df = workspace.write(
        SCORES,
        apply_calibration(
            workspace, labelled_df.unionByName(unlabelled_df, allowMissingColumns=True)
        ),
    )
    brier_scores = [
        F.avg(
            F.when(F.col(SPLIT_COL) == TEST, (F.col(score_col) - F.col(LABEL_COL)) ** 2)
        ).alias(name)
        for name, score_col in (("brier_before", "p"), ("brier_after", "calibrated_p"))
    ]
    split_counts = [
        F.count_if(F.col(SPLIT_COL) == name).alias(f"n_{name}")
        for name in (TRAIN, TEST)
    ]
    return workspace.write(
        GAINS, calibrated_df.groupBy("model").agg(*split_counts, *brier_scores)
    )


def apply_calibration(workspace: Workspace, scores: DataFrame) -> DataFrame:
    """Add `calibrated_p` using the saved calibrators without refitting; null for models with no calibrator."""
    return scores.withColumn(
        "calibrated_p",
        IsotonicCalibrator.from_pools(workspace.read(CORRECTIONS)).apply(),
    )
