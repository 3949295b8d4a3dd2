"""Monotonic probability calibration by isotonic regression (Ayer et al. 1955).

Models trained on class-balanced data overestimate risk. The pool adjacent violators algorithm (PAVA) merges adjacent
scores until the positive rate is strictly increasing. The result does not depend on merge order, so each slice of a
model's sorted scores is pooled in a separate task, and adjacent slices are then merged and pooled again. Strictly
increasing rates must be distinct fractions, so n rows yield at most about n^(2/3) pools, and usually near n^(1/3).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.domain import LABEL_COL
from stayline.errors import ModelError
from stayline.operators.bounded import collect_bounded
from stayline.operators.evaluation import filter_labelled
from stayline.operators.ordering import SLICE_COL, SlicedOrder

# Number of adjacent slices merged per task, and the maximum number of pools across all models.
FAN_IN = 64
MAX_POOLS = 1_000_000


def fit_isotonic_pools(scores_df: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Fit an isotonic calibration per model from labelled (model, label, p) rows, returning one row per pool.

    A pool maps its `n_rows` scores from `low` to `high` to `calibrated_p`, their positive rate. Scores are not binned.
    """
    score_groups = filter_labelled(scores_df).groupBy("model", F.col("p").alias("low"))
    score_groups = score_groups.agg(
        F.max("p").alias("high"),
        F.count("*").alias("n_rows"),
        F.sum(LABEL_COL).alias("n_positive"),
    )
    pools_df = SlicedOrder.by_range(score_groups, ["model"], ["low"]).rows
    last_slice = pools_df.agg(F.max(SLICE_COL)).first()[0]
    while True:
        pools_df = pools_df.groupBy("model", SLICE_COL).applyInArrow(
            pool_violators, pools_df.schema.toNullable()
        )
        if not last_slice:
            return pools_df.drop(SLICE_COL).withColumn(
                "calibrated_p", F.col("n_positive") / F.col("n_rows")
            )
        pools_df = pools_df.withColumn(
            SLICE_COL, (F.col(SLICE_COL) / fan_in).cast("int")
        )
        last_slice = last_slice // fan_in


def pool_violators(pools: pa.Table) -> pa.Table:
    """Merge adjacent pools until the positive rate is strictly increasing."""
    pools = pools.sort_by("low")
    n_rows, n_positive, starts = (
        pools["n_rows"].to_numpy(),
        pools["n_positive"].to_numpy(),
        np.arange(len(pools)),
    )
    while len(
        run_starts := np.flatnonzero(np.diff(n_positive / n_rows, prepend=-1) > 0)
    ) < len(starts):
        n_rows = np.add.reduceat(n_rows, run_starts)
        n_positive = np.add.reduceat(n_positive, run_starts)
        starts = starts[run_starts]
    merged = {name: pools[name].take(starts) for name in pools.column_names}
    high = np.maximum.reduceat(pools["high"].to_numpy(), starts)
    return pa.table(merged | {"high": high, "n_rows": n_rows, "n_positive": n_positive})


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Per-model calibration curves, stored as ascending scores and their calibrated probabilities."""

    knots: Mapping[str, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def from_pools(cls, pools_df: DataFrame) -> Self:
        """Load the output of `fit_isotonic_pools`. Raise `ModelError` if a calibration curve is not monotonic."""
        points: dict[str, list[tuple[float, float]]] = {}
        rows = collect_bounded(
            pools_df.select("model", "low", "high", "calibrated_p"),
            MAX_POOLS,
            "pools of scores",
        )
        for model, low, high, calibrated_p in sorted(rows):
            points.setdefault(model, []).extend(
                [(low, calibrated_p), (high, calibrated_p)]
            )
        if non_monotonic_models := [
            model
            for model, pairs in points.items()
            if not (np.diff(pairs, axis=0) >= 0).all()
        ]:
            raise ModelError(
                f"The corrections of {non_monotonic_models} do not keep the order of scores"
            )
        return cls(
            {model: tuple(np.array(pairs).T.copy()) for model, pairs in points.items()}
        )

    def apply(
        self, model_col: Column | str = "model", score_col: Column | str = "p"
    ) -> Column:
        """Return the calibrated score: linear between pools, clamped at both ends, and null for an unknown model."""
        knots = self.knots

        @F.pandas_udf("double")
        def calibrate(
            batches: Iterator[tuple[pd.Series, pd.Series]],
        ) -> Iterator[pd.Series]:
            for models, scores in batches:
                result = np.full(len(scores), np.nan)
                for model_name, indices in scores.groupby(models).indices.items():
                    if model_name in knots:
                        result[indices] = _interpolate(
                            scores.to_numpy(float)[indices], *knots[model_name]
                        )
                yield pd.Series(result)

        return calibrate(model_col, score_col)


def _interpolate(
    scores: np.ndarray, knots: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Interpolate linearly like `np.interp`, but without its slope overflow between very close knots."""
    scores = scores.clip(knots[0], knots[-1])
    upper = np.searchsorted(knots, scores).clip(1, len(knots) - 1)
    width = knots[upper] - knots[upper - 1]
    fraction = (knots[upper] - scores) / np.where(width > 0, width, 1)
    return np.maximum(
        values[upper] - fraction * (values[upper] - values[upper - 1]),
        values[upper - 1],
    )
