"""Compare three feature importance rankings and measure their agreement.

A feature that ranks highly by impurity, permutation and linear coefficient is a robust finding. One that ranks highly
only in the tree-based methods acts through thresholds or interactions, and one that ranks highly only by impurity may
simply have high cardinality.
"""

import itertools

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame

from stayline.domain import SEED
from stayline.functions.tails import student_t_two_sided_p_value
from stayline.models.classifiers import TrainingSet
from stayline.models.importance import (
    FOREST_TREES,
    coefficient_importance,
    forest_importance,
)
from stayline.models.preparation import FeaturePreprocessor, CorrelationFeatureSelector
from stayline.operators.bounded import create_literal_df
from stayline.operators.sampling import TRAIN
from stayline.session import run_concurrently
from stayline.sources.workspace import Workspace

RANKINGS = "importance/rankings"
AGREEMENT = "importance/agreement"
TOP_TERMS = 5

RANKING_SCHEMA = (
    "method string, term string, importance double, rank int, mean_rank double"
)
AGREEMENT_SCHEMA = (
    "method_1 string, method_2 string, n_trees int, terms array<string>, values_1 array<double>, "
    "values_2 array<double>, spearman double, p_value double, shared_top array<string>"
)


def run_importance_agreement(
    workspace: Workspace, n_trees: int = FOREST_TREES, seed: int = SEED
) -> DataFrame:
    """Rank terms on the training split by each method, write the ranks, and return the agreement per pair of methods.

    Features that selection removes only through its fixed exclusion list are ranked too, so the list can be validated.
    The feature selection outputs are not modified. Both output tables are empty unless both classes are present.
    """
    spark = workspace.spark
    train_df = workspace.read(TRAIN)
    prepared_df = (
        Pipeline(
            stages=[
                FeaturePreprocessor(),
                CorrelationFeatureSelector(always_dropped=()),
            ]
        )
        .fit(train_df)
        .transform(train_df)
    )
    importances = compute_term_importances(TrainingSet.of(prepared_df), n_trees, seed)
    ranks = importances.rank(ascending=False, method="first")
    mean_ranks = importances.rank(ascending=False)
    rankings = [
        (
            method,
            term,
            importances.at[term, method],
            int(ranks.at[term, method]),
            mean_ranks.at[term, method],
        )
        for method, term in itertools.product(importances.columns, importances.index)
    ]
    workspace.write(
        RANKINGS, create_literal_df(spark, rankings, RANKING_SCHEMA).coalesce(1)
    )

    def compare_methods(first: str, second: str) -> tuple:
        array_fields = (
            importances.index.tolist(),
            importances[first].tolist(),
            importances[second].tolist(),
        )
        shared_top = importances.index[
            (ranks[first] <= TOP_TERMS) & (ranks[second] <= TOP_TERMS)
        ].tolist()
        return (
            first,
            second,
            n_trees,
            *array_fields,
            *spearman_correlation(importances[first], importances[second]),
            shared_top,
        )

    agreement_rows = itertools.starmap(
        compare_methods, itertools.combinations(importances.columns, 2)
    )
    return workspace.write(
        AGREEMENT,
        create_literal_df(spark, agreement_rows, AGREEMENT_SCHEMA).coalesce(1),
    )


def compute_term_importances(
    train: TrainingSet, n_trees: int = FOREST_TREES, seed: int = SEED
) -> pd.DataFrame:
    """Return importances with one row per term in code point order and one column per method in alphabetical order."""
    if not train.has_both_labels:
        return pd.DataFrame()
    forest_rows, linear_rows = run_concurrently(
        train.rows.sparkSession,
        lambda: forest_importance(train, n_trees, seed=seed).collect(),
        lambda: coefficient_importance(train).collect(),
    )
    importances_by_method = {
        "coefficient": {row.term: row.abs_coefficient for row in linear_rows},
        "impurity": {row.term: row.rf_importance for row in forest_rows},
        "permutation": {row.term: row.permutation_importance for row in forest_rows},
    }
    return pd.DataFrame(importances_by_method).sort_index()


def spearman_correlation(
    first: pd.Series, second: pd.Series
) -> tuple[float | None, float | None]:
    """Return Spearman's rho and its two-sided p-value; both are None for constant input or fewer than three values."""
    if len(first) < 3 or first.nunique() < 2 or second.nunique() < 2:
        return None, None
    # Centred average ranks are multiples of 0.5, so these sums are exact and perfect correlation gives exactly p = 0.
    x, y = (
        values.rank().to_numpy() - (len(values) + 1) / 2 for values in (first, second)
    )
    sum_xy = x @ y
    sum_sq_product = (x @ x) * (y @ y)
    dof = len(first) - 2
    if sum_xy**2 >= sum_sq_product:
        return float(np.sign(sum_xy)), 0.0
    t_statistic = sum_xy * np.sqrt(dof / (sum_sq_product - sum_xy**2))
    return float(sum_xy / np.sqrt(sum_sq_product)), student_t_two_sided_p_value(
        t_statistic, dof
    )
