"""Detect redundancy among numeric features that pairwise linear correlation misses."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.domain import ID_COL
from stayline.functions.values import explode_records, record
from stayline.operators.bounded import create_literal_df, salted_join
from stayline.operators.correlation import pairwise_moments
from stayline.operators.quantiles import value_counts
from stayline.session import run_concurrently

# Values and correlations that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 9

# Above this R-squared, a feature is treated as a linear combination of the others and has no finite VIF.
MAX_R_SQUARED = 0.999999


def feature_redundancy(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's `r_squared` and `vif` against the others, and its strongest Spearman correlation.

    Each feature must be either fully populated or entirely null. Constant features get null metrics and do not
    affect the other features. Only two feature-by-feature matrices are collected to the driver.
    """
    pearson, spearman = run_concurrently(
        df.sparkSession,
        lambda: _correlation_matrix(df, features),
        lambda: _correlation_matrix(compute_average_ranks(df, features), features),
    )
    non_constant_indices = np.flatnonzero(~np.isnan(pearson.diagonal())).tolist()

    def compute_metrics(i: int) -> tuple:
        predictors = [j for j in non_constant_indices if j != i]
        coefficients = np.linalg.lstsq(
            pearson[np.ix_(predictors, predictors)], pearson[predictors, i], rcond=1e-12
        )[0]
        r_squared = float(np.clip(coefficients @ pearson[predictors, i], 0, 1))
        correlations = [
            (features[j], float(spearman[i, j]))
            for j in predictors
            if np.isfinite(spearman[i, j])
        ]
        most_correlated = min(
            correlations,
            key=lambda pair: (-round(abs(pair[1]), TIE_DECIMALS), pair[0]),
            default=(None, None),
        )
        return (
            r_squared,
            1 / (1 - r_squared) if r_squared <= MAX_R_SQUARED else None,
            *most_correlated,
        )

    rows = [
        (name, *(compute_metrics(i) if i in non_constant_indices else [None] * 4))
        for i, name in enumerate(features)
    ]
    schema = "feature string, r_squared double, vif double, closest_feature string, spearman double"
    return create_literal_df(df.sparkSession, rows, schema)


def compute_average_ranks(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each subscriber's exact 1-based rank for each feature, assigning ties their average rank.

    Distinct values are ranked across the cluster. Joining them back uses salting to handle skew, since most
    rows may share one value.
    """
    feature_structs = (
        record(feature=i, value=F.round(F.col(name).cast("double"), TIE_DECIMALS))
        for i, name in enumerate(features)
    )
    long_df = df.select(ID_COL, explode_records(feature_structs))
    cumulative_df = (
        value_counts(long_df, ["feature"]).with_running_totals("copies").result()
    )
    ranks = cumulative_df.select(
        "feature",
        "value",
        (F.col("copies_running") - (F.col("copies") - 1) / 2).alias("rank"),
    )
    rank_exprs = [
        F.max(F.when(F.col("feature") == i, F.col("rank"))).alias(name)
        for i, name in enumerate(features)
    ]
    return (
        salted_join(long_df, ranks, ["feature", "value"])
        .groupBy(ID_COL)
        .agg(*rank_exprs)
    )


def _correlation_matrix(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    matrix = np.full((len(features), len(features)), np.nan)
    for pair in pairwise_moments(df, features).dropna(subset="correlation").collect():
        matrix[pair.i, pair.j] = matrix[pair.j, pair.i] = pair.correlation
    return matrix
