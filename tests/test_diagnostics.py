"""Tests for city name normalisation, feature redundancy and PCA loadings against brute-force references."""

import random

import numpy as np
import pandas as pd
import pytest

from stayline.domain import PANEL_MEASURES
from stayline.operators import cities, redundancy
from stayline.operators.bounded import create_literal_df
from stayline.queries import exploration, training_data
from tests.support import assert_same_rows, assert_scalable_plan, run_named_sql


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_normalises_city_spelling_variants(spark):
    # The misspelt and corrupted names are synthetic test data.
    spellings = {
        "beja": [
            "Béja",
            " BÉJA\t",
            "Ｂｅｊａ，Nord",
            "beja\nsecond line",
            "9000 Beja",
            *["Beja"] * 5,
        ],
        "bja": ["Bja"],
        "sidi bou said": ["Sidi-Bou  Saïd"],
        "تونس": ["تُونِس"],
        "x" * 3_000: ["X" * 3_000],
        None: [None, "", " 12 ", ", Beja"],
    }
    rows = [(city, raw) for city, variants in spellings.items() for raw in variants]
    subscribers_df = create_literal_df(
        spark,
        enumerate(raw for _, raw in rows),
        "subscriber_id long, contact_city string",
    )
    expected = [
        (key, city, city and len(spellings[city]), {"bja": "beja"}.get(city))
        for key, (city, _) in enumerate(rows)
    ]
    assert_same_rows(cities.normalise_cities(subscribers_df), expected)


@pytest.mark.parametrize("ratio", [1, 10])
def test_spelling_suggestions_match_brute_force(spark, ratio):
    rng = random.Random(ratio)
    counts = {
        "".join(rng.choices("ab𐐨", k=rng.randint(1, 5))): rng.choice([1, 1, 2, 10, 20])
        for _ in range(150)
    }
    candidates = {
        city: [
            (-counts[c], c)
            for c in counts
            if is_one_edit_apart(city, c) and counts[c] >= ratio * n
        ]
        for city, n in counts.items()
    }
    actual_df = cities.suggest_spellings(
        create_literal_df(spark, counts.items(), "city string, n_subscribers long"),
        ratio,
    )
    assert_scalable_plan(actual_df)
    assert_same_rows(
        actual_df,
        [(city, min(matches)[1]) for city, matches in candidates.items() if matches],
    )


def test_redundancy_handles_ties_constants_and_perfect_collinearity(spark):
    a, b, c = np.random.default_rng(1).normal(size=(3, 400))
    features = pd.DataFrame(
        {
            "a": a,
            "b": b,
            "sum": a + b,
            "cube": -(c**3),
            "c": c,
            "mostly_zero": np.maximum(c + b / 9, 0).round(),
        }
    )
    df = spark.createDataFrame(features.assign(subscriber_id=range(400))).selectExpr(
        "*", "7 as flat", "double(null) as void"
    )

    expected = [(name, None, None, None, None) for name in ("flat", "void")]
    spearman = features.rank().corr()
    for name, values in features.items():
        predictors = features.drop(columns=name).assign(intercept=1)
        r_squared = (
            1
            - (values - predictors @ np.linalg.lstsq(predictors, values)[0]).var()
            / values.var()
        )
        most_correlated = spearman[name].drop(name).abs().round(9).sort_index().idxmax()
        vif = None if name in ("a", "b", "sum") else 1 / (1 - r_squared)
        expected.append(
            (name, r_squared, vif, most_correlated, spearman[name][most_correlated])
        )
    assert_same_rows(
        redundancy.feature_redundancy(df, [*features, "flat", "void"]), expected
    )
    assert_same_rows(
        redundancy.feature_redundancy(df, ["a"]), [("a", 0.0, 1.0, None, None)]
    )


def test_redundancy_covers_all_numeric_features_in_sample_data(spark, data_dir):
    rows = {
        row.feature: row
        for row in training_data.feature_redundancy(spark, data_dir).collect()
    }
    assert (
        len(rows) == 18
        and rows["recharge_amount_sum"].closest_feature == "recharge_amount_mean"
    )


def test_pca_loadings_match_leading_eigenvectors(spark, each_data_dir):
    means = (
        run_named_sql("monthly_usage", each_data_dir)
        .to_pandas()
        .groupby("subscriber_id")[list(PANEL_MEASURES)]
        .mean()
    )
    complete, expected = means.dropna(), []
    eigenvalues, eigenvectors = np.linalg.eigh(complete.corr())
    for component in (1, 2):
        loadings = eigenvectors[:, -component] * np.sign(
            max(eigenvectors[:, -component], key=abs)
        )
        p01, p99 = np.percentile(
            (complete - complete.mean()) / complete.std(ddof=0) @ loadings, [1, 99]
        )
        component_stats = (
            100 * eigenvalues[-component] / 16,
            p01,
            p99,
            len(complete),
            len(means) - len(complete),
        )
        ranked = sorted(
            zip(PANEL_MEASURES, loadings),
            key=lambda pair: (-round(abs(pair[1]), 6), pair[0]),
        )
        expected += [
            (component, *pair, rank, *component_stats)
            for rank, pair in enumerate(ranked, start=1)
        ]
    assert_same_rows(exploration.pca_loadings(spark, each_data_dir), expected)
