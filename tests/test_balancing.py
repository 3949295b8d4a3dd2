"""Tests for nearest-neighbour search (checked against brute force) and oversampling."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from stayline.errors import ValidationError
from stayline.functions.space import KDPartition
from stayline.models import validation
from stayline.operators import balancing, neighbours
from stayline.operators.bounded import create_literal_df
from stayline.operators.neighbours import (
    APPROXIMATE_SEARCH_RADIUS_RATIO,
    nearest_neighbours,
)
from stayline.queries import modelling, training_data
from tests.support import assert_same_rows, collect_by_key


def brute_force_neighbours(pdf: pd.DataFrame, k: int = 5) -> list[tuple]:
    ids = pdf["subscriber_id"].to_numpy()
    features = pdf.drop(
        columns=["subscriber_id", "label", "snapshot_date"], errors="ignore"
    )
    numeric = features.select_dtypes("number").dropna(axis=1, how="all").to_numpy(float)
    categorical = features.select_dtypes(object).to_numpy()
    penalty = np.median(numeric.std(axis=0)) ** 2
    results = []
    for i, key in enumerate(ids.tolist()):
        sq_distances = ((numeric - numeric[i]) ** 2).sum(axis=1) + penalty * (
            categorical != categorical[i]
        ).sum(axis=1)
        nearest = [
            j for j in np.lexsort((ids, sq_distances.round(6)))[: k + 1] if j != i
        ][:k]
        results += [
            (key, rank, int(ids[j]), float(np.sqrt(sq_distances[j])))
            for rank, j in enumerate(nearest, 1)
        ]
    return results


def make_edge_case_rows(n_rows: int) -> pd.DataFrame:
    """Generate rows with distance ties, extreme outliers, null categories and an all-null column.

    A third of the rows have identical features.
    """
    rng = np.random.default_rng(n_rows)
    pdf = pd.DataFrame(
        {
            "wide": rng.integers(0, 60, n_rows) + 1e7 * (rng.random(n_rows) < 0.002),
            "grid": rng.integers(0, 4, n_rows),
            "fine": rng.normal(size=n_rows).round(1),
            "void": np.nan,
            "text": rng.choice(np.array(["a", "b", None], dtype=object), n_rows),
        }
    )
    pdf.loc[: n_rows // 3, ["wide", "grid", "fine", "text"]] = [30.0, 1, 0.0, "a"]
    return pdf.assign(subscriber_id=rng.permutation(n_rows) - 5, label=1)


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("n_rows", "cell_rows"), [(1, None), (4, None), (3_000, None), (3_000, 100)]
)
def test_exact_search_matches_brute_force(spark, n_rows, cell_rows):
    pdf = make_edge_case_rows(n_rows)
    actual_df = nearest_neighbours(
        to_spark_df(spark, pdf),
        cell_rows=cell_rows,
        task_visits=20 if cell_rows else 10_000,
    )
    assert_same_rows(actual_df, brute_force_neighbours(pdf))


def test_oversized_regions_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_REGIONS", 2)
    pdf = make_edge_case_rows(1_500)
    original_search = neighbours._search_home

    def search_with_row_limit(home_table, *args):
        if home_table.num_rows > 200:
            raise MemoryError
        return original_search(home_table, *args)

    monkeypatch.setattr(neighbours, "_search_home", search_with_row_limit)
    assert_same_rows(
        nearest_neighbours(to_spark_df(spark, pdf), cell_rows=100),
        brute_force_neighbours(pdf),
    )


def test_cell_visits_per_row_stay_bounded_when_one_sample_is_too_small(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_REGIONS", 8)
    original_visit_cells = neighbours._visit_cells
    visit_stats = []

    def record_visits(home_results_df, space, cells, task_visits):
        visit_stats.append(
            (cells.count, home_results_df.selectExpr("avg(size(_visits))").first()[0])
        )
        return original_visit_cells(home_results_df, space, cells, task_visits)

    monkeypatch.setattr(neighbours, "_visit_cells", record_visits)
    points = np.random.default_rng(0).random((6_000, 2))
    pdf = pd.DataFrame(
        {
            "subscriber_id": range(6_000),
            "x": 100 * points[:, 0],
            "y": 100 * points[:, 1],
        }
    )
    assert_same_rows(
        nearest_neighbours(to_spark_df(spark, pdf), cell_rows=150),
        brute_force_neighbours(pdf),
    )
    [(n_cells, mean_visits)] = visit_stats
    assert n_cells > 24 and mean_visits < 1


def test_rows_differing_only_in_category_are_partitioned_into_cells(spark):
    pdf = pd.DataFrame(
        {
            "subscriber_id": range(320),
            "x": [0.0] * 300 + list(range(20)),
            "text": map(str, range(320)),
        }
    )
    assert_same_rows(
        nearest_neighbours(to_spark_df(spark, pdf), cell_rows=80),
        brute_force_neighbours(pdf),
    )


def test_rejects_partially_null_feature(spark):
    with pytest.raises(ValidationError, match="fill them"):
        nearest_neighbours(
            create_literal_df(
                spark, [(1, 1.0), (2, None)], "subscriber_id long, x double"
            )
        )


def test_minority_neighbours_match_brute_force_on_sample_data(spark, data):
    expected = brute_force_neighbours(data.train_selected.where("label = 1").toPandas())
    assert_same_rows(training_data.minority_neighbours(spark, data.data_dir), expected)


def test_approximate_search_has_high_recall(data):
    df = data.selected.drop("split")
    exact = pd.DataFrame(
        brute_force_neighbours(df.toPandas()),
        columns=["subscriber_id", "rank", "other", "best"],
    )
    approx = nearest_neighbours(
        df, reach_share=APPROXIMATE_SEARCH_RADIUS_RATIO, cell_rows=200
    ).toPandas()
    joined = approx.merge(exact, on=["subscriber_id", "rank"])
    assert (
        len(joined) == len(exact)
        and not approx.duplicated(["subscriber_id", "neighbour_id"]).any()
    )
    assert (
        joined["distance"]
        <= joined.groupby("subscriber_id")["best"].transform("max") + 1e-9
    ).mean() > 0.95
    assert (joined["distance"] >= joined["best"] - 1e-9).all()


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 2**32 - 1), st.floats(0.01, 9))
def test_radius_query_finds_all_cells_in_range(seed, sq_radius):
    points = np.random.default_rng(seed).normal(size=(120, 3)).round(1)
    cells = KDPartition.around(points[:80], 6)
    cell_ids = cells.locate(points)
    visited = np.zeros((120, cells.count), dtype=bool)
    for cell, point_indices in cells.within(points, np.full(120, sq_radius + 1e-9)):
        visited[point_indices, cell] = True
    query_idx, neighbour_idx = np.nonzero(
        ((points[:, None] - points) ** 2).sum(axis=2) <= sq_radius
    )
    assert visited[query_idx, cell_ids[neighbour_idx]].all()


def test_synthetic_rows_interpolate_between_base_and_neighbour(data):
    train = data.train_selected.toPandas().set_index("subscriber_id", drop=False)
    oversampled_df = balancing.oversample(data.train_selected)
    real = oversampled_df.where("not is_synthetic").toPandas()
    synthetic = oversampled_df.where("is_synthetic").toPandas()
    balanced = pd.concat(
        [subset[["base_id", "copy_no", "label"]] for subset in (real, synthetic)]
    )
    numeric_cols = (
        train.drop(columns=["subscriber_id", "label"]).select_dtypes("number").columns
    )
    neighbour_ids = (
        pd.DataFrame(brute_force_neighbours(train[train["label"] == 1]))
        .groupby(0)[2]
        .agg(list)
    )

    assert (
        balanced["label"].mean() == 0.5
        and not balanced.duplicated(["base_id", "copy_no"]).any()
    )
    np.testing.assert_array_equal(
        real.sort_values("base_id")[numeric_cols], train.sort_index()[numeric_cols]
    )
    base, neighbour = (
        train.loc[synthetic[name], numeric_cols].to_numpy(float)
        for name in ("base_id", "neighbour_id")
    )
    np.testing.assert_allclose(
        synthetic[numeric_cols],
        base + synthetic[["gap"]].to_numpy() * (neighbour - base),
    )
    assert synthetic["gap"].between(0, 1, inclusive="left").all()
    assert np.ptp(synthetic["base_id"].value_counts()) <= 1 and synthetic[
        "base_id"
    ].nunique() == len(neighbour_ids)
    rank_counts = Counter(
        neighbour_ids[row.base_id].index(row.neighbour_id)
        for row in synthetic.itertuples()
    )
    assert min(rank_counts[rank] for rank in range(5)) > 0.15 * len(synthetic)
    for row in synthetic.drop_duplicates("base_id").itertuples():
        votes = Counter(train.loc[neighbour_ids[row.base_id], "marital_status"])
        assert votes[row.marital_status] == max(votes.values())


def test_oversampling_does_not_depend_on_partitioning(data):
    assert_same_rows(
        balancing.oversample(data.train_selected.repartition(7)),
        balancing.oversample(data.train_selected),
    )


def test_oversampling_is_deterministic_under_task_retries(data):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    flaky_df = data.train_selected.mapInArrow(fail_once, data.train_selected.schema)
    assert_same_rows(
        balancing.oversample(flaky_df), balancing.oversample(data.train_selected)
    )


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((2, 2_500), (2_500, 2_500)),
        ((5, 4), (5, 5)),
        ((3, 3), (3, 3)),
        ((5, 1), (5, 1)),
    ],
)
def test_class_sizes_after_oversampling(spark, sizes, expected):
    df = spark.range(sum(sizes)).selectExpr(
        "id as subscriber_id", "id * 2 as x", f"int(id >= {sizes[0]}) as label"
    )
    balanced_df = balancing.oversample(df)
    assert tuple(balancing.count_rows_by_label(balanced_df).values()) == expected
    assert balanced_df.select("base_id", "copy_no").distinct().count() == sum(expected)


def test_rejects_invalid_labels_and_unknown_balancing_methods(spark):
    df = create_literal_df(spark, [(1, 0), (2, None)], "subscriber_id long, label int")
    with pytest.raises(ValidationError):
        balancing.oversample(df)
    with pytest.raises(ValueError, match="Unknown balancing"):
        validation.cross_validate(
            df, {"probe": ("undersample", validation.fit_logistic)}
        )


def test_held_out_rows_do_not_leak_into_training_folds(spark):
    df = spark.range(60).selectExpr("id as subscriber_id", "int(id % 6 = 0) as label")
    # Use the fold number as the feature to expose any row synthesised from the held-out fold.
    folds_df = validation.assign_stratified_folds(df, 2).withColumnRenamed("fold", "x")
    observed = []

    def record_and_fit(train):
        observed.append(({row.x for row in train.rows.collect()}, train.sizes))
        return validation.fit_logistic(train)

    assert (
        validation.cross_validate(
            folds_df, {"probe": ("smotenc", record_and_fit)}, n_folds=2
        )
        .first()
        .n_evaluated
        == 60
    )
    assert sorted(observed, key=str) == [
        ({0.0}, {0: 25, 1: 25}),
        ({1.0}, {0: 25, 1: 25}),
    ]


def test_oversampling_scans_input_three_times(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    df = spark.range(0, 60, 1, 2).selectExpr(
        "id as subscriber_id", "id as x", "int(id % 6 = 0) as label"
    )
    balanced_rows = balancing.oversample(
        df.mapInArrow(count_rows_read, df.schema)
    ).collect()
    assert Counter(row.label for row in balanced_rows) == {0: 50, 1: 50}
    # One scan each to count the classes, filter the minority class and return the original rows.
    assert n_read.value == 3 * 60


def test_approximate_search_radius_is_used_in_every_fold(spark, monkeypatch):
    radius_ratios = []

    def record_radius_ratio(df, k, reach_share, seed):
        radius_ratios.append(reach_share)
        return nearest_neighbours(df, k, reach_share, seed)

    monkeypatch.setattr(balancing, "nearest_neighbours", record_radius_ratio)
    df = spark.range(60).selectExpr(
        "id as subscriber_id", "id as x", "int(id % 6 = 0) as label"
    )
    validation.compare_balancing_methods(
        df, n_folds=2, reach_share=APPROXIMATE_SEARCH_RADIUS_RATIO
    )
    assert radius_ratios == [APPROXIMATE_SEARCH_RADIUS_RATIO] * 2


def test_oversampling_improves_baseline_model_recall(spark, data):
    metrics = collect_by_key(
        modelling.balancing_comparison(spark, data.data_dir), "method"
    )
    assert metrics["smotenc"].recall > metrics["none"].recall
    assert all(
        row.roc_auc > 0.7 and row.n_evaluated == data.train.count()
        for row in metrics.values()
    )
