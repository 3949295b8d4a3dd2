"""Tests for feature drift detection with the population stability index (PSI)."""

import math

import pytest

from stayline import cli
from stayline.errors import ValidationError
from stayline.operators.bounded import create_literal_df
from stayline.operators.drift import count_rows_by_bin, compute_psi
from stayline.plans import monitoring
from stayline.sources.workspace import Workspace
from tests.support import assert_same_rows, collect_by_key

FEATURES_SCHEMA = "x double, city string"


def test_psi_with_ties_missing_values_and_unseen_category(spark):
    baseline_df = create_literal_df(
        spark, [(0.0, "a")] * 3 + [(0.3, "b"), (None, None)], FEATURES_SCHEMA
    )
    current_df = create_literal_df(
        spark,
        [(-1.0, "a"), (0.1 + 0.2, "a"), (9.0, "c"), (math.nan, "c")],
        FEATURES_SCHEMA,
    )
    counts_df = count_rows_by_bin(baseline_df, current_df, n_bands=4)
    expected = [
        ("x", 0.0, None, 3, 1),
        ("x", 0.3, None, 1, 1),
        ("x", math.inf, None, 0, 1),
        ("x", None, None, 1, 1),
    ]
    expected += [
        ("city", None, *bin_row)
        for bin_row in (("a", 3, 2), ("b", 1, 0), ("c", 0, 2), (None, 1, 0))
    ]
    assert_same_rows(counts_df, expected)

    def reference_psi(bins: list[tuple]) -> float:
        proportions = [
            ((n_baseline + 0.5) / 7, (n_current + 0.5) / 6)
            for *_, n_baseline, n_current in bins
        ]
        return sum((q - p) * math.log(q / p) for p, q in proportions)

    expected_psi = [
        ("x", 4, 0.2, 0.25, 0.25, reference_psi(expected[:4])),
        ("city", 4, 0.2, 0.0, 0.5, reference_psi(expected[4:])),
    ]
    assert_same_rows(compute_psi(counts_df).drop("shift"), expected_psi)


def test_empty_population_has_null_psi_and_type_mismatch_is_rejected(spark):
    df = create_literal_df(spark, [(1.0, "a")], FEATURES_SCHEMA)
    for populations in ((df, df.limit(0)), (df.limit(0), df)):
        assert_same_rows(
            compute_psi(count_rows_by_bin(*populations)).select("psi", "shift"),
            [(None, None)] * 2,
        )
    with pytest.raises(ValidationError, match="'x'"):
        count_rows_by_bin(df, df.selectExpr("string(x) as x", "city"))


@pytest.mark.usefixtures("many_partitions")
def test_drift_command_distinguishes_shifted_and_stable_features(
    spark, workspace, tmp_path
):
    def make_population(start_id: int, shift: float):
        df = spark.range(start_id, start_id + 9_000).selectExpr(
            "id as subscriber_id", "randn(1) as same", "0 as label"
        )
        feature_exprs = [
            f"same + {0.4 * shift} as nudged",
            f"same + {shift} as moved",
            "if(same < 0, 0, same) as tied",
        ]
        return df.selectExpr("*", *feature_exprs)

    model_workspace = Workspace(spark, str(tmp_path / "trained"))
    model_workspace.write("train", make_population(0, 0.0))
    workspace.write("snapshot", make_population(9_000, 1.0))
    assert (
        cli.main(
            [
                "drift",
                "--workspace",
                workspace.root,
                "--model",
                model_workspace.root,
                "--table",
                "snapshot",
            ]
        )
        == 0
    )
    shifts = {
        name: row.shift
        for name, row in collect_by_key(
            workspace.read(monitoring.FEATURES), "feature"
        ).items()
    }
    assert shifts == {
        "same": "stable",
        "tied": "stable",
        "nudged": "moderate",
        "moved": "major",
    }
