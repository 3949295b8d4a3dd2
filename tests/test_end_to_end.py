"""End-to-end tests from CSV input to both reports, covering resumed runs, tuning and scoring."""

import json
import logging
import threading
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from stayline.errors import ModelError
from stayline.models.classifiers import BOOSTING_PRESETS
from stayline.operators.features import SnapshotSpec, snapshot
from stayline.plans import datasets, fits
from stayline.sources.delivery import write_csv
from tests.support import get_file_mtimes

SMALL_PRESETS = {
    name: replace(settings, n_trees=3) for name, settings in BOOSTING_PRESETS.items()
}


def test_stale_models_are_rejected_for_scoring_and_refitted_for_reports(
    spark, workspace
):
    df = spark.range(40).selectExpr("id as row_key", "id as x", "int(id % 2) as label")
    name = "gbt_deep"
    workspace.write("train_balanced", df)
    initial_versions = fits.load_or_fit(workspace, [name], SMALL_PRESETS).versions
    initial_mtimes = get_file_mtimes(workspace.path(f"models/{initial_versions[name]}"))
    workspace.write("train_balanced", df.repartition(3))
    assert fits.load_or_fit(workspace, [name]).versions == initial_versions
    assert (
        get_file_mtimes(workspace.path(f"models/{initial_versions[name]}"))
        == initial_mtimes
    )

    workspace.write("train_balanced", df.filter("x > 0"))
    with pytest.raises(ModelError, match="train them again"):
        fits.load_current_models(workspace, [name])
    after_data_change = fits.load_or_fit(workspace, [name]).identities(spark).first()
    after_settings_change = (
        fits.load_or_fit(
            workspace, [name], {name: replace(SMALL_PRESETS[name], n_trees=1)}
        )
        .identities(spark)
        .first()
    )
    assert (after_data_change.n_trees, after_settings_change.n_trees) == (3, 1)
    assert (
        len(
            {
                initial_versions[name],
                after_data_change.model_version,
                after_settings_change.model_version,
            }
        )
        == 3
    )
    workspace.write_note(
        datasets.PREPROCESSING_METADATA_PATH, {"medians": {"age": 1.0}}
    )
    with pytest.raises(ModelError, match="train them again"):
        fits.load_current_models(workspace, [name])
