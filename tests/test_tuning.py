"""Tests for hyperparameter search result caching and safe reuse of fits across interruptions and reruns."""

import random
from pathlib import Path

import numpy as np
import pytest

from stayline.models.classifiers import fit_boosted, score
from stayline.models.validation import SEARCH_GRIDS
from stayline.operators.sampling import assign_stratified_folds
from stayline.plans.ledger import ResultCache
from stayline.sources.workspace import Workspace

GRIDS = {
    "gbt_shallow": {"n_trees": (2,), "max_depth": (1, 3)},
    "gbt_deep": {"n_trees": (1,), "max_leaves": (3,)},
}


def subscribers(spark, start: int, stop: int):
    """Generate subscribers with a noisy label that depends on both features."""
    df = spark.range(start, stop).selectExpr(
        "id as subscriber_id", "hash(id) / 2e9 as x", "hash(id, 1) / 2e9 as y"
    )
    return df.selectExpr(
        "*", "int(x > 0 and y > 0.3 or subscriber_id % 29 = 0) as label"
    )


def prepare_workspace(spark, folder: Path) -> Workspace:
    workspace = Workspace(spark, str(folder))
    workspace.write("train_selected", subscribers(spark, 0, 300))
    workspace.write("test_selected", subscribers(spark, 300, 400))
    return workspace


def test_incomplete_entry_is_a_cache_miss(workspace):
    cache = ResultCache.start_run(workspace)
    cache.record({"a": 1, "b": 2}, {"score": 0.5})
    assert ResultCache.start_run(workspace).find({"b": 2, "a": 1}) == {
        "score": 0.5,
        "run_no": 1,
    }
    [entry] = Path(workspace.root).glob("entries/*.json")
    workspace.write_note(f"entries/{entry.name}", None)
    assert cache.find({"a": 1, "b": 2}) is None
