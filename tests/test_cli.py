"""Tests that run the CLI commands in typical workflow order on the smallest dataset."""

import json
import shutil

import pytest

from stayline import cli
from stayline.operators.features import SnapshotSpec
from stayline.sources.delivery import write_raw_sources
from stayline.sources.schemas import RAW_SOURCES
from stayline.sources.tables import read_raw_tables
from stayline.streaming.risk_tiers import read_tier_counts
from stayline.streaming.window_features import get_feature_table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def delivery(spark, tables, tmp_path_factory) -> str:
    delivery_dir = str(tmp_path_factory.mktemp("delivery"))
    write_raw_sources(spark, read_raw_tables(spark, tables), delivery_dir)
    return delivery_dir


@pytest.fixture
def run(workspace):
    def run_command(*args: object, status: int = 0) -> None:
        assert cli.main([*map(str, args), "--workspace", workspace.root]) == status

    return run_command


def test_missing_input_logs_error_and_exits_nonzero(run, caplog):
    run("snapshot", status=1)
    assert "run the job that writes it first" in caplog.text


def test_modelling_workflow(run, workspace, delivery, tables, tmp_path):
    (tmp_path / "grid.json").write_text(
        json.dumps({"gbt_deep": {"n_trees": [2], "max_depth": [3]}})
    )
    run(
        "run",
        "--delivery",
        delivery,
        "--wording",
        tables,
        "--stages",
        "merge",
        "snapshot",
    )
    run("split", "--test-share", 0.25)
    run("select", "--no-side-reports")
    run("balance", "--no-side-reports", "--approximate")
    run("importance", "--forest-trees", 3)
    tune_args = (
        "tune",
        "--folds",
        2,
        "--grid",
        tmp_path / "grid.json",
        "--ledger",
        tmp_path / "ledger",
    )
    run(*tune_args, "--max-fits", 1)
    run(*tune_args)
    assert_same_rows(
        workspace.read("tuning/trials").select("fold", "run_no"), [(0, 1), (1, 2)]
    )
    run("out-of-time", "--train-date", "2024-10-01", status=1)
    run("train", "--trees", 1)
    assert_same_rows(
        workspace.read("model_metrics").select("n_trees"),
        [(None,), (None,), (1,), (2,)],
    )
    run("score", "--table", "test")
    run("thresholds", "--table", "scores")
    assert workspace.read("thresholds/chosen").count() == 4 * 3
    for report in ("risk-report", "comparison-report"):
        run(report, "--wording", tables, "--sample-size", 7)
        assert workspace.read_json(f"{report.replace('-', '_')}/customers").count() == 7
    run("calibrate")
    source_args = [
        arg
        for name in RAW_SOURCES
        for arg in ("--source", name, f"{delivery}/{name}.csv")
    ]
    run(
        "risk-list",
        "--model",
        workspace.root,
        "--scoring-date",
        "2025-02-01",
        *source_args[3:],
        status=1,
    )
    run(
        "risk-list",
        "--model",
        workspace.root,
        "--scoring-date",
        "2025-02-01",
        *source_args,
    )
    for name in ("model_calibration/summary", "risk_lists/2025-02-01/risk_list"):
        assert workspace.read(name).selectExpr("max(n_trees)").first()[0] == 2
