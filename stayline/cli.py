"""Command-line interface with one subcommand per job, all sharing one workspace directory."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from stayline.errors import StaylineError
from stayline.models.classifiers import BOOSTING_PRESETS
from stayline.models.importance import FOREST_TREES
from stayline.models.validation import N_SEARCH_CANDIDATES, SEARCH_GRIDS
from stayline.operators.cleaning import clean_bundles
from stayline.operators.features import SnapshotSpec
from stayline.operators.neighbours import APPROXIMATE_SEARCH_RADIUS_RATIO
from stayline.operators.sampling import N_FOLDS, SAMPLE_SIZE, TEST_FRACTION, TRAIN
from stayline.plans import (
    audit,
    datasets,
    end_to_end,
    merge,
    panel_refresh,
    reports,
    scores,
    studies,
    training,
    tuning,
)
from stayline.plans.figures import logger
from stayline.plans.fits import Presets
from stayline.plans.monitoring import run_drift
from stayline.plans.out_of_time import run_out_of_time
from stayline.plans.rankings import run_importance_agreement
from stayline.plans.recalibration import apply_calibration, run_recalibration
from stayline.plans.risk_list import run_risk_list
from stayline.session import build_session
from stayline.sources import files
from stayline.sources.delivery import FREE_TEXT_SOURCES, RawSourceFiles
from stayline.sources.keyed import KeyedTable
from stayline.sources.schemas import RAW_SOURCES, SCHEMAS
from stayline.sources.tables import read_raw_tables, read_table
from stayline.sources.workspace import Workspace
from stayline.streaming import risk_tiers, usage_ingest, window_features
from stayline.streaming.inbox import FileStreamSource

Args = argparse.Namespace
Job = Callable[[Workspace, Args], DataFrame]

MAX_DISPLAY_ROWS = 25

OPTIONS = {
    "--delivery": {"help": "folder with the raw sources as <name>.csv"},
    "--source": {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "PATH"),
        "help": "the path of one raw source",
    },
    "--multiline": {
        "nargs": "*",
        "choices": RAW_SOURCES,
        "default": FREE_TEXT_SOURCES,
        "help": "the sources that may hold line breaks inside quoted values",
    },
    "--parquet": {
        "action": "store_true",
        "help": "the delivery folder holds <name>.parquet instead",
    },
    "--scoring-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "date on which to score",
    },
    "--model": {"required": True, "help": "workspace in which the model was trained"},
    "--wording": {
        "required": True,
        "help": "folder with feature_catalogue.parquet and phrase_book.parquet",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop on any repeated key instead of quarantining conflicts",
    },
    "--load-name": {
        "required": True,
        "help": "a name that always stands for the same rows",
    },
    "--date": {
        "type": date.fromisoformat,
        "default": SnapshotSpec.day,
        "help": "snapshot date",
    },
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "snapshot dates",
    },
    "--window-days": {
        "type": int,
        "default": SnapshotSpec.window_days,
        "help": "how far features look back",
    },
    "--horizon-days": {
        "type": int,
        "default": SnapshotSpec.horizon_days,
        "help": "how far the label looks ahead",
    },
    "--test-share": {
        "type": float,
        "default": TEST_FRACTION,
        "help": "share of the snapshot held out for testing",
    },
    "--side-reports": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "importances, comparisons",
    },
    "--approximate": {
        "action": "store_true",
        "help": "use the faster, approximate neighbour search",
    },
    "--draws": {
        "type": int,
        "default": N_SEARCH_CANDIDATES,
        "help": "settings to try per model",
    },
    "--folds": {"type": int, "default": N_FOLDS, "help": "cross-validation folds"},
    "--grid": {
        "help": "JSON file of {model: {setting: [values]}} to search instead of the default grids"
    },
    "--ledger": {
        "help": "folder of the search's finished fits, if not tuning/ledger in the workspace"
    },
    "--max-fits": {
        "type": int,
        "help": "stop after this many fits; a later run goes on from there",
    },
    "--keep-share": {
        "type": float,
        "default": 1.0,
        "help": "share of the draws, the best, that go on after each fold",
    },
    "--forest-trees": {
        "type": int,
        "default": FOREST_TREES,
        "help": "trees of the random forest",
    },
    "--train-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "earlier snapshot date to learn from",
    },
    "--trees": {
        "type": int,
        "help": "trees per boosted model, instead of the presets' 500",
    },
    "--sample-size": {
        "type": int,
        "default": SAMPLE_SIZE,
        "help": "subscribers shown one by one",
    },
    "--table": {"required": True, "help": "name of the workspace table to read"},
    "--log": {
        "required": True,
        "help": "Parquet path of one delivery of the score log",
    },
    "--delivery-no": {"type": int, "required": True, "help": "number of that delivery"},
    "--stages": {
        "nargs": "+",
        "choices": end_to_end.STAGES,
        "default": end_to_end.STAGES,
        "help": "stages to run",
    },
    "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--name": {
        "required": True,
        "help": "module and function in stayline.queries, such as scoring.roc_curve",
    },
    "--data": {
        "required": True,
        "help": "folder with the input tables as <name>.parquet",
    },
}

COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.job(Workspace(build_session(args.master), args.workspace), args).show(
            MAX_DISPLAY_ROWS, truncate=40
        )
    except StaylineError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayline", description="Subscriber retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, flags) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--workspace",
            required=True,
            help="folder for stored tables, models and reports",
        )
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        for flag in flags:
            subparser.add_argument(flag, **OPTIONS[flag])
        subparser.set_defaults(job=job)
    return parser


def _register_command(name: str, *flags: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[name] = (job, flags)
        return job

    return register


def _build_presets(args: Args) -> Presets | None:
    return args.trees and {
        name: replace(preset, n_trees=args.trees)
        for name, preset in BOOSTING_PRESETS.items()
    }


def _build_delivery(args: Args) -> RawSourceFiles:
    path_overrides = dict(args.source or ())
    if unknown := path_overrides.keys() - set(RAW_SOURCES):
        raise StaylineError(
            f"Unknown sources {sorted(unknown)}; choose from {RAW_SOURCES}"
        )
    default_paths = (
        RawSourceFiles.in_folder(args.delivery).paths if args.delivery else {}
    )
    return RawSourceFiles({**default_paths, **path_overrides}, tuple(args.multiline))


def _scores(workspace: Workspace, args: Args) -> DataFrame:
    current_scores = scores.score_table(workspace)
    return (
        current_scores.read()
        if args.table == current_scores.name
        else workspace.read(args.table)
    )


def _get_search_radius_fraction(args: Args) -> float:
    return APPROXIMATE_SEARCH_RADIUS_RATIO if args.approximate else 1.0


_SOURCE_FLAGS = ("--delivery", "--source", "--multiline")
_SNAPSHOT_FLAGS = ("--date", "--window-days", "--horizon-days")
_RUN_FLAGS = (
    "--wording",
    "--stages",
    "--strict",
    "--trees",
    "--side-reports",
    "--approximate",
)


@_register_command("run", *_SOURCE_FLAGS, *_RUN_FLAGS, *_SNAPSHOT_FLAGS)
def _run(workspace: Workspace, args: Args) -> DataFrame:
    """Run all stages from CSV files to both reports, skipping completed stages."""
    settings = end_to_end.RunSettings(
        _build_delivery(args),
        args.wording,
        SnapshotSpec(args.date, args.window_days, args.horizon_days),
        _build_presets(args) or BOOSTING_PRESETS,
        args.strict,
        args.side_reports,
        _get_search_radius_fraction(args),
    )
    end_to_end.run_stages(workspace, settings, args.stages)
    return end_to_end.stored_outputs(workspace)


@_register_command("audit", *_SOURCE_FLAGS, "--parquet")
def _audit(workspace: Workspace, args: Args) -> DataFrame:
    """Run data quality checks on the raw sources."""
    spark = workspace.spark
    sources = (
        read_raw_tables(spark, args.delivery)
        if args.parquet
        else merge.stage_raw_sources(spark, _build_delivery(args))
    )
    return audit.run_audit(sources, workspace)


@_register_command("merge", *_SOURCE_FLAGS, "--strict")
def _merge(workspace: Workspace, args: Args) -> DataFrame:
    """Clean and join the raw sources into the subscriber table and the usage panel."""
    return merge.run_merge(_build_delivery(args), workspace, args.strict)


@_register_command("refresh-panel", *_SOURCE_FLAGS, "--load-name")
def _refresh_panel(workspace: Workspace, args: Args) -> DataFrame:
    """Merge one incremental load of the two monthly sources into the usage panel."""
    source_dfs = [
        _build_delivery(args).read(workspace.spark, name)
        for name in merge.PANEL.sources.values()
    ]
    panel_refresh.merge_load(workspace, args.load_name, *source_dfs)
    return panel_refresh.panel_by_month(workspace)


@_register_command("explore")
def _explore(workspace: Workspace, _: Args) -> DataFrame:
    """Summarise the two merged tables."""
    return studies.run_exploration(workspace)


@_register_command("survival")
def _survival(workspace: Workspace, _: Args) -> DataFrame:
    """Estimate survival curves, test for group differences and fit a hazards model."""
    return studies.run_survival_study(workspace)


@_register_command("snapshot", *_SNAPSHOT_FLAGS)
def _snapshot(workspace: Workspace, args: Args) -> DataFrame:
    """Build features and labels for one date."""
    return datasets.run_snapshot(
        workspace, SnapshotSpec(args.date, args.window_days, args.horizon_days)
    )


@_register_command("backfill", "--dates", "--window-days", "--horizon-days")
def _backfill(workspace: Workspace, args: Args) -> DataFrame:
    """Build or overwrite the snapshots for several dates in one table."""
    return datasets.run_backfill(
        workspace,
        [SnapshotSpec(day, args.window_days, args.horizon_days) for day in args.dates],
    )


@_register_command("split", "--test-share")
def _split(workspace: Workspace, args: Args) -> DataFrame:
    """Split the snapshot into train and test sets."""
    return datasets.run_split(workspace, args.test_share)


@_register_command("select", "--side-reports")
def _select(workspace: Workspace, args: Args) -> DataFrame:
    """Impute missing values and prune redundant features."""
    return datasets.run_selection(workspace, FOREST_TREES if args.side_reports else 0)


@_register_command("balance", "--side-reports", "--approximate")
def _balance(workspace: Workspace, args: Args) -> DataFrame:
    """Oversample the minority class in the training set."""
    return datasets.run_balancing(
        workspace, args.side_reports, reach_share=_get_search_radius_fraction(args)
    )


@_register_command("importance", "--forest-trees")
def _importance(workspace: Workspace, args: Args) -> DataFrame:
    """Rank the features with three methods and measure agreement between the rankings."""
    return run_importance_agreement(workspace, args.forest_trees)


@_register_command(
    "tune",
    "--draws",
    "--folds",
    "--grid",
    "--approximate",
    "--ledger",
    "--max-fits",
    "--keep-share",
)
def _tune(workspace: Workspace, args: Args) -> DataFrame:
    """Run or resume the hyperparameter search for the boosted models; training uses the best result."""
    grids = files.read_note(workspace.spark, args.grid) if args.grid else SEARCH_GRIDS
    if not grids:
        raise StaylineError(f"{args.grid} holds no grid")
    options = {
        "reach_share": _get_search_radius_fraction(args),
        "ledger_folder": args.ledger,
        "max_fits": args.max_fits,
    }
    return tuning.run_tuning(
        workspace, args.draws, args.folds, grids, keep_share=args.keep_share, **options
    )


@_register_command("out-of-time", "--train-date", *_SNAPSHOT_FLAGS, "--trees")
def _out_of_time(workspace: Workspace, args: Args) -> DataFrame:
    """Train the main model on an earlier date and evaluate it on the snapshot date."""
    test_spec = SnapshotSpec(args.date, args.window_days, args.horizon_days)
    return run_out_of_time(
        workspace,
        replace(test_spec, day=args.train_date),
        test_spec,
        _build_presets(args) or BOOSTING_PRESETS,
    )


@_register_command("train", "--trees")
def _train(workspace: Workspace, args: Args) -> DataFrame:
    """Fit, save and compare the classifiers."""
    return training.run_training(workspace, _build_presets(args) or BOOSTING_PRESETS)


@_register_command("calibrate", "--trees")
def _calibrate(workspace: Workspace, args: Args) -> DataFrame:
    """Evaluate the trained models' calibration on the test set and select their thresholds."""
    return training.run_calibration(workspace, _build_presets(args))


@_register_command(
    "risk-list", *_SOURCE_FLAGS, "--model", "--scoring-date", "--window-days"
)
def _risk_list(workspace: Workspace, args: Args) -> DataFrame:
    """Merge a new delivery, score its subscribers with a saved model and explain the scores."""
    spec = SnapshotSpec(args.scoring_date, args.window_days)
    model_workspace = Workspace(workspace.spark, args.model)
    output_workspace = Workspace(
        workspace.spark, workspace.path(f"risk_lists/{args.scoring_date}")
    )
    return run_risk_list(_build_delivery(args), spec, model_workspace, output_workspace)


@_register_command("drift", "--model", "--table")
def _drift(workspace: Workspace, args: Args) -> DataFrame:
    """Measure feature drift between a snapshot table and a model's training data."""
    return run_drift(
        workspace,
        Workspace(workspace.spark, args.model).read(TRAIN),
        workspace.read(args.table),
    )


@_register_command("score", "--table")
def _score(workspace: Workspace, args: Args) -> DataFrame:
    """Score a table of snapshot rows, such as snapshot or test, with the saved models."""
    return training.run_scoring(workspace, workspace.read(args.table))


@_register_command("thresholds", "--table")
def _thresholds(workspace: Workspace, args: Args) -> DataFrame:
    """Check calibration and select thresholds on a table of scores, such as scores or current_scores."""
    return scores.run_threshold_study(workspace, _scores(workspace, args))


@_register_command("recalibrate", "--table", "--test-share")
def _recalibrate(workspace: Workspace, args: Args) -> DataFrame:
    """Fit and save probability calibrators on a table of labelled scores."""
    return run_recalibration(workspace, _scores(workspace, args), args.test_share)


@_register_command("correct-scores", "--table")
def _correct_scores(workspace: Workspace, args: Args) -> DataFrame:
    """Apply the saved calibrators to a table of scores and write the result under corrected/."""
    return workspace.write(
        f"corrected/{args.table}",
        apply_calibration(workspace, _scores(workspace, args)),
    )


@_register_command("risk-report", "--wording", "--trees", "--sample-size")
def _risk_report(workspace: Workspace, args: Args) -> DataFrame:
    """Export the retention team's JSON report."""
    lookup_dfs = [
        read_table(workspace.spark, args.wording, name)
        for name in ("feature_catalogue", "phrase_book")
    ]
    return reports.run_risk_report(
        workspace, *lookup_dfs, _build_presets(args), args.sample_size
    )["overview"]


@_register_command("comparison-report", "--wording", "--trees", "--sample-size")
def _comparison_report(workspace: Workspace, args: Args) -> DataFrame:
    """Export the JSON report that compares the models."""
    catalogue_df = read_table(workspace.spark, args.wording, "feature_catalogue")
    return reports.run_comparison_report(
        workspace, catalogue_df, _build_presets(args), args.sample_size
    )["metrics"]


@_register_command("upsert-scores", "--log", "--delivery-no")
def _upsert_scores(workspace: Workspace, args: Args) -> DataFrame:
    """Upsert a delivery of the score log into the current scores table."""
    score_log_df = workspace.spark.read.schema(SCHEMAS["backtest_scores"]).parquet(
        args.log
    )
    return scores.upsert_delivery(
        scores.score_table(workspace), args.delivery_no, score_log_df
    )


@_register_command("parts", "--table")
def _parts(workspace: Workspace, args: Args) -> DataFrame:
    """List the directories of an upserted table, such as current_scores, and flag those that are safe to delete."""
    directories_df = KeyedTable(workspace, args.table, key=()).folders()
    workspace.write_csv(f"parts/{args.table}", directories_df)
    return directories_df


@_register_command("stream-usage", "--inbox", "--interval")
def _stream_usage(workspace: Workspace, args: Args) -> DataFrame:
    """Clean and ingest usage files as they arrive."""
    usage_ingest.start_usage_ingest(
        FileStreamSource(args.inbox, interval=args.interval), workspace
    ).awaitTermination()
    return usage_ingest.summarize_monthly_quality(workspace)


@_register_command(
    "stream-features",
    "--inbox",
    "--interval",
    *_SOURCE_FLAGS,
    "--date",
    "--window-days",
)
def _stream_features(workspace: Workspace, args: Args) -> DataFrame:
    """Incrementally update window features from incoming usage files and a delivery's bundle data."""
    spec = SnapshotSpec(args.date, args.window_days)
    source = FileStreamSource(args.inbox, interval=args.interval)
    bundles_df = clean_bundles(
        _build_delivery(args).read(workspace.spark, "data_bundle")
    )
    table = window_features.get_feature_table(workspace, spec)
    subscribers_df = workspace.read(merge.SUBSCRIBERS.name)
    window_features.start_window_features(
        source, table, subscribers_df, bundles_df, spec
    ).awaitTermination()
    return table.read()


@_register_command("stream-tiers", "--inbox", "--interval")
def _stream_tiers(workspace: Workspace, args: Args) -> DataFrame:
    """Incrementally update the counts per risk tier from incoming score files."""
    source = FileStreamSource(args.inbox, interval=args.interval)
    risk_tiers.start_risk_tiers(
        source, scores.score_table(workspace)
    ).awaitTermination()
    return risk_tiers.read_tier_counts(workspace)


@_register_command("query", "--name", "--data")
def _query(workspace: Workspace, args: Args) -> DataFrame:
    """Run a predefined query and write its result under results/."""
    query = pkgutil.resolve_name(f"stayline.queries.{args.name}")
    return workspace.write(f"results/{args.name}", query(workspace.spark, args.data))
